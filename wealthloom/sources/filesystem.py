"""Marker file and listing utilities for any file system that Spark can read and write."""

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# With these write options, a folder has a success marker if and only if it was fully written.
FULL_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Spark's size estimate for a catalog table without statistics is at least this large.
_UNKNOWN_SIZE = 2**60


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_unbucketed_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from Spark's file listing, without running a job.

    Bucketed tables are excluded, since bucketing already determines their input size per task.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    relations = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    file_relations = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    sizes = (rel.sizeInBytes() for rel in file_relations if rel.bucketSpec().isEmpty())
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated to fit the broadcast threshold, without running a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, in the form Spark reports for input files."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file. Raises an error if it does not exist."""
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return when this file or folder listing was last modified, in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def child_names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str | None:
        """Read a small text file, returning None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.qualified()} to {target.qualified()}")


class TemporaryFolder(Location):
    """A new folder that is deleted by ``discard``, or otherwise on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.qualified())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
