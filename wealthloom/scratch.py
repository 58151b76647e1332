"""Materialization of intermediate results that are reused and must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wealthloom.session import configured
from wealthloom.sources.filesystem import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Temporary tables owned by the innermost active ``released_afterwards`` block, if any.
_scoped_temp_tables: ContextVar[list[TemporaryFolder]] = ContextVar("block_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which all executors can access.

    Only a local-mode session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wealthloom-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table in the shared folder and read it back.

    This truncates the lineage and gives the planner an accurate size, so it broadcasts the result
    only if it really is small. Upstream shuffle files are cleaned up immediately, so a long job
    needs only enough disk for its largest step. The table is deleted when the enclosing
    ``released_afterwards`` block exits, or otherwise when the application ends.
    """
    return materialize_step(rows.sparkSession, lambda: rows)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete the temporary tables that it created."""
    path = make_scratch_path(spark, "intermediate")
    _scoped_temp_tables.get([]).append(TemporaryFolder(spark, path))
    with released_afterwards():
        df = step()
        with configured(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete only the temporary tables materialized within this block."""
    token = _scoped_temp_tables.set([])
    try:
        yield
    finally:
        temp_tables = _scoped_temp_tables.get()
        _scoped_temp_tables.reset(token)
        for table in temp_tables:
            table.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, e.g. while writing to several sinks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
