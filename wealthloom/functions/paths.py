"""Column expressions for extracting data from file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
)


def percent_decode(uri: Column) -> Column:
    """Decode a percent-encoded URI; ``url_decode`` alone would turn a plus sign into a space."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def relative_to(path: Column, base_dir: str) -> Column:
    """Return the path relative to ``base_dir``, which must contain it."""
    return substr(path, lit(len(base_dir.rstrip("/") + "/") + 1))


def extract_date_from_path(path: Column) -> Column:
    """Parse the first eight digits between underscores as ``yyyyMMdd``; null if invalid."""
    digits = regexp_extract(path, r"_([0-9]{8})_", 1)
    return regexp_replace(digits, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")
