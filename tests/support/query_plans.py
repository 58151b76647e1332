"""Helpers for inspecting Spark physical plans."""

import contextlib
import io

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output, which is the final adaptive plan once ``df`` is collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
