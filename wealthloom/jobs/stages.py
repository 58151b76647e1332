"""Checkpoint and resume multi-stage jobs that pass data between stages through files."""

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from wealthloom.sources.filesystem import Location


def run_stages(
    spark: SparkSession,
    checkpoint_path: str,
    parameters: str,
    stages: Mapping[str, Callable[[], object]],
) -> None:
    """Run the stages in order, skipping those that an interrupted run already completed.

    The checkpoint file holds the parameters followed by one line per completed stage. The job
    restarts from the first stage if the parameters changed or the previous run finished.
    """
    checkpoint = Location(spark, checkpoint_path)
    lines = (checkpoint.read_text() or "").splitlines()
    if lines[:1] != [parameters] or lines[1:] == list(stages):
        lines = [parameters]
        checkpoint.write_text(parameters)
    for name, stage in stages.items():
        if name not in lines:
            stage()
            lines.append(name)
            checkpoint.write_text("\n".join(lines))


def clear_progress(spark: SparkSession, checkpoint_path: str) -> None:
    """Clear the checkpoint so that an interrupted run is not resumed from stale files."""
    checkpoint = Location(spark, checkpoint_path)
    if checkpoint.exists():
        checkpoint.write_text("")
