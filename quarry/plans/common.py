"""Shared helpers of the whole jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_dir

log = logging.getLogger("quarry")

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Let the session have these settings for a while, then its own again."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame, path: str, python_rows: int | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (replacing it) and read it back.

    Used where a job both saves a result and hands it on: the expensive
    plan runs once, later readers start from the written table, and the
    lineage is cut, so a lost executor re-reads files instead of re-running
    the whole plan. Its shuffle files are of no more use then and go at once,
    so a job of many steps needs the disk of its largest one, not of all.

    Python gets at most ``python_rows`` rows at a time, if given. Steps over whole
    texts ask for few, as Spark and Python both hold all texts of such a batch.
    """
    values = {SHUFFLE_CLEANUP_CONF: "true"}
    if python_rows:
        values[BATCH_ROWS_CONF] = str(python_rows)
    with settings(df.sparkSession, values):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def output_or_scratch(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Use the caller's output folder, or a new one in shared scratch space."""
    return output if output else scratch_dir(spark, purpose)


def save_parsed(parsed, output: str, what: str):
    """Store a parse (valid rows and quarantined lines) in one pass; log the counts.

    Returns the stored ``Parsed``: ``valid`` and ``rejected`` read back from
    ``output/lines``. The counts come from one small aggregation over the
    stored table.
    """
    stored = parsed.save(f"{output}/lines")
    counts = {r[0]: r[1] for r in stored.flagged.groupBy("is_valid").count().collect()}
    log.info("%s: %d valid lines, %d malformed lines set aside", what,
             counts.get(True, 0), counts.get(False, 0))
    return stored
