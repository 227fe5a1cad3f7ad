"""Running totals over a whole table, without bringing it into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, by: str, columns: Sequence[str], ranges: int) -> DataFrame:
    """Add ``<column>_so_far`` for each column: its sum over all rows whose ``by`` is at least as high.

    Values of ``by`` are cut into ranges, each the work of one task; the totals of
    the ranges above are one small table. ``by`` is a double and no value of it
    repeats. ``df`` is read several times, so hand over a written table.
    """
    cuts = df.approxQuantile(by, [i / ranges for i in range(1, ranges)], 0.5 / ranges)
    splits = [-float("inf"), *sorted(set(cuts) - {float("inf"), -float("inf")}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol=by, outputCol="_range", handleInvalid="keep").transform(df)
    before = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = ranged.groupBy("_range").agg(*(F.sum(c).alias(c) for c in columns)).select(
        "_range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_above") for c in columns))
    within = Window.partitionBy("_range").orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.withColumns({f"_{c}_within": F.sum(c).over(within) for c in columns})
    return running.join(F.broadcast(above), "_range").select(
        *df.columns, *((F.col(f"_{c}_within") + F.col(f"_{c}_above")).alias(f"{c}_so_far") for c in columns))
