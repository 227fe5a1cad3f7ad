"""Missing-value profile of a table, computed in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, n_rows, n_null, has_missing``.

    NULL counts as missing in every column, and NaN too in floating columns.
    All counts come from one aggregation over the table.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_null"), F.lit(i).alias("pos"))
        for i, c in enumerate(df.columns)
    ]
    return (
        counts.select(F.col("_n").alias("n_rows"), F.explode(F.array(*rows)).alias("_r"))
        .select(
            F.col("_r.column_name").alias("column_name"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("_r.n_null").cast("bigint").alias("n_null"),
            (F.col("_r.n_null") > 0).alias("has_missing"),
        )
    )
