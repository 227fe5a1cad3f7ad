"""Approximate heavy hitters with bounded memory.

``approx_top_k`` keeps a frequent-items sketch of at most
``max_items_tracked`` counters per group. Sketches are built per task and
merged after the shuffle, so memory per group is fixed however many rows
or distinct keys arrive. The count error is at most about
``3.5 / max_items_tracked`` of the group's row count (well under 1% with
the default of 10,000 counters), and NULL keys are counted as a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_top_k_per_group(
    df: DataFrame,
    group: str,
    key: str,
    k: int = 10,
    max_items_tracked: int = 10000,
    est_col: str = "est_cnt",
    rank_col: str = "rnk",
) -> DataFrame:
    """Estimated ``k`` most frequent ``key`` values of each ``group``.

    One row per (group, rank): estimated count descending, then key
    ascending (NULL last). Where no ``k`` keys stand out, the sketch names
    fewer; any other keys of the group then fill the ranks, with the estimate
    1. They come from a few hashes, each keeping the key it sends lowest.
    """
    if k < 1 or max_items_tracked < k:
        raise ValueError("need 1 <= k <= max_items_tracked")
    sketch = F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(max_items_tracked)})")
    # A few hashes more than ranks, as two may keep the same key.
    others = F.array(*[F.min(F.struct(F.xxhash64(F.col(key), F.lit(i)), F.col(key).alias("item"))).getField("item") for i in range(k + 4)])
    tops = df.groupBy(group).agg(sketch.alias("_top"), others.alias("_others"))
    unnamed = F.array_except("_others", F.col("_top.item"))
    fill = F.transform(F.slice(unnamed, F.lit(1), F.lit(int(k)) - F.size("_top")), lambda x: F.struct(x.alias("item"), F.lit(1).cast("bigint").alias("count")))
    entries = tops.select(group, F.explode(F.concat("_top", fill)).alias("_e")).select(
        group,
        F.col("_e.item").cast(df.schema[key].dataType).alias(key),
        F.col("_e.count").cast("bigint").alias(est_col),
    )
    # At most k entries per group remain, so this window is small.
    window = Window.partitionBy(group).orderBy(F.col(est_col).desc(), F.col(key).asc_nulls_last())
    return entries.withColumn(rank_col, F.row_number().over(window).cast("int")).select(
        group, rank_col, key, est_col
    )
