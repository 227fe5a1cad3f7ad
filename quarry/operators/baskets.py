"""Items that occur together in baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a basket that one task pairs with as many others.
PART = 256


def count_pairs(rows: DataFrame, basket: Sequence[str], item: str, part: int = PART) -> DataFrame:
    """Baskets that hold both ``a`` and ``b``, for all two items that share one; each pair from both sides.

    ``rows`` has the columns of ``basket`` and ``item``, none of them null; repeated rows
    change nothing. The items of a large basket are dealt into parts, and every two parts
    meet by themselves, so its pairs are made by many tasks.
    """
    basket = list(basket)
    # Repeated rows count here, which at most makes some more parts.
    large = rows.groupBy(*basket).agg(F.ceil(F.count("*") / part).cast("int").alias("_parts")).where("_parts > 1")
    dealt = (rows.select(*basket, item).distinct().join(large, basket, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
             .withColumn("_own", F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")))
    left = dealt.select(*basket, F.col(item).alias("_a"), F.col("_own").alias("_low"), F.explode(F.sequence("_own", F.col("_parts") - 1)).alias("_high"))
    right = dealt.select(*basket, F.col(item).alias("_b"), F.explode(F.sequence(F.lit(0), "_own")).alias("_low"), F.col("_own").alias("_high"))
    met = left.join(right, [*basket, "_low", "_high"]).where("_low < _high or _a < _b")
    counts = met.groupBy(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")).agg(F.count("*").alias("n_baskets"))
    sides = F.array(F.struct(F.col("_a").alias("a"), F.col("_b").alias("b")), F.struct(F.col("_b").alias("a"), F.col("_a").alias("b")))
    return counts.select(F.explode(sides).alias("_pair"), "n_baskets").select("_pair.a", "_pair.b", "n_baskets")
