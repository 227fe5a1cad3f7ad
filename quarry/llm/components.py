"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.common import materialize
from quarry.session import scratch_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Connect every neighbour ``b`` of a node ``a``, and the node, to the smallest of them."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node of their component.

    ``edges`` has two long columns ``a`` and ``b``; null ends and loops are
    left out. Returns ``node`` and ``component`` for each node that has an edge.
    Every step is written to the shared scratch folder, so a lost executor
    costs one step at most.
    """
    spark = edges.sparkSession
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        small = _to_smallest(large)
        current = materialize(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
            .where("a <> b").distinct(), scratch_dir(spark, "components"))
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        seen = state
