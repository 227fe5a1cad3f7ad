"""How text filters interact: what each removes alone, in any order, and in all orders.

Documents are counted by the set of filters that they fail. A pipeline that has
applied a set of filters, in whatever order, holds the documents failing none of
them. So the sets are the states of a lattice, applying one more filter is an
edge, and what is removed there depends on the edge only. Counting the paths
forward from the empty set and backward from the full one tells how many orders
take an edge. These counts weight the edges for each filter's total over all
orders, and every single order reads its steps from the same edges.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For each set of applied filters (as bits): orders that lead to it, and orders that go on from it."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    steps = [(state, state | 1 << f) for state in range(full + 1) for f in range(filters) if not state >> f & 1]
    for state, following in steps:  # a set comes after all its subsets
        reaching[following] += reaching[state]
    for state, following in reversed(steps):
        leaving[state] += leaving[following]
    return reaching, leaving


def failed_filters(conditions: Mapping[str, Column]) -> Column:
    """The filters whose failure condition holds, as bits; an unknown condition counts as passed."""
    out = F.lit(0)
    for i, condition in enumerate(conditions.values()):
        out = out.bitwiseOR(F.when(condition, F.lit(1 << i)).otherwise(F.lit(0)))
    return out


def edges_taken(spark: SparkSession, names: str) -> DataFrame:
    """The edge (``state``, ``filter``) that each ``step`` (from 1) of every ``filter_order`` takes."""
    orders = F.explode(F.split(F.lit(",".join(map("".join, permutations(names)))), ",")).alias("filter_order")
    steps = spark.range(1).select(orders).select("filter_order", F.posexplode(F.split("filter_order", "")).alias("before", "letter"))

    def number(letter: Column) -> Column:
        return F.instr(F.lit(names), letter) - 1

    bits = F.transform(F.slice(F.split("filter_order", ""), F.lit(1), F.col("before")), lambda x: F.pow(F.lit(2), number(x)).cast("int"))
    return steps.select("filter_order", (F.col("before") + 1).alias("step"), number(F.col("letter")).alias("filter"),
                        F.aggregate(bits, F.lit(0), lambda total, x: total + x).alias("state"))


def order_steps(counts: DataFrame, names: str) -> DataFrame:
    """What every step of every order of the filters does, per part.

    ``counts`` has ``part``, ``failed`` (bits of the filters failed, in the order of
    ``names``, one letter each) and the numbers ``n``, ``good`` and ``toxic`` of such
    documents; rows with the same key add up. See ``audit_filters`` for the result.
    """
    reaching, leaving = path_counts(len(names))
    everything = len(reaching) - 1
    state, bit = F.col("state"), F.expr("shiftleft(1, filter)")
    edges = (counts.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
             .withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(everything))))
             .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
             .where(state.bitwiseAND(bit) == 0))
    present = F.col("failed").bitwiseAND(state) == 0
    fails = F.col("failed").bitwiseAND(bit) != 0

    def total(value: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(F.lit(0)))

    measured = edges.groupBy("part", "state", "filter").agg(
        total("n", present & ~fails).alias("kept"), total("n", present & fails).alias("removed"),
        total("n", ~present & fails).alias("redundant"), total("n", F.col("failed") == bit).alias("unique_fails"),
        total("good", present & fails).alias("good_lost"), total("toxic", present & fails).alias("toxic_lost"))
    orders = F.get(F.array(*map(F.lit, reaching)), state) * F.get(F.array(*map(F.lit, leaving)), state + bit)
    weighted = measured.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "filter")))
    return weighted.join(F.broadcast(edges_taken(counts.sparkSession, names)), ["state", "filter"]).select(
        "part", "filter_order", "step", *(F.col(c).cast("long").alias(c) for c in (
            "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")))


def text_conditions(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on one text alone; words are runs between blanks."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters over all documents, one row per part, order of the filters and step.

    A: under 100 words. B: under 80 different words in 100. C: over 10 capitals A to Z
    in 100 characters. D: a symbol ``#$%&*|``. E: same text as a document with a smaller id.

    ``docs`` has ``doc_id``, ``text`` and ``lang`` (the part; null is the empty string),
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A null text is empty. Repeated rows
    count each but are no copies of each other, nor are documents without id. Of several
    labels of a document any 1 counts.

    Returns ``part``, ``filter_order`` and ``step`` with the documents ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing it, but removed earlier), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed by it, by label),
    and ``shapley``: what the step's filter removes, summed over all orders.
    """
    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"),
                         failed_filters(text_conditions(text)).alias("failed"))
    marked = judged.join(known, "doc_id", "left").select(
        "doc_id", "part", "digest", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    # Thousands of copies become one row per kind before they meet, so no task sees them all.
    kind = ["digest", "failed", "part", "good", "toxic"]
    kinds = (marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind)
             .agg(F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
                  F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("nameless")))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("nameless") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(F.lit(0))
    split = kinds.withColumn("originals", originals).select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("failed"), F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(16)).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))).alias("of"))
    n = F.col("of.n")
    return order_steps(split.select("part", "of.failed", n.alias("n"), (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic")), "ABCDE")


def filter_interactions(spark, tables_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit_filters(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))
