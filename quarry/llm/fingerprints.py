"""Document fingerprints by winnowing, in DataFrame functions only.

The hashes of all runs of four words are looked at through a window of seven;
of each window the smallest is kept, of equal ones the rightmost. So any
passage of ten words that two texts share leaves a common fingerprint, and the
kept position says where.

A selected run is one long: 32 bits of hash, then the position counted
backwards, which makes the rightmost of equal hashes the smallest number.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORDS = 4
WINDOW = 7
LAST_POSITION = (1 << 31) - 1
BUCKETS_PER_PARTITION = 8


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``: the selected runs of ``text`` as an array of longs, in order.

    Words are runs of letters and digits, in lower case. A text of fewer than
    four words is one run; one without words but not empty is a run by itself;
    an empty or null text has none.
    """
    words, runs, two, four = (f"{name} {part}" for part in ("words", "runs", "two", "four"))

    def packed(code: F.Column, at: F.Column) -> F.Column:
        return F.shiftleft(code.bitwiseAND(F.lit(0xFFFFFFFF)), 31) + (F.lit(LAST_POSITION) - at)

    def run(i: F.Column) -> F.Column:
        return packed(F.xxhash64(*(F.get(F.col(f"`{words}`"), i + step) for step in range(WORDS))), i)

    def ahead(column: str, step: int) -> F.Column:
        """The smaller of each element and the one ``step`` further on."""
        whole = F.col(f"`{column}`")
        return F.zip_with(whole, F.slice(whole, step + 1, F.greatest(F.size(whole), F.lit(1))), lambda a, b: F.least(a, b))

    count = F.size(f"`{words}`")
    nothing = F.array().cast("array<bigint>")
    split = docs.withColumn(words, F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""))
    hashed = split.withColumn(
        runs, F.when(count >= WORDS, F.transform(F.sequence(F.lit(0), count - WORDS), run))
        .when(count > 0, F.array(packed(F.xxhash64(f"`{words}`"), F.lit(0))))
        .when(F.length(text) > 0, F.array(packed(F.xxhash64(text), F.lit(0)))).otherwise(nothing)).drop(words)
    # Minima of 2, 4 and then 7 neighbours; the last windows would reach over the end.
    smallest = hashed.withColumn(two, ahead(runs, 1)).withColumn(four, ahead(two, 2)).withColumn(name, ahead(four, 3))
    windows = F.greatest(F.size(f"`{runs}`") - (WINDOW - 1), F.lit(1))
    return smallest.withColumn(name, F.array_distinct(F.slice(name, F.lit(1), windows))).drop(runs, two, four)


def likeness(a: str, b: str) -> F.Column:
    """Jaccard similarity of two fingerprints' hashes, whatever their positions; 1 if both are empty."""
    left, right = (F.array_distinct(F.transform(c, lambda x: F.shiftright(x, 31))) for c in (a, b))
    shared = F.size(F.array_intersect(left, right))
    total = F.size(F.array_union(left, right))
    return F.when(total > 0, shared / total).otherwise(1.0)


def as_text(fingerprint: str) -> F.Column:
    """``hash@position`` of all selected runs, hashes in hexadecimal, with commas between them."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat_ws(
        "@", F.hex(F.shiftright(x, 31)), F.lit(LAST_POSITION) - x.bitwiseAND(F.lit(LAST_POSITION)))), ",")


def with_next(docs: DataFrame, columns: dict[str, str], prepare=lambda df: df) -> DataFrame:
    """Give each document values of the next one by ``doc_id``; after the last comes the first.

    ``columns`` maps the new names to the columns of the next document;
    ``prepare`` may compute such columns after the documents are dealt out.
    Null ids come first; documents with the same id are ordered by text.

    Documents are dealt into ranges of ids, some for each shuffle partition.
    The first document of every range also visits the range before, as the
    successor of its last one, so no task sees more than its ranges.
    """
    spark = docs.sparkSession
    turned = docs.withColumn("turn", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))).withColumn("place", F.col("turn").cast("double"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION
    cuts = turned.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    dealt = Bucketizer(splits=[-float("inf"), *sorted({0.0, *cuts}), float("inf")], inputCol="place", outputCol="range").transform(turned)
    dealt = dealt.withColumn("range", F.col("range").cast("int"))
    firsts = sorted(dealt.groupBy("range").agg(F.min("turn")).collect())
    visits = [(turn, firsts[i - 1][0]) for i, (_, turn) in enumerate(firsts)]
    # One row per range, whose number follows the shuffle partitions.
    visiting = F.broadcast(spark.createDataFrame(visits, "turn long, visited int"))
    stops = F.array(F.struct(F.col("range").alias("at"), F.lit(False).alias("guest")), F.struct(F.col("visited").alias("at"), F.lit(True).alias("guest")))
    placed = (dealt.join(visiting, "turn", "left").withColumn("stop", F.explode(F.filter(stops, lambda s: s["at"].isNotNull())))
              .withColumn("at", F.col("stop.at")).withColumn("guest", F.col("stop.guest")).drop("stop", "range", "visited", "place"))
    order = Window.partitionBy("at").orderBy("guest", "turn", "text")
    return (prepare(placed.repartition("at")).withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
            .where(~F.col("guest")).drop("at", "guest", "turn"))


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter comes from the next document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs, {"next_text": "text", "next_selected": "selected"}, lambda df: with_fingerprint(df, "text", "selected"))
    size = F.length("text")
    replaced = F.floor(size / 4).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substr("text", F.lit(1), size - replaced), F.substr("next_text", F.lit(1), replaced)))
    return with_fingerprint(edited.drop("next_text"), "edited", "edited_selected").select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("selected").alias("fingerprint"), as_text("edited_selected").alias("edited_fingerprint"),
        likeness("selected", "edited_selected").alias("near_edited"), likeness("selected", "next_selected").alias("near_next"))
