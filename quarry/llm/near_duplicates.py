"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its runs of five words, weighted by how often
each occurs. Darts with hashed positions and arrival times fall on the region
of every element, whose height is its weight. Of the darts that hit a document
the earliest in each coordinate is its signature there. Two documents agree in
a coordinate with the probability of their weighted Jaccard similarity.
Documents that agree in all coordinates of a band become candidates.

In a band's bucket every document is first compared with the bucket's smallest
and largest member, which joins most groups of near copies. Where members of
different groups remain, all of them are then compared with each other, in
blocks of bounded size, so no candidate pair between two groups stays open.
Candidates are confirmed on the texts themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from quarry.llm.arrays import GOLDEN, mix, portions, shingles, utf8, word_hashes
from quarry.llm.arrays import ROWS as TEXTS
from quarry.llm.components import connected_components
from quarry.llm.filters import likely_members
from quarry.plans.common import materialize
from quarry.session import scratch_dir

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4
#: Most members of a bucket, and characters of their texts, in each of the two sides of a block (on average).
BLOCK_MEMBERS, BLOCK_CHARACTERS = 500, 1 << 22
COLUMNS = 4096


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, coordinates: int) -> np.ndarray:
    """Signatures (sets x coordinates) of weighted sets; zero for a set without weight.

    ``owner``, ``element`` and ``weight`` are parallel: element ``element[i]``
    of set ``owner[i]`` has the positive weight ``weight[i]``. The time up to
    which darts count is chosen so that few coordinates stay empty, and is
    doubled for the sets that have such.
    """
    signature = np.zeros(sets * coordinates, np.uint64)
    total = np.bincount(owner, weight, sets)
    # A dart's course is fixed per element and begun unit of weight, whatever the set.
    units = np.ceil(weight).astype(np.int64)
    item = np.repeat(np.arange(len(element)), units)
    level = np.arange(len(item)) - np.repeat(np.cumsum(units) - units, units)
    seed = mix(element[item] + level.astype(np.uint64) * GOLDEN)
    top = weight[item] - level
    home = owner[item]
    until = coordinates * (np.log(coordinates) + 2) / np.maximum(total, 1e-9)
    waiting = total > 0
    while waiting.any():
        live = np.flatnonzero(waiting[home])
        state, time = seed[live], np.zeros(len(live))
        slots, times, darts = [], [], []
        while len(live):
            state = mix(state + GOLDEN)
            time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
            early = time <= until[home[live]]
            live, state, time = live[early], state[early], time[early]
            dart = mix(state ^ GOLDEN)
            hit = (dart >> np.uint64(32)).astype(float) * 2.0 ** -32 < top[live]
            slots.append(home[live[hit]] * coordinates + (dart[hit] % np.uint64(coordinates)).astype(np.int64))
            times.append(time[hit])
            darts.append(dart[hit])
        slot, when, dart = map(np.concatenate, (slots, times, darts))
        order = np.lexsort((when, slot))
        slot, dart = slot[order], dart[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        signature[slot[first]] = dart[first]
        filled = np.bincount(slot[first] // coordinates, minlength=sets)
        waiting &= filled < coordinates
        until = until * 2
    return signature.reshape(sets, coordinates)


def text_shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, key and count of the different word runs of each text."""
    data, offsets = utf8(texts)
    hashes, places = word_hashes(data, offsets)
    keys, owner = shingles(hashes, np.searchsorted(places, offsets), words)
    _, first, count = np.unique(mix(keys + owner.astype(np.uint64) * GOLDEN), return_index=True, return_counts=True)
    return owner[first], keys[first], count


@F.arrow_udf(ArrayType(LongType()))
def band_keys(texts: pa.Array) -> pa.Array:
    """One key for each band of a text's signature; none for a text without words."""
    made = []
    for part in portions([pa.RecordBatch.from_arrays([texts], ["text"])]):
        owner, keys, count = text_shingles(part.column(0))
        signature = dart_signatures(owner, keys, count.astype(float), part.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signature.shape[:2])
        for row in range(ROWS):
            bands = mix(bands * GOLDEN + signature[:, :, row])
        has = np.bincount(owner, minlength=part.num_rows) > 0
        made.append(pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(has * BANDS)).astype(np.int32)), pa.array(bands[has].ravel().view(np.int64))))
    return pa.concat_arrays(made) if made else pa.array([], pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the word runs of two texts."""
    made = []
    for part in portions([pa.RecordBatch.from_arrays([left, right], ["left", "right"])]):
        (own_a, key_a, n_a), (own_b, key_b, n_b) = map(text_shingles, part.columns)
        pair = [mix(k + o.astype(np.uint64) * GOLDEN) for o, k in ((own_a, key_a), (own_b, key_b))]
        _, a, b = np.intersect1d(*pair, assume_unique=True, return_indices=True)
        shared = np.bincount(own_a[a], np.minimum(n_a[a], n_b[b]), part.num_rows)
        total = np.bincount(own_a, n_a, part.num_rows) + np.bincount(own_b, n_b, part.num_rows)
        made.append(shared / np.maximum(total - shared, 1))
    return pa.array(np.concatenate(made) if made else [], pa.float64())


def text_key() -> F.Column:
    """64-bit digest of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def candidate_pairs(banded: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of different texts that share a band with ``b`` or ``a`` at an end of its bucket."""
    rows = banded.select("node", F.explode("bands").alias("band"))
    ends = rows.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = rows.join(ends, "band")
    return (met.select(F.col("low").alias("a"), F.col("node").alias("b"))
            .union(met.select(F.col("node").alias("a"), F.col("high").alias("b"))).where("a < b").distinct())


def open_blocks(banded: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket members that may still join two groups, dealt into blocks by ``band``, ``left`` and ``right``.

    The ends of a bucket have been compared with all its members. The others are
    dealt into parts, and each pair of parts is a block; ``part`` is a member's own.
    """
    rows = banded.select("node", "size", F.explode("bands").alias("band"))
    ends = rows.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    inner = rows.join(ends, "band").where("low < node and node < high").select("band", "node", "size").distinct()
    labelled = inner.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("size") / BLOCK_CHARACTERS))
    mixed = (labelled.groupBy("band").agg(parts.alias("parts"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band", "parts"))
    dealt = labelled.join(mixed, "band").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("band", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part", "node", "component"))


def shared_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of word runs that each two of the texts share (a square table), and that each has."""
    owner, keys, count = text_shingles(texts)
    # Each occurrence of a run is an element of its own, so common elements add up to the smaller counts.
    item = np.repeat(np.arange(len(keys)), count)
    level = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    owner = owner[item]
    _, element, holders = np.unique(mix(keys[item] + level.astype(np.uint64) * GOLDEN), return_inverse=True, return_counts=True)
    common = holders > 1
    use = common[element]
    column, row = (np.cumsum(common) - 1)[element[use]], owner[use]
    order = np.argsort(column)
    column, row = column[order], row[order]
    shared = np.zeros((len(texts), len(texts)))
    for low in range(0, int(common.sum()), COLUMNS):
        begin, end = np.searchsorted(column, [low, low + COLUMNS])
        table = np.zeros((len(texts), int(column[end - 1]) - low + 1), np.float32)
        table[row[begin:end], column[begin:end] - low] = 1
        shared += table @ table.T
    return shared, np.bincount(owner, minlength=len(texts))


def joined_groups(block: pa.Table, threshold: float) -> pa.Table:
    """Links ``a``, ``b`` that join all groups with similar members in a block; one for each member at most."""
    node, component, part = (block[c].to_numpy() for c in ("node", "component", "part"))
    shared, size = shared_runs(block["text"].combine_chunks())
    alike = shared / np.maximum(size[:, None] + size - shared, 1) >= threshold
    if block["left"][0] != block["right"][0]:  # pairs within a part have a block of their own
        alike &= part[:, None] != part
    linked = alike | (component[:, None] == component)
    first, before = np.arange(len(node)), None
    while before is None or (first != before).any():
        first, before = np.where(linked, first, len(node)).min(1), first
    new = component != component[first]
    return pa.table({"a": node[new], "b": node[first[new]]})


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Class of every document: ``doc_id``, ``node`` (digest of its text), ``component``, ``class_id``.

    Texts with a similarity of ``threshold`` or more are linked, and linked
    texts form a class, named by its smallest ``doc_id``. Equal texts always
    share a class, null and empty ones too. Texts of fewer than five words are
    compared as a whole; texts without words only equal their exact copies.
    Repeated rows stay; a class whose ids are all null has a null name.
    """
    spark = docs.sparkSession
    texts = docs.select(text_key().alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    banded = materialize(texts.select("node", F.length("text").alias("size"), band_keys("text").alias("bands")), scratch_dir(spark, "bands"), TEXTS)
    pairs = materialize(candidate_pairs(banded), scratch_dir(spark, "pairs"))
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    kept = materialize(likely_members(texts, "node", involved).join(involved, "node", "left_semi").dropDuplicates(["node"]), scratch_dir(spark, "texts"))
    compared = (pairs.join(kept.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
                .join(kept.select(F.col("node").alias("b"), F.col("text").alias("right")), "b"))
    alike = compared.select("a", "b", similarity("left", "right").alias("similarity"))
    links = materialize(alike.where(F.col("similarity") >= threshold), scratch_dir(spark, "links"))
    groups = connected_components(links)
    blocks = open_blocks(banded, groups).join(kept, "node")
    joined = materialize(blocks.groupBy("band", "left", "right").applyInArrow(lambda block: joined_groups(block, threshold), "a long, b long"),
                         scratch_dir(spark, "joined-groups"))
    groups = connected_components(joined.union(groups.select("node", "component")))
    members = docs.select("doc_id", text_key().alias("node")).join(groups, "node", "left").select(
        "doc_id", "node", F.coalesce("component", "node").alias("component"))
    names = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return members.join(names, "component").select("doc_id", "node", "component", "class_id")


def without_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class, with all its columns: the one with the smallest ``doc_id``.

    A document without an id stays only if no other of its class has one. Of
    repeated rows one stays.
    """
    classes = near_duplicate_classes(docs, threshold)
    chosen = (classes.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
              .select(F.col("first.doc_id").alias("kept_id"), F.col("first.node").alias("kept_node")))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("node"))
    kept = keyed.join(chosen, (F.col("node") == F.col("kept_node")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    return kept.dropDuplicates(["node", "id"]).select("row.*")


def document_classes(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document; the class's own id marks the one to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
