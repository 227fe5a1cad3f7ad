"""Hard negatives for contrastive training, by exact scores from subset-sum tables.

For an anchor vector the rows of its own label with the highest inner products
are its positives. A hard negative is a row of another label that scores almost
as high as a positive, but not so high that its label may be wrong.

Components are whole numbers. The anchors' components are taken in groups of
eight, and the sums of all 256 subsets of a group are tabled once. A candidate's
components are split into bits; the bits of one weight in a group form a byte,
which looks up the sum of the anchor's components under them. Shifting and adding
these sums, from the highest bit down, gives the full inner product exactly.

Anchors and candidates are packed into blocks, and each block of candidates meets
each block of anchors: once for the positives and once, with the scores that
these set, for the negatives. A task that sees several blocks of candidates keeps
only the best of all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vector_search import scaled
from quarry.plans.common import materialize
from quarry.session import scratch_dir

GROUP = 8
BLOCK_ROWS = 4096
#: Anchors that a task scores at once; its tables have 256 sums for each of them and group.
TOGETHER = 128
#: Candidates scored in one step, so that their scores stay in a core's cache.
STEP = 512
#: The candidates are dealt into at most so many shares. Each anchor's lists leave a task once a share, however many rows it has.
SHARES = 32
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each group of eight components: groups x 256 x anchors."""
    groups = -(-anchors.shape[1] // GROUP)
    parts = np.zeros((groups * GROUP, len(anchors)), anchors.dtype)
    parts[:anchors.shape[1]] = anchors.T
    parts = parts.reshape(groups, GROUP, len(anchors))
    sums = np.zeros((groups, 1 << GROUP, len(anchors)), anchors.dtype)
    for bit in range(GROUP):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bits of equal weight of each group as bytes: weights x vectors x groups; the last weight is that of the sign."""
    bits = max(int(vectors.max(initial=0)), -1 - int(vectors.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits(((vectors >> bit) & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits)])


def exact_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (vectors x anchors) from tabled sums and bit planes."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    room = np.empty((min(STEP, len(total)), sums.shape[2]), sums.dtype)
    for low in range(0, len(total), STEP):
        mine = total[low:low + STEP]
        under = room[:len(mine)]
        for weight in range(len(planes) - 1, -1, -1):
            for group in range(len(sums)):
                np.take(sums[group], planes[weight, low:low + STEP, group], axis=0, out=under, mode="clip")
                mine += under
            # The highest bit is the sign's and counts below zero.
            mine *= (-1 if weight == len(planes) - 1 else 1) * (2 if weight else 1)
    return total


def whole_numbers(anchors: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as integers of 32 or 64 bits if any score fits in these, else as Python's."""
    largest = [float(np.abs(x).max(initial=0)) for x in (anchors, vectors)]
    bound = (largest[0] + 1) * (largest[1] + 1) * anchors.shape[1] * 2
    for kind in (np.int32, np.int64):
        if bound < np.iinfo(kind).max / 2:
            return anchors.astype(kind), vectors.astype(kind)
    exact = np.vectorize(int, otypes=[object])
    return exact(anchors), exact(vectors)


def packed(rows: DataFrame) -> DataFrame:
    """Blocks of rows with vectors of equal length, in the order of their ids: ``width``, ``kind``, ``ids``, ``labels``, ``data``."""
    def run(batches):
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            bounds, flat = batch.column("vector").offsets.to_numpy(), batch.column("vector").values.to_numpy()
            widths = np.diff(bounds)
            for width in np.unique(widths):
                same = np.flatnonzero(widths == width)
                same = same[np.argsort(ids[same], kind="stable")]
                for at in range(0, len(same), BLOCK_ROWS):
                    mine = same[at:at + BLOCK_ROWS]
                    data = flat[bounds[mine][:, None] + np.arange(width)]
                    # The components are whole, so most fit in two bytes.
                    kind = next((k for k in ("i2", "i4") if np.abs(data).max() < np.iinfo(k).max), "f8")
                    made = [pa.array([x.tobytes()], pa.binary()) for x in (ids[mine], labels[mine], data.astype(kind))]
                    yield pa.RecordBatch.from_arrays([pa.array([int(width)], pa.int32()), pa.array([kind]), *made], ["width", "kind", "ids", "labels", "data"])

    return rows.select("vec_id", "label", "vector").mapInArrow(run, "width int, kind string, ids binary, labels binary, data binary")


def unpacked(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block."""
    data = np.frombuffer(block["data"], block["kind"]).reshape(-1, block["width"])
    return np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64), data


def runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, in one row."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass
class Lists:
    """The lists that a block of anchors asks for: whose each is (ascending), and the range of its scores."""

    place: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def highest_in_range(scores: np.ndarray, barred: np.ndarray, column: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
                     count: int) -> tuple[np.ndarray, np.ndarray]:
    """For lists that each take a column of ``scores``: list and row of the ``count`` highest scores in its range that are not ``barred``."""
    rows, columns = scores.shape
    if scores.dtype == object or (float(scores.max()) - float(scores.min()) + 3) * rows * columns > 2.0 ** 62:
        values, scores = np.unique(scores, return_inverse=True)
        scores = scores.reshape(rows, columns)
        lowest, highest = np.searchsorted(values, lowest), np.searchsorted(values, highest, side="right") - 1
    top, bottom = int(scores.max()), int(scores.min())
    # Sorted numbers lead from high to low scores, then through the rows in their order; barred rows come last.
    depth = (top - bottom + 2) * rows
    keys = np.where(barred.T, depth - rows, (top - scores.T.astype(np.int64)) * rows) + np.arange(rows)
    keys += np.arange(columns)[:, None] * depth
    keys.sort(axis=1)
    keys = keys.ravel()
    begin = np.searchsorted(keys, (top - np.clip(highest, bottom - 1, top).astype(np.int64)) * rows + column * depth)
    end = np.searchsorted(keys, (top + 1 - np.clip(lowest, bottom, top + 1).astype(np.int64)) * rows + column * depth)
    size = np.clip(end - begin, 0, count)
    return np.repeat(np.arange(len(column)), size), keys[runs(begin, size)] % rows


def highest_rows(candidates: tuple, anchors: tuple, lists: Lists, count: int, same_label: bool) -> np.ndarray:
    """List, id and score (three rows) of the highest candidates of each list, of the anchor's label without its own id or of other labels."""
    (ids, labels, data), (anchor_ids, anchor_labels, anchor_data) = candidates, anchors
    groups = [(np.arange(len(anchor_labels)), np.arange(len(labels)))]
    if same_label:
        groups = [(np.flatnonzero(anchor_labels == x), np.flatnonzero(labels == x)) for x in np.intersect1d(anchor_labels, labels)]
    found = [np.zeros((3, 0), np.int64)]
    for asked, mine in groups:
        wanted, vectors = whole_numbers(anchor_data[asked], data[mine])
        planes = bit_planes(vectors)
        for at in range(0, len(asked), TOGETHER):
            places = asked[at:at + TOGETHER]
            scores = exact_scores(subset_sums(wanted[at:at + TOGETHER]), planes)
            barred = ids[mine, None] == anchor_ids[places] if same_label else labels[mine, None] == anchor_labels[places]
            first = np.searchsorted(lists.place, places)
            size = np.searchsorted(lists.place, places, side="right") - first
            own, column = runs(first, size), np.repeat(np.arange(len(places)), size)
            which, row = highest_in_range(scores, barred, column, lists.lowest[own], lists.highest[own], count)
            found.append(np.stack([own[which], ids[mine[row]], np.clip(scores[row, column[which]], LEAST, MOST).astype(np.int64)]))
    return np.concatenate(found, axis=1)


def first_of_lists(found: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest scores of each list, ties to the smaller id."""
    which, ids, scores = found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
    return found[:, np.arange(len(which)) - np.searchsorted(which, which) < count]


def meetings(candidates: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every block of candidates with every block of anchors of its width, as structs ``candidates`` and ``anchors``.

    The candidates are dealt into at most SHARES shares, and the meetings of a share with
    the same anchors lie in one partition.
    """
    spark = candidates.sparkSession
    shares = max(1, min(SHARES, candidates.count()))
    parts = max(1, min(4 * shares * anchors.count(), 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    # A block's number is made of its partition and its place there; their sum deals both out evenly.
    share = (F.shiftright("block", 33) + F.col("block").bitwiseAND(F.lit((1 << 33) - 1))) % shares
    names = anchors.groupBy("width").agg(F.collect_list("block").alias("with"))
    dealt = (candidates.join(names, "width").select(F.explode("with").alias("with"), share.alias("share"), F.struct(*candidates.columns).alias("candidates"))
             .repartition(parts, "with", "share"))
    sent = anchors.select(F.col("block").alias("with"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"),
                          F.struct(*anchors.columns).alias("anchors"))
    return dealt.join(sent.hint("merge"), ["with", "share"]).select("candidates", "anchors")


def _best_of_meetings(met: DataFrame, asked: Callable[[dict], Lists], count: int, same_label: bool) -> DataFrame:
    """The highest rows of every list that ``asked`` makes of a block of anchors, ``count`` for each share.

    Returns ``block``, ``list``, ``anchor_id``, ``id`` and ``score``.
    """
    def run(batches):
        known, best = {}, {}
        for batch in batches:
            candidates, anchors = batch.column("candidates"), batch.column("anchors")
            for row, block in enumerate(anchors.field("block").to_pylist()):
                if block not in known:
                    own = anchors[row].as_py()
                    known[block], best[block] = (unpacked(own), asked(own)), np.zeros((3, 0), np.int64)
                found = highest_rows(unpacked(candidates[row].as_py()), *known[block], count, same_label)
                best[block] = first_of_lists(np.concatenate([best[block], found], axis=1), count)
        for block, found in best.items():
            (ids, *_), lists = known[block]
            columns = np.full(found.shape[1], block), found[0], ids[lists.place[found[0]]], found[1], found[2]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "list", "anchor_id", "id", "score"])

    return met.mapInArrow(run, "block long, list long, anchor_id long, id long, score long")


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, scale: float = 256.0) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``, whose components
    are multiplied by ``scale`` and rounded down. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. For each follow the ``negatives`` highest
    rows of other labels that score ``lowest`` to ``highest`` percent of the positive's score;
    a positive below zero has none. Ties go to the smaller id; shorter lists are whole.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Rows without id or label and vectors that are null, empty or hold
    null or non-finite components take no part. Only vectors of equal length meet. Repeated
    rows are candidates each; one with an anchor's id is never its positive, and each row
    of a repeated anchor has its own answer. Scores beyond 64 bits are cut to that range.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), scaled(F.col("embedding"), scale).alias("vector"), is_anchor.alias("asked"))
    usable = usable.where("vec_id is not null and label is not null and vector is not null")
    asked = usable.where("asked")

    def blocks(rows: DataFrame, purpose: str) -> DataFrame:
        return materialize(packed(rows).withColumn("block", F.monotonically_increasing_id()), scratch_dir(spark, purpose))

    candidates = blocks(usable, "candidates")
    anchors = blocks(asked.repartition(-(-asked.count() // BLOCK_ROWS) or 1), "anchors")

    def all_scores(block: dict) -> Lists:
        size = len(block["ids"]) // 8
        return Lists(np.arange(size), np.full(size, -np.inf, object), np.full(size, np.inf, object))

    def below_positives(block: dict) -> Lists:
        place, bars = np.array(block["place"]), np.array(block["positive_score"], object)
        return Lists(place, -(-lowest * bars // 100), highest * bars // 100)

    near = _best_of_meetings(meetings(candidates, anchors), all_scores, positives, True)
    order = Window.partitionBy("block", "place").orderBy(F.desc("positive_score"), "positive_id")
    near = near.select("block", F.col("list").alias("place"), "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    chosen = near.withColumn("number", F.row_number().over(order)).where(F.col("number") <= positives)
    # A block's positives in the order of its anchors. Each asks for a list, which is numbered by its place among them.
    bars = materialize(chosen.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "number", "positive_id", "positive_score"))).alias("bars")),
                       scratch_dir(spark, "positives"))
    asking = anchors.join(bars.select("block", F.col("bars.place").alias("place"), F.col("bars.positive_score").alias("positive_score")), "block")
    found = _best_of_meetings(meetings(candidates, asking), below_positives, negatives, False)
    order = Window.partitionBy("block", "list").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.join(bars.select("block", F.posexplode("bars").alias("list", "bar")), ["block", "list"]).select(
        "anchor_id", F.col("bar.positive_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("bar.positive_score").alias("positive_score"), F.col("score").alias("negative_score"))
