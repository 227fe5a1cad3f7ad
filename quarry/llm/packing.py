"""Packing of documents into token sequences of one length, with few sequences.

Every document is its token ids plus a closing id. Only how many pieces have
which length matters for packing, so the plan is made from the histogram of
lengths, which has at most as many rows as a sequence has places:

1. The configuration linear program asks how often to use each way of filling
   a sequence so that all pieces are covered. Multiplicative weights solve it:
   each round prices the lengths by what is left of them, finds by knapsack dynamic
   programming the most valuable filling around every length, and uses these, until
   the pieces left allow no more.
2. The few pieces that remain go, longest first, where they fit best.

Spark numbers the pieces of each length, and a piece's number decides its
sequence and its place there. Busy lengths are numbered in separate shares.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.arrays import ROWS, portions
from quarry.llm.bpe import codec, read_vocabulary
from quarry.plans.common import materialize
from quarry.session import scratch_dir

CLOSING_ID = 0
SHARES = 1024


def cut_documents(docs: DataFrame, capacity: int, vocabulary: str | None = None) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``; one row per piece.

    Of a cut document all pieces but the first are full. ``start`` counts the
    document's ids before the piece; ``ids_crc32`` is the checksum of its ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches):
        bpe = codec(shared.value)
        for part in portions(batches):
            ids, bounds = bpe.encode([t or "" for t in part.column(1).to_pylist()])
            rows, sums = [], []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                raw = memoryview(np.append(ids[a:b], CLOSING_ID).astype("<u4").tobytes())
                total = b - a + 1
                end = (total - 1) % capacity + 1
                start = piece = 0
                while start < total:
                    rows.append((row, piece, start, end - start))
                    sums.append(zlib.crc32(raw[4 * start:4 * end]))
                    start, end, piece = end, end + capacity, piece + 1
            row, piece, start, length = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def valuable_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Callable[[int], dict[int, int]]:
    """By dynamic programming, the most valuable multiset of lengths that fits a given room."""
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        options = value[room - lengths[:fitting]] + prices[:fitting]
        best = int(options.argmax())
        if options[best] > value[room - 1]:
            value[room], last[room] = options[best], best
        else:
            value[room] = value[room - 1]

    def filling(room: int) -> dict[int, int]:
        chosen: dict[int, int] = defaultdict(int)
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                length = int(lengths[last[room]])
                chosen[length] += 1
                room -= length
        return chosen

    return filling


def solve_fillings(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Multiplicative weights on the configuration program: fillings and how often to use each.

    Prices start above proportion for long pieces, which fit in fewer ways. Each round
    fills up a sequence around every length that is left, and the rounds go on until
    no filling can be made of the pieces that are left.
    """
    left = dict(histogram)
    uses: dict[tuple, int] = defaultdict(int)
    used = True
    while used:
        used = False
        lengths = np.array(sorted(n for n, c in left.items() if c), np.int64)
        if not len(lengths):
            break
        share = np.array([left[n] / histogram[n] for n in lengths.tolist()])
        fill = valuable_fillings(lengths, (lengths / capacity) ** 1.5 * np.exp(2.0 * (share - 1)), capacity)
        for length in lengths[::-1].tolist():
            filling = fill(capacity - length)
            filling[length] += 1
            possible = min(left[n] // k for n, k in filling.items())
            if possible:
                # Half of what its scarcest length allows, so that no price jumps.
                times = -(-possible // 2)
                uses[tuple(sorted(filling.items()))] += times
                for n, k in filling.items():
                    left[n] -= k * times
                used = True
    return [(dict(f), t) for f, t in uses.items()]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings with whole numbers of uses that together hold exactly the histogram's pieces.

    Of the program's fillings and best fit alone, the plan with fewer sequences counts.
    """
    left = {n: c for n, c in histogram.items() if c}
    done = [({capacity: 1}, left.pop(capacity))] if capacity in left else []
    plans = [fit_rest(left, capacity, fillings) for fillings in (solve_fillings(left, capacity), [])]
    return done + min(plans, key=lambda plan: sum(uses for _, uses in plan))


def fit_rest(histogram: dict[int, int], capacity: int, fillings: list[tuple[dict[int, int], int]]) -> list[tuple[dict[int, int], int]]:
    """Use ``fillings``, and put the other pieces, longest first, where they fit best."""
    left = dict(histogram)
    open_by_room: dict[int, list] = defaultdict(list)
    rooms: list[int] = []

    def put(filling: dict[int, int], uses: int) -> None:
        if uses:
            room = capacity - sum(n * k for n, k in filling.items())
            if room not in open_by_room:
                insort(rooms, room)
            open_by_room[room].append((filling, uses))

    for filling, uses in fillings:
        put(filling, uses)
        for n, k in filling.items():
            left[n] -= k * uses
    for n in sorted(left, reverse=True):
        while left[n]:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                filling, uses, room = {}, left[n], capacity
            else:
                room = rooms[at]
                filling, uses = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            each = room // n
            full = min(uses, left[n] // each)
            rest = left[n] - full * each if full < uses else 0
            put(filling | {n: filling.get(n, 0) + each}, full)
            if rest:
                put(filling | {n: filling.get(n, 0) + rest}, 1)
            if filling:
                put(filling, uses - full - bool(rest))
            left[n] -= full * each + rest
    return [group for groups in open_by_room.values() for group in groups]


def places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first number, sequence, pieces per sequence, offset), ordered by the first two."""
    rows, numbered, sequence = [], defaultdict(int), 0
    for filling, uses in plan:
        offset = 0
        for n, k in filling.items():
            rows.append((n, numbered[n], sequence, k, offset))
            numbered[n] += k * uses
            offset += n * k
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def number_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``, from 0 without gaps within each length.

    Each length is numbered in up to 1,024 shares by hash, so that a length
    which many pieces have is no single task's work.
    """
    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SHARES))
    shared = pieces.withColumn("share", share)
    before = shared.groupBy("length", "share").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).drop("count")
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    return (shared.withColumn("within", F.row_number().over(order) - 1)
            .join(before, ["length", "share"])
            .withColumn("number", F.col("before") + F.col("within")))


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents; one row per piece with its sequence and offset.

    A null or empty text is its closing id alone. Repeated rows are packed
    again; a null ``doc_id`` stays null. An empty table gives no rows.
    """
    pieces = materialize(cut_documents(docs, capacity, vocabulary), scratch_dir(docs.sparkSession, "pieces"), ROWS)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(plan_sequences(histogram, capacity))
    keys = (table[:, 0] << 40) + table[:, 1]

    def run(batches):
        for batch in batches:
            length, number = (batch.column(n).to_numpy() for n in ("length", "number"))
            _, first, sequence, each, offset = table[np.searchsorted(keys, (length << 40) + number, side="right") - 1].T
            turn, slot = np.divmod(number - first, each)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + slot * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    numbered = number_within_length(pieces).select(*columns, "number")
    schema = StructType([*numbered.drop("number").schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(run, schema)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Pack the document table into sequences of 2,048 ids."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
