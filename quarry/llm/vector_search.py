"""Exact search for the highest inner products.

Every vector is summarised at several resolutions by the means and deviations
of its segments. Within a segment the inner product is at most the product of
the means plus that of the deviations, so the summaries bound every score from
above. Bounds are compared from coarse to fine with the query's current k-th
best score, and only vectors that may still beat it are computed exactly.

(The same statistics bound distances from below; for scores the order turns.)

Queries and candidates are packed into blocks. Each block of candidates meets
each block of queries once, and only the best k of each meeting go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.common import materialize
from quarry.session import scratch_dir

RESOLUTIONS = (4, 16)
QUERY_BLOCK = 8192
STEP = 1024
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that their inner product bounds that of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(1) * np.sqrt(p.shape[1]) for p in parts]
    return np.stack(means + [p.std(1) * np.sqrt(p.shape[1]) for p in parts], 1)


def best_scores(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and score of the ``k`` highest scores, ties to the smaller id.

    The vectors hold whole numbers. Sums are exact in double precision up to
    2**53, and are made from Python integers beyond.
    """
    large = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] >= 2.0 ** 53
    order = np.argsort(ids, kind="stable")
    if large:
        whole = np.vectorize(int, otypes=[object])
        exact = whole(queries) @ whole(vectors[order]).T
        rows = [(q, order[c], s[c]) for q, s in enumerate(exact) for c in sorted(range(len(order)), key=lambda c, s=s: (-s[c], c))[:k]]
        q, v, s = zip(*rows, strict=True) if rows else ((), (), ())
        return np.array(q, int), np.array(v, int), np.array(s, object)
    coarse = [(summary(queries, n), summary(vectors, n)) for n in RESOLUTIONS]
    top = np.full((len(queries), k), -np.inf)
    who = np.full((len(queries), k), -1)
    for low in range(0, len(order), STEP):
        block = order[low:low + STEP]
        bar = top[:, -1]
        open_rows, open_vectors = np.arange(len(queries)), block
        if low:
            for of_query, of_vector in coarse:
                # Rounding may lower a bound a little; whole-number scores leave room for that.
                may = of_query[open_rows] @ of_vector[open_vectors].T > (bar[open_rows] - 0.5)[:, None]
                open_rows, open_vectors = open_rows[may.any(1)], open_vectors[may.any(0)]
        if not len(open_rows) or not len(open_vectors):
            continue
        scores = queries[open_rows] @ vectors[open_vectors].T
        hit = (scores > bar[open_rows][:, None]).any(1)
        rows, scores = open_rows[hit], scores[hit]
        both = np.concatenate([top[rows], scores], 1)
        names = np.concatenate([who[rows], np.broadcast_to(open_vectors, scores.shape)], 1)
        # Columns are in the order of ids, so a stable sort gives ties to the smaller id.
        best = np.argsort(-both, 1, kind="stable")[:, :k]
        top[rows], who[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    q, place = np.nonzero(who >= 0)
    return q, who[q, place], top[q, place]


def scaled(vector: F.Column, scale: float) -> F.Column:
    """Whole-number components, rounded down; null unless all components are finite numbers."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def packed(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors of equal length: ``width``, ``block`` (from 0, unique in a task), ``ids``, ``data``."""
    def run(batches):
        for batch in batches:
            values, ids = batch.column("vector"), batch.column("vec_id").to_numpy()
            bounds, flat = values.offsets.to_numpy(), values.values.to_numpy()
            widths = np.diff(bounds)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                data = flat[bounds[rows][:, None] + np.arange(width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(width)], pa.int32()), pa.array([ids[rows].tobytes()], pa.binary()), pa.array([data.tobytes()], pa.binary())],
                    ["width", "ids", "data"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "width int, ids binary, data binary")


def highest_products(vectors: DataFrame, is_query: F.Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, its own row left out.

    ``vectors`` has ``vec_id`` and ``embedding``; components are multiplied by
    ``scale`` and rounded down. Returns ``query_id``, ``rank``, ``vec_id``,
    ``score``. Rows without id and vectors that are null, empty or hold null
    or non-finite components take no part. Only vectors of the same length are
    compared. Of repeated rows each is a candidate, and each query row gets
    its own answer. Scores outside the range of a long are shown as its ends.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null").select("vec_id", scaled(F.col("embedding"), scale).alias("vector")).where("vector is not null")
    asked = usable.where(is_query)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    queries = materialize(packed(asked.repartition(blocks)).withColumn("block", F.monotonically_increasing_id()), scratch_dir(spark, "queries"))
    # Each block of candidates is sent to every block of queries of its width.
    names = queries.groupBy("width").agg(F.collect_list("block").alias("blocks"))
    sent = packed(usable).join(names, "width").withColumn("block", F.explode("blocks")).drop("blocks", "width")
    meetings = sent.join(queries.select("block", "width", F.col("ids").alias("query_ids"), F.col("data").alias("query_data")), "block")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                data, wanted = (np.frombuffer(row[n]).reshape(-1, row["width"]) for n in ("data", "query_data"))
                q, v, score = best_scores(wanted, data, ids, k + 1)
                own = (ids[v] == asked[q]) & (data[v] == wanted[q]).all(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(q), row["block"])), pa.array(q), pa.array(asked[q]), pa.array(ids[v]),
                     pa.array([max(LEAST, min(MOST, int(s))) for s in score], pa.int64()), pa.array(own)],
                    ["block", "place", "query_id", "vec_id", "score", "own"])

    found = meetings.select("block", "width", "ids", "data", "query_ids", "query_data").mapInArrow(
        run, "block long, place long, query_id long, vec_id long, score long, own boolean")
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id", F.desc("own"))
    best = found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
    # The query's own row is the first that equals it; it leaves the list and those behind it move up.
    own_at = F.min(F.when(F.col("own"), F.col("at"))).over(Window.partitionBy("block", "place"))
    return (best.withColumn("own_at", F.coalesce(own_at, F.lit(k + 2))).where("at <> own_at")
            .select("query_id", (F.col("at") - (F.col("at") > F.col("own_at")).cast("int")).alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))


def embedding_neighbours(spark, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding against all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return highest_products(vectors, F.col("vec_id") % 20 == 0)
