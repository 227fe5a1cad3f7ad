"""k-means clustering and distance tables against a small set of centres.

Centres are a table of ``k`` rows, where ``k`` is the caller's choice and does
not grow with the points. They are brought to the driver once per round and
sent to all tasks, which compare blocks of points with them by matrix
arithmetic: points are never shuffled or joined. In a round each task adds up
its members per centre, leaving ``k`` rows per task to exchange.

Ties between equally near centres go to the lowest ``cluster_id``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import vectors as V
from quarry.functions.nearest import most_alike, nearest, point_rows, squared_distances
from quarry.plans.common import materialize
from quarry.session import remove_scratch, scratch_dir
from quarry.sources.tables import local_frame

CENTRE_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("n_points", T.LongType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
    ]
)


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    n_points: int
    center: tuple[float, ...]


def collect_centres(centres: DataFrame) -> list[Centre]:
    """Bring a centre table (``cluster_id, n_points, center``) to the driver."""
    rows = centres.select("cluster_id", "n_points", "center").collect()
    out = [Centre(int(r[0]), int(r[1] or 0), tuple(float(x) for x in r[2])) for r in rows]
    return sorted(out, key=lambda c: c.cluster_id)


def _arrays(centres: list[Centre]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and coordinates, in the order of ids."""
    ordered = sorted(centres, key=lambda c: c.cluster_id)
    return np.array([c.cluster_id for c in ordered], np.int32), np.array([c.center for c in ordered], float).reshape(len(ordered), -1)


def centres_frame(spark: SparkSession, centres: list[Centre]) -> DataFrame:
    return local_frame(
        spark,
        [(c.cluster_id, c.n_points, list(c.center)) for c in centres], CENTRE_SCHEMA
    )


def valid_points(points: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Points usable for clustering: ``dim`` elements, none NULL or NaN."""
    return points.where(V.is_valid(F.col(features), dim))


def _each_centre(centres: list[Centre], item: str) -> str:
    """SQL text of an array with ``item`` for every centre; ``id`` and ``n`` are its id and place."""
    return f"transform({V.array_sql([int(c.cluster_id) for c in centres], 'int')}, (id, n) -> {item})"


def _coordinates_of_each(centres: list[Centre]) -> list[str]:
    """SQL texts of the coordinates of the centre at place ``n``."""
    return [f"get({V.array_sql(list(x), 'double')}, n)" for x in zip(*(c.center for c in centres), strict=True)]


def _with_nearest(df: DataFrame, features: str, centres: list[Centre], metric: str = "euclidean") -> DataFrame:
    """Add ``_near``: the nearest centre's ``id`` and its ``measure``, the squared or the Hamming distance."""
    if metric not in ("euclidean", "hamming"):
        raise ValueError(f"unknown metric {metric!r}")
    if not centres:
        raise ValueError("no centres")
    ids, places = _arrays(centres)

    @F.arrow_udf("id int, measure double")
    def near(vectors: pa.Array) -> pa.Array:
        usable, points = point_rows(vectors, places.shape[1])
        place, measure = (nearest if metric == "euclidean" else most_alike)(points, places)[:2]
        found = np.zeros(len(usable), np.int32), np.zeros(len(usable))
        found[0][usable], found[1][usable] = ids[place], measure
        return pa.StructArray.from_arrays([pa.array(x, mask=~usable) for x in found], ["id", "measure"])

    return df.withColumn("_near", near(features))


def assign(points: DataFrame, centres: list[Centre], features: str = "features", metric: str = "euclidean") -> DataFrame:
    """Add ``cluster_id`` (nearest centre) and ``distance``, Euclidean or Hamming.

    A point that lacks a coordinate has neither.
    """
    measure = F.col("_near.measure")
    return _with_nearest(points, features, centres, metric).withColumns(
        {"cluster_id": F.col("_near.id"), "distance": F.sqrt(measure) if metric == "euclidean" else measure}).drop("_near")


def distance_table(
    points: DataFrame, probes: list[Centre], metric: str = "euclidean",
    features: str = "features", id_col: str = "point_id",
) -> DataFrame:
    """One row per (point, probe) with the distance between them.

    The probes are constants of the plan, so each point row expands into
    ``len(probes)`` rows in a narrow projection instead of a join.
    """
    metrics = {"euclidean": V.euclidean_sql, "hamming": V.hamming_sql}
    if metric not in metrics:
        raise ValueError(f"unknown metric {metric!r}")
    pair = f"struct(id AS cluster_id, {metrics[metric](features, _coordinates_of_each(probes))} AS distance)"
    return points.select(id_col, F.explode(F.expr(_each_centre(probes, pair))).alias("_p")).select(
        id_col, "_p.cluster_id", "_p.distance"
    )


def _member_sums(assigned: DataFrame, dim: int, features: str = "features", extra: list[Column] | None = None):
    aggs = [F.count(F.lit(1)).alias("n_points")]
    aggs += [F.sum(V.element(F.col(features), d)).alias(f"_s{d}") for d in range(dim)]
    aggs += extra or []
    return assigned.groupBy("cluster_id").agg(*aggs)


def round_stats(assigned: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Per cluster that received points: size and element-wise mean."""
    sums = _member_sums(assigned, dim, features)
    center = F.array(*[F.col(f"_s{d}") / F.col("n_points") for d in range(dim)])
    return sums.select(
        F.col("cluster_id").cast("int"), F.col("n_points").cast("bigint"), center.alias("center")
    )


def weighted_mean(df: DataFrame, key: str, vector: str, weight: str, dim: int) -> DataFrame:
    """Per key: ``total_weight = Σw`` and ``mean[d] = Σ(w·x[d]) / Σw``.

    The sums are mergeable, so Spark computes them partially before the
    shuffle; merging partial (weight, mean) pairs by the same formula gives
    the same result.
    """
    w = F.col(weight)
    aggs = [F.sum(w).alias("total_weight")]
    aggs += [F.sum(w * V.element(F.col(vector), d)).alias(f"_s{d}") for d in range(dim)]
    sums = df.groupBy(key).agg(*aggs)
    mean = F.array(*[F.col(f"_s{d}") / F.col("total_weight") for d in range(dim)])
    return sums.select(key, "total_weight", mean.alias("mean"))


def _attach(centres: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join per-cluster statistics onto the centre table by id.

    The null-safe comparison keeps the optimizer from inferring a not-null
    filter on the id and pushing the whole nearest-centre expression down
    into the scan's filter a second time.
    """
    s = stats.withColumnRenamed("cluster_id", "_sid")
    return centres.join(s, centres["cluster_id"].eqNullSafe(s["_sid"]), "left").drop("_sid")


def fold_in(centres: DataFrame, assigned: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Fold assigned points into centres of known size.

    For a centre ``c`` of size ``n`` receiving ``m`` points with coordinate
    sum ``S``: size ``n + m`` and centre ``(n·c + S) / (n + m)``. Centres
    receiving nothing are returned unchanged.
    """
    sums = _member_sums(assigned, dim, features).withColumnRenamed("n_points", "_m")
    joined = _attach(centres, sums)
    n = F.col("n_points").cast("double")
    m = F.coalesce(F.col("_m"), F.lit(0)).cast("double")
    new_center = F.array(
        *[(n * V.element(F.col("center"), d) + F.coalesce(F.col(f"_s{d}"), F.lit(0.0))) / (n + m) for d in range(dim)]
    )
    return joined.select(
        F.col("cluster_id").cast("int"),
        (F.col("n_points") + F.coalesce(F.col("_m"), F.lit(0))).cast("bigint").alias("n_points"),
        F.when(F.col("_m").isNull(), F.col("center")).otherwise(new_center).alias("center"),
    )


def within_ss(points: DataFrame, centres: list[Centre], centre_ids: DataFrame,
              features: str = "features") -> DataFrame:
    """Per centre: members and the sum of squared distances to it (0 if none)."""
    stats = (
        _with_nearest(points.select(features), features, centres)
        .groupBy(F.col("_near.id").alias("cluster_id"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_near.measure").alias("_w"))
    )
    return _attach(centre_ids.select("cluster_id"), stats).select(
        F.col("cluster_id").cast("int"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce(F.col("_w"), F.lit(0.0)).alias("wss"),
    )


def seed_centres(points: DataFrame, k: int, seed: int, ids: Sequence[str] = ("point_id",),
                 features: str = "features") -> DataFrame:
    """``k`` distinct points chosen by a seeded hash, numbered 1..k, with their ``ids``.

    Ordering by a hash of (seed, id) and keeping ``k`` rows is a distributed
    top-k: each task keeps its ``k`` smallest hashes, so no task sees more
    than ``k`` rows from the others.
    """
    h = F.xxhash64(F.lit(int(seed)), *ids)
    top = points.select(h.alias("_h"), *ids, F.col(features).alias("center")).orderBy("_h", *ids).limit(k)
    order = Window.orderBy("_h", *ids)
    return top.select(
        F.row_number().over(order).cast("int").alias("cluster_id"),
        F.lit(0).cast("bigint").alias("n_points"),
        "center", *ids,
    )


@dataclass
class KMeansResult:
    """Outcome of a k-means run."""

    labels: DataFrame
    seeds: DataFrame | None = None
    history: list[list[Centre]] = field(default_factory=list)
    rounds: int = 0
    costs: list[float] = field(default_factory=list)

    @property
    def final_centres(self) -> list[Centre]:
        return self.history[-1] if self.history else []


class Round(NamedTuple):
    """What a round of k-means leaves: new centres, and cost and changed points of the assignment that made them."""

    centres: list[Centre]
    cost: float
    changed: int


class _Members:
    """Size, cost, changes and coordinate sums of the clusters of a run, added up over blocks of points."""

    def __init__(self, centres: list[Centre]):
        self.ids, self.places = _arrays(centres)
        self.total = np.zeros((len(self.ids), self.places.shape[1] + 3))

    def add(self, points: np.ndarray, place: np.ndarray, squared: np.ndarray, changed: np.ndarray) -> None:
        for column, weight in enumerate([None, squared, changed, *points.T]):
            self.total[:, column] += np.bincount(place, weight, len(self.ids))

    def columns(self, run: int = 0) -> dict[str, pa.Array]:
        used = self.total[:, 0] > 0
        bounds = np.arange(used.sum() + 1, dtype=np.int32) * self.total.shape[1]
        return {"run": pa.array(np.full(used.sum(), run, np.int32)), "id": pa.array(self.ids[used]),
                "total": pa.ListArray.from_arrays(pa.array(bounds), pa.array(self.total[used].ravel()))}


_MEMBERS = "run int, id int, total array<double>"
#: A block of points with their clusters and bounds, or a row of a task's members.
_STATE = {"data": pa.binary(), "labels": pa.binary(), "bounds": pa.binary(), "run": pa.int32(), "id": pa.int32(), "total": pa.list_(pa.float64())}


def _packed(points: DataFrame, features: str, dim: int) -> DataFrame:
    """Blocks of valid points as matrices in ``data``."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([point_rows(batch.column(0), dim)[1].tobytes()], pa.binary())], ["data"])

    return points.select(features).mapInArrow(run, "data binary")


def _close_round(members: DataFrame, dim: int) -> dict[int, Round]:
    """The outcome of a round for each run, from the sums of its tasks."""
    sums = members.groupBy("run", "id").agg(*(F.sum(F.get("total", F.lit(i))) for i in range(dim + 3))).collect()
    made: dict[int, Round] = {}
    for run, cluster, n, cost, changed, *coordinates in sorted(map(tuple, sums), key=lambda r: r[:2]):
        before = made.get(run, Round([], 0.0, 0))
        before.centres.append(Centre(cluster, int(n), tuple(x / n for x in coordinates)))
        made[run] = Round(before.centres, before.cost + cost, before.changed + int(changed))
    return made


def run_rounds(points: DataFrame, starts: Mapping[int, list[Centre]], rounds: int, dim: int,
               features: str = "features") -> dict[int, list[Round]]:
    """Run k-means from several lists of centres at once; every round reads the points once for all.

    A run whose centres have all lost their members ends early.
    """
    blocks = _packed(points, features, dim).persist(StorageLevel.MEMORY_AND_DISK)
    history: dict[int, list[Round]] = {run: [] for run in starts}
    current = dict(starts)
    try:
        while current and len(history[next(iter(current))]) < rounds:
            def work(batches, current=current):
                members = {run: _Members(centres) for run, centres in current.items()}
                for batch in batches:
                    for data in batch.column(0).to_pylist():
                        matrix = np.frombuffer(data).reshape(-1, dim)
                        for found in members.values():
                            place, squared, _ = nearest(matrix, found.places)
                            found.add(matrix, place, squared, np.zeros(len(matrix)))
                for run, found in members.items():
                    yield pa.RecordBatch.from_pydict(found.columns(run))

            made = _close_round(blocks.mapInArrow(work, _MEMBERS), dim)
            for run in current:
                history[run].append(made.get(run, Round([], 0.0, 0)))
            current = {run: made[run].centres for run in current if run in made}
    finally:
        blocks.unpersist()
    return history


def _until_stable(points: DataFrame, start: list[Centre], most: int, dim: int, features: str) -> list[Round]:
    """Rounds until one changes no assignment.

    Every point keeps its cluster and a lower bound of its distance to all other
    centres, which shrinks by as much as the centres move. While its own centre is
    nearer than that, the point needs no other distance. The points are written with
    this state once a round, and the table before is removed.
    """
    spark = points.sparkSession
    state = _packed(points, features, dim).select("data", *(F.lit(None).cast("binary").alias(c) for c in ("labels", "bounds")))
    history: list[Round] = []
    written: list[str] = []
    previous, current = start, start
    while current and len(history) < most and not (len(history) > 1 and not history[-1].changed):
        old = {c.cluster_id: c.center for c in previous}
        drift = max(math.dist(c.center, old[c.cluster_id]) for c in current) * (1 + 1e-9)

        def work(batches, current=current, drift=drift):
            members = _Members(current)
            for batch in batches:
                for row in batch.to_pylist():
                    matrix = np.frombuffer(row["data"]).reshape(-1, dim)
                    if row["labels"] is None:
                        before, bounds = np.full(len(matrix), -1), np.full(len(matrix), -np.inf)
                    else:
                        before, bounds = np.frombuffer(row["labels"], np.int64), np.frombuffer(row["bounds"]) - drift
                    # The cluster of a point still has a centre, as it had this member.
                    place = np.searchsorted(members.ids, before)
                    squared = squared_distances(matrix, members.places[place])
                    open_ = ~(np.sqrt(squared) * (1 + 1e-9) < bounds)
                    place[open_], squared[open_], others = nearest(matrix[open_], members.places)
                    bounds[open_] = np.sqrt(np.maximum(others, 0))
                    after = members.ids[place].astype(np.int64)
                    members.add(matrix, place, squared, after != before)
                    yield _state_rows(data=pa.array([row["data"]]), labels=pa.array([after.tobytes()]), bounds=pa.array([bounds.tobytes()]))
            yield _state_rows(**members.columns())

        written.append(scratch_dir(spark, "k-means-state"))
        stored = materialize(state.mapInArrow(work, f"data binary, labels binary, bounds binary, {_MEMBERS}"), written[-1])
        history.append(_close_round(stored.where("id is not null").select("run", "id", "total"), dim).get(0, Round([], 0.0, 0)))
        state = stored.where("data is not null").select("data", "labels", "bounds")
        previous, current = current, history[-1].centres
        if len(written) > 1:
            remove_scratch(spark, written.pop(0))
    for folder in written:
        remove_scratch(spark, folder)
    return history


def _state_rows(**columns: pa.Array) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(rows, kind)).cast(kind) for name, kind in _STATE.items()], list(_STATE))


def kmeans(
    points: DataFrame,
    centres: list[Centre],
    rounds: int,
    dim: int,
    label_with: str = "previous",
    until_stable: bool = False,
    features: str = "features",
) -> KMeansResult:
    """Run k-means rounds from ``centres`` over (already valid) ``points``.

    Round r assigns every point to the nearest centre of round r-1 and
    replaces each centre by the mean of its members; a centre with no
    members disappears for good. With ``until_stable`` the loop stops at the
    first round that changes no assignment (``rounds`` is then a cap).

    Labels: ``"previous"`` labels each point with its assignment in the last
    round (nearest centre of the centres that round started from);
    ``"final"`` uses the centres the last round produced.
    """
    if label_with not in ("previous", "final"):
        raise ValueError("label_with is 'previous' or 'final'")
    start = sorted(centres, key=lambda c: c.cluster_id)
    done = (_until_stable(points, start, rounds, dim, features) if until_stable
            else run_rounds(points, {0: start}, rounds, dim, features)[0])
    history = [r.centres for r in done]
    if label_with == "final" or until_stable:
        label_centres = history[-1] if history else start
    else:
        label_centres = history[-2] if len(history) >= 2 else start
    # Without any member there are no points to label.
    labels = assign(points, label_centres or start, features).drop("distance")
    return KMeansResult(labels=labels, history=history, rounds=len(history), costs=[r.cost for r in done])


def principal_plane(points: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Add ``x`` and ``y``: coordinates on the first two principal axes of all (valid) points.

    Points are centred but not rescaled. Each axis points to where its largest
    component is positive, the first one on a tie. With one coordinate ``y`` is 0.
    """
    at = [F.get(features, F.lit(d)) for d in range(dim)]
    means = [m or 0.0 for m in points.agg(*(F.avg(x) for x in at)).first()]
    moved = [x - m for x, m in zip(at, means, strict=True)]
    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    spread = np.zeros((dim, dim))
    for (i, j), total in zip(pairs, points.agg(*(F.sum(moved[i] * moved[j]) for i, j in pairs)).first(), strict=True):
        spread[i, j] = spread[j, i] = total or 0.0
    axes = np.linalg.eigh(spread)[1].T[::-1][:2]
    # Rounding must not decide between components of equal size.
    axes = [axis * np.sign(axis[np.argmax(np.abs(axis) >= np.abs(axis).max() * (1 - 1e-9))]) for axis in axes]
    drawn = [sum((m * float(w) for m, w in zip(moved, axis, strict=True)), F.lit(0.0)) for axis in axes]
    return points.withColumns(dict(zip(("x", "y"), [*drawn, F.lit(0.0)], strict=False)))
