"""Vector operators and k-means: expected SQL, hand-made cases, properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from helpers import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from quarry.functions import vectors as V
from quarry.functions.nearest import nearest
from quarry.operators import clustering as K
from quarry.plans import cluster_jobs as CJ

SQL_CASES = [
    ("kmeans_assign", CJ.NEAREST_CENTRE_SQL),
    ("kmeans_round", CJ.ONE_ROUND_SQL),
    ("kmeans_within_ss", CJ.WITHIN_SS_SQL),
    ("kmeans_fold_points", CJ.FOLD_POINTS_SQL),
    ("euclidean_distances", CJ.EUCLIDEAN_DISTANCES_SQL),
    ("head_rows", CJ.FIRST_TEN_POINTS_SQL),
    ("kmeans_job", CJ.KMEANS_LABELS_SQL),
    ("kmeans_final_labels", CJ.KMEANS_FINAL_LABELS_SQL),
    ("kmeans_round_history", CJ.KMEANS_HISTORY_SQL),
    ("point_text_scan", CJ.POINT_LINES_SQL),
    ("kmeans_from_text_points", CJ.TEXT_POINTS_KMEANS_SQL),
    ("centre_table_round_trip", CJ.CENTRE_LINES_SQL),
    ("vector_arithmetic", CJ.VECTOR_ARITHMETIC_SQL),
    ("kmeans_cost_by_k", CJ.COST_BY_K_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_tables, name, sql):
    assert_matches_sql(getattr(CJ, name)(spark, odd_tables), odd_tables, sql)


def _points(spark, coords):
    return spark.createDataFrame(
        [(i + 1, None if c is None else [float(x) if x is not None else None for x in c]) for i, c in enumerate(coords)],
        "point_id bigint, features array<double>",
    )


def _centres(pairs):
    return [K.Centre(cid, 0, tuple(float(x) for x in c)) for cid, c in pairs]


def test_distances(spark):
    pts = _points(spark, [[0, 0]])
    probes = _centres([(1, [3, 4])])
    assert rows_of(K.distance_table(pts, probes, "euclidean")) == [(1, 1, 5.0)]
    assert rows_of(K.distance_table(pts, probes, "hamming")) == [(1, 1, 2.0)]


def test_ties_go_to_the_lowest_id(spark):
    got = K.assign(_points(spark, [[1]]), _centres([(2, [2]), (1, [0])])).first()
    assert got["cluster_id"] == 1 and got["distance"] == 1.0


def test_nearest_by_hamming_distance(spark):
    centres = _centres([(1, [0, 0, 0]), (2, [9, 9, 0])])
    got = K.assign(_points(spark, [[9, 9, 5], [1, 0, 0], [1, None, 0]]), centres, metric="hamming")
    assert rows_of(got.select("point_id", "cluster_id", "distance")) == [(1, 2, 1.0), (2, 1, 1.0), (3, None, None)]


def test_validity_filter_skips_wrong_length_null_and_nan(spark):
    pts = _points(spark, [[1, 2], [1, 2, 3], [], None, [1, None], [float("nan"), 1]])
    assert [r["point_id"] for r in K.valid_points(pts, 2).collect()] == [1]


def test_labels_lag_one_round_unless_final(spark):
    pts = K.valid_points(_points(spark, [[0], [2], [3], [10]]), 1)
    start = _centres([(1, [0]), (2, [2])])
    prev = K.kmeans(pts, start, 1, 1)
    assert [c.center for c in prev.history[0]] == [(0.0,), (5.0,)]
    assert [r["cluster_id"] for r in prev.labels.orderBy("point_id").collect()] == [1, 2, 2, 2]
    final = K.kmeans(pts, start, 1, 1, label_with="final")
    assert [r["cluster_id"] for r in final.labels.orderBy("point_id").collect()] == [1, 1, 2, 2]


def test_empty_cluster_disappears(spark):
    pts = K.valid_points(_points(spark, [[0], [1]]), 1)
    result = K.kmeans(pts, _centres([(1, [0]), (2, [100])]), 1, 1)
    assert result.history[0] == [K.Centre(1, 2, (0.5,))]


def test_fold_points_into_centres(spark):
    centres = spark.createDataFrame([(1, 3, [2.0]), (2, 5, [50.0])], "cluster_id int, n_points bigint, center array<double>")
    assigned = K.assign(_points(spark, [[6]]), K.collect_centres(centres))
    got = rows_of(K.fold_in(centres, assigned, 1))
    assert got == [(1, 4, (3.0,)), (2, 5, (50.0,))]


def test_vector_arithmetic(spark):
    df = _points(spark, [[1, 2], [], None, [1, None], [float("nan"), 2], [1, 2, 3]])
    c = F.array(F.lit(10.0), F.lit(20.0))
    got = {r["point_id"]: r for r in df.select("point_id", V.scale(F.col("features"), 2.5).alias("s"),
                                                V.divide(F.col("features"), 2.0).alias("h"),
                                                V.add(F.col("features"), c).alias("a")).collect()}
    assert got[1]["s"] == [2.5, 5.0] and got[1]["h"] == [0.5, 1.0] and got[1]["a"] == [11.0, 22.0]
    assert got[2]["a"] == [10.0, 20.0]
    assert got[3]["s"] is None and got[3]["a"] is None
    assert got[4]["s"] == [2.5, None]
    assert math.isnan(got[5]["s"][0])
    assert got[6]["a"] is None


def test_weighted_mean_merges_like_one_pass(spark):
    df = spark.createDataFrame(
        [(1, 1, [1.0, 2.0]), (1, 3, [3.0, 6.0]), (2, 2, [5.0, 5.0])], "g int, w bigint, v array<double>"
    )
    got = {r["g"]: (r["total_weight"], r["mean"]) for r in K.weighted_mean(df, "g", "v", "w", 2).collect()}
    assert got == {1: (4, [2.5, 5.0]), 2: (2, [5.0, 5.0])}


def test_seeded_centres_are_repeatable_and_distinct(spark, small_tables):
    a = CJ.kmeans_seed(spark, small_tables, seed=7).orderBy("cluster_id").collect()
    b = CJ.kmeans_seed(spark, small_tables, seed=7).orderBy("cluster_id").collect()
    assert a == b and [r["cluster_id"] for r in a] == list(range(1, 11))
    assert len({tuple(r["center"]) for r in a}) == 10


def test_converge_reaches_a_fixed_point_with_falling_cost(spark, small_tables):
    start = K.collect_centres(CJ._centres(spark, small_tables))
    pts = CJ._valid(CJ._points(spark, small_tables))
    result = K.kmeans(pts, start, 100, CJ.DIM, until_stable=True)
    assert all(b <= a + 1e-6 for a, b in zip(result.costs, result.costs[1:]))
    final = result.final_centres
    relabelled = K.assign(pts, final).select("point_id", "cluster_id")
    assert rows_of(relabelled) == rows_of(result.labels.select("point_id", "cluster_id"))


def test_centre_text_round_trip(spark, tiny_tables, workdir):
    got = CJ.centre_table_round_trip(spark, tiny_tables, output=workdir)
    original = {r["cluster_id"]: r for r in CJ._centres(spark, tiny_tables).collect()}
    for r in got.collect():
        o = original[r["cluster_id"]]
        assert (r["n_points"], r["center"]) == (o["n_points"], o["center"])
        assert r["line"].startswith(f"{o['cluster_id']},{o['n_points']},")


def test_kmeans_job_writes_every_round_and_labelled_lines(spark, tiny_tables, workdir):
    CJ.kmeans_job(spark, tiny_tables, output=workdir)
    rounds = {r[0] for r in spark.read.text(f"{workdir}/centres").select("round").distinct().collect()}
    assert rounds == set(range(0, CJ.ROUNDS + 1))
    line = spark.read.text(f"{workdir}/labelled").first()["value"]
    coords, label = line.split("\t")
    assert len(coords.split(",")) == CJ.DIM and label.isdigit()


def test_assignment_plan_has_no_shuffle_before_the_aggregate(spark, tiny_tables):
    start = K.collect_centres(CJ._centres(spark, tiny_tables))
    plan = K.assign(CJ._valid(CJ._points(spark, tiny_tables)), start)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_seeded_job_runs_from_the_seeded_centres(spark, small_tables, workdir):
    labels = CJ.kmeans_seeded_job(spark, small_tables, output=workdir, k=10, seed=42)
    seeded = K.collect_centres(CJ.kmeans_seed(spark, small_tables, k=10, seed=42))
    assert [c.center for c in K.collect_centres(CJ.load_centres(spark, f"{workdir}/centres/round=0"))] == [
        c.center for c in seeded]
    direct = K.kmeans(CJ._valid(CJ._points(spark, small_tables)), seeded, CJ.ROUNDS, CJ.DIM)
    assert rows_of(labels) == rows_of(direct.labels.select("point_id", "cluster_id"))


def test_distance_table_laws_on_the_tables(spark, small_tables):
    dist = CJ.euclidean_distances(spark, small_tables)
    assert dist.where("distance < 0 OR distance IS NULL").count() == 0
    centres = {c.cluster_id: c.center for c in K.collect_centres(CJ._centres(spark, small_tables))}
    points = {r["point_id"]: r["features"] for r in CJ._valid(CJ._points(spark, small_tables)).limit(20).collect()}
    for r in dist.where(dist.point_id.isin(list(points))).collect():
        want = math.sqrt(sum((a - b) ** 2 for a, b in zip(points[r["point_id"]], centres[r["cluster_id"]])))
        assert r["distance"] == pytest.approx(want, rel=1e-12, abs=1e-12)
    # A point placed on a centre is at distance 0 from it.
    on_centre = spark.createDataFrame([(0, list(centres[1]))], "point_id bigint, features array<double>")
    got = {r["cluster_id"]: r["distance"] for r in K.distance_table(on_centre, K.collect_centres(
        CJ._centres(spark, small_tables))).collect()}
    assert got[1] == 0.0 and all(d > 0 for c, d in got.items() if c != 1)


def test_seeded_kmeans_ignores_a_short_first_point(spark, workdir):
    """The number of coordinates is given, so an odd first row changes no label."""
    from quarry.plans import cluster_jobs

    rows = [(0, [1.0] * 5)] + [(i, [float(i % 7), float(i % 3)] * 3) for i in range(1, 200)]
    points = spark.createDataFrame(rows, "point_id long, features array<double>").coalesce(1)
    result = cluster_jobs.run_kmeans(spark, points, f"{workdir}/out", 2, k=3, dim=6)
    assert result.labels.count() == 199


def test_thousands_of_centres(spark):
    centres = [K.Centre(i, 1, (float(i), 0.5)) for i in range(5000)]
    found = K.assign(spark.createDataFrame([(1, [4321.4, 0.5]), (2, [7.5, 0.5]), (3, [None, 0.5])], "point_id bigint, features array<double>"), centres)
    assert [r["cluster_id"] for r in found.orderBy("point_id").collect()] == [4321, 7, None]


def test_seeded_text_job_starts_from_marked_lines(spark, odd_tables, workdir):
    rows = {(r["path"], r["line_no"]): r for r in CJ.kmeans_text_seeded_job(spark, odd_tables, output=workdir).collect()}
    starts = {r["start_id"]: key for key, r in rows.items() if r["start_id"]}
    assert sorted(starts) == list(range(1, 11))
    points = {(r["path"], r["line_no"]): np.array(r["features"]) for r in spark.read.parquet(f"{workdir}/points/lines").where("is_valid = 'true'").selectExpr(
        "path", "line_no", "features").collect() if len(r["features"]) == CJ.DIM}
    assert set(points) == set(rows)
    centres, keys = {i: points[key] for i, key in starts.items()}, list(points)
    for _ in range(CJ.ROUNDS):
        labels = [min(centres, key=lambda i, k=k: (((points[k] - centres[i]) ** 2).sum(), i)) for k in keys]
        centres = {i: np.mean([points[k] for k, own in zip(keys, labels, strict=True) if own == i], 0) for i in sorted(set(labels))}
    assert {k: r["cluster_id"] for k, r in rows.items()} == dict(zip(keys, labels, strict=True))


def test_principal_plane(spark):
    random = np.random.default_rng(3)
    data = random.normal(size=(200, 4)) @ np.diag([1, 5, 0.5, 3]) + [7, -4, 0, 100]
    drawn = K.principal_plane(_points(spark, data.tolist()), 4).orderBy("point_id").select("x", "y").collect()
    left, size, axes = np.linalg.svd(data - data.mean(0), full_matrices=False)
    want = [left[:, i] * size[i] * np.sign(axes[i][np.abs(axes[i]).argmax()]) for i in (0, 1)]
    assert np.allclose(np.array(drawn), np.array(want).T)


@pytest.mark.parametrize("dim,k", [(1, 1), (3, 7), (40, 300)])
def test_nearest_equals_the_direct_formula(dim, k):
    random = np.random.default_rng(dim)
    centres = random.integers(-3, 4, (k, dim)).astype(float) + 1e6
    points = np.concatenate([random.integers(-3, 4, (500, dim)) + 1e6, random.normal(0, 1e9, (50, dim)), np.full((1, dim), np.inf)])
    place, squared, others = nearest(points, centres)
    with np.errstate(invalid="ignore"):
        exact = ((points[:, None] - centres) ** 2).cumsum(2)[:, :, -1]
    assert (place == exact.argmin(1)).all() and (squared == exact.min(1)).all()
    if k > 1:
        assert (others[:-1] <= np.partition(exact[:-1], 1, axis=1)[:, 1]).all()
