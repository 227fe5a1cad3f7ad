"""Classifier metrics against hand-made and brute-force values; model presets."""

from __future__ import annotations

import math
import random

import pytest
from helpers import assert_matches_sql
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import classify as C
from quarry.operators import metrics as M
from quarry.plans import classify_jobs as CJ


def _scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "label int, score double")


def _predicted(spark, labels, preds):
    return spark.createDataFrame(list(zip(labels, preds)), "label int, prediction double")


def test_label_metrics_hand_made(spark):
    df = _predicted(spark, [1, 1, 0, 0, 0], [1.0, 0.0, 1.0, 0.0, 0.0])
    r = M.label_metrics(df).first()
    assert r["accuracy"] == pytest.approx(0.6)
    assert r["weighted_precision"] == pytest.approx(0.6)
    assert r["weighted_recall"] == pytest.approx(r["accuracy"])
    per = {x["class_label"]: x for x in M.per_class(df).collect()}
    assert per[1]["precision"] == pytest.approx(0.5) and per[1]["recall"] == pytest.approx(0.5)
    assert M.hard_label_areas(df).first()["area_roc"] == pytest.approx(7 / 12)


def test_nothing_predicted_positive(spark):
    df = _predicted(spark, [1, 0, 0, 0], [0.0, 0.0, 0.0, 0.0])
    r = M.hard_label_areas(df).first()
    assert (r["area_roc"], r["area_pr"]) == (0.5, pytest.approx(0.25))
    assert {x["class_label"]: x["precision"] for x in M.per_class(df).collect()}[1] == 0.0


def test_curve_areas_hand_made(spark):
    r = M.curve_areas(_scored(spark, [1, 0, 1, 0], [0.9, 0.8, 0.7, 0.1])).first()
    assert r["area_roc"] == pytest.approx(0.75)
    assert r["area_pr"] == pytest.approx(19 / 24)
    assert (r["n_pos"], r["n_neg"]) == (2, 2)


def _brute_force(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y != 1]
    roc = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg) / (len(pos) * len(neg))
    points, tp, fp = [], 0, 0
    for s in sorted(set(scores), reverse=True):
        tp += sum(1 for y, x in zip(labels, scores) if x == s and y == 1)
        fp += sum(1 for y, x in zip(labels, scores) if x == s and y != 1)
        points.append((tp / len(pos), tp / (tp + fp)))
    curve = [(0.0, points[0][1])] + points
    pr = sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(curve, curve[1:]))
    return roc, pr


@settings(max_examples=12, deadline=None)
@given(data=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6)), min_size=2, max_size=40))
def test_curve_areas_equal_brute_force(spark, data):
    labels = [y for y, _ in data]
    if len(set(labels)) < 2:
        return
    scores = [s / 3 for _, s in data]
    r = M.curve_areas(_scored(spark, labels, scores), n_ranges=3).first()
    roc, pr = _brute_force(labels, scores)
    assert r["area_roc"] == pytest.approx(roc)
    assert r["area_pr"] == pytest.approx(pr)


def test_binned_areas_stay_close_to_exact(spark):
    rng = random.Random(3)
    labels = [rng.random() < 0.2 for _ in range(3000)]
    scores = [rng.random() + (0.3 if y else 0.0) for y in labels]
    df = _scored(spark, [int(y) for y in labels], scores)
    exact, binned = M.curve_areas(df).first(), M.binned_curve_areas(df).first()
    assert binned["area_roc"] == pytest.approx(exact["area_roc"], rel=0.01)
    assert binned["area_pr"] == pytest.approx(exact["area_pr"], rel=0.01)
    assert (binned["n_pos"], binned["n_neg"]) == (exact["n_pos"], exact["n_neg"])


def test_profile_and_assembly_match_expected_sql(spark, odd_tables):
    assert_matches_sql(CJ.example_table_profile(spark, odd_tables), odd_tables, CJ.EXAMPLE_PROFILE_SQL)
    assert_matches_sql(CJ.assemble_features(spark, odd_tables), odd_tables, CJ.ASSEMBLED_EXAMPLES_SQL)


@pytest.mark.parametrize("query,sql", [
    (CJ.fit_naive_bayes, CJ.NAIVE_BAYES_TEST_SCORES_SQL),
    (CJ.score_table, CJ.NAIVE_BAYES_ALL_SCORES_SQL),
], ids=["fit_naive_bayes", "score_table"])
def test_naive_bayes_matches_its_closed_form_sql(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


def test_presets_are_seeded_with_the_documented_parameters():
    tree = C.estimator("decision_tree")
    assert (tree.getMaxDepth(), tree.getMaxBins(), tree.getImpurity()) == (5, 1600, "gini")
    assert C.estimator("boosted_100").getMaxIter() == 100
    assert C.estimator("forest_20").getNumTrees() == 20 and C.estimator("forest_20").getMaxDepth() == 4
    assert C.estimator("entropy_tree").getMaxBins() == 5
    assert C.estimator("random_forest").getSeed() == C.SEED
    with pytest.raises(ValueError):
        C.estimator("no_such_model")


def test_naive_bayes_scores_follow_the_closed_form(spark, small_tables):
    examples = CJ._examples(spark, small_tables)
    rows = CJ.prepared(examples)
    train = [(r["label"], r["features"]) for r in rows.where("split = 'train'").collect()]
    n = len(train)
    stats = {}
    for c in (0.0, 1.0):
        xs = [f for y, f in train if y == c]
        t = [sum(f[j] for f in xs) for j in range(3)]
        stats[c] = (len(xs), t, sum(t))
    scored = CJ.fit_naive_bayes(spark, small_tables).limit(50).collect()
    test_rows = {(r["user_id"], r["merchant_id"]): r for r in rows.where("split = 'test'").collect()}
    for r in scored:
        x = test_rows[(r["user_id"], r["merchant_id"])]["features"]
        s = {}
        for c, (nc, t, tc) in stats.items():
            s[c] = math.log((nc + 1) / (n + 2)) + sum(x[j] * math.log((t[j] + 1) / (tc + 3)) for j in range(3))
        want = 1 / (1 + math.exp(s[0.0] - s[1.0]))
        assert r["score"] == pytest.approx(want, rel=1e-9, abs=1e-12)
        assert r["prediction"] == (1.0 if s[1.0] > s[0.0] else 0.0)


@pytest.mark.parametrize("query,floor", [
    (CJ.fit_logistic_regression, 0.58),
    (CJ.fit_decision_tree, 0.64),
    (CJ.fit_entropy_tree_5_bins, 0.56),
    (CJ.fit_random_forest, 0.62),
])
def test_models_learn_the_planted_signal(spark, small_tables, query, floor):
    scored = query(spark, small_tables)
    assert scored.columns == ["user_id", "merchant_id", "label", "prediction", "score"]
    areas = M.curve_areas(scored).first()
    if areas["n_pos"] + areas["n_neg"] >= 1000:
        assert areas["area_roc"] >= floor
    lo, hi = scored.selectExpr("min(score)", "max(score)").first()
    assert 0.0 <= lo <= hi <= 1.0


def test_margin_model_predicts_by_sign(spark, tiny_tables):
    scored = CJ.fit_linear_svm(spark, tiny_tables)
    assert scored.where("(score > 0) <> (prediction = 1.0)").count() == 0


def test_score_table_keeps_every_input_column(spark, tiny_tables):
    scored = CJ.score_table(spark, tiny_tables)
    examples = CJ._examples(spark, tiny_tables)
    assert scored.columns == examples.columns + ["prediction", "score"]
    assert scored.count() == examples.dropna(subset=list(CJ.FEATURES)).count()


def test_model_comparison_job_laws(spark, small_tables, workdir):
    table = {(r["model"], r["split"]): r for r in CJ.classifier_comparison_job(spark, small_tables, output=workdir).collect()}
    assert set(table) == {(m, s) for m in CJ.COMPARISON_MODELS for s in ("train", "test")}
    for r in table.values():
        assert r["weighted_recall"] == pytest.approx(r["accuracy"])
        for c in ("area_roc", "area_pr", "accuracy", "weighted_precision", "weighted_recall"):
            assert 0.0 <= r[c] <= 1.0
    n_test = CJ.prepared(CJ._examples(spark, small_tables)).where("split = 'test'").count()
    if n_test >= 1000:
        for m in ("decision_tree", "boosted_trees", "random_forest"):
            assert table[(m, "test")]["area_roc"] >= 0.64
        assert table[("logistic_regression", "test")]["area_roc"] >= 0.58


def test_three_model_report_laws(spark, small_tables, workdir):
    rows = CJ.three_model_report_job(spark, small_tables, output=workdir).collect()
    assert {(r["model"], r["split"]) for r in rows} == {(m, s) for m in CJ.REPORT_MODELS for s in ("train", "test")}
    test = CJ.prepared(CJ._examples(spark, small_tables)).where("split = 'test'")
    n_test, n_zero = test.count(), test.where("label = 0").count()
    for r in rows:
        assert r["area_roc"] == pytest.approx((r["recall_1"] + r["recall_0"]) / 2)
        for c in ("precision_1", "precision_0", "recall_1", "recall_0", "area_roc", "area_pr", "accuracy"):
            assert 0.0 <= r[c] <= 1.0
        if r["split"] == "test" and n_test >= 1000:
            assert r["accuracy"] >= n_zero / n_test - 0.01


def test_score_report_agrees_with_separate_metrics(spark):
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(500)]
    scores = [round(rng.random(), 2) for _ in labels]
    df = _scored(spark, labels, scores)
    report = M.score_report(df, 0.5).first()
    areas = M.curve_areas(df).first()
    predicted = df.selectExpr("label", "CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction")
    labels_row = M.label_metrics(predicted).first()
    assert report["area_roc"] == pytest.approx(areas["area_roc"])
    assert report["area_pr"] == pytest.approx(areas["area_pr"])
    for c in ("accuracy", "weighted_precision", "weighted_recall"):
        assert report[c] == pytest.approx(labels_row[c])


def test_threshold_curve_equals_brute_force(spark):
    labels, scores = [1, 0, 0, 1, 1, 0, 0], [3.0, 3.0, 5.0, -1.0, 8.0, 8.0, 0.0]
    got = M.threshold_curve(_scored(spark, labels, scores), n_ranges=3).orderBy("threshold").collect()
    assert [r["threshold"] for r in got] == sorted({float(s) for s in scores})
    for r in got:
        tp, fp = (sum(y == side and s >= r["threshold"] for y, s in zip(labels, scores, strict=True)) for side in (1, 0))
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, 3 - tp, 4 - fp)
        assert [r["recall"], r["false_positive_rate"], r["precision"], r["f1"]] == pytest.approx([tp / 3, fp / 4, tp / (tp + fp), 2 * tp / (tp + fp + 3)])
