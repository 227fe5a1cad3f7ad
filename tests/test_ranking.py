"""Ranking reports: results against expected SQL, hand-made edge cases, plans."""

from __future__ import annotations

import os

import pytest
from helpers import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from quarry.operators import ranking
from quarry.operators.sketch import approx_top_k_per_group
from quarry.plans import ranking_jobs as R
from quarry.sources.tables import LOG_FIELDS

SQL_CASES = [
    ("province_top_bought_items", R.TOP_BOUGHT_ITEMS_SQL),
    ("province_top_active_items", R.TOP_ACTIVE_ITEMS_SQL),
    ("brand_click_ranking", R.BRAND_CLICK_RANKING_SQL),
    ("brand_top_by_key", R.BRAND_TOP_BY_KEY_SQL),
    ("item_province_activity_counts", R.ACTIVITY_COUNTS_SQL),
    ("item_province_purchase_counts", R.PURCHASE_COUNTS_SQL),
    ("item_province_purchases_with_zeros", R.PURCHASE_COUNTS_WITH_ZEROS_SQL),
    ("item_purchase_threshold_report", R.ITEM_PURCHASES_OVER_TEN_SQL),
    ("category_purchase_threshold_report", R.CATEGORY_PURCHASES_OVER_TEN_SQL),
    ("ranking_long_text_export", R.LONG_RANKING_LINES_SQL),
    ("brand_ranking_tuple_export", R.BRAND_TUPLE_LINES_SQL),
    ("behaviour_log_profile", R.LOG_PROFILE_SQL),
    ("province_top_bought_packed", R.TOP_BOUGHT_PACKED_SQL),
    ("province_top_categories_packed", R.TOP_CATEGORIES_PACKED_SQL),
    ("ranking_packed_text_export", R.PACKED_LINES_SQL),
    ("province_top_bought_categories", R.TOP_BOUGHT_CATEGORIES_SQL),
    ("category_purchase_counts", R.CATEGORY_PURCHASE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_expected_sql(spark, small_tables, name, sql):
    assert_matches_sql(getattr(R, name)(spark, small_tables), small_tables, sql)


@pytest.mark.parametrize("name,sql", SQL_CASES[:4], ids=[c[0] for c in SQL_CASES[:4]])
def test_matches_expected_sql_on_odd_rows(spark, odd_tables, name, sql):
    assert_matches_sql(getattr(R, name)(spark, odd_tables), odd_tables, sql)


def _log(spark, rows):
    """A small log: (item_id, cat_id, brand_id, action, province) rows, other fields filled."""
    full = [("1", item, cat, "7", brand, "11", "11", action, "1", "0", prov) for item, cat, brand, action, prov in rows]
    return spark.createDataFrame(full, ", ".join(f"{n} string" for n in LOG_FIELDS))


def test_ties_break_by_key_in_code_point_order(spark):
    log = _log(spark, [("x", "c", "b", "2", "P")] * 3 + [("z", "c", "b", "2", "P")] * 2 + [("y", "c", "b", "2", "P")] * 2)
    got = rows_of(R.top_bought(R.log_fields(log), "item_id", k=2))
    assert got == [("P", "x", 3, 1), ("P", "y", 2, 2)]


def test_short_groups_and_zero_counts(spark):
    log = _log(spark, [("x", "c", "b", "2", "P"), ("x", "c", "b", "2", "P"), ("y", "c", "b", "0", "P")])
    fields = R.log_fields(log)
    assert rows_of(R.top_bought(fields)) == [("P", "x", 2, 1)]
    packed = R.top_bought_packed(fields).collect()
    assert [(e["item_id"], e["cnt"], e["rnk"]) for e in packed[0]["top"]] == [("x", 2, 1), ("y", 0, 2)]


def test_null_keys_group_and_sort_last(spark):
    log = _log(spark, [(None, "c", "b", "2", None), ("a", "c", "b", "2", None), (None, "c", "b", "2", None),
                       ("b", "c", "b", "2", None), ("b", "c", "b", None, None)])
    got = sorted(rows_of(R.top_bought(R.log_fields(log))), key=lambda r: r[3])
    assert got == [(None, None, 2, 1), (None, "a", 1, 2), (None, "b", 1, 3)]


def test_brand_orders_by_count_or_by_key_text(spark):
    rows = [("i", "c", "99", "0", "P")] * 50 + [("i", "c", "100", "0", "P")] * 70 + [("i", "c", "999", "0", "P")]
    fields = R.log_fields(_log(spark, rows))
    by_count = [r["brand_id"] for r in R.brand_ranking(fields, order="count").orderBy("rnk").collect()]
    by_key = [r["brand_id"] for r in R.brand_ranking(fields, order="key").orderBy("rnk").collect()]
    assert by_count == ["100", "99", "999"]
    assert by_key == ["999", "99", "100"]


def test_packed_line_format(spark):
    fields = R.log_fields(_log(spark, [("7", "c", "b", "2", "P")] * 3 + [("9", "c", "b", "2", "P")] * 2))
    lines = R.packed_ranking_lines(R.top_bought_packed(fields)).collect()
    assert lines[0]["line"] == "(P,7,3 9,2 )"


def test_flagship_job_writes_text_lines(spark, tiny_tables, workdir):
    out = os.path.join(workdir, "ranking")
    result = R.province_top_bought_items(spark, tiny_tables, output=out)
    lines = spark.read.text(f"{out}/text").collect()
    assert len(lines) == result.count()
    sample = result.orderBy("province", "rnk").first()
    expected = f"{sample['province'] or ''},{sample['item_id'] or ''}\t{sample['cnt']}"
    assert expected in {r["value"] for r in lines}
    # A rerun replaces the folder instead of adding to it.
    R.province_top_bought_items(spark, tiny_tables, output=out)
    assert spark.read.text(f"{out}/text").count() == len(lines)


def test_ranking_plan_limits_rows_before_the_shuffle(spark, tiny_tables):
    plan = R.top_bought(R._table_log(spark, tiny_tables))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns_with_pushed_filter(spark, tiny_tables):
    plan = R.top_bought(R._table_log(spark, tiny_tables))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,2)]" in plan
    assert "ReadSchema: struct<item_id:string,action:string,province:string>" in plan


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approximate_top_k_stays_within_its_error_bound(spark, small_tables, odd_tables, which):
    tables = small_tables if which == "small" else odd_tables
    approx = R.approx_province_top_bought(spark, tables).collect()
    exact = R.purchase_counts(R._table_log(spark, tables), ("province", "item_id")).collect()
    counts = {(r["province"], r["item_id"]): r["cnt"] for r in exact}
    totals: dict = {}
    for (p, _), c in counts.items():
        totals[p] = totals.get(p, 0) + c
    for r in approx:
        e = 0.01 * totals[r["province"]]
        assert abs(r["est_cnt"] - counts[(r["province"], r["item_id"])]) <= e
    for p in totals:
        ranked = sorted((c for (q, _), c in counts.items() if q == p), reverse=True)
        c10 = ranked[min(9, len(ranked) - 1)]
        returned = {r["item_id"] for r in approx if r["province"] == p}
        e = 0.01 * totals[p]
        for (q, item), c in counts.items():
            if q == p and c > c10 + 2 * e:
                assert item in returned


def test_count_by_keep_zero_counts_null_predicate_as_false(spark):
    df = spark.createDataFrame([("a", None), ("a", "2"), ("b", "0")], "k string, action string")
    got = rows_of(ranking.count_by(df, "k", where=F.col("action") == "2", keep_zero=True))
    assert got == [("a", 1), ("b", 0)]


def test_tuple_and_long_lines_write_null_keys(spark):
    log = _log(spark, [("x", "c", None, "0", None)] * 2 + [("y", "c", "7", "0", "P")])
    fields = R.log_fields(log)
    tuples = sorted(r["line"] for r in R.brand_tuple_lines(R.brand_ranking(fields)).collect())
    assert tuples == ["(7,1)", "(null,2)"]
    purchases = R.log_fields(_log(spark, [(None, "c", "b", "2", None)]))
    assert [r["line"] for r in R.long_ranking_lines(R.top_bought(purchases)).collect()] == [",\t1"]


def test_approximate_ranking_of_equally_frequent_items_has_all_ranks(spark):
    rows = spark.range(400_000).selectExpr("'P' AS province", "string(id % 200000) AS item_id")
    found = approx_top_k_per_group(rows, "province", "item_id").collect()
    assert [r["rnk"] for r in found] == list(range(1, 11)) and len({r["item_id"] for r in found}) == 10
    assert all(abs(r["est_cnt"] - 2) <= 4000 for r in found)
