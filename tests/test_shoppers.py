"""Basket, buyer and log-over-time jobs against expected SQL and brute force."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest
from helpers import assert_matches_sql
from pyspark.sql import functions as F

from quarry.operators.baskets import count_pairs
from quarry.plans import shopper_jobs as SJ

CASES = [
    (SJ.items_bought_together, SJ.BOUGHT_TOGETHER_SQL),
    (SJ.shopper_recommendations, SJ.RECOMMENDED_ITEMS_SQL),
    (SJ.seller_repeat_buyer_report, SJ.SELLER_REPEAT_BUYERS_SQL),
    (SJ.buyer_behaviour_features, SJ.BEHAVIOUR_FEATURES_SQL),
    (SJ.click_to_purchase_report, SJ.CLICK_TO_PURCHASE_SQL),
    (SJ.monthly_buyer_retention, SJ.BUYER_RETENTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


def test_pairs_of_large_baskets_match_brute_force(spark):
    baskets = {"big": range(60), "other": range(50, 75), "one": [3], "pair": [3, 4]}
    rows = [(name, f"i{i}") for name, items in baskets.items() for i in items] * 2
    want = Counter(p for items in baskets.values() for p in permutations([f"i{i}" for i in items], 2))
    made = count_pairs(spark.createDataFrame(rows, "basket string, item string"), ["basket"], "item", part=7)
    assert {(r["a"], r["b"]): r["n_baskets"] for r in made.collect()} == want


def test_a_basket_of_two_thousand_items(spark):
    rows = spark.range(2000).select(F.lit("u").alias("basket"), F.col("id").cast("string").alias("item"))
    per_item = count_pairs(rows, ["basket"], "item").groupBy("a").agg(F.count("*").alias("n"), F.sum("n_baskets").alias("s"))
    assert per_item.select("n", "s").distinct().collect() == [(1999, 1999)]


def test_no_such_day_in_a_common_year(spark):
    rows = spark.createDataFrame([("1", "1"), ("2", "29"), ("12", "31"), ("13", "1"), ("0", "4"), ("x", "4"), ("11", None), ("3", "0")], "month string, day string")
    assert [r[0] for r in rows.select(SJ.day_of_year()).collect()] == [1, None, 365, None, None, None, None, None]


def test_features_of_odd_log_rows(spark):
    rows = [("u", "1", "2", "s", "0"), ("u", "1", "2", "s", "0"), ("u", "1", None, None, "2"), ("u", None, None, "t", None),
            ("u", "01", "2", "s", "3"), ("v", None, None, None, "9"), (None, "1", "2", "s", "1")]
    made = SJ.behaviour_features(spark.createDataFrame(rows, "user_id string, month string, day string, seller_id string, action string"))
    assert {r[0]: tuple(r[1:]) for r in made.collect()} == {"u": (2, 0, 1, 1, 4, 2), "v": (0, 0, 0, 0, 1, 0), None: (0, 1, 0, 0, 1, 1)}
    assert made.where("false").count() == 0


def test_features_need_two_shuffles(spark, tiny_tables):
    plan = SJ.behaviour_features(SJ._log(spark, tiny_tables))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
