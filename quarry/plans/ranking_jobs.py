"""Ranking reports over the shopping behaviour log.

Every report reads the log fields by position as strings and counts rows
per key. Values are used exactly as logged: no trimming or normalisation,
and a NULL key is a key of its own.

Whole jobs (``run_*``) take input and output locations, write their result
as text lines (replacing the output folder) and return the typed result,
read back from a parquet copy saved beside the text. The ``(spark, tables)``
functions below run a job or an operator over the ``user_actions`` table of
a folder of parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ranking
from quarry.operators.profile import missing_profile
from quarry.operators.sketch import approx_top_k_per_group
from quarry.plans.common import log, materialize, output_or_scratch
from quarry.sources import sinks
from quarry.sources.tables import (
    ACTION_CLICK,
    ACTION_PURCHASE,
    log_fields,
    read_log,
    table_path,
)

LOG_TABLE = "user_actions"

# Expected results of the reports as SQL (DuckDB dialect), over the log table.
TOP_BOUGHT_ITEMS_SQL = """
SELECT province, item_id, cnt, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT province, item_id, cnt,
             row_number() OVER (PARTITION BY province
                                ORDER BY cnt DESC, item_id ASC NULLS LAST) AS rnk
      FROM (SELECT province, item_id, count(*) AS cnt
            FROM user_actions WHERE action = '2' GROUP BY province, item_id) c) r
WHERE rnk <= 10
"""

TOP_ACTIVE_ITEMS_SQL = """
SELECT province, item_id, cnt, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT province, item_id, cnt,
             row_number() OVER (PARTITION BY province
                                ORDER BY cnt DESC, item_id ASC NULLS LAST) AS rnk
      FROM (SELECT province, item_id, count(*) AS cnt
            FROM user_actions GROUP BY province, item_id) c) r
WHERE rnk <= 10
"""

TOP_BOUGHT_CATEGORIES_SQL = """
SELECT province, cat_id, cnt, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT province, cat_id, cnt,
             row_number() OVER (PARTITION BY province
                                ORDER BY cnt DESC, cat_id ASC NULLS LAST) AS rnk
      FROM (SELECT province, cat_id, count(*) AS cnt
            FROM user_actions WHERE action = '2' GROUP BY province, cat_id) c) r
WHERE rnk <= 10
"""

ACTIVITY_COUNTS_SQL = """
SELECT item_id, province, count(*) AS cnt FROM user_actions GROUP BY item_id, province
"""

PURCHASE_COUNTS_SQL = """
SELECT item_id, province, count(*) AS cnt FROM user_actions
WHERE action = '2' GROUP BY item_id, province
"""

PURCHASE_COUNTS_WITH_ZEROS_SQL = """
SELECT item_id, province, CAST(count_if(action IS NOT DISTINCT FROM '2') AS BIGINT) AS cnt
FROM user_actions GROUP BY item_id, province
"""

CATEGORY_PURCHASE_COUNTS_SQL = """
SELECT cat_id, province, count(*) AS cnt FROM user_actions
WHERE action = '2' GROUP BY cat_id, province
"""

ITEM_PURCHASES_OVER_TEN_SQL = """
SELECT item_id, province, count(*) AS cnt FROM user_actions
WHERE action = '2' GROUP BY item_id, province HAVING count(*) > 10
"""

CATEGORY_PURCHASES_OVER_TEN_SQL = """
SELECT cat_id, province, count(*) AS cnt FROM user_actions
WHERE action = '2' GROUP BY cat_id, province HAVING count(*) > 10
"""

BRAND_CLICK_RANKING_SQL = """
SELECT brand_id, cnt, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT brand_id, cnt,
             row_number() OVER (ORDER BY cnt DESC, brand_id ASC NULLS LAST) AS rnk
      FROM (SELECT brand_id, CAST(count_if(action IS NOT DISTINCT FROM '0') AS BIGINT) AS cnt
            FROM user_actions GROUP BY brand_id) c) r
WHERE rnk <= 10
"""

BRAND_TOP_BY_KEY_SQL = """
SELECT brand_id, cnt, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT brand_id, cnt, row_number() OVER (ORDER BY brand_id DESC) AS rnk
      FROM (SELECT brand_id, CAST(count_if(action IS NOT DISTINCT FROM '0') AS BIGINT) AS cnt
            FROM user_actions WHERE brand_id IS NOT NULL GROUP BY brand_id) c) r
WHERE rnk <= 10
"""

LONG_RANKING_LINES_SQL = f"""
SELECT province, rnk,
       coalesce(province, '') || ',' || coalesce(item_id, '') || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM ({TOP_BOUGHT_ITEMS_SQL}) t
"""

BRAND_TUPLE_LINES_SQL = f"""
SELECT rnk, '(' || coalesce(brand_id, 'null') || ',' || CAST(cnt AS VARCHAR) || ')' AS line
FROM ({BRAND_CLICK_RANKING_SQL}) t
"""

_PACKED_RANKS = """
SELECT province, {key}, cnt,
       CAST(row_number() OVER (PARTITION BY province ORDER BY cnt DESC, {key} ASC NULLS LAST) AS INTEGER) AS rnk
FROM (SELECT province, {key}, CAST(count_if(action IS NOT DISTINCT FROM '2') AS BIGINT) AS cnt
      FROM user_actions GROUP BY province, {key}) c
"""

TOP_BOUGHT_PACKED_SQL = f"""
SELECT province, list({{'rnk': rnk, 'item_id': item_id, 'cnt': cnt}} ORDER BY rnk) AS top
FROM ({_PACKED_RANKS.format(key="item_id")}) r WHERE rnk <= 10 GROUP BY province
"""

TOP_CATEGORIES_PACKED_SQL = f"""
SELECT province, list({{'rnk': rnk, 'cat_id': cat_id, 'cnt': cnt}} ORDER BY rnk) AS top
FROM ({_PACKED_RANKS.format(key="cat_id")}) r WHERE rnk <= 10 GROUP BY province
"""

PACKED_LINES_SQL = f"""
SELECT province,
       '(' || coalesce(province, '') || ','
       || string_agg(coalesce(item_id, '') || ',' || CAST(cnt AS VARCHAR) || ' ', '' ORDER BY rnk) || ')' AS line
FROM ({_PACKED_RANKS.format(key="item_id")}) r WHERE rnk <= 10 GROUP BY province
"""

LOG_PROFILE_SQL = """
SELECT column_name, n_rows, CAST(n_null AS BIGINT) AS n_null, n_null > 0 AS has_missing
FROM (SELECT count(*) AS n_rows,
             count_if(user_id IS NULL) AS user_id, count_if(item_id IS NULL) AS item_id,
             count_if(cat_id IS NULL) AS cat_id, count_if(seller_id IS NULL) AS seller_id,
             count_if(brand_id IS NULL) AS brand_id, count_if(month IS NULL) AS month,
             count_if(day IS NULL) AS day, count_if(action IS NULL) AS action,
             count_if(age_range IS NULL) AS age_range, count_if(gender IS NULL) AS gender,
             count_if(province IS NULL) AS province, count_if(logged_at IS NULL) AS logged_at
      FROM user_actions)
UNPIVOT (n_null FOR column_name IN (user_id, item_id, cat_id, seller_id, brand_id, month,
                                    day, action, age_range, gender, province, logged_at))
"""


def _is_action(code: str):
    return F.col("action") == F.lit(code)


def _log(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return log_fields(read_log(spark, path, fmt))


# ---------------------------------------------------------------- operators


def purchase_counts(log_df: DataFrame, keys=("item_id", "province")) -> DataFrame:
    """Purchases per key, listing only keys with at least one purchase."""
    return ranking.count_by(log_df, list(keys), where=_is_action(ACTION_PURCHASE))


def activity_counts(log_df: DataFrame, keys=("item_id", "province")) -> DataFrame:
    """Logged actions of any kind per key."""
    return ranking.count_by(log_df, list(keys))


def purchase_counts_with_zeros(log_df: DataFrame, keys=("item_id", "province")) -> DataFrame:
    """Purchases per key over every key seen in the log, zero when none."""
    return ranking.count_by(log_df, list(keys), where=_is_action(ACTION_PURCHASE), keep_zero=True)


def top_bought(log_df: DataFrame, key: str = "item_id", k: int = 10) -> DataFrame:
    """Per province, the ``k`` keys bought most often (long form)."""
    counts = purchase_counts(log_df, (key, "province"))
    ranked = ranking.top_k_per_group(counts, "province", "cnt", key, k)
    return ranked.select("province", key, "cnt", "rnk")


def top_active(log_df: DataFrame, key: str = "item_id", k: int = 10) -> DataFrame:
    """Per province, the ``k`` keys with the most logged actions."""
    counts = activity_counts(log_df, (key, "province"))
    ranked = ranking.top_k_per_group(counts, "province", "cnt", key, k)
    return ranked.select("province", key, "cnt", "rnk")


def top_bought_packed(log_df: DataFrame, key: str = "item_id", k: int = 10) -> DataFrame:
    """Per province, one ordered list of the ``k`` most-bought keys.

    Keys seen in the province but never bought are candidates with count 0,
    so they fill short lists after every bought key.
    """
    counts = purchase_counts_with_zeros(log_df, (key, "province"))
    ranked = ranking.top_k_per_group(counts, "province", "cnt", key, k)
    return ranking.pack(ranked, "province", key)


def brand_clicks(log_df: DataFrame) -> DataFrame:
    """Clicks per brand over every brand seen in the log, zero when none."""
    return ranking.count_by(log_df, "brand_id", where=_is_action(ACTION_CLICK), keep_zero=True)


def brand_ranking(log_df: DataFrame, k: int = 10, order: str = "count") -> DataFrame:
    """Brands ranked by clicks (``order="count"``) or by id text (``"key"``)."""
    ranked = ranking.top_k(brand_clicks(log_df), "brand_id", "cnt", k, order=order)
    return ranked.select("brand_id", "cnt", "rnk")


def long_ranking_lines(ranked: DataFrame, key: str = "item_id") -> DataFrame:
    """``province,item<TAB>count`` lines of a long ranking."""
    return sinks.key_value_line(ranked, ["province", key], "cnt").select("province", "rnk", "line")


def packed_ranking_lines(packed: DataFrame, key: str = "item_id") -> DataFrame:
    """``(province,item,count item,count ... )`` lines of a packed ranking."""
    return sinks.packed_line(packed, "province", "top", key).select("province", "line")


def brand_tuple_lines(ranked: DataFrame) -> DataFrame:
    """``(brand,count)`` lines of a brand ranking."""
    return sinks.tuple_line(ranked, "brand_id", "cnt").select("rnk", "line")


# ---------------------------------------------------------------- whole jobs


def _save(result: DataFrame, lines: callable, output: str) -> DataFrame:
    saved = materialize(result, f"{output}/table")
    sinks.write_lines(lines(saved), f"{output}/text")
    return saved


def run_top_bought(
    spark: SparkSession, log_path: str, output: str, fmt: str = "parquet", k: int = 10
) -> DataFrame:
    """Ten most-bought items per province, written as long ranking lines."""
    result = top_bought(_log(spark, log_path, fmt), "item_id", k)
    saved = _save(result, long_ranking_lines, output)
    log.info("top bought items written to %s", output)
    return saved


def run_top_active(
    spark: SparkSession, log_path: str, output: str, fmt: str = "parquet", k: int = 10
) -> DataFrame:
    """Ten most active items per province, written as long ranking lines."""
    result = top_active(_log(spark, log_path, fmt), "item_id", k)
    return _save(result, long_ranking_lines, output)


def run_top_bought_packed(
    spark: SparkSession,
    log_path: str,
    output: str,
    key: str = "item_id",
    fmt: str = "parquet",
    k: int = 10,
) -> DataFrame:
    """Packed per-province purchase ranking of ``key``, one line per province."""
    result = top_bought_packed(_log(spark, log_path, fmt), key, k)
    return _save(result, lambda df: packed_ranking_lines(df, key), output)


def run_brand_ranking(
    spark: SparkSession,
    log_path: str,
    output: str,
    order: str = "count",
    fmt: str = "parquet",
    k: int = 10,
) -> DataFrame:
    """Brand click ranking written as ``(brand,count)`` lines."""
    result = brand_ranking(_log(spark, log_path, fmt), k, order)
    return _save(result, brand_tuple_lines, output)


# ------------------------------------------------- queries over a table folder


def _table_log(spark: SparkSession, tables: str) -> DataFrame:
    return _log(spark, table_path(tables, LOG_TABLE), "parquet")


def province_top_bought_items(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Flagship job: per province, the ten items bought most often."""
    out = output_or_scratch(spark, output, "top-bought")
    return run_top_bought(spark, table_path(tables, LOG_TABLE), out)


def province_top_active_items(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per province, the ten items with the most logged actions of any kind."""
    out = output_or_scratch(spark, output, "top-active")
    return run_top_active(spark, table_path(tables, LOG_TABLE), out)


def province_top_bought_packed(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per province, one list of its ten most-bought items, zeros filling."""
    out = output_or_scratch(spark, output, "top-bought-packed")
    return run_top_bought_packed(spark, table_path(tables, LOG_TABLE), out, "item_id")


def province_top_categories_packed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Per province, one list of its ten most-bought categories."""
    out = output_or_scratch(spark, output, "top-categories-packed")
    return run_top_bought_packed(spark, table_path(tables, LOG_TABLE), out, "cat_id")


def brand_click_ranking(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The ten brands with the most clicks over the whole log."""
    out = output_or_scratch(spark, output, "brand-clicks")
    return run_brand_ranking(spark, table_path(tables, LOG_TABLE), out, "count")


def brand_top_by_key(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The ten greatest brand ids in text order, with their click counts."""
    out = output_or_scratch(spark, output, "brand-by-key")
    return run_brand_ranking(spark, table_path(tables, LOG_TABLE), out, "key")


def province_top_bought_categories(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per province, the ten categories bought most often, as a long ranking."""
    out = output_or_scratch(spark, output, "top-bought-categories")
    ranked = materialize(top_bought(_table_log(spark, tables), "cat_id"), f"{out}/table")
    sinks.write_lines(long_ranking_lines(ranked, "cat_id"), f"{out}/text")
    return ranked


def item_province_activity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Logged actions of every kind per item and province."""
    return activity_counts(_table_log(spark, tables)).select("item_id", "province", "cnt")


def item_province_purchase_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases per item and province, listing only pairs with a purchase."""
    return purchase_counts(_table_log(spark, tables)).select("item_id", "province", "cnt")


def item_province_purchases_with_zeros(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases per item and province over every pair seen, zero when never bought."""
    return purchase_counts_with_zeros(_table_log(spark, tables)).select("item_id", "province", "cnt")


def category_purchase_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases per category and province, listing only pairs with a purchase."""
    return purchase_counts(_table_log(spark, tables), ("cat_id", "province")).select("cat_id", "province", "cnt")


def item_purchase_threshold_report(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Item and province pairs bought more than ``n`` times."""
    counts = purchase_counts(_table_log(spark, tables), ("item_id", "province"))
    return ranking.above(counts, n).select("item_id", "province", "cnt")


def category_purchase_threshold_report(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Category and province pairs bought more than ``n`` times."""
    counts = purchase_counts(_table_log(spark, tables), ("cat_id", "province"))
    return ranking.above(counts, n).select("cat_id", "province", "cnt")


def ranking_long_text_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Flagship ranking as ``province,item<TAB>count`` lines."""
    out = output_or_scratch(spark, output, "ranking-long-text")
    lines = long_ranking_lines(top_bought(_table_log(spark, tables)))
    saved = materialize(lines, f"{out}/table")
    sinks.write_lines(saved, f"{out}/text")
    return saved


def ranking_packed_text_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Packed per-province purchase ranking as parenthesised lines."""
    out = output_or_scratch(spark, output, "ranking-packed-text")
    lines = packed_ranking_lines(top_bought_packed(_table_log(spark, tables)))
    saved = materialize(lines, f"{out}/table")
    sinks.write_lines(saved, f"{out}/text")
    return saved


def brand_ranking_tuple_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Top-ten brand click ranking as ``(brand,count)`` lines."""
    out = output_or_scratch(spark, output, "brand-tuples")
    lines = brand_tuple_lines(brand_ranking(_table_log(spark, tables)))
    saved = materialize(lines, f"{out}/table")
    sinks.write_lines(saved, f"{out}/text")
    return saved


def behaviour_log_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and NULL count of every column of the behaviour log."""
    return missing_profile(spark.read.parquet(table_path(tables, LOG_TABLE)))


def approx_province_top_bought(
    spark: SparkSession, tables: str, k: int = 10, max_items_tracked: int = 10000
) -> DataFrame:
    """Estimated ten most-bought items per province from bounded sketches."""
    purchases = _table_log(spark, tables).where(_is_action(ACTION_PURCHASE))
    return approx_top_k_per_group(purchases, "province", "item_id", k, max_items_tracked)
