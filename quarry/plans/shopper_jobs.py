"""What shoppers do over time: baskets, recommendations, repeat buyers and features.

All jobs read ``user_actions``. An event day is its month and day; when a row
was logged doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.baskets import count_pairs
from quarry.operators.ranking import top_k_per_group
from quarry.plans.common import materialize
from quarry.session import scratch_dir
from quarry.sources.tables import ACTION_CART, ACTION_CLICK, ACTION_FAVOURITE, ACTION_PURCHASE, read_table

DAYS_OF_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)

# Expected results as SQL (DuckDB dialect).
BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, month, day, item_id FROM user_actions WHERE action = '2' AND item_id IS NOT NULL),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS n_baskets
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.month = y.month AND x.day = y.day AND x.item_id <> y.item_id
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_baskets DESC, other_item_id) AS INTEGER) AS rnk FROM p)
SELECT item_id, other_item_id, n_baskets, rnk FROM r WHERE rnk <= 10
"""

RECOMMENDED_ITEMS_SQL = f"""
WITH t AS ({BOUGHT_TOGETHER_SQL}),
own AS (SELECT DISTINCT user_id, item_id FROM user_actions WHERE action = '2' AND item_id IS NOT NULL),
s AS (SELECT own.user_id, t.other_item_id AS item_id, CAST(sum(t.n_baskets) AS BIGINT) AS score
      FROM own JOIN t USING (item_id) GROUP BY ALL),
r AS (SELECT s.*, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rnk
      FROM s ANTI JOIN own USING (user_id, item_id))
SELECT user_id, rnk, item_id, score FROM r WHERE rnk <= 10
"""

SELLER_REPEAT_BUYERS_SQL = """
WITH u AS (SELECT seller_id, user_id, count(*) AS n, count(DISTINCT (month, day)) AS days
           FROM user_actions WHERE action = '2' GROUP BY ALL)
SELECT seller_id, CAST(sum(n) AS BIGINT) AS n_purchases, count(*) AS n_buyers,
       count(*) FILTER (days > 1) AS n_repeat_buyers, count(*) FILTER (days > 1) / count(*) AS repeat_share
FROM u GROUP BY seller_id
"""

BEHAVIOUR_FEATURES_SQL = """
WITH f AS (SELECT user_id, count(*) FILTER (action = '0') AS n_clicks, count(*) FILTER (action = '1') AS n_carts,
                  count(*) FILTER (action = '2') AS n_purchases, count(*) FILTER (action = '3') AS n_favourites,
                  count(DISTINCT (month, day)) AS n_days, count(DISTINCT seller_id) AS n_sellers
           FROM user_actions GROUP BY user_id)
SELECT e.*, coalesce(n_clicks, 0) AS n_clicks, coalesce(n_carts, 0) AS n_carts, coalesce(n_purchases, 0) AS n_purchases,
       coalesce(n_favourites, 0) AS n_favourites, coalesce(n_days, 0) AS n_days, coalesce(n_sellers, 0) AS n_sellers
FROM buyer_examples e LEFT JOIN f ON CAST(e.user_id AS VARCHAR) = f.user_id
"""

CLICK_TO_PURCHASE_SQL = """
WITH e AS (SELECT user_id, item_id, cat_id, action, dayofyear(TRY_CAST('2023-' || CAST(month AS INTEGER) || '-' || CAST(day AS INTEGER) AS DATE)) AS d
           FROM user_actions),
c AS (SELECT DISTINCT user_id, item_id, d FROM e WHERE action = '0' AND item_id IS NOT NULL AND d IS NOT NULL),
p AS (SELECT row_number() OVER () AS id, * FROM e WHERE action = '2' AND d IS NOT NULL),
w AS (SELECT p.id, p.cat_id, min(p.d - c.d) AS delay
      FROM p LEFT JOIN c ON p.user_id = c.user_id AND p.item_id = c.item_id AND c.d <= p.d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cat_id ORDER BY delay NULLS LAST) AS place, count(delay) OVER (PARTITION BY cat_id) AS n FROM w)
SELECT cat_id, count(*) AS n_purchases, count(delay) AS n_after_click,
       CAST(min(delay) FILTER (2 * place >= n AND delay IS NOT NULL) AS INTEGER) AS median_days
FROM r GROUP BY cat_id
"""

BUYER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(month AS INTEGER) AS m FROM user_actions
           WHERE action = '2' AND TRY_CAST(month AS INTEGER) BETWEEN 1 AND 12),
c AS (SELECT user_id, min(m) AS cohort_month FROM m GROUP BY user_id),
size AS (SELECT cohort_month, count(*) AS n FROM c GROUP BY cohort_month),
steps AS (SELECT cohort_month, n, CAST(k AS INTEGER) AS months_later FROM size, range(0, 12) t(k)
          WHERE cohort_month + k <= (SELECT max(m) FROM m)),
b AS (SELECT cohort_month, m - cohort_month AS months_later, count(*) AS n_buyers FROM m JOIN c USING (user_id) GROUP BY ALL)
SELECT cohort_month, months_later, coalesce(n_buyers, 0) AS n_buyers, coalesce(n_buyers, 0) / n AS retained_share
FROM steps LEFT JOIN b USING (cohort_month, months_later)
"""


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "user_actions")


def _purchases(spark: SparkSession, tables: str) -> DataFrame:
    return _log(spark, tables).where(F.col("action") == ACTION_PURCHASE)


def bought_together(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each item the ``k`` items most often in the same basket; ties to the smaller id.

    A basket is what one shopper bought on one event day. Rows without item are left out.
    """
    rows = purchases.where("item_id is not null").select("user_id", "month", "day", "item_id")
    pairs = count_pairs(rows, ["user_id", "month", "day"], "item_id").withColumnsRenamed({"a": "item_id", "b": "other_item_id"})
    return top_k_per_group(pairs, "item_id", "n_baskets", "other_item_id", k).select("item_id", "other_item_id", "n_baskets", "rnk")


def items_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Ten companions of every item, by the number of baskets that hold both."""
    return bought_together(_purchases(spark, tables))


def recommend(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each shopper the ``k`` new items that best go with those bought before.

    Each own item suggests the ten most often bought with it; an item's score adds up
    these baskets. A list per item, of ten at most, keeps the join as long as the purchases.
    """
    own = purchases.where("item_id is not null").select("user_id", "item_id").distinct()
    lists = bought_together(purchases).groupBy("item_id").agg(F.collect_list(F.struct(F.col("other_item_id").alias("item"), "n_baskets")).alias("with"))
    scored = own.join(lists, "item_id").select("user_id", F.inline("with")).groupBy("user_id", F.col("item").alias("item_id")).agg(F.sum("n_baskets").alias("score"))
    return top_k_per_group(scored.join(own, ["user_id", "item_id"], "left_anti"), "user_id", "score", "item_id", k).select("user_id", "rnk", "item_id", "score")


def shopper_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten recommended items of every shopper."""
    return recommend(_purchases(spark, tables))


def seller_repeat_buyer_report(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases, buyers and buyers of two days or more, per seller.

    Buyers are told apart first, so a huge seller's buyers are spread over tasks.
    """
    day = F.struct("month", "day")
    buyers = _purchases(spark, tables).groupBy("seller_id", "user_id").agg(F.count("*").alias("n"), (F.min(day) != F.max(day)).alias("again"))
    return buyers.groupBy("seller_id").agg(F.sum("n").alias("n_purchases"), F.count("*").alias("n_buyers"), F.count_if("again").alias("n_repeat_buyers")).withColumn(
        "repeat_share", F.col("n_repeat_buyers") / F.col("n_buyers"))


def behaviour_features(log: DataFrame) -> DataFrame:
    """Per shopper: actions of each kind, event days and sellers.

    Spark counts different values from one row per shopper and day and one per shopper and seller,
    which leaves little of a busy shopper.
    """
    kinds = {"n_clicks": ACTION_CLICK, "n_carts": ACTION_CART, "n_purchases": ACTION_PURCHASE, "n_favourites": ACTION_FAVOURITE}
    # As a pair, a day counts even if its month or day is null.
    return log.groupBy("user_id").agg(*(F.count_if(F.col("action") == code).alias(name) for name, code in kinds.items()),
                                      F.count_distinct(F.struct("month", "day")).alias("n_days"), F.count_distinct("seller_id").alias("n_sellers"))


def buyer_behaviour_features(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled examples with what their shopper did in the log; zeros without any action."""
    features = behaviour_features(_log(spark, tables)).withColumnRenamed("user_id", "shopper")
    examples = read_table(spark, tables, "buyer_examples")
    joined = examples.join(features, examples["user_id"].cast("string") == F.col("shopper"), "left")
    return joined.select(*(examples[c] for c in examples.columns), *(F.coalesce(c, F.lit(0)).alias(c) for c in features.columns if c != "shopper"))


def day_of_year() -> Column:
    """Day of a common year from ``month`` and ``day``; null if there is no such day."""
    month, day = F.col("month").try_cast("int"), F.col("day").try_cast("int")
    before = [sum(DAYS_OF_MONTH[:m]) for m in range(12)]
    length, start = (F.get(F.array(*map(F.lit, values)), month - 1) for values in (DAYS_OF_MONTH, before))
    return F.when((day >= 1) & (day <= length), start + day)


def click_to_purchase_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per category: purchases, those that followed a click on the item, and the median of days between.

    Clicks and purchases of a day are counted before they are put in order, so the
    windows hold a row per day and not per action.
    """
    log = _log(spark, tables).where(F.col("action").isin(ACTION_CLICK, ACTION_PURCHASE)).withColumn("at", day_of_year()).where("at is not null")
    bought = F.col("action") == ACTION_PURCHASE
    days = log.groupBy("user_id", "item_id", "at", bought.alias("bought"), F.when(bought, F.col("cat_id")).alias("cat_id")).agg(F.count("*").alias("n"))
    so_far = Window.partitionBy("user_id", "item_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    clicked = F.max(F.when(~F.col("bought") & F.col("item_id").isNotNull(), F.col("at"))).over(so_far)
    delays = days.withColumn("delay", F.col("at") - clicked).where("bought").groupBy("cat_id", "delay").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("cat_id")
    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    upto = F.sum(known).over(whole.orderBy(F.col("delay").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    halved = delays.withColumn("half", known.isNotNull() & (2 * upto >= F.sum(known).over(whole)))
    return halved.groupBy("cat_id").agg(F.sum("n").alias("n_purchases"), F.coalesce(F.sum(known), F.lit(0)).alias("n_after_click"),
                                        F.min(F.when(F.col("half"), F.col("delay"))).alias("median_days"))


def monthly_buyer_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Buyers by the month of their first purchase, and how many buy again in each later month.

    A buyer's months are one number of twelve bits, so all buyers come down to 4,095 kinds at most.
    """
    month = F.col("month").try_cast("int")
    months = _purchases(spark, tables).where(month.between(1, 12)).groupBy("user_id").agg(F.bit_or(F.expr("shiftleft(1, try_cast(month AS int) - 1)")).alias("months"))
    kinds = materialize(months.groupBy("months").agg(F.count("*").alias("n")), scratch_dir(spark, "buyer-months"))
    first = F.expr("cast(log2(months & -months) + 0.5 as int)") + 1
    latest = (kinds.agg(F.bit_or("months")).first()[0] or 0).bit_length()
    spread = kinds.withColumn("cohort_month", first).withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(latest) - F.col("cohort_month"))))
    active = F.expr("shiftright(months, cohort_month + months_later - 1) & 1") == 1
    counted = spread.groupBy("cohort_month", "months_later").agg(F.sum("n").alias("size"), F.coalesce(F.sum(F.when(active, F.col("n"))), F.lit(0)).alias("n_buyers"))
    return counted.select("cohort_month", "months_later", "n_buyers", (F.col("n_buyers") / F.col("size")).alias("retained_share"))
