"""Incremental jobs: results equal the batch computation, restarts resume cleanly."""

from __future__ import annotations

import os

import pytest
from helpers import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from quarry.operators import clustering as K
from quarry.plans import cluster_jobs as CJ
from quarry.plans import ingest_jobs, ranking_jobs
from quarry.streaming import jobs as S
from quarry.streaming import versioned


def _land(spark, df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` separate files, one per arrival batch."""
    with_part = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for p in range(parts):
        with_part.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_streamed_ranking_equals_batch_and_resumes(spark, small_tables, workdir):
    log = spark.read.parquet(f"{small_tables}/user_actions.parquet")
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    first, second = log.randomSplit([0.5, 0.5], seed=1)
    _land(spark, first, landing, 3)
    S.stream_top_bought(S.file_stream(spark, landing, log.schema, files_per_batch=1), out)
    # More files land; the restarted job reads only the new ones.
    _land(spark, second, landing, 2)
    result = S.stream_top_bought(S.file_stream(spark, landing, log.schema, files_per_batch=1), out)
    assert_matches_sql(result, small_tables, ranking_jobs.TOP_BOUGHT_ITEMS_SQL)


def test_streamed_daily_counts_fold_in_late_rows(spark, small_tables, workdir):
    log = spark.read.parquet(f"{small_tables}/user_actions.parquet")
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    # Rows land in arrival order: late rows update days published earlier.
    days = [r[0] for r in log.select(F.to_date("logged_at").alias("d")).distinct().orderBy("d").collect()]
    for chunk in (days[: len(days) // 2], days[len(days) // 2:]):
        log.where(F.to_date("logged_at").isin(chunk)).coalesce(1).write.mode("append").parquet(landing)
    result = S.stream_daily_purchases(S.file_stream(spark, landing, log.schema, files_per_batch=1), out)
    assert_matches_sql(result, small_tables, S.DAILY_PURCHASES_SQL)


def test_streamed_log_ingest_from_landing_files(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    os.makedirs(landing)
    files = {
        "a.csv": "1,2,3,4,5,11,11,2,6,1,P\nbroken line\n",
        "b.csv": "\ufeff7,8,9,4,5,11,12,0,6,,Q\r\n",
    }
    for name, body in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write(body)
    valid = S.stream_log_ingest(S.log_file_stream(spark, landing), out)
    got = sorted((os.path.basename(r["path"]), r["line_no"], r["item_id"], r["province"]) for r in valid.collect())
    assert got == [("a.csv", 1, "2", "P"), ("b.csv", 1, "8", "Q")]
    # A restart finds no new files and writes nothing twice.
    again = S.stream_log_ingest(S.log_file_stream(spark, landing), out)
    assert again.count() == 2


def test_streamed_log_ingest_of_the_line_table(spark, odd_tables):
    assert_matches_sql(S.streaming_log_ingest(spark, odd_tables), odd_tables, ingest_jobs.VALID_LOG_LINES_SQL)


def test_streamed_centre_fold_equals_batch_fold(spark, small_tables, workdir):
    points = spark.read.parquet(f"{small_tables}/cluster_points.parquet")
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    _land(spark, points, landing, 3)
    centres = CJ._centres(spark, small_tables)
    result = S.stream_centre_fold(S.file_stream(spark, landing, points.schema, files_per_batch=1), centres, out)
    assert_matches_sql(result, small_tables, CJ.FOLD_POINTS_SQL)


def test_centre_fold_ignores_invalid_points(spark, workdir):
    points = spark.createDataFrame(
        [(1, [6.0]), (2, None), (3, [float("nan")]), (4, [1.0, 2.0])], "point_id bigint, features array<double>"
    )
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    points.coalesce(1).write.parquet(landing)
    centres = K.centres_frame(spark, [K.Centre(1, 3, (2.0,)), K.Centre(2, 1, (100.0,))])
    result = S.stream_centre_fold(S.file_stream(spark, landing, points.schema), centres, out)
    assert rows_of(result) == [(1, 4, (3.0,)), (2, 1, (100.0,))]


def test_daily_merge_resumes_without_double_counting(spark, tiny_tables, workdir):
    log = spark.read.parquet(f"{tiny_tables}/user_actions.parquet").select(
        "item_id", "province", "action", "logged_at"
    )
    days = sorted(r[0] for r in log.select(F.to_date("logged_at")).distinct().collect())
    early = log.where(F.to_date("logged_at") <= F.lit(days[len(days) // 2]))
    root = os.path.join(workdir, "merge")
    S.merge_purchase_counts(spark, early, root)  # a run that stopped half way
    result = S.merge_purchase_counts(spark, log, root)
    assert_matches_sql(result, tiny_tables, S.PURCHASE_COUNTS_LAST_SEEN_SQL)


def test_streamed_activity_ranking_of_the_table(spark, odd_tables):
    assert_matches_sql(S.streaming_province_top_active(spark, odd_tables), odd_tables, ranking_jobs.TOP_ACTIVE_ITEMS_SQL)


def test_daily_merge_adds_single_days_and_ignores_an_unfinished_run(spark, workdir):
    schema = "item_id string, province string, action string, logged_at timestamp"
    first = spark.sql("SELECT 'a' item_id, 'P' province, '2' action, timestamp'2020-01-01 10:00:00' logged_at FROM range(3)").to(
        spark.createDataFrame([], schema).schema)
    second = first.limit(2).withColumn("logged_at", F.expr("logged_at + interval 1 day"))
    undated = first.limit(1).withColumn("logged_at", F.lit(None).cast("timestamp"))
    root = os.path.join(workdir, "merge")

    def counts(df):
        return [(r["item_id"], r["cnt"]) for r in S.merge_purchase_counts(spark, df, root).collect()]

    assert counts(first.limit(0)) == []
    assert counts(first) == [("a", 3)]
    # Made up for the test: a run that stopped after writing counts, before recording its days.
    spark.createDataFrame([("a", "P", 99, None)], S.COUNT_TABLE_SCHEMA).write.parquet(f"{root}/counts/unfinished")
    assert counts(second) == [("a", 5)]
    assert counts(first.union(second)) == [("a", 5)]
    assert counts(undated) == [("a", 6)] and counts(undated) == [("a", 6)]


def test_continuous_ingest_picks_up_later_files_and_stops(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    os.makedirs(landing)
    query = S.stream_log_ingest(S.log_file_stream(spark, landing), out, available_now=False)
    try:
        assert query.isActive
        with open(os.path.join(landing, "a.csv"), "w", encoding="utf-8") as f:
            f.write("1,2,3,4,5,11,11,2,6,1,P\n")
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{out}/lines").count() == 1


def test_publisher_keeps_two_results_and_reports_damage(spark, workdir):
    root = os.path.join(workdir, "results")
    published = versioned.Publisher(spark, root)
    assert published.latest() is None
    for batch in range(4):
        published.publish(spark.range(batch), batch)
    assert sorted(f for f in os.listdir(root)) == ["batch_id=2", "batch_id=3"]
    assert versioned.Publisher(spark, root).latest().count() == 3
    # Deliberately corrupted for the test.
    damaged = os.path.join(workdir, "damaged")
    os.makedirs(damaged)
    with open(os.path.join(damaged, "part-0.parquet"), "w", encoding="utf-8") as f:
        f.write("no parquet")
    with pytest.raises(Exception):
        versioned.Publisher(spark, damaged).latest()


def test_streamed_table_queries_on_odd_rows(spark, odd_tables):
    assert_matches_sql(S.streaming_province_top_bought(spark, odd_tables), odd_tables, ranking_jobs.TOP_BOUGHT_ITEMS_SQL)
    assert_matches_sql(S.streaming_daily_purchase_counts(spark, odd_tables), odd_tables, S.DAILY_PURCHASES_SQL)
    assert_matches_sql(S.streaming_centre_fold(spark, odd_tables), odd_tables, CJ.FOLD_POINTS_SQL)
