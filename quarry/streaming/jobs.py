"""Incremental versions of the log reports and of centre folding.

The streaming jobs read files landing in a folder with Structured
Streaming, keep running totals in Spark's state store (checkpointed under
the job's output folder, so a restarted job resumes without losing or
double-counting rows), and publish the full current result after every
micro-batch to its own folder (see ``quarry.streaming.versioned``). No watermark is set:
late rows count however late they arrive, and the state is bounded by the
number of keys, not by time.

Each job reads what has landed and returns the result. With
``available_now=False`` it keeps waiting for new files and returns the running
query instead, to be watched or stopped.

``merge_purchase_counts`` is the batch counterpart: it merges new arrival days
into a stored table and records the days it applied.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import clustering as K
from quarry.operators import ranking
from quarry.plans.common import log, materialize, output_or_scratch
from quarry.sources.tables import ACTION_PURCHASE, LOG_FIELDS, local_frame, log_fields
from quarry.sources.text import number_lines, parse_log
from quarry.streaming import versioned

# Expected results as SQL (DuckDB dialect): what the incremental jobs converge to.
DAILY_PURCHASES_SQL = """
SELECT CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, province, count(*) AS cnt
FROM user_actions WHERE action = '2' GROUP BY 1, 2, 3
"""

PURCHASE_COUNTS_LAST_SEEN_SQL = """
SELECT item_id, province, count(*) AS cnt, max(logged_at) AS last_logged_at
FROM user_actions WHERE action = '2' GROUP BY item_id, province
"""


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files landing in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.load(folder)


def _run(stream: DataFrame, output: str, handler, mode: str = "update", available_now: bool = True):
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{output}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _key_match(keys: Iterable[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_n_" + k))
        cond = c if cond is None else cond & c
    return cond


def _upsert(previous: DataFrame | None, updated: DataFrame, keys: list[str]) -> DataFrame:
    """``updated`` rows replace the ``previous`` rows with the same key."""
    if previous is None:
        return updated
    renamed = updated.select(*[F.col(k).alias("_n_" + k) for k in keys])
    kept = previous.join(renamed, _key_match(keys), "left_anti")
    return kept.unionByName(updated)


# ------------------------------------------------------- top bought, streamed


def stream_top_bought(log_stream: DataFrame, output: str, k: int = 10, available_now: bool = True,
                      action: str | None = ACTION_PURCHASE) -> DataFrame | StreamingQuery:
    """Keep the per-province top ``k`` items current over a log stream.

    Items are counted over rows of ``action`` (purchases by default), or over
    every row when ``action`` is None.

    Running counts per (province, item) live in the state store; each batch
    emits only the counts it changed. Counts never fall, so a key outside
    the previous top ``k`` that did not change cannot enter it: the new
    ranking is the top ``k`` of the previous ranking merged with the changed
    counts, which keeps every batch small.
    """
    spark = log_stream.sparkSession
    rows = log_fields(log_stream)
    if action is not None:
        rows = rows.where(F.col("action") == F.lit(action))
    counts = rows.groupBy("province", "item_id").agg(F.count(F.lit(1)).alias("cnt"))
    ranking_table = versioned.Publisher(spark, f"{output}/ranking")

    def handle(updated: DataFrame, batch_id: int) -> None:
        previous = ranking_table.latest(before=batch_id)
        if previous is not None:
            previous = previous.select("province", "item_id", "cnt")
        candidates = _upsert(previous, updated.select("province", "item_id", "cnt"), ["province", "item_id"])
        ranked = ranking.top_k_per_group(candidates, "province", "cnt", "item_id", k)
        ranking_table.publish(ranked.select("province", "item_id", "cnt", "rnk"), batch_id)

    query = _run(counts, output, handle, available_now=available_now)
    return ranking_table.latest() if available_now else query


# ------------------------------------------------- daily purchases, streamed


def stream_daily_purchases(log_stream: DataFrame, output: str, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Purchases per event day and province, updated as (late) rows arrive."""
    spark = log_stream.sparkSession
    purchases = log_stream.where(F.col("action") == F.lit(ACTION_PURCHASE)).select(
        F.col("month").try_cast("int").alias("month"), F.col("day").try_cast("int").alias("day"), "province"
    )
    counts = purchases.groupBy("month", "day", "province").agg(F.count(F.lit(1)).alias("cnt"))
    count_table = versioned.Publisher(spark, f"{output}/counts")
    keys = ["month", "day", "province"]

    def handle(updated: DataFrame, batch_id: int) -> None:
        previous = count_table.latest(before=batch_id)
        table = _upsert(previous, updated.select(*keys, "cnt"), keys)
        count_table.publish(table, batch_id)

    query = _run(counts, output, handle, available_now=available_now)
    return count_table.latest() if available_now else query


# ------------------------------------------------------- log ingest, streamed


def stream_log_ingest(lines_stream: DataFrame, output: str, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Validate streamed log lines; append valid rows and quarantine broken ones.

    ``lines_stream`` holds ``(path, line_no, line)``, or ``(path, line)``
    straight from a text file stream, numbered per micro-batch.

    Each batch's rows are written under its own ``batch_id`` partition of
    ``output/lines`` (replaced on replay), so no line is lost or written twice. Returns the whole log table.
    """
    spark = lines_stream.sparkSession

    def handle(lines: DataFrame, batch_id: int) -> None:
        if "line_no" not in lines.columns:
            lines = number_lines(lines)
        parsed = parse_log(lines)
        flagged = parsed.flagged.withColumn("batch_id", F.lit(int(batch_id)))
        (
            flagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "is_valid")
            .parquet(f"{output}/lines")
        )

    query = _run(lines_stream, output, handle, mode="append", available_now=available_now)
    if not available_now:
        return query
    stored = spark.read.parquet(f"{output}/lines")
    valid = stored.where(F.col("is_valid").cast("string") == "true")
    bad = stored.where(F.col("is_valid").cast("string") == "false").count()
    log.info("streamed log ingest: %d broken lines quarantined", bad)
    return valid.select("path", "line_no", *LOG_FIELDS)


def log_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines ``(path, line)`` of collector files landing in ``folder``.

    Files are read splittably, split on line feeds only; line numbers are
    added per micro-batch by ``stream_log_ingest`` (each batch holds whole
    files).
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


# ------------------------------------------------------ centre fold, streamed


def stream_centre_fold(points_stream: DataFrame, centres: DataFrame, output: str,
                       available_now: bool = True) -> DataFrame | StreamingQuery:
    """Fold streamed points into fixed starting centres of known size.

    Points are assigned to the nearest *starting* centre; running member
    counts and coordinate sums per centre live in the state store. After
    each batch the centres ``(n·c + S) / (n + m)`` are published.
    """
    spark = points_stream.sparkSession
    start = K.collect_centres(centres)
    dim = len(start[0].center)
    valid = K.valid_points(points_stream, dim)
    assigned = K.assign(valid, start)
    sums = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("m"),
        *[F.sum(F.get(F.col("features"), d)).alias(f"s{d}") for d in range(dim)],
    )
    totals_table = versioned.Publisher(spark, f"{output}/totals")
    centres_table = versioned.Publisher(spark, f"{output}/centres")
    cols = ["cluster_id", "m"] + [f"s{d}" for d in range(dim)]

    def handle(updated: DataFrame, batch_id: int) -> None:
        previous = totals_table.latest(before=batch_id)
        totals = _upsert(previous, updated.select(*cols), ["cluster_id"])
        totals_table.publish(totals, batch_id)
        current = totals_table.latest()
        n = F.col("n_points").cast("double")
        m = F.coalesce(F.col("m"), F.lit(0)).cast("double")
        center = F.array(*[
            (n * F.get(F.col("center"), d) + F.coalesce(F.col(f"s{d}"), F.lit(0.0))) / (n + m) for d in range(dim)
        ])
        folded = centres.join(current, "cluster_id", "left").select(
            F.col("cluster_id").cast("int"),
            (F.col("n_points") + F.coalesce(F.col("m"), F.lit(0))).cast("bigint").alias("n_points"),
            F.when(F.col("m").isNull(), F.col("center")).otherwise(center).alias("center"),
        )
        centres_table.publish(folded, batch_id)

    query = _run(sums, output, handle, available_now=available_now)
    if not available_now:
        return query
    result = centres_table.latest()
    return result if result is not None else centres.select("cluster_id", "n_points", "center")


# ----------------------------------------------------------- daily merge


COUNT_TABLE_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("last_logged_at", T.TimestampType()),
])


APPLIED_SCHEMA = "day string, snapshot string, number long"


def merge_purchase_counts(spark: SparkSession, log_df: DataFrame, table_root: str) -> DataFrame:
    """Merge the purchases of arrival days not seen before into a stored count table.

    A day is the calendar date of ``logged_at`` and is applied as a whole:
    rows of a day that an earlier run applied are not counted again, so give
    a day once it is complete. Rows without a date form one day of their own.

    The log may hold all days or only new ones. New days are counted in one
    pass into ``table_root/days``, added to the last snapshot under
    ``table_root/counts``, and recorded in ``table_root/applied``. That record
    is written last and names the snapshot; a run that stops before has no
    effect, and the next one does its days again. Returns the merged table.
    """
    keys = ["item_id", "province"]
    applied = versioned.read_if_written(spark, f"{table_root}/applied", APPLIED_SCHEMA)
    last = None if applied is None else applied.orderBy(F.desc("number")).first()
    current = None if last is None else spark.read.schema(COUNT_TABLE_SCHEMA).parquet(f"{table_root}/counts/{last['snapshot']}")
    purchases = log_df.where(F.col("action") == F.lit(ACTION_PURCHASE)).withColumn(
        "day", F.coalesce(F.date_format("logged_at", "yyyy-MM-dd"), F.lit("")))
    if last is not None:
        purchases = purchases.join(applied.select("day"), "day", "left_anti")
    snapshot = uuid.uuid4().hex
    fresh = materialize(purchases.groupBy("day", *keys).agg(
        F.count(F.lit(1)).alias("cnt"), F.max("logged_at").alias("last_logged_at")), f"{table_root}/days/{snapshot}")
    if fresh.isEmpty():
        return local_frame(spark, [], COUNT_TABLE_SCHEMA) if current is None else current
    batch = fresh.drop("day")
    merged = materialize(_merge_counts(batch if current is None else current.unionByName(batch), keys), f"{table_root}/counts/{snapshot}")
    number = 0 if last is None else last["number"] + 1
    record = fresh.select("day").distinct().select("day", F.lit(snapshot).alias("snapshot"), F.lit(number).cast("long").alias("number"))
    record.coalesce(1).write.mode("append").parquet(f"{table_root}/applied")
    return merged


def _merge_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: counts add up, the latest arrival time wins; NULL keys group together."""
    return rows.groupBy(*keys).agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.max("last_logged_at").alias("last_logged_at")
    )


# ------------------------------------------------- queries over a table folder

LOG_TABLE_FILE = "user_actions.parquet"


def _table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Stream a parquet table of the folder: its part files if it is a folder, else the file itself."""
    path = f"{tables.rstrip('/')}/{name}"
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return file_stream(spark, tables, table.schema, "parquet", pattern=name)
    return file_stream(spark, path, table.schema, "parquet")


def streaming_province_top_bought(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per-province top ten purchased items, maintained over the streamed log."""
    out = output_or_scratch(spark, output, "stream-top-bought")
    return stream_top_bought(_table_stream(spark, tables, LOG_TABLE_FILE), out)


def streaming_province_top_active(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per-province top ten items by logged actions of any kind, over the streamed log."""
    out = output_or_scratch(spark, output, "stream-top-active")
    return stream_top_bought(_table_stream(spark, tables, LOG_TABLE_FILE), out, action=None)


def streaming_daily_purchase_counts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Purchases per event day and province over the streamed log."""
    out = output_or_scratch(spark, output, "stream-daily")
    return stream_daily_purchases(_table_stream(spark, tables, LOG_TABLE_FILE), out)


def streaming_log_ingest(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Validate the streamed ``logs/`` lines of the raw text table."""
    out = output_or_scratch(spark, output, "stream-ingest")
    lines = _table_stream(spark, tables, "text_files.parquet").where(F.col("path").startswith("logs/"))
    return stream_log_ingest(lines.select("path", "line_no", "line"), out)


def streaming_centre_fold(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Fold the streamed points into the starting centres."""
    out = output_or_scratch(spark, output, "stream-fold")
    centres = spark.read.parquet(f"{tables.rstrip('/')}/start_centres.parquet").select(
        "cluster_id", "n_points", "center"
    )
    points = _table_stream(spark, tables, "cluster_points.parquet")
    return stream_centre_fold(points, centres, out)


def purchase_count_upsert(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Purchase counts per item and province, merged by arrival day into a stored table."""
    out = output_or_scratch(spark, output, "purchase-upsert")
    log_df = spark.read.parquet(f"{tables.rstrip('/')}/{LOG_TABLE_FILE}")
    fields = log_df.select("item_id", "province", "action", "logged_at")
    return merge_purchase_counts(spark, fields, out).select("item_id", "province", "cnt", "last_logged_at")
