"""Ingest jobs over raw text lines: the behaviour log and whole files.

A folder of collector files is read with a fixed all-string layout; valid
log lines go to a log table, broken ones to a quarantine with their path,
line number and reason. Both are written in one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.common import materialize, output_or_scratch, save_parsed
from quarry.plans.ranking_jobs import long_ranking_lines, top_bought
from quarry.sources import sinks
from quarry.sources.tables import LOG_FIELDS, read_table
from quarry.sources.text import Parsed, lines_under, parse_log, read_lines, whole_files

LOG_FOLDER = "logs/"

# Expected results as SQL (DuckDB dialect) over the raw text table.
VALID_LOG_LINES_SQL = r"""
WITH l AS (SELECT path, line_no,
                  string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',') AS f
           FROM text_files WHERE starts_with(path, 'logs/'))
SELECT path, line_no, f[1] AS user_id, f[2] AS item_id, f[3] AS cat_id, f[4] AS seller_id,
       f[5] AS brand_id, f[6] AS month, f[7] AS day, f[8] AS action, f[9] AS age_range,
       f[10] AS gender, f[11] AS province
FROM l
WHERE len(f) = 11
  AND list_bool_and(list_transform(f[1:9], lambda x: regexp_full_match(x, '[0-9]+')))
  AND length(f[11]) > 0
"""

TOP_BOUGHT_FROM_TEXT_SQL = f"""
SELECT province, item_id, cnt, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT province, item_id, cnt,
             row_number() OVER (PARTITION BY province ORDER BY cnt DESC, item_id ASC NULLS LAST) AS rnk
      FROM (SELECT province, item_id, count(*) AS cnt FROM ({VALID_LOG_LINES_SQL}) v
            WHERE action = '2' GROUP BY province, item_id) c) r
WHERE rnk <= 10
"""

WHOLE_FILES_SQL = """
SELECT path, CAST(octet_length(content) AS BIGINT) AS n_bytes, content
FROM (SELECT path, encode(string_agg(line || chr(10), '' ORDER BY line_no)) AS content
      FROM text_files GROUP BY path)
"""


def store_parsed(parsed: Parsed, output: str) -> Parsed:
    """Write valid rows and quarantined lines in one pass under ``output``."""
    return save_parsed(parsed, output, "log ingest")


def run_log_ingest(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest every collector file under ``folder``; returns the valid rows."""
    return store_parsed(parse_log(read_lines(spark, folder)), output).valid


def run_top_bought_from_text(spark: SparkSession, folder: str, output: str, k: int = 10) -> DataFrame:
    """Flagship ranking straight from raw log files: ingest, then rank."""
    valid = store_parsed(parse_log(read_lines(spark, folder)), f"{output}/ingest").valid
    ranked = materialize(top_bought(valid, "item_id", k), f"{output}/table")
    sinks.write_lines(long_ranking_lines(ranked), f"{output}/text")
    return ranked


def _log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return lines_under(read_table(spark, tables, "text_files"), LOG_FOLDER)


def behaviour_log_ingest(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Valid log lines of the raw text table as eleven string fields."""
    out = output_or_scratch(spark, output, "log-ingest")
    valid = store_parsed(parse_log(_log_lines(spark, tables)), out).valid
    return valid.select("path", "line_no", *LOG_FIELDS)


def province_top_bought_from_text(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Ten most-bought items per province, from the raw log text lines."""
    out = output_or_scratch(spark, output, "top-bought-text")
    valid = store_parsed(parse_log(_log_lines(spark, tables)), f"{out}/ingest").valid
    ranked = materialize(top_bought(valid, "item_id"), f"{out}/table")
    sinks.write_lines(long_ranking_lines(ranked), f"{out}/text")
    return ranked.select("province", "item_id", "cnt", "rnk")


def whole_file_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Each file of the raw text table as one row: path, size and bytes."""
    return whole_files(read_table(spark, tables, "text_files"))
