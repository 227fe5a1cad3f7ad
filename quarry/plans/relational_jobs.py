"""Relational jobs over relation A (``id,name,age,weight``) and B (``id,gender,height``).

Relation A files are told apart by the file each row came from: in the
``roster_rows`` table by its ``file_name`` column, in raw text folders by the
base name of the file path. Jobs write their rows as headerless
comma-separated text lines (NULL as an empty field, doubles as the shortest
text that reads back unchanged) and return the typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.plans.common import materialize, output_or_scratch, save_parsed
from quarry.sources import sinks
from quarry.sources.tables import read_table
from quarry.sources.text import base_name, lines_under, parse_relation_a, parse_relation_b, read_lines

A_COLUMNS = ["id", "name", "age", "weight"]
B_COLUMNS = ["id", "gender", "height"]
JOIN_COLUMNS = ["id", "name", "age", "gender", "weight", "height"]

# Expected results as SQL (DuckDB dialect) over roster_rows and body_stats.
SELECT_AGE_EQUAL_30_SQL = "SELECT id, name, age, weight FROM roster_rows WHERE age = 30"
SELECT_WEIGHT_BELOW_50_SQL = "SELECT id, name, age, weight FROM roster_rows WHERE weight < 50.0"
SELECT_AGE_ABOVE_60_SQL = "SELECT id, name, age, weight FROM roster_rows WHERE age > 60"
SELECT_NAME_BEFORE_BO_SQL = "SELECT id, name, age, weight FROM roster_rows WHERE name < 'bo'"
DISTINCT_NAMES_SQL = "SELECT DISTINCT name FROM roster_rows"
WITHOUT_WEIGHT_SQL = "SELECT id, name, age FROM roster_rows"
NATURAL_JOIN_R_SQL = """
SELECT a.id, a.name, a.age, b.gender, a.weight, b.height
FROM roster_rows a JOIN body_stats b ON a.id = b.id WHERE a.file_name = 'R'
"""
UNION_R_S_SQL = """
SELECT id, name, age, weight FROM roster_rows WHERE file_name = 'R'
UNION
SELECT id, name, age, weight FROM roster_rows WHERE file_name = 'S'
"""
INTERSECT_R_S_SQL = """
SELECT id, name, age, weight FROM roster_rows WHERE file_name = 'R'
INTERSECT
SELECT id, name, age, weight FROM roster_rows WHERE file_name = 'S'
"""
DIFFERENCE_R_OTHERS_SQL = """
SELECT id, name, age, weight FROM roster_rows WHERE file_name = 'R'
EXCEPT
SELECT id, name, age, weight FROM roster_rows WHERE file_name <> 'R'
"""
RELATION_A_LINES_SQL = r"""
WITH l AS (SELECT path, line_no,
                  string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',') AS f
           FROM text_files WHERE starts_with(path, 'relations/A-'))
SELECT path, line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age,
       CAST(f[4] AS DOUBLE) AS weight
FROM l
WHERE len(f) = 4
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
"""
RELATION_B_LINES_SQL = r"""
WITH l AS (SELECT path, line_no,
                  string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',') AS f
           FROM text_files WHERE starts_with(path, 'relations/B-'))
SELECT path, line_no, CAST(f[1] AS BIGINT) AS id, CAST(f[2] AS INTEGER) AS gender,
       CAST(f[3] AS DOUBLE) AS height
FROM l
WHERE len(f) = 3
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
"""
RELATION_A_PROVENANCE_SQL = f"""
SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, line_no, id, name, age, weight
FROM ({RELATION_A_LINES_SQL}) a
"""
TEXT_JOIN_SQL = f"""
SELECT a.id, a.name, a.age, b.gender, a.weight, b.height
FROM ({RELATION_A_LINES_SQL}) a JOIN ({RELATION_B_LINES_SQL}) b ON a.id = b.id
"""
TEXT_DIFFERENCE_SQL = f"""
WITH a AS ({RELATION_A_LINES_SQL}),
r AS (SELECT min(path) AS p FROM text_files WHERE starts_with(path, 'relations/A-'))
SELECT id, name, age, weight FROM a WHERE path = (SELECT p FROM r)
EXCEPT
SELECT id, name, age, weight FROM a WHERE path <> (SELECT p FROM r)
"""
DELIMITED_LINES_SQL = """
SELECT file_name,
       coalesce(CAST(id AS VARCHAR), '') || ',' || coalesce(name, '') || ','
       || coalesce(CAST(age AS VARCHAR), '') || ',' || coalesce(CAST(weight AS VARCHAR), '') AS line
FROM roster_rows
"""
RELATION_B_DELIMITED_SQL = """
SELECT CAST(id AS VARCHAR) || ',' || coalesce(CAST(gender AS VARCHAR), '') || ',' || coalesce(CAST(height AS VARCHAR), '') AS line
FROM body_stats
"""
OVER_EIGHTY_KILOS_SQL = f"SELECT id, name, age, weight FROM ({RELATION_A_LINES_SQL}) WHERE weight > 80"
CHANGES_R_TO_S_SQL = """
WITH d AS (SELECT id, name, age, weight, bool_or(file_name = 'R') AS old, bool_or(file_name = 'S') AS new
           FROM roster_rows WHERE file_name IN ('R', 'S') GROUP BY ALL),
c AS (SELECT id, count(*) FILTER (old AND new) AS n_kept, count(*) FILTER (NOT new) AS n_removed, count(*) FILTER (NOT old) AS n_added
      FROM d GROUP BY id)
SELECT id, CASE WHEN n_kept + n_removed = 0 THEN 'added' WHEN n_kept + n_added = 0 THEN 'removed'
                WHEN n_removed + n_added = 0 THEN 'unchanged' ELSE 'changed' END AS status, n_kept, n_removed, n_added
FROM c
"""
OVER_SIXTY_WITH_MEASUREMENTS_SQL = """
SELECT DISTINCT a.id, a.name, b.gender, b.height
FROM roster_rows a JOIN body_stats b ON a.id = b.id WHERE a.age > 60
"""


def _relation_a(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "roster_rows")


def _file(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("file_name") == F.lit(name)).select(*A_COLUMNS)


def _others(df: DataFrame, name: str) -> DataFrame:
    return df.where(~F.col("file_name").eqNullSafe(F.lit(name))).select(*A_COLUMNS)


def load_relation_a(spark: SparkSession, path: str, output: str, source: str = "parquet") -> DataFrame:
    """Relation A rows tagged with ``file_name``, from a table or (``source="text"``) a folder of text files.

    Malformed text lines are counted in the log and kept under ``output/relation``.
    """
    if source == "parquet":
        return spark.read.parquet(path)
    rows = save_parsed(parse_relation_a(read_lines(spark, path)), f"{output}/relation", "relation A scan").valid
    return rows.select(base_name(F.col("path")).alias("file_name"), *A_COLUMNS)


def load_relation_b(spark: SparkSession, path: str, output: str, source: str = "parquet") -> DataFrame:
    """Relation B rows, from a table or text files; malformed lines are kept under ``output/body``."""
    if source == "parquet":
        return spark.read.parquet(path).select(*B_COLUMNS)
    return save_parsed(parse_relation_b(read_lines(spark, path)), f"{output}/body", "relation B scan").valid.select(*B_COLUMNS)


def write_rows(df: DataFrame, output: str, columns: list[str]) -> DataFrame:
    """Save rows as comma-separated lines under ``output/text`` and return them."""
    saved = materialize(df.select(*columns), f"{output}/table")
    sinks.write_lines(sinks.delimited_line(saved, columns), f"{output}/text")
    return saved


# --------------------------------------------------------------- whole jobs


def run_selection(
    spark: SparkSession, relation_path: str, output: str, column: str, op: str, value, source: str = "parquet",
) -> DataFrame:
    """Selection job: rows of a relation A table or text folder satisfying one comparison."""
    relation = load_relation_a(spark, relation_path, output, source).select(*A_COLUMNS)
    return write_rows(rel.select(relation, column, op, value), output, A_COLUMNS)


def run_natural_join(
    spark: SparkSession, folder: str, output: str, column: str, a_file: str,
    body_path: str | None = None, source: str = "parquet",
) -> DataFrame:
    """Join relation A rows of file ``a_file`` with relation B on ``column``.

    ``folder`` is the relation A table (rows tagged with ``file_name``) and
    ``body_path`` the relation B table; with ``source="text"`` both are text
    files.
    """
    a = _file(load_relation_a(spark, folder, output, source), a_file)
    b = load_relation_b(spark, body_path, output, source)
    return write_rows(rel.natural_join(a, b, column, JOIN_COLUMNS), output, JOIN_COLUMNS)


def run_difference(spark: SparkSession, folder: str, output: str, r_file: str, source: str = "parquet") -> DataFrame:
    """Rows of file ``r_file`` found in no other file of the folder."""
    rows = load_relation_a(spark, folder, output, source)
    return write_rows(rel.difference(_file(rows, r_file), _others(rows, r_file)), output, A_COLUMNS)


# ------------------------------------------------- queries over a table folder


def _selection(spark, tables, output, column, op, value, purpose):
    out = output_or_scratch(spark, output, purpose)
    return run_selection(spark, f"{tables.rstrip('/')}/roster_rows.parquet", out, column, op, value)


def select_equal(spark: SparkSession, tables: str, output: str | None = None,
                 column: str = "age", value=30) -> DataFrame:
    """Relation rows whose ``column`` equals ``value`` (default: age = 30)."""
    return _selection(spark, tables, output, column, "equal", value, "select-equal")


def select_less(spark: SparkSession, tables: str, output: str | None = None,
                column: str = "weight", value=50.0) -> DataFrame:
    """Relation rows whose ``column`` is strictly below ``value`` (weight < 50.0)."""
    return _selection(spark, tables, output, column, "less", value, "select-less")


def select_more(spark: SparkSession, tables: str, output: str | None = None,
                column: str = "age", value=60) -> DataFrame:
    """Relation rows whose ``column`` is strictly above ``value`` (age > 60)."""
    return _selection(spark, tables, output, column, "more", value, "select-more")


def select_name_less(spark: SparkSession, tables: str, output: str | None = None,
                     column: str = "name", value: str = "bo") -> DataFrame:
    """Relation rows whose name sorts strictly before ``value`` (code points)."""
    return _selection(spark, tables, output, column, "less", value, "select-name-less")


def project_distinct(spark: SparkSession, tables: str, output: str | None = None,
                     column: str = "name") -> DataFrame:
    """Distinct values of one relation column, one value per text line."""
    out = output_or_scratch(spark, output, "project-distinct")
    values = rel.project_distinct(_relation_a(spark, tables), column)
    return write_rows(values, out, [column])


def project_without(spark: SparkSession, tables: str, column: str = "weight") -> DataFrame:
    """All relation columns but ``column``, duplicates kept."""
    return rel.without(_relation_a(spark, tables).select(*A_COLUMNS), column)


def natural_join(spark: SparkSession, tables: str, output: str | None = None,
                 column: str = "id", a_file: str = "R") -> DataFrame:
    """Relation A rows of file R paired with body measurements of the same id."""
    out = output_or_scratch(spark, output, "natural-join")
    t = tables.rstrip("/")
    return run_natural_join(spark, f"{t}/roster_rows.parquet", out, column, a_file,
                            f"{t}/body_stats.parquet")


def set_union(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole-row union of files R and S, each distinct row once."""
    out = output_or_scratch(spark, output, "set-union")
    rows = _relation_a(spark, tables)
    return write_rows(rel.union(_file(rows, "R"), _file(rows, "S")), out, A_COLUMNS)


def set_intersection(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole-row intersection of files R and S."""
    out = output_or_scratch(spark, output, "set-intersection")
    rows = _relation_a(spark, tables)
    return write_rows(rel.intersect(_file(rows, "R"), _file(rows, "S")), out, A_COLUMNS)


def set_difference(spark: SparkSession, tables: str, output: str | None = None,
                   r_file: str = "R") -> DataFrame:
    """Rows of file R found in no other file of the folder."""
    out = output_or_scratch(spark, output, "set-difference")
    return run_difference(spark, f"{tables.rstrip('/')}/roster_rows.parquet", out, r_file)


def selected_join_projection(spark: SparkSession, tables: str, min_age: int = 60) -> DataFrame:
    """Distinct (id, name, gender, height) of people over ``min_age`` with measurements.

    Each side is reduced to its distinct projected rows before the join, so
    every joined row is distinct too.
    """
    people = rel.select(_relation_a(spark, tables), "age", "more", min_age)
    a = people.select("id", "name").distinct()
    b = read_table(spark, tables, "body_stats").select(*B_COLUMNS).distinct()
    return rel.natural_join(a, b, "id", ["id", "name", "gender", "height"])


def delimited_text_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every relation row as a comma-separated line, one folder per source file."""
    out = output_or_scratch(spark, output, "delimited-export")
    rows = _relation_a(spark, tables)
    lines = sinks.delimited_line(rows, A_COLUMNS).select("file_name", "line")
    saved = materialize(lines, f"{out}/table")
    sinks.write_lines(saved, f"{out}/text", partition_by="file_name")
    return saved


# ---------------------------------------------------- jobs over raw text files


def relation_a_lines(lines: DataFrame):
    """Parse every ``relations/A-`` file of a lines table."""
    return parse_relation_a(lines_under(lines, "relations/A-"))


def relation_b_lines(lines: DataFrame):
    """Parse every ``relations/B-`` file of a lines table."""
    return parse_relation_b(lines_under(lines, "relations/B-"))


def scan_with_quarantine(parsed, output: str, what: str) -> DataFrame:
    """Store valid rows and set-aside lines, report their numbers, return the rows."""
    return save_parsed(parsed, output, what).valid


def relation_text_scan_strict(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Typed relation A rows of the raw text files, malformed lines quarantined."""
    out = output_or_scratch(spark, output, "relation-a-scan")
    lines = read_table(spark, tables, "text_files")
    return scan_with_quarantine(relation_a_lines(lines), out, "relation A scan")


def relation_b_text_scan(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Typed relation B rows of the raw text files, malformed lines quarantined."""
    out = output_or_scratch(spark, output, "relation-b-scan")
    lines = read_table(spark, tables, "text_files")
    return scan_with_quarantine(relation_b_lines(lines), out, "relation B scan")


def relation_scan_with_provenance(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed relation A rows tagged with the base name of their file."""
    parsed = relation_a_lines(read_table(spark, tables, "text_files")).valid
    return parsed.select(base_name(F.col("path")).alias("file_name"), "line_no", *A_COLUMNS)


def text_natural_join(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Join of all relation A and relation B text files on id."""
    out = output_or_scratch(spark, output, "text-join")
    lines = read_table(spark, tables, "text_files")
    a = relation_a_lines(lines).valid.select(*A_COLUMNS)
    b = relation_b_lines(lines).valid.select(*B_COLUMNS)
    return write_rows(rel.natural_join(a, b, "id", JOIN_COLUMNS), out, JOIN_COLUMNS)


def text_relation_difference(spark: SparkSession, tables: str, output: str | None = None,
                             r_path: str | None = None) -> DataFrame:
    """Rows of one relation A text file found in no other relation A file.

    ``r_path`` defaults to the smallest relation A path in code-point order.
    """
    out = output_or_scratch(spark, output, "text-difference")
    lines = read_table(spark, tables, "text_files")
    rows = relation_a_lines(lines).valid
    if r_path is None:
        r_path = lines_under(lines, "relations/A-").agg(F.min("path")).first()[0]
    r = rows.where(F.col("path") == F.lit(r_path)).select(*A_COLUMNS)
    others = rows.where(F.col("path") != F.lit(r_path)).select(*A_COLUMNS)
    return write_rows(rel.difference(r, others), out, A_COLUMNS)


def text_selection_job(spark: SparkSession, tables: str, output: str | None = None,
                       column: str = "weight", op: str = "more", value=80) -> DataFrame:
    """Rows of all relation A text files whose ``column`` compares as asked with ``value`` (weight > 80)."""
    out = output_or_scratch(spark, output, "text-selection")
    rows = scan_with_quarantine(relation_a_lines(read_table(spark, tables, "text_files")), f"{out}/relation", "relation A scan")
    return write_rows(rel.select(rows.select(*A_COLUMNS), column, op, value), out, A_COLUMNS)


def relation_b_delimited_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every relation B row as a comma-separated line."""
    out = output_or_scratch(spark, output, "relation-b-export")
    saved = materialize(sinks.delimited_line(read_table(spark, tables, "body_stats"), B_COLUMNS).select("line"), f"{out}/table")
    sinks.write_lines(saved, f"{out}/text")
    return saved


def relation_change_report(spark: SparkSession, tables: str, old: str = "R", new: str = "S") -> DataFrame:
    """What became of every person between two relation files.

    Different records of a person are counted as kept, removed or added. A file's
    repeated rows count once, and equal nulls and NaNs are equal values.
    """
    rows = _relation_a(spark, tables).where(F.col("file_name").isin(old, new))
    records = rows.groupBy(*A_COLUMNS).agg(F.bool_or(F.col("file_name") == old).alias("old"), F.bool_or(F.col("file_name") == new).alias("new"))
    counts = {"n_kept": F.col("old") & F.col("new"), "n_removed": ~F.col("new"), "n_added": ~F.col("old")}
    people = records.groupBy("id").agg(*(F.count_if(which).alias(name) for name, which in counts.items()))
    status = (F.when(F.col("n_kept") + F.col("n_removed") == 0, "added").when(F.col("n_kept") + F.col("n_added") == 0, "removed")
              .when(F.col("n_removed") + F.col("n_added") == 0, "unchanged").otherwise("changed"))
    return people.select("id", status.alias("status"), *counts)
