"""Raw text inputs: reading lines and parsing the delimited formats.

A table of lines has the columns ``path``, ``line_no`` (1-based) and
``line`` (without its line feed). Each parser returns a ``Parsed`` pair:
typed rows of valid lines, and the malformed lines with a reason, so a job
can store both in one pass. Validation is done with native expressions
(regular expressions and ``try_cast``), never in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    DECIMAL_PATTERN,
    INT_PATTERN,
    NUMBER_PATTERN,
    UINT_PATTERN,
    clean_line,
    matches,
    split_fields,
)
from quarry.sources.tables import LOG_FIELDS


@dataclass
class Parsed:
    """Valid rows and set-aside lines of one parse.

    ``flagged`` holds every input line once, with an ``is_valid`` flag, the
    typed columns and, for lines that failed, their text and the reason;
    ``save`` writes it in a single pass and splits it by the flag.
    """

    valid: DataFrame
    rejected: DataFrame
    flagged: DataFrame
    typed_names: list[str]

    def save(self, path: str) -> "Parsed":
        """Write all lines once under ``path`` (by validity); read both parts back."""
        self.flagged.write.mode("overwrite").partitionBy("is_valid").parquet(path)
        stored = self.flagged.sparkSession.read.schema(self.flagged.schema).parquet(path)
        return Parsed(
            stored.where(F.col("is_valid")).select(*self.typed_names),
            stored.where(~F.col("is_valid")).select(*_reject_columns()),
            stored,
            self.typed_names,
        )


def _reject_columns() -> list[Column]:
    return [
        F.col("_src_path").alias("path"),
        F.col("_src_line_no").alias("line_no"),
        F.col("_src_line").alias("line"),
        F.col("_reason").alias("reason"),
    ]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(path, line_no, line)`` with exact line numbers.

    Files are read splittably (large files spread over many tasks). Lines
    split on line feeds only, so a carriage return stays part of its line.
    Line numbers come from each row's position inside its input split plus
    the number of lines of the same file in earlier splits: one small
    aggregation per split and a running total per file, joined back, so no
    task ever holds a whole file.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Add 1-based ``line_no`` to ``(path, line)`` rows straight from a text scan.

    The rows must still be in scan order (no shuffle since the read), which
    holds for a text read and for a micro-batch of a text file stream.
    """
    raw = raw.select("path", "line", F.monotonically_increasing_id().alias("_rid"))
    # monotonically_increasing_id puts the split index in the upper 31 bits
    # and the row position within the split in the lower 33 bits.
    staged = raw.select(
        "path", "line",
        F.shiftright("_rid", 33).alias("_split"),
        F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
    )
    splits = staged.groupBy("path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    line_no = F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)
    return staged.join(offsets, ["path", "_split"]).select(
        "path", line_no.cast("bigint").alias("line_no"), "line"
    )


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose path starts with ``prefix`` (a folder of one format)."""
    return lines.where(F.col("path").startswith(prefix))


def base_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _split(lines: DataFrame, valid: Column, reason: Column, typed: list[Column]) -> Parsed:
    names = lines.select(*typed).columns
    flagged = lines.select(
        F.col("path").alias("_src_path"),
        F.col("line_no").alias("_src_line_no"),
        # The source text is kept, and the reason worked out, only for the lines that fail.
        F.when(valid, F.lit(None).cast("string")).otherwise(F.col("line")).alias("_src_line"),
        valid.alias("is_valid"),
        F.when(valid, F.lit(None).cast("string")).otherwise(reason).alias("_reason"),
        *typed,
    )
    good = flagged.where(F.col("is_valid")).select(*names)
    bad = flagged.where(~F.col("is_valid")).select(*_reject_columns())
    return Parsed(good, bad, flagged, names)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for ok, why in reversed(checks):
        reason = F.when(~ok, F.lit(why)).otherwise(reason)
    return reason


def _all(checks: list[tuple[Column, str]]) -> Column:
    out = F.lit(True)
    for ok, _ in checks:
        out = out & ok
    return out


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


# A valid log line: nine digit fields, any gender field, a non-empty province.
LOG_LINE_PATTERN = r"^[0-9]+(,[0-9]+){8},[^,]*,[^,]+\z"


def parse_log(lines: DataFrame) -> Parsed:
    """Behaviour-log lines into the eleven string fields.

    After dropping one trailing carriage return and one leading byte-order
    mark, a line is valid with exactly 11 comma-separated fields, fields
    0-8 non-empty ASCII digits and field 10 non-empty. Field text is kept.
    """
    clean = clean_line(F.col("line"))
    parts = split_fields(clean)
    checks = [(F.size(parts) == 11, "field count")]
    for i in range(9):
        checks.append((matches(_field(parts, i), UINT_PATTERN), f"bad {LOG_FIELDS[i]}"))
    checks.append((F.coalesce(F.length(_field(parts, 10)) > 0, F.lit(False)), "empty province"))
    typed = [F.col("path"), F.col("line_no")] + [
        _field(F.col("_p"), i).alias(name) for i, name in enumerate(LOG_FIELDS)
    ]
    staged = lines.withColumn("_p", parts)
    # The same rules as one pattern over the whole line, so a valid line costs
    # a single match; the field-by-field checks only name the failure.
    return _split(staged, matches(clean, LOG_LINE_PATTERN), _first_failure(checks), typed)


def _int_field(value: Column, kind: str) -> tuple[Column, Column]:
    cast = value.try_cast(kind)
    return matches(value, INT_PATTERN) & cast.isNotNull(), cast


# Whole-line patterns of the relation formats; the numeric fields must also
# fit their types (64-bit ids, 32-bit ages and genders).
RELATION_A_PATTERN = r"^-?[0-9]+,[^,]*,-?[0-9]+,-?[0-9]+(\.[0-9]+)?\z"
RELATION_B_PATTERN = r"^-?[0-9]+,-?[0-9]+,-?[0-9]+(\.[0-9]+)?\z"


def parse_relation_a(lines: DataFrame) -> Parsed:
    """Relation A lines ``id,name,age,weight`` with strict typing.

    Exactly four fields; id a 64-bit and age a 32-bit integer (optional
    minus sign, ASCII digits), weight a decimal number; the name is any text
    and an empty name stays an empty string.
    """
    clean = clean_line(F.col("line"))
    parts = split_fields(clean)
    id_ok, id_v = _int_field(_field(parts, 0), "bigint")
    age_ok, age_v = _int_field(_field(parts, 2), "int")
    w_ok = matches(_field(parts, 3), DECIMAL_PATTERN)
    checks = [
        (F.size(parts) == 4, "field count"),
        (id_ok, "bad id"),
        (age_ok, "bad age"),
        (w_ok, "bad weight"),
    ]
    valid = matches(clean, RELATION_A_PATTERN) & id_v.isNotNull() & age_v.isNotNull()
    typed = [
        F.col("path"),
        F.col("line_no"),
        id_v.alias("id"),
        _field(parts, 1).alias("name"),
        age_v.alias("age"),
        _field(parts, 3).try_cast("double").alias("weight"),
    ]
    return _split(lines, valid, _first_failure(checks), typed)


def parse_relation_b(lines: DataFrame) -> Parsed:
    """Relation B lines ``id,gender,height`` with strict typing."""
    clean = clean_line(F.col("line"))
    parts = split_fields(clean)
    id_ok, id_v = _int_field(_field(parts, 0), "bigint")
    g_ok, g_v = _int_field(_field(parts, 1), "int")
    h_ok = matches(_field(parts, 2), DECIMAL_PATTERN)
    checks = [
        (F.size(parts) == 3, "field count"),
        (id_ok, "bad id"),
        (g_ok, "bad gender"),
        (h_ok, "bad height"),
    ]
    valid = matches(clean, RELATION_B_PATTERN) & id_v.isNotNull() & g_v.isNotNull()
    typed = [
        F.col("path"),
        F.col("line_no"),
        id_v.alias("id"),
        g_v.alias("gender"),
        _field(parts, 2).try_cast("double").alias("height"),
    ]
    return _split(lines, valid, _first_failure(checks), typed)


MATRIX_NAME = r"^(.*)_([0-9]+)_([0-9]+)\z"
MATRIX_LINE = r"^([0-9]+),([0-9]+)\t(-?[0-9]+)\z"


def parse_matrix(lines: DataFrame) -> Parsed:
    """Matrix lines ``i,j<TAB>v``; the shape comes from the file's base name.

    The base name ``<name>_<rows>_<cols>`` is split at its last two
    underscores. Indices are 1-based and must lie inside the shape.
    """
    name = base_name(F.col("path"))
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    n_rows = F.regexp_extract(name, MATRIX_NAME, 2).try_cast("int")
    n_cols = F.regexp_extract(name, MATRIX_NAME, 3).try_cast("int")
    i = F.regexp_extract(line, MATRIX_LINE, 1).try_cast("int")
    j = F.regexp_extract(line, MATRIX_LINE, 2).try_cast("int")
    v = F.regexp_extract(line, MATRIX_LINE, 3).try_cast("bigint")
    staged = lines.select(
        "path", "line_no", "line",
        name.alias("matrix"), n_rows.alias("n_rows"), n_cols.alias("n_cols"),
        matches(line, MATRIX_LINE).alias("_form"), i.alias("i"), j.alias("j"), v.alias("v"),
    )
    c = F.col
    checks = [
        (matches(c("matrix"), MATRIX_NAME) & c("n_rows").isNotNull() & c("n_cols").isNotNull(), "bad shape"),
        (c("_form"), "bad line"),
        (F.coalesce(c("i").isNotNull() & c("j").isNotNull() & c("v").isNotNull(), F.lit(False)), "out of range"),
        (F.coalesce(c("i").between(1, c("n_rows")), F.lit(False)), "row outside shape"),
        (F.coalesce(c("j").between(1, c("n_cols")), F.lit(False)), "column outside shape"),
    ]
    typed = ["matrix", "line_no", "n_rows", "n_cols", "i", "j", "v"]
    return _split(staged, _all(checks), _first_failure(checks), [F.col(t) for t in typed])


def parse_points(lines: DataFrame, keep_line: bool = False) -> Parsed:
    """Point lines: comma-separated decimal numbers of any length.

    One trailing carriage return and any trailing empty fields are dropped
    (``1,2,`` is ``[1, 2]``); every remaining field must be a decimal number.
    ``keep_line`` also keeps the raw line next to the parsed features.
    """
    body = F.regexp_replace(F.regexp_replace(F.col("line"), "\r\\z", ""), ",+\\z", "")
    # Field by field: one pattern for a whole line would recurse once per number.
    all_numbers = F.forall(F.split(body, ",", -1), lambda x: matches(x, NUMBER_PATTERN))
    checks = [(F.length(body) > 0, "empty"), (all_numbers, "not a number")]
    typed = [
        F.col("path"),
        F.col("line_no"),
        F.split(body, ",", -1).try_cast("array<double>").alias("features"),
    ] + ([F.col("line")] if keep_line else [])
    return _split(lines, _all(checks), _first_failure(checks), typed)


EXAMPLE_COLUMNS = (("user_id", "bigint"), ("age_range", "int"), ("gender", "int"),
                   ("merchant_id", "int"), ("label", "int"))


def parse_examples(lines: DataFrame, columns=EXAMPLE_COLUMNS) -> Parsed:
    """Header CSV lines of labelled examples.

    The first line of each file is its header; every line equal to it is
    skipped wherever it occurs. A data line holds exactly as many fields as
    ``columns``, each plain ASCII digits, cast to the given types.
    """
    clean = lines.withColumn("_c", clean_line(F.col("line")))
    headers = clean.where(F.col("line_no") == 1).select(F.col("path").alias("_hp"), F.col("_c").alias("_h"))
    # One header per file; adaptive execution sends them to all tasks if they are small enough.
    joined = clean.join(headers, clean["path"] == headers["_hp"], "left")
    data = joined.where(~F.coalesce(F.col("_c") == F.col("_h"), F.lit(False)))
    parts = split_fields(F.col("_c"))
    checks = [(F.size(parts) == len(columns), "field count")]
    typed = [F.col("path"), F.col("line_no")]
    # The whole line as digit fields, and every value within its type.
    valid = matches(F.col("_c"), "^[0-9]+(,[0-9]+){%d}\\z" % (len(columns) - 1))
    for i, (name, kind) in enumerate(columns):
        value = _field(parts, i)
        checks.append((matches(value, UINT_PATTERN) & value.try_cast(kind).isNotNull(), f"bad {name}"))
        typed.append(value.try_cast(kind).alias(name))
        valid = valid & value.try_cast(kind).isNotNull()
    return _split(data, valid, _first_failure(checks), typed)


def whole_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``path, n_bytes, content`` (UTF-8, each line + LF)."""
    per_file = lines.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_l")
    )
    text = F.concat(F.array_join(F.transform("_l", lambda e: e["line"]), "\n"), F.lit("\n"))
    content = F.encode(text, "UTF-8")
    return per_file.select("path", F.octet_length(content).cast("bigint").alias("n_bytes"), content.alias("content"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Real files as ``(path, n_bytes, content)``, one row per file, unsplit.

    A zero-byte file gives no row, as with Spark's ``binaryFile`` source.
    """
    return spark.read.format("binaryFile").load(path).select(
        "path", F.col("length").alias("n_bytes"), "content"
    )


def read_relation_a(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Relation A rows of the text files under ``path``, tagged with their file's base name.

    Lines are parsed as in ``parse_relation_a``. With ``strict`` a single
    malformed line fails the read (raising ``ValueError`` with its location);
    otherwise malformed lines are left out. Columns: ``file_name, line_no,
    id, name, age, weight``.
    """
    parsed = parse_relation_a(read_lines(spark, path))
    if strict:
        bad = parsed.rejected.limit(1).collect()
        if bad:
            raise ValueError(f"malformed line {bad[0]['line_no']} in {bad[0]['path']}: {bad[0]['reason']}")
    return parsed.valid.select(
        base_name(F.col("path")).alias("file_name"), "line_no", "id", "name", "age", "weight"
    )
