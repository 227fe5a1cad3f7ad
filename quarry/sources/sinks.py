"""Text sinks: write a column of ready-made lines as UTF-8 text files.

Lines are built with native expressions (see ``quarry.functions.text``) and
written with the text writer rather than the CSV writer, which would trim,
quote and escape values. Writes replace the output folder, so a rerun after
a failure starts from a clean result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import double_or_empty, text_or_empty


def write_lines(df: DataFrame, path: str, line: str = "line", partition_by: str | None = None) -> None:
    """Write the ``line`` column as text, replacing ``path``.

    With ``partition_by``, each value of that column gets its own sub-folder
    (``<col>=<value>/``), for example one folder per source file.
    """
    cols = [line] if partition_by is None else [partition_by, line]
    writer = df.select(*cols).write.mode("overwrite").option("encoding", "UTF-8")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def delimited_line(df: DataFrame, columns: list[str], sep: str = ",") -> DataFrame:
    """Add ``line``: the columns joined by ``sep``, NULL as the empty string.

    Doubles are printed as the shortest decimal that reads back unchanged,
    always with a digit after the point.
    """
    fields = []
    types = dict(df.dtypes)
    for c in columns:
        if types[c] in ("double", "float"):
            fields.append(double_or_empty(F.col(c).cast("double")))
        else:
            fields.append(text_or_empty(F.col(c)))
    return df.withColumn("line", F.concat_ws(sep, *fields))


def key_value_line(df: DataFrame, keys: list[str], value: str, sep: str = ",") -> DataFrame:
    """Add ``line``: the keys joined by ``sep``, a tab, then the value."""
    key_text = F.concat_ws(sep, *[text_or_empty(F.col(k)) for k in keys])
    return df.withColumn("line", F.concat(key_text, F.lit("\t"), text_or_empty(F.col(value))))


def tuple_line(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``line``: ``(key,value)``, with a NULL key written as ``null``."""
    return df.withColumn(
        "line",
        F.concat(
            F.lit("("),
            F.coalesce(F.col(key).cast("string"), F.lit("null")),
            F.lit(","),
            text_or_empty(F.col(value)),
            F.lit(")"),
        ),
    )


def packed_line(df: DataFrame, group: str, top: str, key: str, score: str = "cnt") -> DataFrame:
    """Add ``line``: ``(group,key,score key,score ... )`` from a packed list.

    Every pair is followed by one space, so the line ends with `` )``.
    """
    pairs = F.transform(
        F.col(top),
        lambda e: F.concat(
            text_or_empty(e[key]), F.lit(","), text_or_empty(e[score]), F.lit(" ")
        ),
    )
    return df.withColumn(
        "line",
        F.concat(
            F.lit("("), text_or_empty(F.col(group)), F.lit(","), F.array_join(pairs, ""), F.lit(")")
        ),
    )
