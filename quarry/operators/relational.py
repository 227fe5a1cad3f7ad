"""Relational algebra over whole rows: selection, projection, join, set operations.

Set operations compare whole rows with NULL equal to NULL and return each
row once. Both operands are de-duplicated before they meet, so a row that
repeats millions of times is collapsed by map-side partial aggregation
instead of landing in one task of the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARISONS = {
    "equal": lambda c, v: c == v,
    "less": lambda c, v: c < v,
    "more": lambda c, v: c > v,
}


def _check_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")


def select(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Rows where ``column <op> value``; duplicates are kept.

    ``op`` is ``equal``, ``less`` or ``more`` (strict). The literal is cast
    to the column's type; strings compare in code-point order. A NULL value
    never qualifies. Unknown columns or operators raise ``ValueError``.
    """
    _check_columns(df, [column])
    if op not in COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}; use one of {sorted(COMPARISONS)}")
    dtype = df.schema[column].dataType
    literal = F.lit(value).cast(dtype)
    return df.where(COMPARISONS[op](F.col(column), literal))


def project_distinct(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct values of the given columns (NULL is one value)."""
    _check_columns(df, cols)
    return df.select(*cols).distinct()


def without(df: DataFrame, column: str) -> DataFrame:
    """All columns but one; duplicate rows are kept."""
    _check_columns(df, [column])
    return df.drop(column)


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def natural_join(
    a: DataFrame,
    b: DataFrame,
    on: str | Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Inner equi-join; repeated keys multiply; each key column appears once.

    ``on`` defaults to the columns the two tables share. ``columns`` orders
    the output (default: keys, then the rest of ``a``, then the rest of
    ``b``). Rows with a NULL key match nothing.
    """
    keys = [on] if isinstance(on, str) else list(on or [c for c in a.columns if c in b.columns])
    if not keys:
        raise ValueError("the tables share no column to join on")
    _check_columns(a, keys)
    _check_columns(b, keys)
    rb = _renamed(b, "_r_")
    cond = [F.col(k) == F.col("_r_" + k) for k in keys]
    joined = a.join(rb, cond, "inner")
    b_rest = [c for c in b.columns if c not in keys]
    out = {k: F.col(k) for k in keys}
    out.update({c: F.col(c) for c in a.columns if c not in keys})
    out.update({c: F.col("_r_" + c).alias(c) for c in b_rest if c not in out})
    order = list(columns) if columns else list(out)
    return joined.select(*[out[c] for c in order])


def _row_match(cols: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col("_r_" + c)) for c in cols])


def _aligned(first: DataFrame, other: DataFrame) -> DataFrame:
    if sorted(first.columns) != sorted(other.columns):
        raise ValueError(f"operands differ: {first.columns} vs {other.columns}")
    return other.select(*first.columns)


def union(*dfs: DataFrame) -> DataFrame:
    """Rows found in any operand, each once."""
    first, *rest = dfs
    return reduce(lambda x, y: x.unionByName(_aligned(first, y)), rest, first).distinct()


def intersect(r: DataFrame, *others: DataFrame) -> DataFrame:
    """Rows found in every operand, each once."""
    result = r.distinct()
    for s in others:
        s = _renamed(_aligned(r, s).distinct(), "_r_")
        result = result.join(s, _row_match(r.columns), "left_semi")
    return result


def difference(r: DataFrame, *others: DataFrame) -> DataFrame:
    """Distinct rows of ``r`` found in none of ``others``."""
    result = r.distinct()
    if not others:
        return result
    rest = reduce(lambda x, y: x.unionByName(_aligned(r, y)), others[1:], _aligned(r, others[0]))
    rest = _renamed(rest.distinct(), "_r_")
    return result.join(rest, _row_match(r.columns), "left_anti")
