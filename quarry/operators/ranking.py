"""Counting and ranking operators.

Counts are plain aggregations, so Spark combines them map-side before the
shuffle: a hot key (one item holding a large share of the log) costs one
partial row per task, not one row per event.

Rankings use ``row_number`` over a per-group window with a ``rnk <= k``
filter. Spark turns that pattern into a ``WindowGroupLimit`` on both sides
of the shuffle, so at most ``k`` rows per group and task cross the network
whatever the number of candidate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(
    df: DataFrame,
    keys: str | Sequence[str],
    where: Column | None = None,
    keep_zero: bool = False,
    name: str = "cnt",
) -> DataFrame:
    """Count rows per key.

    * ``where`` is None: every row counts.
    * ``keep_zero`` False: rows failing ``where`` are dropped first, so keys
      with no match are absent.
    * ``keep_zero`` True: every key present in ``df`` is kept and counts the
      rows where ``where`` is true (a NULL predicate counts as false).
    """
    keys = _cols(keys)
    if where is None:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    if keep_zero:
        return df.groupBy(*keys).agg(F.count_if(F.coalesce(where, F.lit(False))).alias(name))
    return df.where(where).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def above(counts: DataFrame, n: int, col: str = "cnt") -> DataFrame:
    """Keep rows whose count is strictly greater than ``n``."""
    return counts.where(F.col(col) > F.lit(n))


def rank_order(score: str, key: str | Sequence[str]) -> list[Column]:
    """Ordering used by every ranking: score descending, then key ascending.

    Strings compare by UTF-8 bytes, which is code-point order; a NULL key
    sorts after every other key.
    """
    return [F.col(score).desc()] + [F.col(k).asc_nulls_last() for k in _cols(key)]


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    score: str,
    key: str | Sequence[str],
    k: int = 10,
    rank_col: str = "rnk",
) -> DataFrame:
    """Keep the ``k`` best rows of each group, numbered 1..k without ties.

    Ties on ``score`` are broken by ``key`` ascending, so the cut at ``k`` is
    repeatable. Groups with fewer than ``k`` rows are returned whole.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*_cols(group)).orderBy(*rank_order(score, key))
    return (
        df.withColumn(rank_col, F.row_number().over(window).cast("int"))
        .where(F.col(rank_col) <= F.lit(k))
    )


def top_k(
    counts: DataFrame,
    key: str,
    score: str = "cnt",
    k: int | None = 10,
    order: str = "count",
    rank_col: str = "rnk",
) -> DataFrame:
    """Global ranking of ``counts``.

    ``order="count"`` ranks by score descending, then key ascending (NULL
    last). ``order="key"`` ranks by the key's text descending and ignores the
    score; NULL keys are left out. ``k=None`` returns every row as a sorted,
    unnumbered table.

    A global ``row_number`` window would move every row to one task; instead
    the top ``k`` rows are taken with ``orderBy().limit()``, which Spark runs
    as a per-task top-k followed by a merge of k rows per task.
    """
    if order == "count":
        ordering = rank_order(score, key)
        src = counts
    elif order == "key":
        ordering = [F.col(key).cast("string").desc()]
        src = counts.where(F.col(key).isNotNull())
    else:
        raise ValueError(f"unknown order {order!r}")
    if k is None:
        # A full ranking stays a distributed range-partitioned sort; numbering
        # every row would need one task, so no rank column is added.
        return src.orderBy(*ordering)
    top = src.orderBy(*ordering).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    window = Window.orderBy(*ordering)
    return top.withColumn(rank_col, F.row_number().over(window).cast("int"))


def pack(
    ranked: DataFrame,
    group: str,
    key: str,
    score: str = "cnt",
    rank_col: str = "rnk",
    out: str = "top",
) -> DataFrame:
    """Pack a per-group ranking into one ordered list per group.

    Each list holds ``struct(rnk, key, score)`` in rank order. The input must
    already be cut to ``k`` rows per group, which bounds every list.
    """
    entry = F.struct(
        F.col(rank_col).alias(rank_col), F.col(key).alias(key), F.col(score).alias(score)
    )
    return ranked.groupBy(group).agg(F.array_sort(F.collect_list(entry)).alias(out))


def head(df: DataFrame, n: int, by: str | Sequence[str]) -> DataFrame:
    """First ``n`` rows in a repeatable order (``by`` ascending, NULL last)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in _cols(by)]).limit(n)
