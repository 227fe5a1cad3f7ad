"""Vector expressions over ``array<double>`` columns.

Two families:

* element-wise helpers built on higher-order array functions, for columns
  of any length (``scale``, ``divide``, ``add``, ``is_valid``);
* distance expressions against a given vector (a centre or probe), with
  ``dim`` terms of plain arithmetic. Its elements are numbers or SQL text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid(features: Column, dim: int) -> Column:
    """Non-null, exactly ``dim`` elements, none NULL or NaN (never NULL).

    ``array_contains(v, NaN)`` is false only when no element is NaN (NaN
    equals NaN in Spark) and none is NULL (a NULL element makes it NULL),
    so one compact, code-generated test covers both.
    """
    no_bad = F.array_contains(features, F.lit(float("nan"))) == F.lit(False)
    return F.coalesce((F.size(features) == dim) & no_bad, F.lit(False))


def coordinates(features: Column, dim: int) -> list[Column]:
    """The first ``dim`` elements of a vector column, as separate columns."""
    return [F.get(features, d) for d in range(dim)]


def scale(v: Column, factor: float) -> Column:
    """Multiply every element by ``factor``; NULL and NaN elements stay so."""
    return F.transform(v, lambda x: x * F.lit(float(factor)))


def divide(v: Column, divisor: float) -> Column:
    """Divide every element by a non-zero ``divisor``."""
    if divisor == 0:
        raise ZeroDivisionError("vector divided by zero")
    return F.transform(v, lambda x: x / F.lit(float(divisor)))


def add(v: Column, w: Column) -> Column:
    """Element-wise sum. The empty vector is the identity; other length
    mismatches give NULL; a NULL operand gives NULL."""
    summed = F.zip_with(v, w, lambda x, y: x + y)
    return (
        F.when(v.isNull() | w.isNull(), F.lit(None))
        .when(F.size(v) == 0, w)
        .when(F.size(w) == 0, v)
        .when(F.size(v) != F.size(w), F.lit(None))
        .otherwise(summed)
    )


def element(v: Column, d: int) -> Column:
    """Element ``d`` (0-based)."""
    return F.get(v, d)


def double_sql(x: float | str) -> str:
    """SQL text of a double literal that parses back to exactly ``x``; text is taken as an expression."""
    return x if isinstance(x, str) else repr(float(x)).upper() + "D"


def array_sql(values: Sequence[float], kind: str) -> str:
    """SQL text of a constant array of numbers: one short expression, however many they are."""
    if not values:
        return f"cast(array() as array<{kind}>)"
    return f"cast(split('{','.join(map(repr, values))}', ',') as array<{kind}>)"


def element_sql(features: str, d: int) -> str:
    """SQL text of element ``d`` (0-based) of an array column; NULL if absent."""
    return f"get(`{features}`, {int(d)})"


def _coords_sql(v: str | Sequence[str], dim: int) -> list[str]:
    return [element_sql(v, d) for d in range(dim)] if isinstance(v, str) else list(v)


def squared_distance_sql(v: str | Sequence[str], point: Sequence[float]) -> str:
    """SQL text of the squared Euclidean distance from ``v`` to a literal point.

    ``v`` names an array column, or is a list of SQL coordinate expressions.
    Expressions with many literals are built as SQL text and parsed once,
    which plans far faster than assembling thousands of column objects.
    """
    coords = _coords_sql(v, len(point))
    terms = [f"({coords[d]} - {double_sql(c)}) * ({coords[d]} - {double_sql(c)})" for d, c in enumerate(point)]
    return " + ".join(terms) if terms else "0.0D"


def squared_distance_to(v: str | Sequence[str], point: Sequence[float]) -> Column:
    """Squared Euclidean distance from ``v`` to a literal point."""
    return F.expr(squared_distance_sql(v, point))


def euclidean_sql(v: str | Sequence[str], point: Sequence[float]) -> str:
    return f"sqrt({squared_distance_sql(v, point)})"


def euclidean_to(v: str | Sequence[str], point: Sequence[float]) -> Column:
    """Euclidean (not squared) distance from ``v`` to a literal point."""
    return F.expr(euclidean_sql(v, point))


def band(x: Column, width: float = 10.0) -> Column:
    """Band index ``floor(x / width)`` of a coordinate."""
    return F.floor(x / F.lit(float(width)))


def hamming_sql(v: str | Sequence[str], point: Sequence[float]) -> str:
    """SQL text of the number of positions where ``v`` differs from a literal point."""
    coords = _coords_sql(v, len(point))
    terms = [f"CASE WHEN {coords[d]} <> {double_sql(c)} THEN 1.0D ELSE 0.0D END" for d, c in enumerate(point)]
    return " + ".join(terms) if terms else "0.0D"


def hamming_to(v: str | Sequence[str], point: Sequence[float]) -> Column:
    """Number of positions where ``v`` differs from a literal point, as a double."""
    return F.expr(hamming_sql(v, point))


def euclidean(v: Column, w: Column) -> Column:
    """Euclidean distance between two vector columns of equal length."""
    sq = F.zip_with(v, w, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def hamming(v: Column, w: Column) -> Column:
    """Number of unequal positions of two vector columns, as a double."""
    neq = F.zip_with(v, w, lambda x, y: F.when(x != y, F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.aggregate(neq, F.lit(0.0), lambda acc, x: acc + x)
