"""Sparse integer matrix products in coordinate form.

A matrix is a table of cells ``(i, j, v)`` (1-based; absent cells are 0). For
``P = M N`` the cells are packed into blocks, short in the outer index and long in
the inner one. Every block of M meets those of N with the same inner range in a join and
is multiplied whole, and the partial cells of the output are added up. So a busy inner
index costs one matrix product for each pair of blocks rather than a row for each
pair of cells, an output cell has few partial ones, and no pair has more
than a square of them. The number of tasks grows with that of the pairs.

Arithmetic is exact: values are multiplied in digits whose sums fit in a double,
sums are carried as two halves so they cannot wrap, and only a cell's final value
must fit in 64 bits, else the job fails.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.common import materialize
from quarry.session import scratch_dir

# Names "<letter><tag>_<rows>_<cols>", e.g. "M3_3000_4000".
MATRIX_NAME = r"^([A-Za-z])(.*)_([0-9]+)_([0-9]+)\z"

#: Rows of M and columns of N in a block, and how many times as many inner indices.
SIDE = 512
STRIP = 8
#: Output cells that a task makes at most, roughly.
TASK_CELLS = 1 << 20
#: Bits of a digit: the products of two, added up over a block, stay below 2**53.
DIGIT = 20

_TWO_32 = 4294967296
_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def with_shape(cells: DataFrame, name: str = "matrix") -> DataFrame:
    """Add ``letter``, ``tag``, ``n_rows`` and ``n_cols`` parsed from the name."""
    n = F.col(name)
    return cells.select(
        "*",
        F.regexp_extract(n, MATRIX_NAME, 1).alias("letter"),
        F.regexp_extract(n, MATRIX_NAME, 2).alias("tag"),
        F.regexp_extract(n, MATRIX_NAME, 3).try_cast("int").alias("n_rows"),
        F.regexp_extract(n, MATRIX_NAME, 4).try_cast("int").alias("n_cols"),
    )


def within_shape(cells: DataFrame) -> DataFrame:
    """Cells whose 1-based indices lie inside the shape named by their matrix.

    A cell outside the declared shape is not part of the matrix; it is left
    out, as the text scan rejects such lines.
    """
    return cells.where(
        F.col("i").between(F.lit(1), F.col("n_rows")) & F.col("j").between(F.lit(1), F.col("n_cols"))
    )


def combine_repeats(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up repeated cells of one position (exactly)."""
    return exact_sum(cells, list(keys), F.col("v"))


def exact_sum(df: DataFrame, keys: list[str], value: Column, large: tuple[str, str] | None = None) -> DataFrame:
    """Exact 64-bit sum ``v`` of ``value`` per key, failing instead of wrapping.

    Each value is split into its high and low 32-bit halves; both halves sum
    in 64 bits without overflow, and only the per-key totals are recombined
    in decimal arithmetic and range-checked. ``large`` names the halves of values
    beyond 64 bits, which stand in a row of their own.
    """
    halves = {"_hi": F.sum(F.shiftright(value, 32)), "_lo": F.sum(value.bitwiseAND(F.lit(_TWO_32 - 1)))}
    halves |= {f"_large{name}": F.sum(column) for name, column in zip(("_hi", "_lo"), large or (), strict=False)}
    sums = df.groupBy(*keys).agg(*(F.coalesce(total, F.lit(0)).alias(name) for name, total in halves.items()))
    hi, lo = (sum((F.col(name).cast("decimal(38,0)") for name in halves if name.endswith(half)), F.lit(0)).cast("decimal(38,0)") for half in ("_hi", "_lo"))
    total = F.try_add(F.try_multiply(hi, F.lit(_TWO_32)), lo)
    checked = F.when(
        total.between(F.lit(_LONG_MIN).cast("decimal(38,0)"), F.lit(_LONG_MAX).cast("decimal(38,0)")),
        total.cast("bigint"),
    ).otherwise(F.raise_error(F.lit("matrix sum leaves the 64-bit range")).cast("bigint"))
    # Most sums are small enough to be put together without decimals.
    small = F.col("_hi").between(-(1 << 30), 1 << 30) & (F.col("_lo") < 1 << 60)
    if large:
        small = small & (F.col("_large_hi") == 0) & (F.col("_large_lo") == 0)
    return sums.select(*keys, F.when(small, F.col("_hi") * _TWO_32 + F.col("_lo")).otherwise(checked).alias("v"))


def _digits(matrix: np.ndarray) -> list[np.ndarray]:
    """Signed digits of whole numbers, lowest first."""
    sign, rest, made = np.sign(matrix).astype(float), np.abs(matrix).view(np.uint64), []
    while rest.any():
        made.append(sign * (rest & np.uint64((1 << DIGIT) - 1)))
        rest = rest >> np.uint64(DIGIT)
    return made


def block_product(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> dict[str, pa.Array]:
    """Non-zero cells ``i``, ``k`` of the product of two blocks, given as rows, columns and values without repeats.

    A value is in ``p``, or beyond 64 bits in the halves ``high`` and ``low``. Rows,
    columns and inner indices that are absent take no room.
    """
    (i, left_inner, a), (right_inner, k, b) = left, right
    inner = np.intersect1d(left_inner, right_inner)
    mine, theirs = np.isin(left_inner, inner), np.isin(right_inner, inner)
    (rows, at_row), (columns, at_column) = (np.unique(x, return_inverse=True) for x in (i[mine], k[theirs]))
    m, n = np.zeros((len(rows), len(inner)), np.int64), np.zeros((len(inner), len(columns)), np.int64)
    m[at_row, np.searchsorted(inner, left_inner[mine])] = a[mine]
    n[np.searchsorted(inner, right_inner[theirs]), at_column] = b[theirs]
    # Wrapped sums are right wherever the rough ones show that the true value fits.
    total, rough, parts = np.zeros((len(rows), len(columns)), np.int64), np.zeros((len(rows), len(columns))), []
    for x, high in enumerate(_digits(m)):
        for y, low in enumerate(_digits(n)):
            shift, part = DIGIT * (x + y), high @ low
            parts.append((shift, part))
            rough += part * 2.0 ** shift
            if shift < 64:
                total += part.astype(np.int64) << shift
    large = np.abs(rough) >= 2.0 ** 62
    row, column = np.nonzero((total != 0) | large)
    beyond = large[row, column]
    exact = {place: sum(int(part[row[place], column[place]]) << shift for shift, part in parts) for place in np.flatnonzero(beyond)}
    return {
        "i": pa.array(rows[row], pa.int32()), "k": pa.array(columns[column], pa.int32()), "p": pa.array(total[row, column], mask=beyond),
        "high": pa.array([exact[x] >> 32 if x in exact else None for x in range(len(row))] if exact else pa.nulls(len(row)), pa.decimal128(38, 0)),
        "low": pa.array([exact[x] & (_TWO_32 - 1) if x in exact else None for x in range(len(row))] if exact else pa.nulls(len(row)), pa.int64()),
    }


def _places(outer: str, inner: str) -> list[Column]:
    """The ``_inner`` range and the ``_block`` of the outer index that a cell lies in."""
    return [F.floor((F.col(inner) - 1) / (SIDE * STRIP)).alias("_inner"), F.floor((F.col(outer) - 1) / SIDE).alias("_block")]


def _blocks(cells: DataFrame, g: list[str], outer: str, inner: str) -> DataFrame:
    """Cells packed by ``_inner`` range and ``_block`` of the ``outer`` index.

    ``_cells`` holds a list each of ``i``, ``j`` and ``v``. Lists of plain numbers in order take little room
    in the copies that are made of a block.
    """
    combined = combine_repeats(cells.select(*g, "i", "j", "v"), [*g, "i", "j"])
    return (combined.select(*g, *_places(outer, inner), F.struct("i", "j", "v").alias("_cell"))
            .groupBy(*g, "_inner", "_block").agg(F.sort_array(F.collect_list("_cell")).alias("_cells"))
            .select(*g, "_inner", "_block", F.struct("_cells.i", "_cells.j", "_cells.v").alias("_cells")))


def _tasks(spark: SparkSession, cells: int) -> int:
    """Number of tasks for so many output cells."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(cells) // TASK_CELLS))


def multiply(m: DataFrame, n: DataFrame, group: Sequence[str] = (), shape: DataFrame | None = None, dense: bool | None = None) -> DataFrame:
    """``P = M N`` per group, as cells ``(*group, i, k, v)``.

    ``m`` holds ``(*group, i, j, v)``, ``n`` holds ``(*group, i, j, v)`` with
    N's row index in ``i``. Repeated cells are added first. ``shape`` has one row
    per group with ``n_rows`` of M and ``n_cols`` of N; every cell of each product is
    then returned, zeros included. Without it, or with ``dense=False``, only cells with
    a non-zero value are.
    """
    spark = m.sparkSession
    g = [*group, "_all"]
    m, n = (x.withColumn("_all", F.lit(0)) for x in (m, n))

    def across(cells: DataFrame, outer: str, size: str) -> DataFrame:
        known = shape.select(*group, F.lit(0).alias("_all"), size) if shape else cells.groupBy(*g).agg(F.max(outer).alias(size))
        return known.select(*g, F.sequence(F.lit(0).cast("long"), F.floor((F.col(size) - 1) / SIDE)).alias("_others"))

    # Each block is copied to all blocks across, so that every pair is a piece of work of its own.
    rows, columns = across(m, "i", "n_rows"), across(n, "j", "n_cols")
    left = _blocks(m, g, "i", "j").join(columns, g).select(
        *g, "_inner", F.col("_block").alias("_rows"), F.explode("_others").alias("_columns"), F.col("_cells").alias("_left"))
    right = _blocks(n, g, "j", "i").join(rows, g).select(
        *g, "_inner", F.explode("_others").alias("_rows"), F.col("_block").alias("_columns"), F.col("_cells").alias("_right"))
    # The constant is left out: the join has no such key, and would have the blocks dealt out a second time.
    meet = [*group, "_inner", "_rows", "_columns"]
    # The work lies in the blocks, which are few: they are dealt out by key and not by size.
    expected = m.select(*g, *_places("i", "j")).distinct().join(columns, g).agg(F.sum(F.size("_others"))).first()[0] or 0
    parts = _tasks(spark, expected * SIDE * SIDE)
    pairs = left.repartition(parts, *meet).join(right.repartition(parts, *meet), meet).select(*group, "_left", "_right")

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [[x.values.to_numpy() for x in batch.column(c)[row].values()] for c in ("_left", "_right")]
                found = block_product(*sides)
                size = len(found["i"])
                yield pa.RecordBatch.from_pydict({**{c: pa.repeat(batch.column(c)[row], size) for c in group}, **found})

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in m.select(*group).schema]
    products = pairs.mapInArrow(run, ", ".join([*kinds, "i int, k int, p long, high decimal(38,0), low long"]))
    keys = [*group, "i", "k"]
    if shape is None or dense is False:
        return exact_sum(products, keys, F.col("p"), ("high", "low")).where("v <> 0")
    # Every cell of the grid enters the same aggregation as a zero term, so the dense result needs no join
    # against the sparse one. Zeros are made in the task that gets the products of their place, and don't travel.
    place, tasks = [*group, "i", "_columns"], _grid_tasks(shape)
    dealt = products.withColumn("_columns", F.floor((F.col("k") - 1) / SIDE)).repartition(tasks, *place)
    terms = dealt.unionByName(_grid(shape, list(group), tasks), allowMissingColumns=True)
    return exact_sum(terms, [*place, "k"], F.col("p"), ("high", "low")).select(*keys, "v")


def _grid_tasks(shapes: DataFrame) -> int:
    """Number of tasks for all cells of the products' shapes."""
    size = shapes.agg(F.sum(F.col("n_rows").cast("double") * F.col("n_cols"))).first()[0] or 0
    return _tasks(shapes.sparkSession, size)


def _grid(shapes: DataFrame, g: list[str], tasks: int | None = None) -> DataFrame:
    """Zero terms for every cell ``(i, k)`` of each product's shape, and the block ``_columns`` that ``k`` lies in.

    Rows of the grid, cut at the blocks, are spread over tasks before their cells are
    generated, so no single task produces a whole large grid or a very long row.
    """
    rows = shapes.where("n_cols is not null").select(*g, F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))).alias("i"), "n_cols")
    last = F.floor(F.greatest(F.col("n_cols") - 1, F.lit(0)) / SIDE)
    pieces = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_columns"))
    # With a given number, adaptive execution does not put the short pieces together before they grow.
    spread = pieces.repartition(tasks or _grid_tasks(shapes), *g, "i", "_columns")
    start = F.col("_columns") * SIDE
    cells = F.sequence((start + 1).cast("int"), F.least(start + SIDE, "n_cols").cast("int"))
    return spread.select(*g, "i", "_columns", F.explode(cells).alias("k"), F.lit(0).cast("bigint").alias("p"))


def cells_of(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Cells of the matrices in ``names`` that lie inside their shape, with the columns of ``names``."""
    return within_shape(cells.join(names, "matrix"))


def product_pairs(cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split cells into left (``M``) and right (``N``) operands per tag.

    Returns ``(m, n, shapes)``: the cells of every tag that has both an
    ``M<tag>`` and an ``N<tag>`` with equal inner size, and one row per such
    tag with the product's shape (``n_rows`` of M, ``n_cols`` of N). The job
    fails if a tag has more than one fitting pair.
    """
    names = with_shape(cells.select("matrix").distinct())
    lefts = names.where(F.col("letter") == "M").select("tag", F.col("matrix").alias("m_name"), "n_rows", F.col("n_cols").alias("inner"))
    rights = names.where(F.col("letter") == "N").select("tag", F.col("matrix").alias("n_name"), F.col("n_rows").alias("inner"), "n_cols")
    fitting = lefts.join(rights, ["tag", "inner"]).groupBy("tag").agg(
        F.count("*").alias("found"), *[F.min(c).alias(c) for c in ("m_name", "n_name", "n_rows", "n_cols", "inner")])
    only = F.when(F.col("found") == 1, F.col("m_name")).otherwise(F.raise_error(F.concat(F.lit("several matrix pairs fit tag "), F.col("tag"))))
    pairs = materialize(fitting.select("tag", only.alias("m_name"), "n_name", "n_rows", "n_cols", "inner"),
                        scratch_dir(cells.sparkSession, "matrix-pairs"))
    m = cells_of(cells, pairs.select("tag", F.col("m_name").alias("matrix"), "n_rows", F.col("inner").alias("n_cols")))
    n = cells_of(cells, pairs.select("tag", F.col("n_name").alias("matrix"), F.col("inner").alias("n_rows"), "n_cols"))
    return m, n, pairs.select("tag", "n_rows", "n_cols")
