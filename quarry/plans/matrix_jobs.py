"""Matrix jobs over the ``matrix_cells`` table and raw matrix text files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import matrix as mx
from quarry.plans.common import log, materialize, output_or_scratch, save_parsed
from quarry.session import scratch_dir
from quarry.sources import sinks
from quarry.sources.tables import local_frame, read_table
from quarry.sources.text import base_name, lines_under, parse_matrix, read_lines

# Expected results as SQL (DuckDB dialect): non-zero cells of M<t> x N<t> per tag.
SPARSE_PRODUCT_SQL = """
WITH cells AS (
  SELECT regexp_extract(matrix, '^([A-Za-z])(.*)_([0-9]+)_([0-9]+)$', 1) AS letter,
         regexp_extract(matrix, '^([A-Za-z])(.*)_([0-9]+)_([0-9]+)$', 2) AS tag,
         CAST(regexp_extract(matrix, '^([A-Za-z])(.*)_([0-9]+)_([0-9]+)$', 3) AS INTEGER) AS n_rows,
         CAST(regexp_extract(matrix, '^([A-Za-z])(.*)_([0-9]+)_([0-9]+)$', 4) AS INTEGER) AS n_cols,
         i, j, v
  FROM matrix_cells),
shaped AS (SELECT * FROM cells WHERE i BETWEEN 1 AND n_rows AND j BETWEEN 1 AND n_cols),
m AS (SELECT tag, n_cols AS inner_size, i, j, CAST(sum(v) AS HUGEINT) AS v FROM shaped
      WHERE letter = 'M' GROUP BY ALL),
n AS (SELECT tag, n_rows AS inner_size, i, j, CAST(sum(v) AS HUGEINT) AS v FROM shaped
      WHERE letter = 'N' GROUP BY ALL)
SELECT m.tag, CAST(m.i AS INTEGER) AS i, CAST(n.j AS INTEGER) AS k, CAST(sum(m.v * n.v) AS BIGINT) AS v
FROM m JOIN n ON m.tag = n.tag AND m.inner_size = n.inner_size AND m.j = n.i
GROUP BY m.tag, m.i, n.j HAVING sum(m.v * n.v) <> 0
"""

SQUARE_PRODUCT_SQL = """
WITH q AS (SELECT matrix, i, j, CAST(sum(v) AS HUGEINT) AS v FROM matrix_cells
           WHERE regexp_full_match(matrix, 'Q.*_([0-9]+)_([0-9]+)')
             AND regexp_extract(matrix, '_([0-9]+)_([0-9]+)$', 1)
               = regexp_extract(matrix, '_([0-9]+)_([0-9]+)$', 2)
             AND i BETWEEN 1 AND CAST(regexp_extract(matrix, '_([0-9]+)_([0-9]+)$', 1) AS INTEGER)
             AND j BETWEEN 1 AND CAST(regexp_extract(matrix, '_([0-9]+)_([0-9]+)$', 2) AS INTEGER)
           GROUP BY ALL)
SELECT a.matrix, CAST(a.i AS INTEGER) AS i, CAST(b.j AS INTEGER) AS k, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM q a JOIN q b ON a.matrix = b.matrix AND a.j = b.i
GROUP BY a.matrix, a.i, b.j HAVING sum(a.v * b.v) <> 0
"""

MATRIX_LINES_SQL = r"""
WITH l AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS matrix, line_no,
                  regexp_replace(line, '\r$', '') AS c
           FROM text_files WHERE starts_with(path, 'matrices/')),
p AS (SELECT matrix, line_no,
             TRY_CAST(regexp_extract(matrix, '^(.*)_([0-9]+)_([0-9]+)$', 2) AS INTEGER) AS n_rows,
             TRY_CAST(regexp_extract(matrix, '^(.*)_([0-9]+)_([0-9]+)$', 3) AS INTEGER) AS n_cols,
             regexp_full_match(c, '([0-9]+),([0-9]+)\t(-?[0-9]+)') AS ok,
             TRY_CAST(regexp_extract(c, '^([0-9]+),([0-9]+)\t(-?[0-9]+)$', 1) AS INTEGER) AS i,
             TRY_CAST(regexp_extract(c, '^([0-9]+),([0-9]+)\t(-?[0-9]+)$', 2) AS INTEGER) AS j,
             TRY_CAST(regexp_extract(c, '^([0-9]+),([0-9]+)\t(-?[0-9]+)$', 3) AS BIGINT) AS v
      FROM l)
SELECT matrix, line_no, n_rows, n_cols, i, j, v FROM p
WHERE ok AND i BETWEEN 1 AND n_rows AND j BETWEEN 1 AND n_cols AND v IS NOT NULL
"""

DENSE_PRODUCT_SQL = f"""
WITH names AS (
  SELECT DISTINCT matrix,
         regexp_extract(matrix, '^([A-Za-z])(.*)_([0-9]+)_([0-9]+)$', 1) AS letter,
         regexp_extract(matrix, '^([A-Za-z])(.*)_([0-9]+)_([0-9]+)$', 2) AS tag,
         CAST(regexp_extract(matrix, '^([A-Za-z])(.*)_([0-9]+)_([0-9]+)$', 3) AS INTEGER) AS n_rows,
         CAST(regexp_extract(matrix, '^([A-Za-z])(.*)_([0-9]+)_([0-9]+)$', 4) AS INTEGER) AS n_cols
  FROM matrix_cells),
shapes AS (SELECT m.tag, m.n_rows, n.n_cols FROM names m JOIN names n
           ON m.letter = 'M' AND n.letter = 'N' AND m.tag = n.tag AND m.n_cols = n.n_rows),
grid AS (SELECT tag, CAST(i AS INTEGER) AS i, CAST(k AS INTEGER) AS k FROM shapes,
         range(1, n_rows + 1) r(i), range(1, n_cols + 1) c(k)),
sparse AS ({SPARSE_PRODUCT_SQL})
SELECT g.tag, g.i, g.k, coalesce(s.v, 0) AS v
FROM grid g LEFT JOIN sparse s ON g.tag = s.tag AND g.i = s.i AND g.k = s.k
"""


def tag_products(cells: DataFrame, dense: bool) -> DataFrame:
    """``M<t> x N<t>`` for every tag with a matching pair: ``(tag, i, k, v)``."""
    m, n, shapes = mx.product_pairs(cells)
    return mx.multiply(m, n, ["tag"], shapes, dense).select(
        "tag", F.col("i").cast("int"), F.col("k").cast("int"), "v"
    )


def shape_of(name: str) -> tuple[int, int]:
    """Rows and columns from a matrix's name."""
    found = re.fullmatch(r".*_([0-9]+)_([0-9]+)", name, re.DOTALL)
    if not found:
        raise ValueError(f"no shape in the name {name!r}")
    return int(found[1]), int(found[2])


def multiply_files(left: DataFrame, right: DataFrame, pairs: DataFrame, output: str) -> DataFrame:
    """Multiply pairs of matrix files: every cell ``(path, i, k, v)``, zeros included, for each left ``path``.

    ``left`` and ``right`` hold lines (``path``, ``line_no``, ``line``), ``pairs`` the ``path`` of each
    left file, once, and the ``right_path`` to multiply it by. Shapes come from the file
    names; the job fails if inner sizes differ. Malformed lines are kept under ``output``, and
    the cells are written there as ``i,k<TAB>v`` lines, in a folder per left path.
    """
    def cells(lines: DataFrame, side: str) -> DataFrame:
        stored = save_parsed(parse_matrix(lines), f"{output}/{side}", f"{side} matrix scan").flagged
        return stored.where("is_valid").select(F.col("_src_path").alias("path"), "i", "j", "v")

    def size(path: str, place: int) -> Column:
        return F.regexp_extract(path, r"_([0-9]+)_([0-9]+)\z", place).cast("int")

    fits = F.assert_true(size("path", 2) == size("right_path", 1), F.concat(F.lit("inner sizes differ for "), "path"))
    shapes = materialize(pairs.select("path", "right_path", size("path", 1).alias("n_rows"), size("right_path", 2).alias("n_cols"), fits.alias("fits")),
                         f"{output}/pairs").drop("fits")
    names = shapes.select(F.col("path").alias("left_path"), F.col("right_path").alias("path"))
    n = cells(right, "right").join(names, "path").select(F.col("left_path").alias("path"), "i", "j", "v")
    saved = materialize(mx.multiply(cells(left, "left"), n, ["path"], shapes), f"{output}/table")
    sinks.write_lines(sinks.key_value_line(saved, ["i", "k"], "v").select("path", "line"), f"{output}/text", partition_by="path")
    return saved


def run_matrix_product(
    spark: SparkSession, cells_path: str, left: str, right: str, output: str, dense: bool = True,
    source: str = "parquet",
) -> DataFrame:
    """Multiply two named matrices of a cell table; write ``i,k<TAB>v`` lines.

    The names carry the shapes (``<name>_<rows>_<cols>``); the inner sizes
    must agree. A matrix without cells is all zeros. With ``source="text"`` the cells come from text files of these
    names, and malformed lines are kept under ``output/cells``.
    """
    rows, inner, right_inner, columns = (*shape_of(left), *shape_of(right))
    if inner != right_inner:
        raise ValueError(f"inner sizes differ: {left!r} x {right!r}")
    if source == "text":
        named = read_lines(spark, cells_path).where(base_name(F.col("path")).isin(left, right))
        table = save_parsed(parse_matrix(named), f"{output}/cells", "matrix scan").valid.select("matrix", "i", "j", "v")
    else:
        table = spark.read.parquet(cells_path)
    m, n = (mx.within_shape(mx.with_shape(table.where(F.col("matrix") == name))) for name in (left, right))
    shape = local_frame(spark, [(rows, columns)], "n_rows int, n_cols int")
    product = mx.multiply(m, n, [], shape, dense)
    saved = materialize(product, f"{output}/table")
    sinks.write_lines(sinks.key_value_line(saved, ["i", "k"], "v"), f"{output}/text")
    return saved


def matrix_product_dense(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every cell (zeros included) of ``M<t> x N<t>`` for each tag, saved as text."""
    out = output_or_scratch(spark, output, "matrix-dense")
    saved = materialize(tag_products(read_table(spark, tables, "matrix_cells"), dense=True), f"{out}/table")
    lines = sinks.key_value_line(saved, ["i", "k"], "v")
    sinks.write_lines(lines.select("tag", "line"), f"{out}/text", partition_by="tag")
    log.info("dense products written to %s", out)
    return saved


def matrix_product_sparse(spark: SparkSession, tables: str) -> DataFrame:
    """Non-zero cells of ``M<t> x N<t>`` for each tag."""
    return tag_products(read_table(spark, tables, "matrix_cells"), dense=False)


def matrix_square(spark: SparkSession, tables: str) -> DataFrame:
    """Non-zero cells of ``Q Q`` for each square matrix named ``Q<t>_<n>_<n>``."""
    table = read_table(spark, tables, "matrix_cells")
    names = mx.with_shape(table.select("matrix").distinct()).where((F.col("letter") == "Q") & (F.col("n_rows") == F.col("n_cols")))
    shapes = materialize(names.select("matrix", "n_rows", "n_cols"), scratch_dir(spark, "square-matrices"))
    cells = mx.cells_of(table, shapes)
    return mx.multiply(cells, cells, ["matrix"], shapes, dense=False).select(
        "matrix", F.col("i").cast("int"), F.col("k").cast("int"), "v"
    )


def matrix_text_scan(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Cells parsed from raw ``matrices/`` text files; malformed lines quarantined."""
    out = output_or_scratch(spark, output, "matrix-scan")
    parsed = parse_matrix(lines_under(read_table(spark, tables, "text_files"), "matrices/"))
    return save_parsed(parsed, out, "matrix scan").valid
