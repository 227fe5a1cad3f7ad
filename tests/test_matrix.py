"""Matrix products: expected SQL, hand-made cases, NumPy as a brute-force check."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import assert_matches_sql, rows_of
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import matrix as mx
from quarry.plans import matrix_jobs as MJ
from quarry.sources.tables import local_frame


@pytest.mark.parametrize("query,sql", [
    (MJ.matrix_product_sparse, MJ.SPARSE_PRODUCT_SQL),
    (MJ.matrix_product_dense, MJ.DENSE_PRODUCT_SQL),
    (MJ.matrix_square, MJ.SQUARE_PRODUCT_SQL),
], ids=["sparse", "dense", "square"])
def test_matches_expected_sql_on_odd_rows(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


def _cells(spark, dense):
    rows = [(i + 1, j + 1, int(v)) for i, row in enumerate(dense) for j, v in enumerate(row) if v != 0]
    return spark.createDataFrame(rows, "i int, j int, v bigint")


def _dense(spark, m, n, shape):
    return mx.multiply(_cells(spark, m), _cells(spark, n), [], local_frame(spark, [shape], "n_rows int, n_cols int"))


def test_dense_product(spark):
    got = rows_of(_dense(spark, [[1, 2], [3, 4]], [[5, 6], [7, 8]], (2, 2)))
    assert got == [(1, 1, 19), (1, 2, 22), (2, 1, 43), (2, 2, 50)]


def test_self_product(spark):
    m = _cells(spark, [[1, 2], [3, 4]])
    assert rows_of(mx.multiply(m, m)) == [(1, 1, 7), (1, 2, 10), (2, 1, 15), (2, 2, 22)]


def test_sparse_and_dense_with_empty_cells(spark):
    m, n = [[2, 0], [0, 0]], [[3, 0], [0, 0]]
    assert rows_of(mx.multiply(_cells(spark, m), _cells(spark, n))) == [(1, 1, 6)]
    assert rows_of(_dense(spark, m, n, (2, 2))) == [(1, 1, 6), (1, 2, 0), (2, 1, 0), (2, 2, 0)]


def test_no_wrap_at_32_bits(spark):
    assert rows_of(mx.multiply(_cells(spark, [[65536]]), _cells(spark, [[65536]]))) == [(1, 1, 4294967296)]


def test_repeated_cells_add_up(spark):
    m = spark.createDataFrame([(1, 1, 2), (1, 1, 3)], "i int, j int, v bigint")
    n = spark.createDataFrame([(1, 1, 10)], "i int, j int, v bigint")
    assert rows_of(mx.multiply(m, n)) == [(1, 1, 50)]


def test_overflow_fails_instead_of_wrapping(spark):
    big = 2**62
    m = spark.createDataFrame([(1, 1, big), (1, 2, big)], "i int, j int, v bigint")
    n = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "i int, j int, v bigint")
    with pytest.raises(Exception):
        mx.multiply(m, n).collect()


def test_products_beyond_64_bits_may_cancel(spark):
    big = 2**62
    assert rows_of(mx.multiply(_cells(spark, [[big, big, 1]]), _cells(spark, [[big], [-big], [7]]))) == [(1, 1, 7)]


def test_a_large_grid_is_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(mx, "TASK_CELLS", 100)
    grid = mx._grid(local_frame(spark, [(60, 60)], "n_rows int, n_cols int"), [])
    sizes = [r["count"] for r in grid.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 3600 and len(sizes) > 8


def test_copies_of_blocks_are_shuffled_once(spark):
    plan = mx.multiply(_cells(spark, [[1, 2]]), _cells(spark, [[3], [4]]))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan[plan.index("SortMergeJoin"):].splitlines() if "Exchange hashpartitioning" in line]
    assert "REPARTITION_BY_NUM" in shuffles[0] and sum("REPARTITION_BY_NUM" in line for line in shuffles) == 2


def test_zeros_of_the_grid_are_not_shuffled(spark):
    plan = _dense(spark, [[1, 2]], [[3], [4]], (1, 1))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Union")]


def test_dense_rows_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(mx, "SIDE", 3)
    got = rows_of(_dense(spark, [[2], [0]], [[0, 1, 0, 0, 0, 0, 5, 0]], (2, 8)))
    assert got == [(i, k, {(1, 2): 2, (1, 7): 10}.get((i, k), 0)) for i in (1, 2) for k in range(1, 9)]


def test_a_grid_of_unknown_width_has_no_cells(spark):
    shapes = spark.createDataFrame([("a", 2, None), ("b", 1, 2)], "tag string, n_rows int, n_cols int")
    assert rows_of(mx._grid(shapes, ["tag"]).select("tag", "i", "k", "p")) == [("b", 1, 1, 0), ("b", 1, 2, 0)]


def test_long_strips_of_blocks_are_cut_and_copied(spark, monkeypatch):
    monkeypatch.setattr(mx, "SIDE", 3)
    monkeypatch.setattr(mx, "STRIP", 2)
    column = spark.range(1, 41).selectExpr("int(id) AS i", "1 AS j", "id AS v")
    row = spark.range(1, 31).selectExpr("1 AS i", "int(id) AS j", "id AS v")
    product = mx.multiply(column, row)
    assert {(r["i"], r["k"]): r["v"] for r in product.collect()} == {(i, k): i * k for i in range(1, 41) for k in range(1, 31)}


@settings(max_examples=50, deadline=None)
@given(st.integers(0, 999), st.sampled_from([3, 2**20, 2**33, 2**62]))
def test_block_products_are_exact(seed, size):
    random = np.random.default_rng(seed)
    cells = [np.unravel_index(random.choice(48, 20, replace=False), (6, 8)) for _ in range(2)]
    a, b = (random.integers(-size, size, 20) for _ in range(2))
    left, right = np.zeros((6, 8), object), np.zeros((8, 6), object)
    left[cells[0]], right[cells[1][::-1]] = a.tolist(), b.tolist()
    found = mx.block_product((*cells[0], a), (*cells[1][::-1], b))
    got = {(i, k): (int(high) << 32) + low if p is None else p for i, k, p, high, low in zip(*(found[c].to_pylist() for c in ("i", "k", "p", "high", "low")), strict=True)}
    assert got == {(i, k): v for (i, k), v in np.ndenumerate(left @ right) if v}


def test_a_tag_with_two_fitting_pairs_fails(spark):
    cells = [("M1_2_2", 1, 1, 1), ("M1_3_2", 1, 1, 1), ("N1_2_2", 1, 1, 1)]
    with pytest.raises(Exception, match="several matrix pairs"):
        mx.product_pairs(mx.with_shape(spark.createDataFrame(cells, "matrix string, i int, j int, v bigint")))


def test_cancelling_products_are_left_out_of_the_sparse_result(spark):
    m = _cells(spark, [[1, 1]])
    n = _cells(spark, [[1], [-1]])
    assert rows_of(mx.multiply(m, n)) == []


matrices = st.integers(1, 4).flatmap(
    lambda a: st.integers(1, 4).flatmap(
        lambda b: st.integers(1, 4).flatmap(
            lambda c: st.tuples(
                st.lists(st.lists(st.integers(-3, 3), min_size=b, max_size=b), min_size=a, max_size=a),
                st.lists(st.lists(st.integers(-3, 3), min_size=c, max_size=c), min_size=b, max_size=b),
            )
        )
    )
)


@settings(max_examples=10, deadline=None)
@given(pair=matrices)
def test_dense_product_equals_numpy(spark, pair):
    m, n = pair
    want = np.array(m, dtype=np.int64) @ np.array(n, dtype=np.int64)
    got = _dense(spark, m, n, (len(m), len(n[0]))).collect()
    assert len(got) == want.size
    for r in got:
        assert r["v"] == want[r["i"] - 1, r["k"] - 1]


def test_dense_job_writes_key_value_lines(spark, tiny_tables, workdir):
    out = f"{workdir}/dense"
    result = MJ.matrix_product_dense(spark, tiny_tables, output=out)
    lines = spark.read.text(f"{out}/text")
    assert lines.count() == result.count()
    first = result.orderBy("tag", "i", "k").first()
    assert lines.where(lines.value == f"{first['i']},{first['k']}\t{first['v']}").count() >= 1


def test_files_are_multiplied_by_name_and_may_be_empty(spark, workdir):
    lines = [("m/A_2_1", 1, "1,1\t3"), ("m/A_2_1", 2, "2,1\t-2"), ("m/A_2_1", 3, "5,1\t9"), ("m/Z_1_2", 1, "no cell")]
    right = [("m/B_1_2", 1, "1,2\t4"), ("m/Y_2_1", 1, "1,1\t4")]
    schema = "path string, line_no bigint, line string"
    pairs = spark.createDataFrame([("m/A_2_1", "m/B_1_2"), ("m/Z_1_2", "m/Y_2_1")], "path string, right_path string")
    made = MJ.multiply_files(spark.createDataFrame(lines, schema), spark.createDataFrame(right, schema), pairs, workdir)
    assert rows_of(made) == sorted([("m/A_2_1", 1, 1, 0), ("m/A_2_1", 1, 2, 12), ("m/A_2_1", 2, 1, 0), ("m/A_2_1", 2, 2, -8), ("m/Z_1_2", 1, 1, 0)])
