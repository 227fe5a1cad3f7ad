"""Relational jobs: expected SQL, hand-made cases, set identities."""

from __future__ import annotations

import pytest
from helpers import assert_matches_sql, rows_of
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import relational as rel
from quarry.plans import relational_jobs as J

SQL_CASES = [
    ("select_equal", J.SELECT_AGE_EQUAL_30_SQL),
    ("select_less", J.SELECT_WEIGHT_BELOW_50_SQL),
    ("select_more", J.SELECT_AGE_ABOVE_60_SQL),
    ("select_name_less", J.SELECT_NAME_BEFORE_BO_SQL),
    ("project_distinct", J.DISTINCT_NAMES_SQL),
    ("project_without", J.WITHOUT_WEIGHT_SQL),
    ("natural_join", J.NATURAL_JOIN_R_SQL),
    ("set_union", J.UNION_R_S_SQL),
    ("set_intersection", J.INTERSECT_R_S_SQL),
    ("set_difference", J.DIFFERENCE_R_OTHERS_SQL),
    ("selected_join_projection", J.OVER_SIXTY_WITH_MEASUREMENTS_SQL),
    ("relation_text_scan_strict", J.RELATION_A_LINES_SQL),
    ("relation_b_text_scan", J.RELATION_B_LINES_SQL),
    ("relation_scan_with_provenance", J.RELATION_A_PROVENANCE_SQL),
    ("text_natural_join", J.TEXT_JOIN_SQL),
    ("text_relation_difference", J.TEXT_DIFFERENCE_SQL),
    ("delimited_text_export", J.DELIMITED_LINES_SQL),
    ("text_selection_job", J.OVER_EIGHTY_KILOS_SQL),
    ("relation_b_delimited_export", J.RELATION_B_DELIMITED_SQL),
    ("relation_change_report", J.CHANGES_R_TO_S_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_tables, name, sql):
    assert_matches_sql(getattr(J, name)(spark, odd_tables), odd_tables, sql)


def _rel(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, age int, weight double")


def _letters(spark, letters):
    return _rel(spark, [(ord(c), c, 20, 50.0) for c in letters])


def test_set_operations_on_repeated_rows(spark):
    r, s = _letters(spark, "aabbc"), _letters(spark, "bcd")
    assert sorted(x[1] for x in rows_of(rel.union(r, s))) == ["a", "b", "c", "d"]
    assert sorted(x[1] for x in rows_of(rel.intersect(r, s))) == ["b", "c"]
    assert sorted(x[1] for x in rows_of(rel.difference(r, s))) == ["a"]


def test_rows_sharing_an_id_are_different_rows(spark):
    r, s = _rel(spark, [(1, "ann", 20, 55.5)]), _rel(spark, [(1, "bo", 20, 55.5)])
    assert rows_of(rel.intersect(r, s)) == []
    assert len(rows_of(rel.union(r, s))) == 2


def test_nulls_compare_equal_in_set_operations(spark):
    r = _rel(spark, [(1, None, None, None), (2, "x", 3, 1.0)])
    s = _rel(spark, [(1, None, None, None)])
    assert rows_of(rel.intersect(r, s)) == [(1, None, None, None)]
    assert rows_of(rel.difference(r, s)) == [(2, "x", 3, 1.0)]


def test_selection_comparisons(spark):
    df = _rel(spark, [(1, "a", 19, 1.0), (2, "b", 20, 1.0), (3, "c", 20, 1.0), (4, "d", 21, 1.0), (5, "e", None, 1.0)])
    assert sorted(r[2] for r in rows_of(rel.select(df, "age", "equal", 20))) == [20, 20]
    assert sorted(r[2] for r in rows_of(rel.select(df, "age", "less", 20))) == [19]
    assert sorted(r[2] for r in rows_of(rel.select(df, "age", "more", "20"))) == [21]


def test_string_selection_uses_code_point_order(spark):
    df = _rel(spark, [(1, "ann", 1, 1.0), (2, "bo", 1, 1.0), (3, "cy", 1, 1.0), (4, "Zed", 1, 1.0),
                      (5, " bo", 1, 1.0), (6, "boa", 1, 1.0), (7, None, 1, 1.0)])
    got = sorted(r[1] for r in rows_of(rel.select(df, "name", "less", "bo")))
    assert got == [" bo", "Zed", "ann"]


def test_unknown_column_or_operator_is_rejected(spark):
    df = _rel(spark, [(1, "a", 1, 1.0)])
    with pytest.raises(ValueError):
        rel.select(df, "height", "equal", 1)
    with pytest.raises(ValueError):
        rel.select(df, "age", "between", 1)


def test_join_multiplies_repeated_keys_and_keeps_hyphens(spark):
    a = _rel(spark, [(1, "jo-an", 20, 55.5), (1, "jo-an", 20, 55.5), (2, "x", 1, 1.0)])
    b = spark.createDataFrame([(1, 0, 165.0), (1, 1, 170.0), (3, 0, 1.0)], "id bigint, gender int, height double")
    got = rel.natural_join(a, b, "id", J.JOIN_COLUMNS)
    assert got.columns == J.JOIN_COLUMNS
    rows = rows_of(got)
    assert len(rows) == 4 and {r[0] for r in rows} == {1}
    assert (1, "jo-an", 20, 0, 55.5, 165.0) in rows


def test_projection_without_keeps_duplicates(spark):
    df = _rel(spark, [(1, "a", 2, 1.0), (1, "a", 2, 3.0)])
    assert rows_of(rel.without(df, "weight")) == [(1, "a", 2), (1, "a", 2)]


def test_delimited_export_writes_one_folder_per_file(spark, tiny_tables, workdir):
    out = f"{workdir}/export"
    lines = J.delimited_text_export(spark, tiny_tables, output=out)
    written = spark.read.text(f"{out}/text")
    assert written.count() == lines.count()
    assert set(r[0] for r in written.select("file_name").distinct().collect()) == {"R", "S", "T"}


rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None]), st.integers(0, 2)), max_size=12
)


@settings(max_examples=15, deadline=None)
@given(r=rows_strategy, s=rows_strategy)
def test_set_identities_hold(spark, r, s):
    schema = "id bigint, name string, age int"
    dr, ds = spark.createDataFrame(r, schema), spark.createDataFrame(s, schema)
    union, inter = set(rows_of(rel.union(dr, ds))), set(rows_of(rel.intersect(dr, ds)))
    diff = set(rows_of(rel.difference(dr, ds)))
    assert union == set(r) | set(s)
    assert inter == set(r) & set(s)
    assert diff == set(r) - set(s)
