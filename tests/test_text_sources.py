"""Raw text parsers and sinks: hand-made odd lines, expected SQL, round trips."""

from __future__ import annotations

import os

import pytest
from helpers import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from quarry.functions.text import double_text
from quarry.plans import classify_jobs, cluster_jobs, ingest_jobs, matrix_jobs
from quarry.sources import text as T
from quarry.sources.tables import LOG_FIELDS

BOM = "\ufeff"


def _lines(spark, path, lines):
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string"
    )


SQL_CASES = [
    (ingest_jobs.behaviour_log_ingest, ingest_jobs.VALID_LOG_LINES_SQL),
    (ingest_jobs.province_top_bought_from_text, ingest_jobs.TOP_BOUGHT_FROM_TEXT_SQL),
    (ingest_jobs.whole_file_scan, ingest_jobs.WHOLE_FILES_SQL),
    (matrix_jobs.matrix_text_scan, matrix_jobs.MATRIX_LINES_SQL),
    (cluster_jobs.point_text_scan, cluster_jobs.POINT_LINES_SQL),
    (classify_jobs.header_csv_scan, classify_jobs.EXAMPLE_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


def test_log_lines(spark):
    good = "1,2,3,4,5,11,11,2,6,1,东兴省"
    lines = [
        good,
        BOM + good + "\r",  # byte-order mark and carriage return are dropped
        "1,2,3,4,5,11,11,2,6,,西原市",  # empty gender is allowed
        "",  # blank
        "1,2,3,4,5,11,11,2,6,1",  # a field short
        good + ",",  # trailing comma makes twelve fields
        " 1,2,3,4,5,11,11,2,6,1,P",  # leading space
        "1,2x,3,4,5,11,11,2,6,1,P",  # letter in a number
        "1,2,3,4,5,11,11,2,,1,P",  # empty age range
        "1,2,3,4,5,11,11,2,6,1,",  # empty province
        "#" + "x" * 500,  # junk
    ]
    parsed = T.parse_log(_lines(spark, "logs/a.csv", lines))
    valid = {r["line_no"]: r for r in parsed.valid.collect()}
    assert sorted(valid) == [1, 2, 3]
    assert valid[2]["province"] == "东兴省" and valid[2]["user_id"] == "1"
    assert valid[3]["gender"] == ""
    assert parsed.valid.columns == ["path", "line_no", *LOG_FIELDS]
    rejected = parsed.rejected.collect()
    assert len(rejected) == len(lines) - 3
    assert all(r["reason"] for r in rejected)


def test_relation_lines(spark):
    lines = [
        BOM + "843,oldaka,35,75.9",
        "687,pamo,21,62.5\r",
        "58,gudael-da,20,48.0",
        "-3,,40,-12.5",  # empty name and negative numbers
        "45l,ioliel,26,52.0",
        "  184,xucyfa,47,50.0",
        "300,linya,75",
        "697,linya,88,72.8,",
        "1,a,99999999999,1.0",  # age outside 32 bits
        "99999999999999999999,a,1,1.0",  # id outside 64 bits
        "1,a,1,1.",
        "",
    ]
    rows = rows_of(T.parse_relation_a(_lines(spark, "relations/A-1.txt", lines)).valid)
    assert rows == [
        ("relations/A-1.txt", 1, 843, "oldaka", 35, 75.9),
        ("relations/A-1.txt", 2, 687, "pamo", 21, 62.5),
        ("relations/A-1.txt", 3, 58, "gudael-da", 20, 48.0),
        ("relations/A-1.txt", 4, -3, "", 40, -12.5),
    ]


def test_relation_b_lines(spark):
    lines = ["1,0,165.0", "2,1,170", "3,x,1.0", "4,1", "5,1,1.0,"]
    got = rows_of(T.parse_relation_b(_lines(spark, "relations/B-1.txt", lines)).valid)
    assert [r[2:] for r in got] == [(1, 0, 165.0), (2, 1, 170.0)]


def test_matrix_lines(spark):
    lines = ["1,3\t7", "2,2\t-4\r", "3,1\t5", "1,4\t1", "0,1\t1", "1,1\t", "a,1\t2", "1,1\t99999999999999999999"]
    got = rows_of(T.parse_matrix(_lines(spark, "matrices/M7_2_3", lines)).valid)
    assert got == [("M7_2_3", 1, 2, 3, 1, 3, 7), ("M7_2_3", 2, 2, 3, 2, 2, -4)]


def test_point_lines(spark):
    lines = ["1,2,", "3.5,-4\r", "1,,2", "1 ,2", "", ",", "x"]
    got = rows_of(T.parse_points(_lines(spark, "points/p.txt", lines)).valid)
    assert got == [("points/p.txt", 1, (1.0, 2.0)), ("points/p.txt", 2, (3.5, -4.0))]


def test_example_lines_skip_every_header(spark):
    header = "user_id,age_range,gender,merchant_id,label"
    lines = [BOM + header, "1,2,0,300,1", header, "2,3,1,301,0\r", "3,-1,0,1,0", "4,1,1,1"]
    got = rows_of(T.parse_examples(_lines(spark, "examples/t.csv", lines)).valid)
    assert got == [("examples/t.csv", 2, 1, 2, 0, 300, 1), ("examples/t.csv", 4, 2, 3, 1, 301, 0)]


def test_whole_files_join_lines_in_order(spark):
    df = spark.createDataFrame(
        [("a", 2, "y\r"), ("a", 1, BOM + "x"), ("b", 1, "")], "path string, line_no bigint, line string"
    )
    got = {r["path"]: (r["n_bytes"], bytes(r["content"])) for r in T.whole_files(df).collect()}
    assert got["a"] == (len((BOM + "x\ny\r\n").encode()), (BOM + "x\ny\r\n").encode())
    assert got["b"] == (1, b"\n")


def test_line_numbers_survive_file_splits(spark, workdir):
    folder = os.path.join(workdir, "big")
    os.makedirs(folder)
    expected = []
    for f in range(3):
        lines = [f"{f},{i}," + "x" * (i % 7) + ("\r" if i % 11 == 0 else "") for i in range(4000)]
        with open(os.path.join(folder, f"part-{f}.txt"), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        expected += [(f"part-{f}.txt", i + 1, line) for i, line in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = [(os.path.basename(r["path"]), r["line_no"], r["line"]) for r in T.read_lines(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == sorted(expected)


def test_reading_real_files_keeps_line_numbers(spark, workdir):
    folder = os.path.join(workdir, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("1,2,3,4,5,11,11,2,6,1,P\nbroken\n1,9,3,4,5,11,11,0,6,1,Q\n")
    lines = T.read_lines(spark, folder)
    assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [
        (1, "1,2,3,4,5,11,11,2,6,1,P"), (2, "broken"), (3, "1,9,3,4,5,11,11,0,6,1,Q")]
    ranked = ingest_jobs.run_top_bought_from_text(spark, folder, os.path.join(workdir, "out"))
    assert rows_of(ranked) == [("P", "2", 1, 1)]


@pytest.mark.parametrize("value,text", [
    (70.0, "70.0"), (66.3, "66.3"), (-12.0, "-12.0"), (1e7, "10000000.0"), (1.5e-4, "0.00015"),
    (123456789.125, "123456789.125"), (-2.5e-10, "-0.00000000025"), (0.001, "0.001"),
])
def test_double_text_is_plain_and_reads_back(spark, value, text):
    got = spark.range(1).select(double_text(F.lit(value)).alias("t")).first()["t"]
    assert got == text
    assert float(got) == value


def test_delimited_lines_read_back_unchanged(spark, workdir):
    from quarry.plans import relational_jobs as J

    rows = [(1, "ann", 20, 55.5), (-2, "jo-an", 31, -12.0), (3, "Zoë 李", 40, 1e7), (4, " pad ", 0, 0.00015)]
    df = spark.createDataFrame(rows, "id bigint, name string, age int, weight double")
    out = os.path.join(workdir, "rel")
    J.write_rows(df, out, J.A_COLUMNS)
    back = T.parse_relation_a(T.read_lines(spark, f"{out}/text")).valid.select(*J.A_COLUMNS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_rankings_do_not_depend_on_partitioning(spark, small_tables):
    from quarry.plans import ranking_jobs as R

    log = R._table_log(spark, small_tables)
    base = rows_of(R.top_bought(log))
    assert rows_of(R.top_bought(log.repartition(13))) == base
    assert rows_of(R.top_bought(log.coalesce(1))) == base


def test_only_one_trailing_carriage_return_is_dropped(spark):
    rel = T.parse_relation_a(_lines(spark, "relations/A-1.txt", ["1,a,2,3.5\r", "2,b,2,3.5\r\r"])).valid
    assert [r["line_no"] for r in rel.collect()] == [1]
    log = T.parse_log(_lines(spark, "logs/a.csv", ["1,2,3,4,5,11,11,2,6,1,P\r\r"])).valid.first()
    assert log["province"] == "P\r"


def test_relation_files_with_provenance_and_strict_mode(spark, workdir):
    folder = os.path.join(workdir, "relations")
    os.makedirs(folder)
    for name, body in {"R": "1,ann,20,55.5\n2,bo,30,60.0\n", "S": "2,bo,30,60.0\n"}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    rows = T.read_relation_a(spark, folder, strict=True)
    assert sorted((r["file_name"], r["id"]) for r in rows.collect()) == [("R", 1), ("R", 2), ("S", 2)]
    # A made-up broken line for the test.
    with open(os.path.join(folder, "T"), "w", encoding="utf-8") as f:
        f.write("3,cy,4x,1.0\n")
    assert T.read_relation_a(spark, folder).count() == 3
    with pytest.raises(ValueError):
        T.read_relation_a(spark, folder, strict=True)


def test_a_point_line_of_many_numbers(spark, workdir):
    """Lines are checked number by number, whatever their length."""
    from quarry.sources import text

    spark.range(1).selectExpr("'p' AS path", "1L AS line_no", "array_join(transform(sequence(1, 20000), x -> '1.5'), ',') AS line").write.parquet(f"{workdir}/lines")
    assert len(text.parse_points(spark.read.parquet(f"{workdir}/lines")).valid.first()["features"]) == 20_000
