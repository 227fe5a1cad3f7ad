"""The command-line jobs read real files and write their outputs."""

from __future__ import annotations

import os

from helpers import rows_of

from quarry import cli
from quarry.plans import ranking_jobs


def test_ranking_from_csv_log(spark, tiny_tables, workdir):
    # Missing values are logged as empty fields, and empty fields are read back unchanged.
    log = spark.read.parquet(f"{tiny_tables}/user_actions.parquet").drop("logged_at").na.fill("")
    csv = os.path.join(workdir, "log")
    log.write.option("quote", "").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false").csv(csv)
    out = os.path.join(workdir, "top")
    cli.run(["top-bought", "--log", csv, "--format", "csv", "--out", out])
    written = spark.read.parquet(f"{out}/table")
    expected = ranking_jobs.top_bought(ranking_jobs.log_fields(log))
    assert rows_of(written) == rows_of(expected)
    assert spark.read.text(f"{out}/text").count() == written.count()


def test_kmeans_and_classifiers_from_files(spark, tiny_tables, workdir):
    out = os.path.join(workdir, "km")
    cli.run(["kmeans", "--points", f"{tiny_tables}/cluster_points.parquet",
             "--centres", f"{tiny_tables}/start_centres.parquet", "--rounds", "2", "--out", out])
    assert spark.read.parquet(f"{out}/labels").count() > 0
    examples = spark.read.parquet(f"{tiny_tables}/buyer_examples.parquet")
    for split in ("train", "test"):
        examples.where(f"split = '{split}'").drop("split").dropna().coalesce(1).write.option(
            "header", "true").csv(os.path.join(workdir, split))
    cli.run(["model-report", "--train", os.path.join(workdir, "train"), "--test", os.path.join(workdir, "test"),
             "--out", os.path.join(workdir, "report")])
    report = spark.read.parquet(os.path.join(workdir, "report"))
    assert report.count() == 6
    assert report.where("area_roc < 0 OR area_roc > 1 OR accuracy < 0 OR accuracy > 1").count() == 0


def test_set_operations_and_projection_from_the_command_line(spark, tiny_tables, workdir):
    from quarry.operators import relational as rel
    from quarry.plans import relational_jobs as J

    table = f"{tiny_tables}/roster_rows.parquet"
    rows = spark.read.parquet(table)
    out = os.path.join(workdir, "inter")
    cli.run(["set-op", "--relation", table, "--op", "intersect", "--left", "R", "--right", "S", "--out", out])
    expected = rel.intersect(J._file(rows, "R"), J._file(rows, "S"))
    assert rows_of(spark.read.parquet(f"{out}/table")) == rows_of(expected)
    out = os.path.join(workdir, "names")
    cli.run(["project", "--relation", table, "--columns", "name", "--out", out])
    assert spark.read.text(f"{out}/text").count() == rows.select("name").distinct().count()


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))
    return folder


def test_relational_jobs_read_text_folders(spark, workdir):
    # Made-up rows; one line of each relation is broken on purpose.
    people = _write(os.path.join(workdir, "people"), "R", ["1,ann,30,50.5", "2,bob,41,70", "3,cy,x,60"])
    _write(people, "S", ["2,bob,41,70", "4,di,30,61.25"])
    body = _write(os.path.join(workdir, "sizes"), "B", ["1,0,160.5", "2,1,181", "2,1"])

    def run(job, *args):
        out = os.path.join(workdir, job)
        cli.run([job, "--relation", people, "--format", "text", "--out", out, *args])
        return rows_of(spark.read.parquet(f"{out}/table"))

    assert run("select", "--column", "age", "--op", "equal", "--value", "30") == [(1, "ann", 30, 50.5), (4, "di", 30, 61.25)]
    assert run("join", "--body", body) == [(1, "ann", 30, 0, 50.5, 160.5), (2, "bob", 41, 1, 70.0, 181.0)]
    assert run("difference") == [(1, "ann", 30, 50.5)]
    assert run("set-op", "--op", "intersect", "--right", "S") == [(2, "bob", 41, 70.0)]
    assert run("project", "--columns", "age") == [(30,), (41,)]
    broken = spark.read.parquet(os.path.join(workdir, "join", "relation", "lines")).where("NOT is_valid")
    assert [r["_src_line"] for r in broken.collect()] == ["3,cy,x,60"]
    broken = spark.read.parquet(os.path.join(workdir, "join", "body", "lines")).where("NOT is_valid")
    assert [r["_src_line"] for r in broken.collect()] == ["2,1"]


def test_matrix_product_of_text_files(spark, workdir):
    folder = _write(os.path.join(workdir, "cells"), "M_2_2", ["1,1\t2", "1,2\t3", "2,2\t-1", "3,1\t9", "no cell"])
    _write(folder, "N_2_1", ["1,1\t5", "2,1\t7"])
    _write(folder, "other_1_1", ["1,1\t1"])
    out = os.path.join(workdir, "product")
    cli.run(["matrix-product", "--cells", folder, "--left", "M_2_2", "--right", "N_2_1", "--format", "text", "--out", out])
    assert rows_of(spark.read.parquet(f"{out}/table").select("i", "k", "v")) == [(1, 1, 31), (2, 1, -7)]
    assert spark.read.parquet(f"{out}/cells/lines").where("NOT is_valid").count() == 2


def test_kmeans_of_text_files(spark, workdir):
    points = _write(os.path.join(workdir, "points"), "p", ["0,0", "0,2", "10,10", "one,two", "10,12", "1,2,3"])
    start = _write(os.path.join(workdir, "start"), "c", ["1,0,0,0", "2,0,9,9"])
    out = os.path.join(workdir, "clusters")
    cli.run(["kmeans", "--points", points, "--centres", start, "--format", "text", "--rounds", "2", "--out", out])
    assert rows_of(spark.read.parquet(f"{out}/labels").select("line_no", "cluster_id")) == [(1, 1), (2, 1), (3, 2), (5, 2)]
    lines = {r[0] for r in spark.read.text(f"{out}/labelled").collect()}
    assert lines == {"0,0\t1", "0,2\t1", "10,10\t2", "10,12\t2"}
