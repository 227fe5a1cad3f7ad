"""Command-line entry point for the whole jobs.

Run with ``spark-submit`` (shipping the package with ``--py-files``) or
``python -m quarry.cli``; every job takes its input and output locations as
arguments and replaces the output folder::

    spark-submit --py-files quarry.zip quarry/cli.py top-bought --log hdfs:///logs/2026 --out hdfs:///reports/top
    python -m quarry.cli kmeans --points pts.parquet --centres c.parquet --rounds 5 --out km
"""

from __future__ import annotations

import argparse
import logging
import sys

from quarry.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--format", default="parquet", choices=["parquet", "text"],
                        help="form of the inputs: tables, or raw text files whose malformed lines are set aside")

    for name, help_text in [
        ("top-bought", "ten most-bought items per province"),
        ("top-active", "ten most active items per province"),
        ("top-bought-packed", "packed per-province purchase ranking of items"),
        ("top-categories-packed", "packed per-province purchase ranking of categories"),
        ("brand-clicks", "ten brands with the most clicks"),
        ("brand-by-key", "ten greatest brand ids with their clicks"),
    ]:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--log", required=True, help="behaviour log (parquet, or CSV with --format csv)")
        s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        s.add_argument("--out", required=True)
        s.add_argument("--k", type=int, default=10)

    s = sub.add_parser("log-ingest", help="validate raw log files into a log table and a quarantine")
    s.add_argument("--folder", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("top-bought-from-text", help="ingest raw log files, then rank purchases")
    s.add_argument("--folder", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("select", parents=[source], help="rows of a relation satisfying one comparison")
    s.add_argument("--relation", required=True, help="relation A rows")
    s.add_argument("--out", required=True)
    s.add_argument("--column", required=True)
    s.add_argument("--op", required=True, choices=["equal", "less", "more"])
    s.add_argument("--value", required=True)

    s = sub.add_parser("join", parents=[source], help="relation A rows of one file joined with relation B")
    s.add_argument("--relation", required=True)
    s.add_argument("--body", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--column", default="id")
    s.add_argument("--a-file", default="R")

    s = sub.add_parser("difference", parents=[source], help="rows of one file found in no other file")
    s.add_argument("--relation", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--r-file", default="R")

    s = sub.add_parser("set-op", parents=[source], help="union, intersection or difference of relation files")
    s.add_argument("--relation", required=True, help="relation A rows, told apart by file name")
    s.add_argument("--op", required=True, choices=["union", "intersect", "difference"])
    s.add_argument("--left", default="R", help="file name of the first operand")
    s.add_argument("--right", nargs="*", help="file names of the other operands (default: all others)")
    s.add_argument("--out", required=True)

    s = sub.add_parser("project", parents=[source], help="distinct values of relation columns")
    s.add_argument("--relation", required=True)
    s.add_argument("--columns", required=True, nargs="+")
    s.add_argument("--out", required=True)

    s = sub.add_parser("matrix-product", parents=[source], help="product of two named matrices of a cell table")
    s.add_argument("--cells", required=True)
    s.add_argument("--left", required=True, help="name carrying the shape, e.g. M0_300_400")
    s.add_argument("--right", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--sparse", action="store_true", help="write only non-zero cells")

    s = sub.add_parser("kmeans", parents=[source], help="fixed-round k-means")
    s.add_argument("--points", required=True, help="table with point_id and features, or text files with a point per line")
    s.add_argument("--centres", help="starting centres: a table, or text as written by an earlier run")
    s.add_argument("--k", type=int, help="number of seeded centres when --centres is not given")
    s.add_argument("--dim", type=int, help="number of coordinates of a point, needed with --k")
    s.add_argument("--seed", type=int, default=42)
    s.add_argument("--rounds", type=int, default=5)
    s.add_argument("--label-with", default="previous", choices=["previous", "final"])
    s.add_argument("--out", required=True)

    for name in ("classifiers", "model-report"):
        s = sub.add_parser(name, help="fit and compare classifiers on header CSV files")
        s.add_argument("--train", required=True)
        s.add_argument("--test")
        s.add_argument("--out", required=True)
    return p


def run(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"quarry-{args.job}")
    from quarry.plans import classify_jobs, cluster_jobs, ingest_jobs, matrix_jobs, ranking_jobs, relational_jobs

    job = args.job
    if job in ("top-bought", "top-active"):
        fn = ranking_jobs.run_top_bought if job == "top-bought" else ranking_jobs.run_top_active
        fn(spark, args.log, args.out, args.format, args.k)
    elif job in ("top-bought-packed", "top-categories-packed"):
        key = "item_id" if job == "top-bought-packed" else "cat_id"
        ranking_jobs.run_top_bought_packed(spark, args.log, args.out, key, args.format, args.k)
    elif job in ("brand-clicks", "brand-by-key"):
        order = "count" if job == "brand-clicks" else "key"
        ranking_jobs.run_brand_ranking(spark, args.log, args.out, order, args.format, args.k)
    elif job == "log-ingest":
        ingest_jobs.run_log_ingest(spark, args.folder, args.out)
    elif job == "top-bought-from-text":
        ingest_jobs.run_top_bought_from_text(spark, args.folder, args.out)
    elif job == "select":
        relational_jobs.run_selection(spark, args.relation, args.out, args.column, args.op, args.value, args.format)
    elif job == "join":
        relational_jobs.run_natural_join(spark, args.relation, args.out, args.column, args.a_file, args.body, args.format)
    elif job == "difference":
        relational_jobs.run_difference(spark, args.relation, args.out, args.r_file, args.format)
    elif job == "set-op":
        _set_op(spark, args)
    elif job == "project":
        from quarry.operators import relational

        rows = relational_jobs.load_relation_a(spark, args.relation, args.out, args.format)
        relational_jobs.write_rows(relational.project_distinct(rows, *args.columns), args.out, list(args.columns))
    elif job == "matrix-product":
        matrix_jobs.run_matrix_product(spark, args.cells, args.left, args.right, args.out, not args.sparse, args.format)
    elif job == "kmeans":
        text = args.format == "text"
        load = cluster_jobs.load_centres if text else lambda spark, path: spark.read.parquet(path)
        options = {"rounds": args.rounds, "centres": load(spark, args.centres) if args.centres else None, "k": args.k,
                   "dim": args.dim, "seed": args.seed, "label_with": args.label_with}
        if text:
            cluster_jobs.run_kmeans_from_text(spark, args.points, args.out, **options)
        else:
            cluster_jobs.run_kmeans(spark, spark.read.parquet(args.points), args.out, **options)
    elif job == "classifiers":
        classify_jobs.run_classifier_comparison(spark, args.train, args.test, args.out)
    elif job == "model-report":
        classify_jobs.run_model_report(spark, args.train, args.test, args.out)


def _set_op(spark, args) -> None:
    from pyspark.sql import functions as F

    from quarry.operators import relational
    from quarry.plans import relational_jobs

    rows = relational_jobs.load_relation_a(spark, args.relation, args.out, args.format)
    cols = relational_jobs.A_COLUMNS
    left = rows.where(F.col("file_name") == args.left).select(*cols)
    if args.right:
        others = [rows.where(F.col("file_name") == name).select(*cols) for name in args.right]
    else:
        others = [rows.where(F.col("file_name") != args.left).select(*cols)]
    fn = {"union": relational.union, "intersect": relational.intersect, "difference": relational.difference}
    relational_jobs.write_rows(fn[args.op](left, *others), args.out, cols)


def main() -> None:
    run(sys.argv[1:])
    build_session().stop()


if __name__ == "__main__":
    main()
