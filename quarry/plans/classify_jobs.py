"""Classifier jobs over labelled repeat-buyer examples.

Examples are ``(user_id, age_range, gender, merchant_id, label[, split])``:
features are columns 1-3 by position, the label column 4. Models are fitted
on the ``train`` split and scored on both splits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classify as C
from quarry.operators import metrics as M
from quarry.operators.profile import missing_profile
from quarry.plans.common import log, materialize, output_or_scratch, save_parsed
from quarry.sources.tables import local_frame, read_table
from quarry.sources.text import lines_under, parse_examples, read_lines

FEATURES = ("age_range", "gender", "merchant_id")
COMPARISON_MODELS = (
    "logistic_regression", "decision_tree", "boosted_trees", "random_forest", "naive_bayes", "linear_svm",
)
REPORT_MODELS = ("entropy_tree", "forest_20", "boosted_100")

# Expected results as SQL (DuckDB dialect).
EXAMPLE_PROFILE_SQL = """
SELECT column_name, n_rows, CAST(n_null AS BIGINT) AS n_null, n_null > 0 AS has_missing
FROM (SELECT count(*) AS n_rows,
             count_if(user_id IS NULL) AS user_id, count_if(age_range IS NULL) AS age_range,
             count_if(gender IS NULL) AS gender, count_if(merchant_id IS NULL) AS merchant_id,
             count_if(label IS NULL) AS label, count_if(split IS NULL) AS split
      FROM buyer_examples)
UNPIVOT (n_null FOR column_name IN (user_id, age_range, gender, merchant_id, label, split))
"""

EXAMPLE_LINES_SQL = r"""
WITH l AS (SELECT path, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS c
           FROM text_files WHERE starts_with(path, 'examples/')),
h AS (SELECT path, c AS header FROM l WHERE line_no = 1),
d AS (SELECT l.path, l.line_no, string_split(l.c, ',') AS f FROM l LEFT JOIN h USING (path)
      WHERE h.header IS NULL OR l.c <> h.header)
SELECT path, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS INTEGER) AS age_range,
       CAST(f[3] AS INTEGER) AS gender, CAST(f[4] AS INTEGER) AS merchant_id, CAST(f[5] AS INTEGER) AS label
FROM d
WHERE len(f) = 5 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[0-9]+')))
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
"""

_NAIVE_BAYES_LOG_ODDS = """
WITH p AS (SELECT * FROM buyer_examples
           WHERE age_range IS NOT NULL AND gender IS NOT NULL AND merchant_id IS NOT NULL),
t AS (SELECT label, count(*) AS n_c, sum(age_range) AS x1, sum(gender) AS x2, sum(merchant_id) AS x3
      FROM p WHERE split = 'train' GROUP BY label),
m AS (SELECT a.n_c AS n0, a.x1 AS a1, a.x2 AS a2, a.x3 AS a3, b.n_c AS n1, b.x1 AS b1, b.x2 AS b2, b.x3 AS b3
      FROM t a, t b WHERE a.label = 0 AND b.label = 1),
s AS (SELECT p.*,
             ln((n0 + 1.0) / (n0 + n1 + 2.0)) + age_range * ln((a1 + 1.0) / (a1 + a2 + a3 + 3.0))
               + gender * ln((a2 + 1.0) / (a1 + a2 + a3 + 3.0)) + merchant_id * ln((a3 + 1.0) / (a1 + a2 + a3 + 3.0))
               AS s0,
             ln((n1 + 1.0) / (n0 + n1 + 2.0)) + age_range * ln((b1 + 1.0) / (b1 + b2 + b3 + 3.0))
               + gender * ln((b2 + 1.0) / (b1 + b2 + b3 + 3.0)) + merchant_id * ln((b3 + 1.0) / (b1 + b2 + b3 + 3.0))
               AS s1
      FROM p, m)
"""

NAIVE_BAYES_TEST_SCORES_SQL = _NAIVE_BAYES_LOG_ODDS + """
SELECT user_id, merchant_id, CAST(label AS DOUBLE) AS label,
       CAST(CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS prediction, 1.0 / (1.0 + exp(s0 - s1)) AS score
FROM s WHERE split = 'test'
"""

NAIVE_BAYES_ALL_SCORES_SQL = _NAIVE_BAYES_LOG_ODDS + """
SELECT user_id, age_range, gender, merchant_id, label, split,
       CAST(CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS prediction, 1.0 / (1.0 + exp(s0 - s1)) AS score
FROM s
"""

ASSEMBLED_EXAMPLES_SQL = """
SELECT user_id, split, CAST(label AS DOUBLE) AS label,
       [CAST(age_range AS DOUBLE), CAST(gender AS DOUBLE), CAST(merchant_id AS DOUBLE)] AS features
FROM buyer_examples
WHERE age_range IS NOT NULL AND gender IS NOT NULL AND merchant_id IS NOT NULL
"""


def _examples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "buyer_examples")


def prepared(examples: DataFrame, keep=("user_id", "merchant_id", "split")) -> DataFrame:
    """Assembled rows: kept columns, ``label`` (double), ``features``."""
    return C.assemble(examples, FEATURES, "label", keep=[k for k in keep if k in examples.columns])


def fit_and_score(examples: DataFrame, preset: str, seed: int = C.SEED) -> DataFrame:
    """Fit ``preset`` on the train split and score the test split."""
    rows = prepared(examples)
    model = C.fit(rows.where(F.col("split") == "train"), preset, seed)
    scored = C.score(model, rows.where(F.col("split") == "test"), preset)
    return scored.select("user_id", "merchant_id", "label", "prediction", "score")


def _fit_query(preset: str):
    def query(spark: SparkSession, tables: str) -> DataFrame:
        return fit_and_score(_examples(spark, tables), preset)

    query.__name__ = f"fit_{preset}"
    query.__doc__ = f"Fit the {preset.replace('_', ' ')} preset on train rows and score the test rows."
    return query


fit_logistic_regression = _fit_query("logistic_regression")
fit_decision_tree = _fit_query("decision_tree")
fit_boosted_trees = _fit_query("boosted_trees")
fit_random_forest = _fit_query("random_forest")
fit_naive_bayes = _fit_query("naive_bayes")
fit_linear_svm = _fit_query("linear_svm")
fit_entropy_tree_5_bins = _fit_query("entropy_tree")
fit_forest_20_trees = _fit_query("forest_20")
fit_boosted_100_rounds = _fit_query("boosted_100")


def score_table(spark: SparkSession, tables: str, preset: str = "naive_bayes") -> DataFrame:
    """Score every complete example (both splits) with a model fitted on train."""
    examples = _examples(spark, tables)
    rows = prepared(examples)
    model = C.fit(rows.where(F.col("split") == "train"), preset)
    complete = examples.dropna(subset=list(FEATURES)).withColumn(
        "features", F.array(*[F.col(c).cast("double") for c in FEATURES])
    )
    scored = C.score(model, complete, preset)
    return scored.select(*examples.columns, "prediction", "score")


def example_table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and NULL count of every column of the examples."""
    return missing_profile(_examples(spark, tables))


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Label and feature vector by position; rows with a NULL feature dropped."""
    return C.assemble(_examples(spark, tables), keep=["user_id", "split"])


# ------------------------------------------------------------------ whole jobs


def compare_models(train: DataFrame, test: DataFrame | None, models=COMPARISON_MODELS,
                   seed: int = C.SEED) -> DataFrame:
    """One row of metrics per (model, split): curve areas and label metrics.

    ``train`` and ``test`` are assembled rows. Both are persisted while the
    models are fitted and scored, and released afterwards.
    """
    spark = train.sparkSession
    splits = {"train": train.persist(StorageLevel.MEMORY_AND_DISK)}
    if test is not None:
        splits["test"] = test.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for preset in models:
            model = C.fit(splits["train"], preset, seed)
            threshold = 0.0 if preset in C.MARGIN_PRESETS else 0.5
            for split, data in splits.items():
                r = M.score_report(C.score(model, data, preset), threshold).first()
                rows.append((preset, split, r["area_roc"], r["area_pr"], r["accuracy"],
                             r["weighted_precision"], r["weighted_recall"]))
                log.info("%s %s: %s", preset, split, r)
    finally:
        for data in splits.values():
            data.unpersist()
    return local_frame(
        spark,
        rows,
        "model string, split string, area_roc double, area_pr double, accuracy double, "
        "weighted_precision double, weighted_recall double",
    )


def report_models(train: DataFrame, test: DataFrame | None, models=REPORT_MODELS,
                  seed: int = C.SEED) -> DataFrame:
    """Per-class precision and recall, hard-label areas and accuracy per (model, split)."""
    spark = train.sparkSession
    splits = {"train": train.persist(StorageLevel.MEMORY_AND_DISK)}
    if test is not None:
        splits["test"] = test.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for preset in models:
            model = C.fit(splits["train"], preset, seed)
            for split, data in splits.items():
                r = M.class_report(C.score(model, data, preset)).first()
                rows.append((preset, split, *[r[c] for c in (
                    "precision_1", "precision_0", "recall_1", "recall_0", "area_roc", "area_pr", "accuracy")]))
    finally:
        for data in splits.values():
            data.unpersist()
    return local_frame(
        spark,
        rows,
        "model string, split string, precision_1 double, precision_0 double, recall_1 double, "
        "recall_0 double, area_roc double, area_pr double, accuracy double",
    )


def _checked(examples: DataFrame) -> DataFrame:
    profile = missing_profile(examples).where("has_missing").collect()
    for r in profile:
        log.info("column %s: %d of %d values missing; such rows are not used", r["column_name"],
                 r["n_null"], r["n_rows"])
    return C.assemble(examples)


def run_classifier_comparison(spark: SparkSession, train_path: str, test_path: str | None,
                              output: str) -> DataFrame:
    """Read header CSV files (typed by inference), compare the six models, save the table."""
    def read(path):
        return spark.read.option("header", "true").option("inferSchema", "true").csv(path)

    train = _checked(read(train_path))
    test = _checked(read(test_path)) if test_path else None
    return materialize(compare_models(train, test), output)


def run_model_report(spark: SparkSession, train_path: str, test_path: str | None, output: str) -> DataFrame:
    """Read header CSV text (header lines dropped wherever they recur), report three models."""
    def read(path):
        return C.assemble(parse_examples(read_lines(spark, path)).valid.drop("path", "line_no"))

    test = read(test_path) if test_path else None
    return materialize(report_models(read(train_path), test), output)


def classifier_comparison_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Six classifiers fitted on the train split, metrics on train and test."""
    out = output_or_scratch(spark, output, "classifier-comparison")
    examples = _examples(spark, tables)
    _checked(examples.drop("split"))
    rows = prepared(examples)
    result = compare_models(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"))
    return materialize(result, out)


def three_model_report_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Entropy tree, 20-tree forest and 100-round boosting: per-class report."""
    out = output_or_scratch(spark, output, "model-report")
    rows = prepared(_examples(spark, tables))
    result = report_models(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"))
    return materialize(result, out)


def header_csv_scan(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Examples parsed from raw header CSV text; malformed data lines quarantined."""
    out = output_or_scratch(spark, output, "examples-scan")
    parsed = parse_examples(lines_under(read_table(spark, tables, "text_files"), "examples/"))
    return save_parsed(parsed, out, "examples scan").valid
