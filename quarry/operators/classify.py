"""Binary classifiers on ``pyspark.ml``: feature assembly, presets, scoring.

Rows are prepared by position: the first column is an identifier carried
along, the next ones are features, then the 0/1 label. Rows with a NULL
feature are dropped (the assembler cannot take them). Every preset fixes
its seed so reruns repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42

# Model presets: name -> (estimator class, parameters).
PRESETS = {
    "logistic_regression": (LogisticRegression, {"maxIter": 100, "regParam": 0.0, "fitIntercept": True}),
    "decision_tree": (DecisionTreeClassifier, {"impurity": "gini", "maxDepth": 5, "maxBins": 1600}),
    "boosted_trees": (GBTClassifier, {"maxIter": 20, "stepSize": 0.1, "maxDepth": 5, "maxBins": 1600,
                                      "lossType": "logistic"}),
    "random_forest": (RandomForestClassifier, {"numTrees": 10, "maxDepth": 5, "impurity": "gini", "maxBins": 32}),
    "naive_bayes": (NaiveBayes, {"smoothing": 1.0, "modelType": "multinomial"}),
    "linear_svm": (LinearSVC, {"maxIter": 100, "regParam": 0.0, "fitIntercept": True}),
    "entropy_tree": (DecisionTreeClassifier, {"impurity": "entropy", "maxDepth": 5, "maxBins": 5}),
    "forest_20": (RandomForestClassifier, {"numTrees": 20, "maxDepth": 4, "impurity": "gini", "maxBins": 32}),
    "boosted_100": (GBTClassifier, {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5, "maxBins": 32,
                                    "lossType": "logistic"}),
}

# Trees join sibling leaves that predict the same class. With a rare class that leaves a
# single node, so these presets weigh both classes alike and correct the scores afterwards.
BALANCED_PRESETS = {"entropy_tree"}

# Presets whose score is a margin rather than a probability.
MARGIN_PRESETS = {"linear_svm"}


def feature_columns(df: DataFrame, first: int = 1, count: int = 3) -> list[str]:
    """Names of the feature columns taken by position."""
    cols = df.columns
    if first + count > len(cols):
        raise ValueError(f"table has {len(cols)} columns, need {first + count}")
    return cols[first:first + count]


def assemble(
    df: DataFrame,
    features: Sequence[str] | None = None,
    label: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows with ``label`` (double) and ``features`` (array of doubles).

    ``features`` defaults to columns 1-3 and ``label`` to column 4. Rows
    with a NULL feature are dropped; repeated rows stay. Columns in
    ``keep`` are carried through.
    """
    features = list(features or feature_columns(df))
    label = label or df.columns[len(features) + 1]
    complete = df.dropna(subset=features)
    return complete.select(
        *keep,
        F.col(label).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
    )


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace an array feature column by an ML vector column."""
    return df.withColumn(features, array_to_vector(F.col(features)))


def estimator(preset: str, seed: int = SEED, **overrides):
    """A configured, seeded estimator of a preset."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; use one of {sorted(PRESETS)}")
    cls, params = PRESETS[preset]
    est = cls(featuresCol="features", labelCol="label", **dict(params, **overrides))
    if est.hasParam("seed"):
        est.setSeed(seed)
    return est


def fit(train: DataFrame, preset: str, seed: int = SEED, **overrides) -> Model:
    """Fit a preset on assembled rows (array or vector features)."""
    data = train if dict(train.dtypes)["features"] == "vector" else with_vector(train)
    if preset not in BALANCED_PRESETS:
        return estimator(preset, seed, **overrides).fit(data)
    negative, positive = data.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    weight = negative / positive if negative and positive else 1.0
    weighted = data.withColumn("weight", F.when(F.col("label") == 1, weight).otherwise(1.0))
    model = estimator(preset, seed, weightCol="weight", **overrides).fit(weighted)
    model.positive_weight = weight
    return model


def score(model: Model, df: DataFrame, preset: str) -> DataFrame:
    """Add ``score`` and ``prediction`` to assembled rows; input columns stay.

    ``score`` is the probability of class 1, or the signed margin for
    margin models; ``prediction`` is 1.0 above 0.5 (above 0 for margins).
    """
    data = df if dict(df.dtypes)["features"] == "vector" else with_vector(df)
    model_cols = [model.getOrDefault(p) for p in ("predictionCol", "rawPredictionCol") if model.hasParam(p)]
    if model.hasParam("probabilityCol"):
        model_cols.append(model.getOrDefault("probabilityCol"))
    out = model.transform(data)
    if preset in MARGIN_PRESETS:
        s = vector_to_array(F.col("rawPrediction"))[1]
        pred = F.when(s > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    else:
        p = vector_to_array(F.col("probability"))[1]
        weight = getattr(model, "positive_weight", 1.0)
        s = p if weight == 1.0 else p / (p + (1 - p) * weight)
        pred = F.when(s > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    keep = [c for c in out.columns if c not in model_cols]
    return out.select(*keep, s.alias("score"), pred.alias("prediction"))
