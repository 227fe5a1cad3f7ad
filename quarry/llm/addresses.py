"""Allowing and blocking web addresses by rules and by a learned classifier.

Rules name a host and the start of a path. Addresses that no rule fits are
judged by logistic regression on hashed character n-grams of host and path,
trained on a small labelled table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
#: Share of unwanted addresses to expect before looking at one.
BLOCKED_SHARE = 0.1


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (ASCII letters in lower case) and path; both empty for null or without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substr(url, begin + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: F.Column, path: F.Column, rules: Sequence[tuple[str, str, str]]) -> F.Column:
    """Struct ``rule``, ``verdict`` of the longest fitting rule, or null.

    A rule is (host, path, verdict). It fits its host and all subdomains if
    the address's path starts with the rule's. Rules live in the query plan,
    which suits policies of up to some thousand rules.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_letters(pages: DataFrame) -> DataFrame:
    """Add the characters of host and path, which the n-gram features start from."""
    host, path = host_and_path(F.col("url"))
    return pages.withColumn("letters", F.split(F.concat(F.lit("^"), host, path, F.lit("$")), ""))


def fit_addresses(labelled: DataFrame, blocked_share: float = BLOCKED_SHARE) -> PipelineModel:
    """Fit on a small table of ``url`` and ``blocked`` (0 or 1); rows with nulls are left out.

    Rows are weighted as if ``blocked_share`` of them were blocked, whatever the
    table holds. So an address unlike all labelled ones is allowed unless most are blocked.
    """
    grams = [NGram(n=n, inputCol="letters", outputCol=f"grams{n}") for n in (3, 4)]
    hashed = [HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}") for n in (3, 4)]
    together = VectorAssembler(inputCols=["hashed3", "hashed4"], outputCol="features")
    model = LogisticRegression(labelCol="blocked", weightCol="weight", regParam=0.01, maxIter=50)
    rows = with_letters(labelled.where("url is not null and blocked is not null").coalesce(1))
    share = rows.agg(F.avg("blocked")).first()[0] or 0.0
    if 0 < share < 1:
        rows = rows.withColumn("weight", F.when(F.col("blocked") == 1, blocked_share / share).otherwise((1 - blocked_share) / (1 - share)))
    else:
        rows = rows.withColumn("weight", F.lit(1.0))
    return Pipeline(stages=[*grams, *hashed, together, model]).fit(rows)


def judge_addresses(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the classifier's ``score``.

    Every row stays. An address without a host is judged by the classifier as
    an empty one.
    """
    scored = model.transform(with_letters(pages.select("page_id", "url")))
    host, path = host_and_path(F.col("url"))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return (scored.select("page_id", host.alias("host"), path.alias("path"), learned.alias("learned"), "probability")
            .withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("fitting.rule").alias("rule"),
                    F.coalesce("fitting.verdict", "learned").alias("verdict"),
                    vector_to_array("probability")[1].alias("score")))
