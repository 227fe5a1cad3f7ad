"""Keep or reject texts by an ordered list of learned threshold rules.

Every text gets a few counts: words, symbols, repeated lines and the like. From
labelled texts, sequential covering learns one rule after another. A rule grows
by the threshold condition that gains most on two thirds of the examples, loses
its last conditions if the other third does better without them, and takes the
examples that it covers out of the search for the next rule. The list becomes
one conditional expression, so applying it needs nothing but the counts.

All of it is DataFrame functions: learning reads one small table of counts per
condition, whatever the number of examples.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.plans.common import materialize
from quarry.session import scratch_dir

SPACE = r"[\x20\x09-\x0D]+"
RUN = 8

#: What rules may look at, as SQL over the columns of ``with_counts``.
FEATURES = {
    "words": "n_words",
    "characters per word": "word_chars / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "repeated lines per line": "n_dup_lines / greatest(n_lines, 1)",
    "repeated words per word": "n_repeat_words / greatest(n_words, 1)",
    "capitals per character": "n_capitals / greatest(word_chars, 1)",
    "digits per character": "n_digits / greatest(word_chars, 1)",
    "words per line": "n_words / greatest(n_lines, 1)",
}


def with_counts(docs: DataFrame) -> DataFrame:
    """Add counts of every whole ``text``; columns of the same names are replaced.

    ``n_words`` and ``word_chars`` (their code points); ``n_symbols``, ``n_capitals``
    and ``n_digits``; ``n_lines`` with a word and ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, words in runs of eight that the text has twice
    or more, the first time included. A null or empty text has zeros.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    split = docs.select(F.struct("*").alias("row")).select("row", F.array_remove(F.split(text, SPACE), "").alias("words"))
    coded = split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    last_run = F.size("codes") - RUN

    def run(i: Column) -> Column:
        return F.xxhash64(*(F.get("codes", i + step) for step in range(RUN)))

    runs = coded.select("row", "words", F.when(last_run >= 0, F.transform(F.sequence(F.lit(0), last_run), run)).alias("runs"))
    # Few texts repeat a run at all; only theirs are sorted, which brings equal runs together.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = runs.select("row", "words", F.when(repeats, F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))).alias("sorted"))

    def again(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("sorted", i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get("sorted", i + 1)["run"] == x["run"], F.lit(False))

    found = placed.select("row", "words", F.array_sort(F.transform(F.filter("sorted", again), lambda x: x["at"])).alias("repeated"))
    # Each repeated run adds the words up to the next one's begin.
    added = F.zip_with("repeated", F.slice("repeated", F.lit(2), F.greatest(F.size("repeated"), F.lit(1))),
                       lambda here, following: F.least(F.coalesce(following - here, F.lit(RUN)), F.lit(RUN)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = found.select("row", "words", "repeated", lines.alias("lines"), added.alias("added"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate("added", F.lit(0), lambda total, n: total + n), F.lit(0)),
    }
    return counted.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c not in counts),
                          *(count.cast("long").alias(name) for name, count in counts.items()))


@dataclass(frozen=True)
class Condition:
    """A feature above a threshold, or up to it."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"

    def holds(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold for the rule to reject a text."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self, value) -> Column:
        """The rule as an expression; ``value`` gives a feature's column."""
        out = F.lit(True)
        for condition in self.conditions:
            out = out & condition.holds(value(condition.feature))
        return out


def thresholds(examples: DataFrame, features: Sequence[str], cuts: int) -> dict[str, list[float]]:
    """Values at which a feature may be split: quantiles of the accepted and of the rejected examples."""
    steps = [i / (cuts - 1) for i in range(cuts)]
    found = [examples.where(f"rejected = {side}").approxQuantile(list(features), steps, 0.001) for side in ("true", "false")]
    return {name: sorted({x for part in found for x in part[i]}) for i, name in enumerate(features)}


def _best_condition(covered: DataFrame, splits: Mapping[str, list[float]]) -> Condition | None:
    """The condition with the highest information gain on the examples covered so far."""

    def cuts_below(name: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, splits[name])), lambda cut: cut < F.col(f"`{name}`")))

    places = [F.struct(F.lit(i).alias("feature"), cuts_below(name).alias("place")) for i, name in enumerate(splits) if splits[name]]
    if not places:
        return None
    counts = covered.select("rejected", F.explode(F.array(*places)).alias("at")).groupBy("at.feature", "at.place").agg(
        F.count_if("rejected").alias("hits"), F.count_if(~F.col("rejected")).alias("misses")).collect()
    best, most = None, 0.0
    for i, (name, cuts) in enumerate(splits.items()):
        mine = {row["place"]: (row["hits"], row["misses"]) for row in counts if row["feature"] == i}
        total = [sum(side) for side in zip(*mine.values(), strict=True)] if mine else [0, 0]
        if not total[0]:
            continue
        before, below = log2(total[0] / sum(total)), [0, 0]
        for place, cut in enumerate(cuts):
            # ``place`` cuts lie below these values, so they are at most this cut.
            below = [a + b for a, b in zip(below, mine.get(place, (0, 0)), strict=True)]
            for above, (hits, misses) in ((False, below), (True, [a - b for a, b in zip(total, below, strict=True)])):
                gain = hits * (log2(hits / (hits + misses)) - before) if hits else 0.0
                if gain > most + 1e-9:
                    best, most = Condition(name, above, cut), gain
    return best


def learn_rules(examples: DataFrame, features: Sequence[str], precision: float = 0.9, least: int = 3,
                cuts: int = 24, longest: int = 4, most: int = 16) -> list[Rule]:
    """Learn an ordered list of rules that reject texts.

    ``examples`` has the boolean ``rejected`` and a double for each feature, with
    no column more needed. A rule is kept if at least the share ``precision`` of
    the held-back examples that it covers are to be rejected, and it covers
    ``least`` of these; the first that fails ends the list. Equal rows always fall
    on the same side. Rows with a null ``rejected`` are left out; without examples of both
    kinds there are no rules.
    """
    spark = examples.sparkSession
    value = {name: F.col(f"`{name}`") for name in features}
    columns = [F.coalesce(value[name].cast("double"), F.lit(0.0)).alias(name) for name in features]
    dealt = examples.where("rejected is not null").select("rejected", *columns)
    held_back = F.pmod(F.xxhash64(*value.values()), F.lit(3)) == 0
    left = materialize(dealt.select("*", held_back.alias("held back")), scratch_dir(spark, "rule-examples"))
    splits = thresholds(left, features, cuts)
    rules: list[Rule] = []
    while len(rules) < most:
        grown: list[Condition] = []
        covered = left.where("not `held back`")
        while len(grown) < longest and (condition := _best_condition(covered, splits)):
            grown.append(condition)
            covered = covered.where(condition.holds(value[condition.feature]))
        if not grown:
            break
        shorter = [Rule(tuple(grown[:n])) for n in range(1, len(grown) + 1)]
        tried = left.where("`held back`").agg(*(F.count_if(rule.holds(value.get) & wanted) for rule in shorter
                                                for wanted in (F.col("rejected"), ~F.col("rejected")))).first()
        worth = [((hits - misses) / max(hits + misses, 1), hits, misses) for hits, misses in zip(tried[::2], tried[1::2], strict=True)]
        at = max(range(len(worth)), key=lambda n: (worth[n][0], -n))
        _, hits, misses = worth[at]
        if hits < least or hits < precision * (hits + misses):
            break
        rules.append(shorter[at])
        left = left.where(~shorter[at].holds(value.get))
    return rules


def rejecting_rule(rules: Sequence[Rule], features: Mapping[str, str] = FEATURES) -> Column:
    """Conditional expression giving the text of the first rule that rejects a row, else null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.holds(lambda name: F.expr(features[name])), F.lit(str(rule))).otherwise(out)
    return out


def judged_documents(spark, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the fixed and the learned rules.

    The learned rules come from the documents with a quality label that pass the fixed ones.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("rejected"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = materialize(with_counts(docs).drop("text").withColumn("base_failed", failed), scratch_dir(spark, "text-counts"))
    examples = counted.where("not base_failed").join(labels, "doc_id").select(
        "rejected", *(F.expr(sql).alias(name) for name, sql in FEATURES.items()))
    rule = rejecting_rule(learn_rules(examples, list(FEATURES)))
    judged = counted.withColumn("rule", F.when(~F.col("base_failed"), rule))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
