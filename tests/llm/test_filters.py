"""Learned quality rules, hard negatives and the filter audit against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from math import factorial, floor, inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import filter_audit, hard_negatives, quality_rules

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 30, "Ünï-cödé 漢字 😀 & | |",
             "same line\nsame line\n same line\n\n\t\nsame line", "#" * 50, " ".join(f"w{i % 9}" for i in range(200)), "a\rb\x0bc\x0cd"]


def counts_of(text: str | None) -> tuple:
    text = text or ""
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_words string")
    made = quality_rules.with_counts(docs)
    assert made.columns.count("n_words") == 1
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r[0]: tuple(r)[1:] for r in made.select("doc_id", *names).collect()}
    assert got == {i: counts_of(t) for i, t in enumerate(ODD_TEXTS)}


def _examples(spark, rows):
    return spark.createDataFrame(rows, "rejected boolean, size double, `odd share` double")


def test_rules_find_the_planted_conjunction(spark):
    """Rejected are small rows with a high share, and all very large ones; each alone is fine."""
    rows = [(size > 900 or (size < 300 and share > 0.5), float(size), share) for size in range(0, 1000, 7) for share in (0.1, 0.3, 0.6, 0.9)]
    rules = quality_rules.learn_rules(_examples(spark, rows), ["size", "odd share"])
    assert 2 <= len(rules) <= 6
    made = _examples(spark, [(size > 900 or (size < 300 and share > 0.5), float(size), share) for size in range(3, 1000, 11) for share in (0.2, 0.7)])
    caught = made.withColumn("rule", quality_rules.rejecting_rule(rules, {"size": "size", "odd share": "`odd share`"}))
    right = caught.agg(F.avg((F.col("rule").isNotNull() == F.col("rejected")).cast("double"))).first()[0]
    assert right > 0.95


def test_noise_empty_and_one_sided_examples_give_no_rules(spark):
    noise = [((i * 7919) % 8 == 0, float((i * 104729) % 997), None if i % 5 == 0 else nan) for i in range(400)]
    assert quality_rules.learn_rules(_examples(spark, noise), ["size", "odd share"]) == []
    assert quality_rules.learn_rules(_examples(spark, []), ["size"]) == []
    assert quality_rules.learn_rules(_examples(spark, [(False, 1.0, 1.0), (None, 2.0, 2.0)] * 9), ["size"]) == []


def test_judged_documents_keep_good_text(spark, small_tables):
    judged = quality_rules.judged_documents(spark, small_tables).join(spark.read.parquet(f"{small_tables}/labels.parquet"), "doc_id")
    kept = dict(judged.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect())
    assert kept[1] > 0.99 and kept[0] < 0.1


def mined(rows, anchors):
    """Positives and their negatives by comparing all rows; 5 positives, 10 negatives, 30 to 90 percent."""
    rows = [(i, label, [floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and isfinite(x) for x in v)]
    out = []
    for a, own, vector in rows:
        if a not in anchors:
            continue
        order = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, label) for i, label, v in rows if len(v) == len(vector))
        for bar, positive, _ in [x for x in order if x[2] == own and x[1] != a][:5]:
            fitting = [x for x in order if x[2] != own and 30 * -bar <= 100 * -x[0] <= 90 * -bar][:10]
            out += [(a, positive, rank, i, -bar, -score) for rank, (score, i, _) in enumerate(fitting, 1)]
    return sorted(out)


VECTORS = "vec_id long, label int, embedding array<double>"


def test_hard_negatives_match_all_pairs(spark):
    random = np.random.default_rng(5)
    rows = [(i, int(random.integers(0, 3)), [float(x) for x in random.normal(0.3, 1, 11)]) for i in range(300)]
    rows += [(300 + i, 1, rows[i][2]) for i in range(40)]  # ties across labels
    rows += [(400, None, [1.0] * 11), (401, 1, None), (402, 1, []), (403, 2, [nan] * 11), (404, 0, [inf] * 11), (405, 2, [None] * 11),
             (406, 0, [1.0, 2.0]), (407, 1, [3.0, 1.0]), (408, 0, [2.0, 2.0]), (None, 0, [1.0] * 11)]
    anchors = {0, 7, 77, 177, 305, 402, 406}
    got = hard_negatives.mine_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id").isin(anchors))
    assert sorted(map(tuple, got.collect())) == mined(rows, anchors)


def test_hard_negatives_of_many_blocks_leave_tasks_once_a_share(spark):
    random = np.random.default_rng(6)
    rows = [(i, i % 2, [float(x) for x in random.normal(0.5, 1, 6)]) for i in range(1200)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3 * hard_negatives.SHARES)
    whole = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.transform("embedding", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    candidates, anchors = (hard_negatives.packed(x).withColumn("block", F.monotonically_increasing_id()).localCheckpoint()
                           for x in (whole, whole.where("vec_id = 0").coalesce(1)))
    everything = hard_negatives.Lists(np.zeros(1, int), np.array([-np.inf], object), np.array([np.inf], object))
    found = hard_negatives._best_of_meetings(hard_negatives.meetings(candidates, anchors), lambda _: everything, 10, False)
    assert candidates.count() > 2 * hard_negatives.SHARES
    assert found.count() <= 10 * hard_negatives.SHARES
    got = hard_negatives.mine_negatives(vectors, F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows, {0})


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 20), st.integers(1, 5), st.integers(1, 5), st.sampled_from([1, 200, 2 ** 31, 2 ** 70]), st.integers(0, 99))
def test_tabled_sums_give_exact_products(width, left, right, size, seed):
    random = np.random.default_rng(seed)
    a, b = (np.floor(random.uniform(-size, size, (n, width))) for n in (left, right))
    anchors, vectors = hard_negatives.whole_numbers(a, b)
    got = hard_negatives.exact_scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(vectors))
    assert got.tolist() == [[sum(int(x) * int(y) for x, y in zip(v, w, strict=True)) for w in a] for v in b]


def audited(docs, labels):
    """Apply every order of the filters to every part, one document at a time."""
    smallest: dict[str, int] = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    good, toxic = ({i for i, *marks in labels if marks[n] == 1} for n in (0, 1))
    judged = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(WORD, text)
        failed = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), i is not None and i > smallest[text]]
        judged.append((lang or "", "".join(f for f, bad in zip("ABCDE", failed, strict=True) if bad), i in good, i in toxic))
    rows, totals = [], Counter()
    for part in {x[0] for x in judged}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [x for x in judged if x[0] == part], []
            for step, f in enumerate(order, 1):
                removed = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                totals[part, f] += len(removed)
                rows.append([part, order, step, len(left), len(removed), sum(f in x[1] for x in gone), sum(x[0] == part and x[1] == f for x in judged),
                             sum(x[2] for x in removed), sum(x[3] for x in removed)])
                gone += removed
    return sorted((*r, totals[r[0], r[1][r[2] - 1]]) for r in rows)


def test_audit_matches_applying_every_order(spark):
    long = " ".join(f"word{i}" for i in range(120))
    texts = [*ODD_TEXTS, long, long, long.upper(), long + " #", "again " * 150, long.upper() + " $"]
    docs = [(i, t, ["en", None, "de"][i % 3]) for i, t in enumerate(texts * 3)]
    docs += [(3, texts[3], "en"), (None, long, "en"), (None, long, "en")]  # a repeated row and rows without id
    labels = [(i, int(i % 2), int(i % 5 == 0)) for i in range(0, 50, 2)] + [(4, 0, None), (5, None, 1), (5, 1, 1), (None, 1, 1)]
    made = filter_audit.audit_filters(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, lang string, failed int"),
                                      spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, made.collect())) == audited(docs, labels)


def test_audit_of_no_rows(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], "doc_id long, text string, lang string"),
                                      spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("filters", [1, 3, 6])
def test_paths_through_the_lattice(filters):
    reaching, leaving = filter_audit.path_counts(filters)
    assert all(reaching[s] == factorial(s.bit_count()) and leaving[s] == factorial(filters - s.bit_count()) for s in range(1 << filters))
