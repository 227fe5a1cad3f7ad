"""Near duplicates, repeated lines, personal data, addresses and vector search."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import addresses, components, near_duplicates, personal_data, vector_search
from quarry.plans.common import BATCH_ROWS_CONF, SHUFFLE_CLEANUP_CONF, materialize

DOCS = "doc_id long, text string, n_chars long, node string, removed string"


def documents(spark, texts: list, ids: list | None = None):
    rows = [(i, t, None if t is None else len(t), "own", "own") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def prose(choice: random.Random, words: int) -> list[str]:
    return ["".join(choice.choices("abcdefgh", k=6)) for _ in range(words)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_dart_signatures_estimate_weighted_similarity():
    choice = np.random.default_rng(5)
    elements, weights = choice.integers(1, 2**63, 300).astype(np.uint64), choice.uniform(0.2, 4, (2, 300))
    owner = np.repeat([0, 1], 300)
    signature = near_duplicates.dart_signatures(owner, np.tile(elements, 2), weights.ravel(), 2, 2000)
    exact = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.05


def test_near_copies_share_a_class(spark):
    choice = random.Random(6)
    base, other = prose(choice, 300), prose(choice, 300)
    near = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(t) for t in (base, near, other, base, base[:150] + other[:150])] + [None, "", "***", "one two", "One, two!", "one three"]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8, 10: 10}
    kept = near_duplicates.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4, 5, 7, 8, 10]


def test_a_large_group_of_near_copies_is_one_class(spark):
    choice = random.Random(7)
    base, texts = prose(choice, 120), []
    for _ in range(300):
        at = choice.randrange(120)
        texts.append(" ".join([*base[:at], *prose(choice, 1), *base[at + 1:]]))
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).select("class_id").distinct().count()
    assert found == 1


def test_copies_similar_only_to_their_source_join_its_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 60)
    choice = random.Random(11)
    source = prose(choice, 400)
    texts = [" ".join(source)]
    for _ in range(250):
        copy = list(source)
        for at in choice.sample(range(5, 395, 6), 6):
            copy[at] = prose(choice, 1)[0]
        texts.append(" ".join(copy))
    shared, size = near_duplicates.shared_runs(near_duplicates.pa.array(texts))
    alike = shared / (size[:, None] + size - shared)
    assert alike[0].min() > 0.84 and np.median(alike[1:, 1:]) < 0.76
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).select("class_id").distinct().count()
    assert found == 1


def repeated_by_force(texts: list, threshold: float = 0.8) -> dict[int, list[int]]:
    seen, repeated = [], {}
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = set(re.findall(r"[a-z0-9]+", line.lower()))
            if words:
                if any(len(words & s) >= threshold * len(words | s) - 1e-9 for s in seen):
                    repeated.setdefault(doc, []).append(number)
                seen.append(words)
    return repeated


def test_a_written_table_leaves_no_shuffle_files(spark, tmp_path):
    """Shuffle files lie in the folders of Spark's block manager."""
    folders = [str(f) for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]

    def shuffled() -> set[str]:
        return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}

    before = shuffled()
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), f"{tmp_path}/counts")
    assert not shuffled() - before
    assert counts.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_written_steps_hand_python_few_rows_at_a_time(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    before = spark.conf.get(BATCH_ROWS_CONF)
    found = materialize(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), f"{tmp_path}/sizes", 1024)
    assert sorted(r["n"] for r in found.collect()) == [904, 1024, 1024, 1024, 1024]
    assert spark.conf.get(BATCH_ROWS_CONF) == before


def choices(choice: random.Random) -> list[int]:
    return [choice.randrange(1, 13) for _ in range(8)]


# Invented addresses, numbers and accounts; the card and the account are published test numbers.
FINDS = [
    ("write to a.b@mail.example.com now", ["email:9:29"]),
    ("a@b.c@d.e", ["email:0:5"]),
    ("x" * 50_000 + "@ no", []),
    ("host 10.0.0.1, not 10.0.0.256 or 1.2.3", ["ip:5:13"]),
    ("card 4111 1111 1111 1111.", ["card:5:24"]),
    ("card 4111 1111 1111 1112.", []),
    ("é +1 (784) 555-8120", ["phone:2:19"]),
    ("IBAN GB82 WEST 1234 5698 7654 32", ["iban:5:32"]),
    ("phone 784-555-8120", ["local_phone:6:18"]),
    ("item 784-555-8120", []),
    ("1" * 50_000, []),
    ("", []),
    (None, []),
    ("IBAN GB82 WEST 1234 5698 7654 32 BIC WESTGB2L", ["iban:5:32"]),
    ("from GB82 WEST 1234 5698 7654 32 EUR 250", ["iban:5:32"]),
    ("from GB82 WEST 1234 5698 7654 32 250 EUR", ["iban:5:32"]),
]


def test_personal_data_spans_and_masks(spark):
    docs = documents(spark, [t for t, _ in FINDS])
    rows = docs.select("doc_id", personal_data.joined(personal_data.personal_spans("text")).alias("found")).collect()
    assert {r["doc_id"]: r["found"] for r in rows} == {i: ",".join(s) for i, (_, s) in enumerate(FINDS)}
    masked = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs).collect()}
    assert masked[0] == "write to <email> now" and masked[12] is None and masked[5] == FINDS[5][0]


def base_finds(text):
    """The four kinds that are always reported, straight from their patterns."""
    def number(found):
        return re.sub("[^0-9]", "", found)

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    return {(m.start(), kind, m.end()) for kind, (pattern, fits) in rules.items() for m in re.finditer(pattern, text) if fits(m[0])}


def test_base_kinds_match_their_patterns_on_random_texts():
    chance = np.random.default_rng(5)
    pieces = ["1", "25", "300", "0", ".", ".", " ", "-", "+", "(", ")", "@", "a", "b.c", "4111 1111 1111 1111", "10.0.0.1", "tel ", "é", "\n"]
    for _ in range(20_000):
        text = "".join(chance.choice(pieces, chance.integers(1, 25)))
        assert {s[:3] for s in personal_data.find_spans(text) if s[1] in personal_data.BASE_KINDS} == base_finds(text), text


# Invented numbers.
@pytest.mark.parametrize("text, found", [
    ("tél. 01 23 45 67 89", "01 23 45 67 89"), ("teléfono 912 345 678", "912 345 678"), ("Telefon: 030 12345678", "030 12345678"),
    ("call (555) 123-4567 today", "(555) 123-4567"), ("phone 555-123-4567 in 2024", "555-123-4567"), ("01 23 45 67 89", None),
    ("call 12 34 56 78 90 12 34 56", None), ("call on 2024-10-11", None)])
def test_local_phones_need_a_telling_word(text, found):
    assert [text[s:e] for s, kind, e, _ in personal_data.find_spans(text) if kind == "local_phone"] == ([found] if found else [])


def test_context_raises_the_score():
    plain, told = (personal_data.find_spans(t)[0][3] for t in ("so 10.0.0.1 it is", "server 10.0.0.1"))
    assert 0 < plain < told <= 1


def test_time_grows_with_the_number_of_finds():
    """Twenty times the finds would take four hundred times as long if all were compared."""
    def seconds(n):
        text = "10.0.0.1 tel 555-123-4567 " * n
        begin = time.process_time()
        assert len(personal_data.find_spans(text)) == 2 * n
        return time.process_time() - begin

    seconds(100)
    assert seconds(40_000) < 100 * max(seconds(2_000), 0.005)


def test_address_rules_and_classifier(spark):
    # Invented hosts.
    labelled = [(f"https://{n}.example/{i}", float(n.startswith("bad"))) for i in range(5) for n in ("badluck", "badbets", "goodnews", "gardens")]
    model = addresses.fit_addresses(spark.createDataFrame([*labelled, (None, 1.0)], "url string, blocked double"))
    urls = ["https://WWW.Site.org/en/1?x=/", "http://site.org/en/2", "ftp://site.org", "https://badbets.example/9", "https://notsite.org/en/#a", None, "no host"]
    rules = [("site.org", "/en/", "block"), ("www.site.org", "/en/", "allow")]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in addresses.judge_addresses(pages, model, rules).collect()}
    assert found[0] == ("www.site.org", "/en/1", "www.site.org/en/", "allow")
    assert found[1] == ("site.org", "/en/2", "site.org/en/", "block")
    assert found[2][:3] == ("site.org", "", None) and found[4][:3] == ("notsite.org", "/en/", None)
    assert found[3][3] == "block" and found[5][:3] == found[6][:3] == ("", "", None)


@pytest.mark.parametrize("size", [1.0, 1e7])
def test_vector_search_equals_brute_force(spark, size):
    choice = np.random.default_rng(9)
    vectors = np.round(choice.normal(0, 0.3, (1500, 24)) * size, 1)
    vectors[10:60] = vectors[0]
    ids = np.arange(1500)
    ids[1] = 0
    vectors[1] = vectors[0]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)] + [(100, None), (100, []), (100, [None] * 24), (100, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.highest_products(table, table["vec_id"] % 50 == 0, k=7).toPandas()
    whole = np.floor(vectors * 64).astype(np.int64).astype(object)
    assert len(found) == 7 * 31
    for row in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[row]
        best = sorted((-s, i) for n, (s, i) in enumerate(zip(scores, ids, strict=True)) if n != row)[:7]
        own = found[found["query_id"] == ids[row]].sort_values(["rank", "vec_id"])
        assert sorted({(-s, i) for s, i in zip(own["score"], own["vec_id"], strict=True)}) == sorted(set(best))
