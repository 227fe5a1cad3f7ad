"""Encoding, packing, fingerprints, languages and scores of texts, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import bpe, fingerprints, language, packing, scoring

SCHEMA = "doc_id long, text string, lang string, ids string, row string"
LONG = "word " * 30_000
ODD_TEXTS = [None, "", " ", "***", "a", "Hé, it's 42 o'clock!\n\n ok", "x" * 9_000, "a<|endoftext|>b", "漢字かな 🙂", LONG]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with clashing extra columns, a repeated row and a null id."""
    rows = [(i, t, "en", "own", "own") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    return bpe.ByteBpe(bpe.read_vocabulary(None)).library


def test_encoding_equals_the_library_on_random_signs(library):
    codec, choice = bpe.ByteBpe(bpe.read_vocabulary(None)), random.Random(1)
    signs = ["a", "b", "'", "s", "re", "ll", " ", "  ", "\n", "\t", "!", "1", "²", "é", "漢", " ", "́", "🙂", "'s", "_", "\x00"]
    for _ in range(100):
        texts = ["".join(choice.choices(signs, k=choice.randrange(14))) for _ in range(40)]
        ids, bounds = codec.encode(texts)
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("letters", ["ab", "ation", "a", "é"])
def test_tree_concatenation_of_unsplit_text_is_exact(library, letters):
    text = "".join(random.Random(2).choices(letters, k=12_000))
    ids, _ = bpe.ByteBpe(bpe.read_vocabulary(None)).encode([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_of_odd_rows(odd, library):
    rows = bpe.decode_ids(bpe.encode_texts(odd)).collect()
    assert len(rows) == odd.count()
    texts = dict(enumerate(ODD_TEXTS)) | {None: "no id"}
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_plan_holds_all_pieces_in_few_sequences():
    choice = random.Random(3)
    for histogram in ({5: 10}, {100: 3, 1: 5}, {51: 7}, {}, {choice.randrange(1, 101): choice.randrange(1, 90) for _ in range(70)}):
        plan = packing.plan_sequences(histogram, 100)
        held = Counter()
        for filling, uses in plan:
            assert sum(n * k for n, k in filling.items()) <= 100
            held.update({n: k * uses for n, k in filling.items()})
        assert held == Counter(histogram)
        large = sum(c for n, c in histogram.items() if n > 50)
        least = max(large, -(-sum(n * c for n, c in histogram.items()) // 100))
        assert sum(uses for _, uses in plan) <= 1.15 * least + 1


def test_fillings_are_planned_for_nearly_all_pieces():
    """Best fit alone needs more sequences for pieces of a quarter to half of one."""
    histogram = Counter(np.random.default_rng(0).integers(125, 275, 5000).tolist())
    fillings = packing.solve_fillings(histogram, 512)
    assert sum(k * uses for filling, uses in fillings for k in filling.values()) > 0.95 * 5000
    plain = packing.fit_rest(histogram, 512, [])
    assert sum(uses for _, uses in packing.plan_sequences(histogram, 512)) < 0.98 * sum(uses for _, uses in plain)


def test_packed_pieces_fill_sequences_without_gaps(odd):
    rows = packing.pack_documents(odd, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 64
    assert set(rows["doc_id"].dropna()) == set(range(len(ODD_TEXTS))) and rows["doc_id"].isna().sum() == 1
    longest = rows[rows["doc_id"] == len(ODD_TEXTS) - 1].sort_values("piece")
    assert (longest["length"].iloc[1:] == 64).all()
    assert (longest["start"].iloc[1:].to_numpy() == longest["length"].cumsum().iloc[:-1].to_numpy()).all()


def test_shared_passages_leave_common_fingerprints(spark):
    words = [f"w{i}" for i in range(200)]
    passage = " ".join(words[:fingerprints.WORDS + fingerprints.WINDOW - 1])
    rows = [(1, "one two three " + passage + " four"), (2, " ".join(words[100:120]) + " " + passage), (3, "short text"), (4, "***"), (5, ""), (6, None)]
    made = {r["doc_id"]: r["kept"] for r in fingerprints.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), "text", "kept").collect()}
    hashes = {k: {x >> 31 for x in v} for k, v in made.items()}
    assert hashes[1] & hashes[2]
    assert [len(made[i]) for i in (3, 4, 5, 6)] == [1, 1, 0, 0]
    positions = [fingerprints.LAST_POSITION - (x & fingerprints.LAST_POSITION) for x in made[2]]
    assert max(np.diff(positions)) <= fingerprints.WINDOW


def test_the_rightmost_of_equal_runs_is_kept(spark):
    text = " ".join(["same"] * (fingerprints.WORDS + fingerprints.WINDOW - 1))
    row = fingerprints.with_fingerprint(spark.createDataFrame([(text,)], "text string"), "text", "kept").first()
    assert [fingerprints.LAST_POSITION - (x & fingerprints.LAST_POSITION) for x in row["kept"]] == [fingerprints.WINDOW - 1]


def test_every_document_meets_the_next_one(spark):
    ids = [-5, 0, 3, 2**60, 2**60 + 1, 7, 7]
    docs = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)] + [(None, "none")], "doc_id long, text string").repartition(4)
    ordered = ["none", "text 0", "text 1", "text 2", "text 5", "text 6", "text 3", "text 4"]
    found = {r["text"]: r["after"] for r in fingerprints.with_next(docs, {"after": "text"}).collect()}
    assert found == dict(zip(ordered, ordered[1:] + ordered[:1], strict=True))


# Made-up words of three invented languages.
TONGUES = {"aa": "lorimi solana tepori nilava", "bb": "krschtz wumpft grolkh brandt", "cc": "qui'xa zho'ta xi'qua tzho'li"}


def invented(count: int, seed: int) -> list[tuple]:
    choice = random.Random(seed)
    names = sorted(TONGUES)
    return [(i, " ".join(choice.choices(TONGUES[names[i % 3]].split(), k=choice.randrange(2, 40))), names[i % 3]) for i in range(count)]


def test_languages_of_unseen_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = language.fit_languages(spark.createDataFrame([*invented(90, 1), (1, None, "aa"), (2, "x", None)], schema), per_language=20)
    unseen = spark.createDataFrame(invented(60, 2), schema)
    found = language.identify(unseen, model).collect()
    assert np.mean([r["identified"]["language"] == r["lang"] for r in found]) >= 0.95
    assert all(0 <= r["identified"]["score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark, odd):
    model = language.fit_languages(spark.createDataFrame(invented(30, 1), "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r["identified"]["language"] for r in language.identify(odd, model).collect()}
    assert [found[i] for i in range(4)] == ["und"] * 4 and found[4] in TONGUES
    assert language.with_known_language(odd, model).columns == odd.columns


def test_codewords_differ(spark):
    for n in (2, 3, 7, 20):
        words = language.codewords(n)
        assert min((a != b).sum() for i, a in enumerate(words) for b in words[:i]) >= (1 if n == 2 else 2)


def test_ordered_text_scores_above_shuffled_text(spark):
    choice, names = random.Random(4), [f"w{i}" for i in range(30)]
    ordered = [" ".join(names[(s + i) % 30] for i in range(200)) for s in choices_of(choice, 300)]
    shuffled = [" ".join(choice.sample(t.split(), 200)) for t in ordered[:20]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ordered + shuffled)], "doc_id long, text string")
    scores = {r["doc_id"]: r["per_word"] for r in scoring.score_documents(docs, rounds=3).collect()}
    assert np.mean([scores[i] for i in range(300)]) > np.mean([scores[i] for i in range(300, 320)]) + 0.5


def test_unknown_words_score_below_fluent_text(spark):
    # Made-up words: the junk texts have words that occur nowhere else.
    choice, names = random.Random(12), [f"w{i}" for i in range(1000)]
    fluent = [" ".join(names[(start + i) % 1000] for i in range(100)) for start in choice.choices(range(1000), k=200)]
    junk = [" ".join(f"junk{n}x{i}" for i in range(100)) for n in range(100)]
    docs = spark.createDataFrame(list(enumerate(fluent + junk)), "doc_id long, text string")
    scores = {r["doc_id"]: r["per_word"] for r in scoring.score_documents(docs).collect()}
    assert min(scores[i] for i in range(200)) > max(scores[i] for i in range(200, 300))


def test_every_word_is_learned_in_one_round():
    texts = [np.arange(1, n + 1, dtype=np.uint16).tobytes() for n in (0, 1, 50, 333)]
    _, words, owner = scoring.laid_out(texts)
    for rounds in (1, 2, 3):
        learned = np.concatenate([scoring.masked_words(words, owner, turn, rounds) for turn in range(rounds)])
        assert sorted(learned) == words.tolist()


@pytest.mark.parametrize("strength", [1, 200])
def test_network_step_follows_the_gradient_of_the_log_probabilities(strength):
    random, classes = np.random.default_rng(3), 40
    network = scoring.WindowNetwork.new(random.integers(0, 1000, classes))
    network.output *= strength  # scores up to hundreds, whose exponentials overflow
    around, target = random.integers(0, classes, (4, 30)).astype(np.uint16), random.integers(0, classes, 30).astype(np.uint16)
    vectors, output, bias = (x.astype(float) for x in (network.vectors, network.output, network.bias))
    hidden = np.tanh(sum(vectors[i][around[i]] for i in range(4)))
    scores = hidden @ output + bias
    logs = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
    np.testing.assert_allclose(network.log_probabilities(around, target), logs[np.arange(30), target], rtol=1e-4, atol=1e-4)

    error = (np.exp(logs) - np.eye(classes)[target]) / 30
    back = (error @ output.T) * (1 - hidden ** 2)
    for i in range(4):
        np.subtract.at(vectors[i], around[i], 0.5 * back)
    network.learn(around, target, 0.5)
    np.testing.assert_allclose(network.output, output - 0.5 * hidden.T @ error, rtol=1e-4, atol=1e-4)
    np.testing.assert_allclose(network.bias, bias - 0.5 * error.sum(0), rtol=1e-4, atol=1e-4)
    np.testing.assert_allclose(network.vectors, vectors, rtol=1e-3, atol=1e-3)


def test_classes_grow_with_the_vocabulary():
    assert scoring.class_count(10) < scoring.class_count(10**6) < scoring.class_count(10**8)


def choices_of(choice: random.Random, count: int) -> list[int]:
    return [choice.randrange(30) for _ in range(count)]


def test_scores_of_odd_rows(odd):
    rows = scoring.score_documents(odd).collect()
    assert len(rows) == odd.count()
    assert all((r["per_word"] is None) == (r["n_words"] == 0) for r in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none).count() == 0
    assert scoring.score_documents(none).count() == 0
    assert bpe.encode_texts(none).count() == 0
    assert language.identify(none, language.fit_languages(none)).count() == 0
    assert fingerprints.with_next(none.select("doc_id", "text"), {"after": "text"}).count() == 0
