import os

import numpy as np
import pytest

from helpdesk_lake.llm import language, quality, recurrent, toxicity
from helpdesk_lake.llm.training import labelled_sample
from tests.llm.rows import ODD, documents, prose

EMPTY = "doc_id long, quality int, toxic int"


def test_quality_separates_unseen_texts():
    good = [prose(i, 60) + "." for i in range(120)]
    poor = [" | ".join(prose(1000 + i, 60).split()) for i in range(120)]
    model = quality.fit(good[:80] + poor[:80], np.array([1] * 80 + [0] * 80))
    scores = quality.score_texts(model, good[80:] + poor[80:])
    assert (scores[:40] >= quality.THRESHOLD).all() and (scores[40:] < quality.THRESHOLD).all()


def test_toxicity_finds_one_bad_window_in_unseen_texts():
    # Made-up insult words, planted once in the middle of a text.
    bad = [prose(i, 50) + f" grobnik zlutter{'s' * (i % 2)} " + prose(500 + i, 50) for i in range(60)]
    clean = [prose(2000 + i, 100) for i in range(60)]
    network = toxicity.fit(bad[:40] + clean[:40], np.array([1] * 40 + [0] * 40))
    scores = toxicity.score_texts(network, bad[40:] + clean[40:])
    assert (scores[:20] >= 0.5).mean() >= 0.9 and (scores[20:] < 0.5).mean() >= 0.9


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    weights = {name: value.astype(float) for name, value in recurrent.new_encoder(rng, 3, 2).items()}
    weights["v"] = rng.normal(size=4)
    table, index, length, slope = rng.normal(size=(5, 3)), rng.integers(0, 5, (4, 6)), np.array([2, 6, 1, 4]), rng.normal(size=(4, 4))
    tape = {}
    recurrent.encode(weights, table, index, length, tape)
    found, _ = recurrent.backward(weights, tape, slope)
    for name, value in weights.items():
        at, sides = tuple(0 for _ in value.shape), []
        for step in (0.01, -0.02):
            value[at] += step
            sides.append((recurrent.encode(weights, table, index, length) * slope).sum())
        value[at] += 0.01
        assert (sides[0] - sides[1]) / 0.02 == pytest.approx(found[name][at], abs=2e-3)


def test_language_sums_all_segmentations_of_a_word():
    pieces = language.hashed_pieces(("a", "b", "ab"))
    odds = np.zeros((4, 1))
    for piece, value in (("a", 0.5), ("b", 0.25), ("ab", 0.125)):
        odds[np.searchsorted(pieces.hashes, np.uint64(language._hash(piece)))] = value
    block, found = language.letter_words(["abab"])
    spelling = language.spell(block, found.begin, found.length, pieces)
    # ab|ab, a|b|ab, ab|a|b and a|b|a|b
    assert language.forward(spelling, odds)[4, 0, 0] == pytest.approx((0.125 + 0.5 * 0.25) ** 2)


def spelled_out(word, odds):
    """The summed probability of every way to cut a word, each listed."""
    if not word:
        return 1.0
    return sum(odds[word[:end]] * spelled_out(word[end:], odds) for end in range(1, len(word) + 1) if word[:end] in odds)


def test_language_score_is_that_of_all_segmentations():
    """For a whole text, words of up to 30 letters and digits inside words included."""
    pieces = ["a", "b", "c", "ab", "bca", "abcabcabcab"]
    model = language.fit(["abcab ab cab", "ccb bb abcabcabcabc"], ["x", "y"], language.hashed_pieces(pieces))
    scale = language.PER_LETTER
    at = {piece: np.searchsorted(model.pieces.hashes, np.uint64(language._hash(piece))) for piece in pieces}
    chance = [np.prod([spelled_out(w, {p: model.odds[at[p], i] / scale ** len(p) for p in pieces}) for w in ("abc", "bcab", "abc" * 10)]) for i in (0, 1)]
    names, scores = language.identify(model, ["Abc4bcab, " + "abc" * 10])
    assert names == ["xy"[int(np.argmax(chance))]] and scores[0] == pytest.approx(max(chance) / sum(chance))


def test_language_of_unseen_texts():
    pieces = language.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    english = "the river runs through the old town and its people walk along the water every morning"
    german = "der Fluss fließt durch die alte Stadt und die Leute gehen jeden Morgen am Wasser entlang"
    model = language.fit([english, german], ["en", "de"], pieces)
    names, scores = language.identify(model, ["people walk through the town", "die Leute gehen durch die Stadt", "123 !", "", "4you 2day", "x" * 5000])
    assert names[:5] == ["en", "de", "und", "und", "en"] and (scores[:2] > 0.5).all() and (scores[2:4] == 0).all()
    assert names[5] != "und" and np.isfinite(scores).all()


def test_odd_rows_and_empty_tables(spark):
    docs, none = documents(spark, ODD), spark.createDataFrame([], EMPTY)
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (7, 0, 1), (8, None, None), (None, 1, 1)], EMPTY)
    assert labelled_sample(docs, labels, "quality", 5)["doc_id"].tolist() == [1, 7]
    for known in (labels, none):
        rows = labelled_sample(docs, known, "toxic", 5)
        network = toxicity.fit(rows["text"].tolist(), rows["label"].to_numpy())
        scores = [row.found for row in toxicity.with_toxicity(docs, network, "found").collect()]
        assert len(scores) == len(ODD) and all(0 <= x <= 1 for x in scores) and scores[1] == scores[2] == 0
        scores = [row.found for row in quality.with_quality(docs, quality.fit_on_tables(docs, known), "found").collect()]
        assert len(scores) == len(ODD) and all(0 <= x <= 1 for x in scores) and scores[1] == scores[2]
    silent = language.fit([], [], language.hashed_pieces([]))
    assert {row.found.lang for row in language.with_language(docs, silent).collect()} == {"und"}
    assert quality.with_quality(docs.limit(0), quality.fit([], np.array([]))).count() == 0
