"""Toxicity by a bidirectional recurrent network over characters and words.

An inner encoder reads the characters of each distinct word.  Its vector and a
word embedding are the inputs of an outer encoder, which reads windows of
words; words that few sampled texts share have no embedding, only their letters.  Windows overlap by half and cover the whole text, and a text is as
toxic as its most toxic window.  The network is trained in numpy on each
sampled document's strongest windows, chosen anew in every epoch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm import recurrent
from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import read_table
from helpdesk_lake.llm.training import fold, labelled_sample

WINDOW, STRIDE = 32, 16
LONGEST_WORD = 24
CHARACTER_BUCKETS = 512
#: Sampled texts that must share a word for it to have an embedding.
SHARED_BY = 8
#: Windows of each text that it is trained on.
STRONGEST = 2
LEAST_STEPS = 250
SAMPLE_PER_CLASS = 700
HELD_OUT_FOLD, FOLDS = 0, 5
ENCODED_AT_ONCE = 8192
#: Words whose letters a worker remembers as encoded before it starts afresh.
REMEMBERED = 100_000

Network = dict[str, np.ndarray | recurrent.Weights]


def new_network(rng: np.random.Generator, known: np.ndarray, width: int = 8) -> Network:
    """``known`` holds the sorted hashes of the words with an embedding; row 0 is for all others."""
    return {
        "known": known,
        "characters": rng.normal(0, 0.5, (CHARACTER_BUCKETS, width)).astype(np.float32),
        "words": np.zeros((len(known) + 1, width), dtype=np.float32),
        "inner": recurrent.new_encoder(rng, width, width),
        "outer": recurrent.new_encoder(rng, 3 * width, width),
        "out": np.zeros(2 * width + 1, dtype=np.float32),
    }


class Windows:
    """The distinct words of some texts and the windows of words that cover each text."""

    def __init__(self, texts: list[str]):
        block = tb.code_points(texts)
        found = tb.words(block, longest=LONGEST_WORD)
        numbers, distinct = pd.factorize(found.hashes)
        first = np.zeros(len(distinct), dtype=np.int64)
        first[numbers[::-1]] = np.arange(len(numbers))[::-1]
        self.length = found.length[first]
        place = np.minimum(found.begin[first][:, None] + np.arange(LONGEST_WORD), max(len(block.codes) - 1, 0))
        self.letters = tb.lower_case()[block.codes[place]] % CHARACTER_BUCKETS if len(first) else place
        self.hashes = distinct
        count = np.diff(found.starts)
        self.starts = tb.offsets(np.where(count > 0, np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1, 0))
        nth = np.arange(self.starts[-1]) - np.repeat(self.starts[:-1], np.diff(self.starts))
        begin = np.repeat(found.starts[:-1], np.diff(self.starts)) + STRIDE * nth
        self.span = np.minimum(np.repeat(found.starts[1:], np.diff(self.starts)) - begin, WINDOW)
        at = np.minimum(begin[:, None] + np.arange(WINDOW), max(len(numbers) - 1, 0))
        self.words = numbers[at] if len(begin) else at


def embedding_rows(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def spelled_words(network: Network, seen: Windows, remembered: dict[int, np.ndarray]) -> np.ndarray:
    """The letters of each distinct word, encoded; ``remembered`` holds those encoded earlier by this network."""
    if len(remembered) >= REMEMBERED:
        remembered.clear()
    hashes = seen.hashes.tolist()
    new = np.array([i for i, word in enumerate(hashes) if word not in remembered], dtype=np.int64)
    for a in range(0, len(new), ENCODED_AT_ONCE):
        part = new[a : a + ENCODED_AT_ONCE]
        vectors = recurrent.encode(network["inner"], network["characters"], seen.letters[part], seen.length[part])
        remembered.update(zip(seen.hashes[part].tolist(), vectors, strict=True))
    return np.concatenate([remembered[word] for word in hashes]).reshape(len(hashes), -1)


def window_margins(network: Network, seen: Windows, remembered: dict[int, np.ndarray] | None = None) -> np.ndarray:
    """The log odds of each window."""
    if not len(seen.hashes):
        return np.zeros(0)
    spelled = spelled_words(network, seen, {} if remembered is None else remembered)
    table = np.concatenate([network["words"][embedding_rows(network["known"], seen.hashes)], spelled], axis=1)
    pooled = [
        recurrent.encode(network["outer"], table, seen.words[a : a + ENCODED_AT_ONCE], seen.span[a : a + ENCODED_AT_ONCE])
        for a in range(0, len(seen.words), ENCODED_AT_ONCE)
    ]
    return np.concatenate(pooled) @ network["out"][:-1] + network["out"][-1]


def score_texts(network: Network, texts: list[str], remembered: dict[int, np.ndarray] | None = None) -> np.ndarray:
    """The highest window score of each text; 0 for a text without words."""
    seen = Windows(texts)
    scores = np.zeros(len(texts))
    np.maximum.at(scores, tb.owners(seen.starts), 1 / (1 + np.exp(-window_margins(network, seen, remembered).clip(-500, 500))))
    return scores


def fit(texts: list[str], labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Train on texts labelled 0 or 1; small samples are gone through more often, for ``LEAST_STEPS`` steps in all."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=float)
    if not len(texts):
        return new_network(rng, np.zeros(0, dtype=np.uint64))
    order, blocks, done = rng.permutation(len(texts)), [], 0
    for part in tb.text_blocks(pd.Series([texts[i] for i in order], dtype=object)):
        blocks.append((Windows(part), labels[order[done : done + len(part)]]))
        done += len(part)
    known, ratios = _shared_words(blocks)
    network = new_network(rng, known)
    network["words"][1:, 0] = ratios
    moments: dict = {}
    strongest: dict = {}
    steps = sum(-(-len(truth) * STRONGEST // batch) for _, truth in blocks)
    for epoch in range(max(epochs, -(-LEAST_STEPS // steps))):
        for number, (seen, truth) in enumerate(blocks):
            if epoch % 2 == 0:
                strength = window_margins(network, seen) if epoch else _summed(network, seen)
                strongest[number] = _strongest(strength, seen.starts)
            chosen = rng.permutation(strongest[number])
            for begin in range(0, len(chosen), batch):
                _step(network, seen, truth, chosen[begin : begin + batch], rate, moments)
    return network


def _shared_words(blocks) -> tuple[np.ndarray, np.ndarray]:
    """Words in several texts, and the log ratio of their rates in texts labelled 1 and 0, where training starts."""
    found = []
    for seen, truth in blocks:
        inside = np.arange(WINDOW) < seen.span[:, None]
        texts = np.repeat(tb.owners(seen.starts), seen.span)
        pairs = np.unique(texts * len(seen.hashes) + seen.words[inside])
        text, word = np.divmod(pairs, max(len(seen.hashes), 1))
        found.append(pd.DataFrame({"word": seen.hashes[word], "toxic": truth[text]}))
    counts = pd.concat(found).groupby("word")["toxic"].agg(["size", "sum"])
    counts = counts[counts["size"] >= SHARED_BY]
    toxic, clean = 1 + counts["sum"].to_numpy(), 1 + (counts["size"] - counts["sum"]).to_numpy()
    return counts.index.to_numpy(), (np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())).clip(-3, 3)


def _summed(network: Network, seen: Windows) -> np.ndarray:
    """Each window's sum of log ratios, to choose the first windows."""
    inside = np.arange(WINDOW) < seen.span[:, None]
    return (network["words"][embedding_rows(network["known"], seen.hashes), 0][seen.words] * inside).sum(axis=1)


def _strongest(strength: np.ndarray, starts: np.ndarray, count: int = STRONGEST) -> list[int]:
    """The windows of each text that look most toxic."""
    return [int(a + i) for a, b in zip(starts[:-1], starts[1:], strict=True) for i in np.argsort(-strength[a:b])[:count]]


def _step(network, seen, truth, chosen, rate, moments) -> None:
    """One Adam step on some windows of one block."""
    numbers, used = np.unique(seen.words[chosen], return_inverse=True)
    inner, outer = {}, {}
    spelled = recurrent.encode(network["inner"], network["characters"], seen.letters[numbers], seen.length[numbers], inner)
    rows = embedding_rows(network["known"], seen.hashes[numbers])
    table = np.concatenate([network["words"][rows], spelled], axis=1)
    pooled = recurrent.encode(network["outer"], table, used.reshape(len(chosen), WINDOW), seen.span[chosen], outer)
    margin = pooled @ network["out"][:-1] + network["out"][-1]
    error = (1 / (1 + np.exp(-margin.clip(-500, 500))) - truth[tb.owners(seen.starts)[chosen]]) / len(chosen)
    slopes, at_table = recurrent.backward(network["outer"], outer, error[:, None] * network["out"][:-1])
    width = network["words"].shape[1]
    inner_slopes, at_characters = recurrent.backward(network["inner"], inner, at_table[:, width:])
    at_words = recurrent.scatter(rows, at_table[:, :width] * (rows > 0)[:, None], len(network["words"]))
    updates = [(network["outer"], k, g) for k, g in slopes.items()] + [(network["inner"], k, g) for k, g in inner_slopes.items()]
    updates += [(network, "characters", at_characters), (network, "words", at_words), (network, "out", np.append(error @ pooled, error.sum()))]
    moments["steps"] = steps = moments.get("steps", 0) + 1
    for owner, name, slope in updates:
        mean, spread = moments.setdefault((id(owner), name), [np.zeros_like(slope), np.zeros_like(slope)])
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope**2 - spread)
        owner[name] -= (rate * (mean / (1 - 0.9**steps)) / (np.sqrt(spread / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)


def with_toxicity(docs: DataFrame, network: Network, score: str = "score") -> DataFrame:
    """Add a toxicity score from 0 to 1 of each whole text; null and empty texts get 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        remembered: dict[int, np.ndarray] = {}
        for batch in batches:
            yield pd.Series([s for texts in tb.text_blocks(batch) for s in score_texts(shared.value, texts, remembered)], dtype=float)

    return docs.withColumn(score, scored("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fold that the network has not seen marked."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    seen = labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    rows = labelled_sample(docs, seen, "toxic", SAMPLE_PER_CLASS)
    network = fit(rows["text"].tolist(), rows["label"].to_numpy())
    return with_toxicity(docs.select("doc_id", "text"), network).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
