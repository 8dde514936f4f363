"""Document quality by naive Bayes support vectors.

A text is the set of its words and word pairs, and of runs of up to three word
shapes: capitals, punctuation, and whether a word repeats the one before.
Each n-gram's indicator is scaled by the log ratio of its frequencies in good and in poor documents, the
vector is brought to length one, and a linear support vector machine with hinge
loss, fitted by dual coordinate descent, gives a margin.  A logistic curve
fitted on rows that the machine has not seen turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import read_table, small_batches
from helpdesk_lake.llm.training import fold, labelled_sample

BUCKETS = 1 << 20
SAMPLE_PER_CLASS = 1500
HELD_OUT_FOLD, FOLDS = 2, 4
THRESHOLD = 0.7


class QualityModel(NamedTuple):
    """``weights`` per n-gram bucket and ``ratios`` to scale indicators; ``slope`` and ``shift`` of the curve."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text, and the start of each text's buckets."""
    block = tb.code_points(texts)
    found = tb.words(block)
    shapes = found._replace(hashes=_shapes(block, found))
    keys = []
    for kind, size in ((found, 1), (found, 2), (shapes, 1), (shapes, 2), (shapes, 3)):
        grams, starts = tb.ngrams(kind, size)
        keys.append(tb.owners(starts) * BUCKETS + (grams % np.uint64(BUCKETS)).astype(np.int64))
    distinct = np.unique(np.concatenate(keys))
    return distinct % BUCKETS, np.searchsorted(distinct, np.arange(len(texts) + 1) * BUCKETS)


def _shapes(block: tb.Block, found: tb.Words) -> np.ndarray:
    """What a word looks like: its capitals and whether it repeats; punctuation stands for itself."""
    capitals = tb.offsets(block.codes != tb.lower_case()[block.codes])
    count = capitals[found.begin + found.length] - capitals[found.begin]
    look = np.where(count == 0, 0, np.where(count < found.length, 1, 2)).astype(np.uint64)
    classes = tb.character_classes()[block.codes[found.begin]]
    look = np.where(classes == tb.OTHER, found.hashes, look)
    look[1:] += np.uint64(8) * (found.hashes[1:] == found.hashes[:-1])
    return look


def margins(model: QualityModel, texts: list[str]) -> np.ndarray:
    buckets, starts = features(texts)
    rows, count = tb.owners(starts), len(texts)
    dot = np.bincount(rows, weights=(model.weights * model.ratios)[buckets], minlength=count)
    norm = np.sqrt(np.bincount(rows, weights=model.ratios[buckets] ** 2, minlength=count))
    return dot / np.maximum(norm, 1e-9) + model.bias


def score_texts(model: QualityModel, texts: list[str]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * margins(model, texts) + model.shift, -500, 500)))


def fit(texts: list[str], labels: np.ndarray, cost: float = 1.0, epochs: int = 20, seed: int = 7) -> QualityModel:
    """Fit on texts labelled 0 or 1.  With one class only, every score is that class's smoothed share."""
    labels = np.asarray(labels)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        flat = np.zeros(BUCKETS, dtype=np.float32)
        return QualityModel(flat, flat, 0.0, 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    apart = order[: len(order) // 4] if len(order) >= 40 else order
    fitted = order[len(order) // 4 :] if len(order) >= 40 else order
    model = _support_vectors([texts[i] for i in fitted], labels[fitted], cost, epochs, rng)
    unseen = tb.text_blocks(pd.Series([texts[i] for i in apart], dtype=object))
    slope, shift = _logistic(np.concatenate([margins(model, part) for part in unseen]), labels[apart])
    return model._replace(slope=slope, shift=shift)


def _support_vectors(texts, labels, cost, epochs, rng) -> QualityModel:
    parts = [features(part) for part in tb.text_blocks(pd.Series(texts, dtype=object))]
    buckets = np.concatenate([part[0].astype(np.int32) for part in parts])
    starts = tb.offsets(np.concatenate([np.diff(part[1]) for part in parts]))
    good = labels[tb.owners(starts)] == 1
    in_good = 1 + np.bincount(buckets[good], minlength=BUCKETS)
    in_poor = 1 + np.bincount(buckets[~good], minlength=BUCKETS)
    ratios = np.log(in_good / in_good.sum()) - np.log(in_poor / in_poor.sum())
    weights, bias = np.zeros(BUCKETS), 0.0
    signs, alphas = np.where(labels == 1, 1.0, -1.0), np.zeros(len(texts))
    rows = [buckets[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    values = [ratios[row] / max(np.linalg.norm(ratios[row]), 1e-9) for row in rows]
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            alpha = min(max(alphas[i] - gradient / (values[i] @ values[i] + 1), 0.0), cost)
            step = (alpha - alphas[i]) * signs[i]
            weights[rows[i]] += step * values[i]
            bias += step
            alphas[i] = alpha
    return QualityModel(weights.astype(np.float32), ratios.astype(np.float32), float(bias), 1.0, 0.0)


def _logistic(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through smoothed labels, by Newton's method."""
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    inputs, at = np.stack([margin, np.ones_like(margin)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ inputs, -30, 30)))
        curvature = (inputs * (p * (1 - p))) @ inputs.T + 1e-6 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curvature, inputs @ (p - target)), -5, 5)
    return float(at[0]), float(at[1])


def with_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """Add a quality score from 0 to 1 of each whole text; null and empty texts get that of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([s for texts in tb.text_blocks(batch) for s in score_texts(shared.value, texts)], dtype=float)

    return docs.withColumn(score, scored("text"))


def fit_on_tables(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` documents of each class, none from the held-out fold."""
    rows = labelled_sample(docs, labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD), "quality", per_class)
    return fit(rows["text"].tolist(), rows["label"].to_numpy())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the fold that the model has not seen marked."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(docs.select("doc_id", "text"), fit_on_tables(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose quality score reaches the threshold, all columns unchanged."""
    small_batches(spark)
    columns, score = docs.columns, "_quality_score"
    model = fit_on_tables(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model, score).where(F.col(score) >= THRESHOLD).select(*columns)
