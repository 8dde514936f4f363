"""Language of a text from word pieces, summed over every way to cut a word.

Each language has its own probabilities over the letter pieces of one fixed
public vocabulary.  A word's probability is the sum over all segmentations into
pieces, which a forward pass computes; a text's is the product over its words.
Expectation maximisation fits the probabilities on a bounded sample.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import read_table
from helpdesk_lake.llm.training import fold, labelled_sample

UNDETERMINED = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Runs of more letters, as in scripts without spaces, are cut: products over longer ones leave the range of floating point.
LONGEST_WORD = 48
#: Longer words are spelled apart from the others, which would all be padded to their length.
MOST_LETTERS = 24
SAMPLE_PER_LANGUAGE = 300
HELD_OUT_FOLD, FOLDS = 1, 3
#: Keeps products of small probabilities in range: every letter counts this much more, however it is cut.
PER_LETTER = 64.0
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Hashes of the vocabulary's letter pieces, ascending, and how many letters each has."""

    hashes: np.ndarray
    letters: np.ndarray


class LanguageModel(NamedTuple):
    """``pieces``: piece hashes and lengths; ``odds``: one row per piece and a last one for unknown letters, one column per language."""

    languages: list[str]
    pieces: Pieces
    odds: np.ndarray


class Spelling(NamedTuple):
    """Distinct words, longest first, with the piece found at each place for each piece length (-1: none)."""

    length: np.ndarray
    pieces: list[np.ndarray]


def vocabulary_pieces(path: str) -> Pieces:
    """The lower-case letter pieces of a rank file of base64 tokens."""
    with open(path, "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]).decode("utf-8", errors="replace").strip().lower() for line in lines]
    return hashed_pieces(token for token in tokens if token.isalpha())


def hashed_pieces(pieces: Iterable[str]) -> Pieces:
    letters = {_hash(piece): len(piece) for piece in pieces}
    hashes = sorted(letters)
    return Pieces(np.array(hashes, dtype=np.uint64), np.array([letters[x] for x in hashes], dtype=np.int64))


def _hash(piece: str) -> int:
    value = 0
    for letter in piece:
        value = (value * int(_BASE) + ord(letter) + 1) % (1 << 64)
    return value


def letter_words(texts: list[str]) -> tuple[tb.Block, tb.Words]:
    """Runs of letters; digits and all else end them."""
    block = tb.code_points(texts)
    classes = tb.character_classes()[block.codes]
    begin = tb.cut_runs(tb.run_starts(classes, block.starts), len(classes), LONGEST_WORD)
    length = np.diff(begin, append=len(classes))
    hashes, kept = tb.hash_runs(tb.lower_case()[block.codes], begin, length), classes[begin] == tb.LETTER
    begin = begin[kept]
    return block, tb.Words(hashes[kept], np.searchsorted(begin, block.starts), begin, length[kept])


def spell(block: tb.Block, begin: np.ndarray, length: np.ndarray, pieces: Pieces) -> Spelling:
    """Look up every substring that may be a piece; words must be sorted, longest first."""
    longest = int(length[0]) if len(length) else 0
    place = np.minimum(begin[:, None] + np.arange(longest), max(len(block.codes) - 1, 0))
    letters = tb.lower_case()[block.codes[place]].astype(np.uint64) + np.uint64(1)
    index, found, hashes = pd.Index(pieces.hashes), [], np.zeros_like(letters)
    for size in range(1, min(int(pieces.letters.max(initial=1)), longest) + 1):
        # Only words of this many letters hold such a piece.
        count = int(np.searchsorted(-length, -size, side="right"))
        hashes = hashes[:count, : longest - size + 1] * _BASE + letters[:count, size - 1 :]
        at = np.full(hashes.shape, -1, dtype=np.int32)
        inside = np.arange(hashes.shape[1]) + size <= length[:count, None]
        at[inside] = index.get_indexer(hashes[inside])
        if size == 1:
            at[inside & (at < 0)] = len(pieces.hashes)
        found.append(at)
    return Spelling(length, found)


def spellings(block: tb.Block, begin: np.ndarray, length: np.ndarray, pieces: Pieces) -> list[Spelling]:
    """The words' spellings, the few long words apart."""
    long = int(np.searchsorted(-length, -MOST_LETTERS))
    return [spell(block, begin[part], length[part], pieces) for part in (slice(0, long), slice(long, None))]


def forward(spelling: Spelling, odds: np.ndarray) -> np.ndarray:
    """For each place in each word, the summed probability of all segmentations up to it, by language."""
    longest = int(spelling.length[0]) if len(spelling.length) else 0
    summed = np.zeros((longest + 1, len(spelling.length), odds.shape[1]))
    summed[0] = 1
    for end in range(1, longest + 1):
        count = int(np.searchsorted(-spelling.length, -end, side="right"))
        for size in range(1, min(end, len(spelling.pieces)) + 1):
            piece = spelling.pieces[size - 1][:count, end - size]
            rows = np.flatnonzero(piece >= 0)
            summed[end, rows] += summed[end - size, rows] * odds[piece[rows]]
    return summed


def backward(spelling: Spelling, odds: np.ndarray) -> np.ndarray:
    """The same from each place to the word's end."""
    longest = int(spelling.length[0]) if len(spelling.length) else 0
    summed = np.zeros((longest + 1, len(spelling.length), odds.shape[1]))
    summed[spelling.length, np.arange(len(spelling.length))] = 1
    for begin in range(longest - 1, -1, -1):
        for size in range(1, min(longest - begin, len(spelling.pieces)) + 1):
            piece = spelling.pieces[size - 1][:, begin]
            rows = np.flatnonzero(piece >= 0)
            summed[begin, rows] += summed[begin + size, rows] * odds[piece[rows]]
    return summed


def _distinct(found: tb.Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the number of its distinct word; and where each distinct word first stands, longest first."""
    numbers, distinct = pd.factorize(found.hashes)
    first = np.zeros(len(distinct), dtype=np.int64)
    first[numbers[::-1]] = np.arange(len(numbers))[::-1]
    order = np.argsort(-found.length[first], kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[numbers], first[order]


def fit(texts: list[str], languages: list[str], pieces: Pieces, rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities of each language that occurs."""
    known, count = sorted(set(languages)), len(pieces.hashes) + 1
    scale = PER_LETTER ** np.append(pieces.letters, 1)[:, None]
    odds = np.zeros((count, len(known)))
    for column, language in enumerate(known):
        own = [text for text, x in zip(texts, languages, strict=True) if x == language]
        column_odds = np.full((count, 1), 1 / count)
        spelled = []
        for part in tb.text_blocks(pd.Series(own, dtype=object)):
            block, found = letter_words(part)
            numbers, first = _distinct(found)
            times, done = np.bincount(numbers, minlength=len(first)), 0
            for spelling in spellings(block, found.begin[first], found.length[first], pieces):
                spelled.append((spelling, times[done : done + len(spelling.length)]))
                done += len(spelling.length)
        for _ in range(rounds):
            counts = np.full(count, 0.01)
            for spelling, times in spelled:
                counts += _expected(spelling, times, column_odds * scale)
            column_odds = (counts / counts.sum())[:, None]
        odds[:, column] = column_odds[:, 0]
    return LanguageModel(known, pieces, odds * scale)


def _expected(spelling: Spelling, times: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations of all words."""
    before, after = forward(spelling, odds), backward(spelling, odds)
    counts = np.zeros(len(odds))
    share = times / after[0, :, 0] if len(times) else times
    for size, found in enumerate(spelling.pieces, start=1):
        for begin in range(found.shape[1]):
            rows = np.flatnonzero(found[:, begin] >= 0)
            piece = found[rows, begin]
            use = before[begin, rows, 0] * odds[piece, 0] * after[begin + size, rows, 0] * share[rows]
            counts += np.bincount(piece, weights=use, minlength=len(odds))
    return counts


def identify(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior; texts without letters are undetermined, with 0."""
    block, found = letter_words(texts)
    if not len(found.hashes) or not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    numbers, first = _distinct(found)
    parts = spellings(block, found.begin[first], found.length[first], model.pieces)
    summed = np.log(np.concatenate([forward(x, model.odds)[x.length, np.arange(len(x.length))] for x in parts]))
    rows = tb.owners(found.starts)
    total = np.stack([np.bincount(rows, weights=column[numbers], minlength=len(texts)) for column in summed.T], axis=1)
    share = np.exp(total - total.max(axis=1, keepdims=True))
    best, lettered = total.argmax(axis=1), np.diff(found.starts) > 0
    names = [model.languages[i] if known else UNDETERMINED for i, known in zip(best, lettered, strict=True)]
    return names, np.where(lettered, 1 / share.sum(axis=1), 0.0)


def with_language(docs: DataFrame, model: LanguageModel, found: str = "found") -> DataFrame:
    """Add a struct of ``lang`` and ``score`` for each whole text; null and letterless texts are ``und`` with 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [identify(shared.value, texts) for texts in tb.text_blocks(batch)]
            names, scores = [x for part in parts for x in part[0]], [x for part in parts for x in part[1]]
            yield pd.DataFrame({"lang": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype=float)})

    return docs.withColumn(found, identified("text"))


def document_language(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document, with the fold that the model has not seen marked."""
    docs = read_table(spark, data_dir, "documents")
    seen = docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    rows = labelled_sample(docs, seen, "lang", SAMPLE_PER_LANGUAGE)
    pieces = vocabulary_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    model = fit(rows["text"].tolist(), rows["label"].tolist(), pieces)
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )
