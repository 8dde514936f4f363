"""Exact byte-pair encoding in linear time, and decoding through an offset table.

A text is first cut as byte-level vocabularies prescribe: contractions, words,
numbers and punctuation with their leading space, and white space.  Each
distinct piece is encoded once: an Aho-Corasick automaton finds the longest
token at every byte, and the encoder takes these tokens from left to right.  It
keeps a token only if merging would leave it standing beside the one before,
and else tries the next shorter token or steps back.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import read_table, small_batches

VOCABULARY = "byte_bpe_50k.json"
#: Pieces and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 100_000
NEVER = 1 << 62
ROWS_AT_ONCE = 256


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: visible characters stand for themselves, others for 256 and up."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level vocabulary file."""

    def __init__(self, file_text: str):
        content = json.loads(file_text)
        letters = byte_letters()
        spelled = lambda token: bytes(letters[x] for x in token)
        self.ids = {spelled(token): number for token, number in content["model"]["vocab"].items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        self.ranks = {(self.ids[spelled(a)], self.ids[spelled(b)]): rank for rank, (a, b) in enumerate(pairs)}
        self.halves = {self.ids[spelled(a + b)]: (self.ids[spelled(a)], self.ids[spelled(b)]) for a, b in reversed(pairs)}
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.bytes_of = {number: token for token, number in self.ids.items()}
        self.bytes_of |= {number: token.encode() for token, number in self.added.items()}
        every = [self.bytes_of.get(number, b"") for number in range(max(self.bytes_of) + 1)]
        self.blob = np.frombuffer(b"".join(every), dtype=np.uint8)
        self.offsets = tb.offsets([len(token) for token in every])
        self.automaton = ahocorasick.Automaton()
        for token, number in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), number))
        self.automaton.make_automaton()
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.pieces: dict[int, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.shorter = lru_cache(maxsize=None)(self._shorter)
        self.edge = lru_cache(maxsize=None)(self._edge)

    def _shorter(self, token: int) -> int | None:
        """The longest token that begins this one and is not the whole of it."""
        spelled = self.bytes_of[token]
        return next((self.ids[spelled[:n]] for n in range(len(spelled) - 1, 0, -1) if spelled[:n] in self.ids), None)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stand at one end of a token while it is merged, each with the merge that ends it."""
        steps = [(token, NEVER)]
        while token in self.halves:
            rank, token = self.ranks[self.halves[token]], self.halves[token][side]
            steps.append((token, rank))
        return steps[::-1]

    def stand_together(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens would leave exactly these two.

        Both tokens are built up merge by merge in rank order.  If the parts that
        meet in the middle can merge before either grows, the border is lost.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        before, after = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        kept = True
        while kept:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            rank = self.ranks.get((a, b), NEVER)
            kept = not (rank < a_ends and rank <= b_ends and rank < NEVER)
            if a_ends == b_ends == NEVER:
                break
            i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = kept
        return kept

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ids and len(piece) == 1:
            return [self.ids[piece]]
        longest = [0] * len(piece)
        for end, (size, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - size + 1] = token
        chosen: list[int] = []
        place, token, hopeless = 0, longest[0], set()
        while place < len(piece):
            end = place + len(self.bytes_of[token])
            if end not in hopeless and (not chosen or self.stand_together(chosen[-1], token)):
                chosen.append(token)
                place, token = end, longest[end] if end < len(piece) else 0
                continue
            token = self.shorter(token)
            while token is None:
                hopeless.add(place)
                last = chosen.pop()
                place -= len(self.bytes_of[last])
                token = self.shorter(last)
        return chosen


def piece_starts(block: tb.Block) -> np.ndarray:
    """Where the pieces of byte-level vocabularies begin in a block of texts."""
    codes, size = block.codes, len(block.codes)
    classes = tb.character_classes()[codes]
    runs = tb.run_starts(classes, block.starts)
    ends = np.append(runs[1:], size)
    begins = np.zeros(size + 1, dtype=bool)
    begins[runs] = True
    text_starts = np.zeros(size + 1, dtype=bool)
    text_starts[block.starts] = True
    # The last white-space character before other text stands alone, or leads it if it is a plain space.
    spaces = (classes[runs] == tb.SPACE) & ~text_starts[ends]
    last = ends[spaces] - 1
    begins[last] = True
    begins[last[codes[last] == 32] + 1] = False
    # A lone apostrophe without a leading space takes a contraction's letters with it.
    quotes = runs[(codes[runs] == ord("'")) & (ends - runs == 1) & begins[runs]]
    for quote in quotes.tolist():
        for letters in ("s", "t", "re", "ve", "m", "ll", "d"):
            end = quote + 1 + len(letters)
            if end <= size and not text_starts[quote + 1 : end].any() and codes[quote + 1 : end].tolist() == [*map(ord, letters)]:
                begins[quote + 1] = False
                begins[end] = True
                break
    return np.flatnonzero(begins[:size])


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[np.ndarray]:
    """The token ids of each text, as unsigned 32-bit integers.  Added tokens in a text keep their own id."""
    parts, marks = [], []
    for text in texts:
        found = vocabulary.added_pattern.findall(text) if "<" in text or not vocabulary.added else []
        parts += vocabulary.added_pattern.split(text) if found else [text]
        marks.append([vocabulary.added[x] for x in found])
    encoded = _encode_plain(vocabulary, parts)
    out, done = [], 0
    for mark in marks:
        own = encoded[done : done + len(mark) + 1]
        done += len(own)
        between = [np.array([x], dtype="<u4") for x in mark]
        out.append(np.concatenate([x for pair in zip(own, [*between, own[0][:0]], strict=True) for x in pair]) if mark else own[0])
    return out


def _encode_plain(vocabulary: Vocabulary, texts: list[str]) -> list[np.ndarray]:
    block, whole = tb.code_points(texts), "".join(texts)
    begin = piece_starts(block)
    length = np.diff(begin, append=len(block.codes))
    numbers, distinct = pd.factorize(tb.hash_runs(block.codes, begin, length))
    first = np.zeros(len(distinct), dtype=np.int64)
    first[numbers[::-1]] = np.arange(len(numbers))[::-1]
    if len(vocabulary.pieces) >= REMEMBERED:
        vocabulary.pieces.clear()
    known, tokens = vocabulary.pieces, []
    for key, a, n in zip(distinct.tolist(), begin[first].tolist(), length[first].tolist(), strict=True):
        ids = known.get(key)
        if ids is None:
            ids = known[key] = vocabulary.encode_piece(whole[a : a + n].encode())
        tokens.append(ids)
    flat = np.fromiter(chain.from_iterable(tokens), dtype="<u4")
    starts = tb.offsets([len(ids) for ids in tokens])
    count = np.diff(starts)[numbers]
    ends = tb.offsets(count)
    ids = flat[np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], count)]
    cuts = ends[np.searchsorted(begin, block.starts)]
    return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text that the ids spell; bytes that are not UTF-8 become replacement characters."""
    count = np.diff(vocabulary.offsets)[ids]
    ends = tb.offsets(count)
    at = np.arange(ends[-1]) + np.repeat(vocabulary.offsets[ids] - ends[:-1], count)
    return vocabulary.blob[at].tobytes().decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _vocabulary(file_text: str) -> Vocabulary:
    return Vocabulary(file_text)


def with_token_ids(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids") -> DataFrame:
    """Add each whole text's token ids as little-endian unsigned 32-bit integers; null texts have none.

    ``vocabulary_file`` is read on the driver; its content travels with the job.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for texts in tb.text_blocks(batch):
                yield pd.Series([x.tobytes() for x in encode_texts(vocabulary, texts)], dtype=object)

    return docs.withColumn(ids, encoded("text"))


def with_decoded_text(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids spells; null ids spell an empty text."""
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[first : first + ROWS_AT_ONCE]
                yield pd.Series([decode_ids(vocabulary, np.frombuffer(x or b"", dtype="<u4")) for x in rows], dtype=object)

    return docs.withColumn(text, decoded(ids))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), file)
    return with_decoded_text(encoded.drop("text"), file).select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id, source and token ids, ready for training."""
    small_batches(spark)
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return with_token_ids(docs, file).select("doc_id", "source", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), "token_ids")
