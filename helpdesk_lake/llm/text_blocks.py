"""Texts as flat code-point arrays, so that whole blocks are scanned with numpy.

A block holds the code points of several texts back to back.  Runs of equal
character class are found on the flat array and hashed without making a Python
string for each word.  A 64-bit hash stands for a word: among ten million
distinct words, the chance that any two share one is below one in ten thousand.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
BLOCK_CHARS = 300_000


class Block(NamedTuple):
    """Code points of several texts; text ``i`` is ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Hashes of the words of several texts; text ``i`` has ``hashes[starts[i]:starts[i + 1]]``.

    ``begin`` and ``length`` place each word in the block's code points.
    """

    hashes: np.ndarray
    starts: np.ndarray
    begin: np.ndarray
    length: np.ndarray


def text_blocks(texts: pd.Series, block_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Cut a batch into lists of whole texts of about ``block_chars`` characters; null is empty."""
    block: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def code_points(texts: list[str]) -> Block:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    return Block(codes, offsets([len(text) for text in texts]))


def offsets(lengths) -> np.ndarray:
    """Start of each item and the end of the last, from their lengths."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), dtype=np.uint8
    )
    # Unicode's White_Space property.
    for first, last in ((9, 13), (32, 32), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
                        (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)):
        table[first : last + 1] = SPACE
    return table


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """The lower-case form of every code point that has one of a single code point."""
    lowered = (chr(c).lower() for c in range(sys.maxunicode + 1))
    return np.fromiter((ord(x) if len(x) == 1 else i for i, x in enumerate(lowered)), dtype=np.uint32)


def run_starts(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where a run of one class begins; a run never crosses into the next text."""
    if not len(classes):
        return np.zeros(0, dtype=np.int64)
    begins = np.empty(len(classes), dtype=bool)
    begins[0] = True
    np.not_equal(classes[1:], classes[:-1], out=begins[1:])
    begins[text_starts[text_starts < len(classes)]] = True
    return np.flatnonzero(begins)


_MULTIPLIERS = np.zeros(0, dtype=np.uint64)


def _multipliers(count: int) -> np.ndarray:
    global _MULTIPLIERS
    if len(_MULTIPLIERS) < count:
        _MULTIPLIERS = mix(np.arange(1, max(1024, 2 * count) + 1, dtype=np.uint64)) | np.uint64(1)
    return _MULTIPLIERS


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers (the splitmix64 finaliser)."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(codes: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run; the runs must follow one another without gaps from the first."""
    if not len(begin):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(length.sum(), dtype=np.int64) - np.repeat(begin - begin[0], length)
    end = begin[0] + len(place)
    products = (codes[begin[0] : end].astype(np.uint64) + np.uint64(1)) * _multipliers(int(length.max()))[place]
    return mix(np.add.reduceat(products, begin - begin[0]))


def cut_runs(begin: np.ndarray, end: int, longest: int) -> np.ndarray:
    """Starts of the same runs after each is cut into pieces of at most ``longest``."""
    pieces = -(-np.diff(begin, append=end) // longest)
    return np.repeat(begin, pieces) + longest * (np.arange(pieces.sum()) - np.repeat(offsets(pieces)[:-1], pieces))


def words(block: Block, punctuation: bool = True, longest: int | None = None) -> Words:
    """Lower-case words (letters and digits) and, if wanted, runs of punctuation.

    Words of over ``longest`` characters count as several.
    """
    codes, classes = lower_case()[block.codes], character_classes()[block.codes]
    classes = np.where(classes == NUMBER, LETTER, classes)
    begin = run_starts(classes, block.starts)
    if longest:
        begin = cut_runs(begin, len(codes), longest)
    length = np.diff(begin, append=len(codes))
    hashes = hash_runs(codes, begin, length)
    kept = classes[begin] != SPACE if punctuation else classes[begin] == LETTER
    begin, length = begin[kept], length[kept]
    return Words(hashes[kept], np.searchsorted(begin, block.starts), begin, length)


def owners(starts: np.ndarray) -> np.ndarray:
    """The text number of each item, from the texts' starts."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def ngrams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row within each text, and the starts of each text's n-grams."""
    count = np.maximum(np.diff(found.starts) - size + 1, 0)
    starts = offsets(count)
    first = np.arange(starts[-1]) - np.repeat(starts[:-1] - found.starts[:-1], count)
    combined = np.zeros(len(first), dtype=np.uint64)
    for place in range(size):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + found.hashes[first + place]
    return mix(combined), starts
