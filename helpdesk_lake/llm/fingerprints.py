"""Document fingerprints from improbable features.

Every window of 64 bytes has an entropy, and windows whose entropy is rare in
the corpus tell texts apart best.  Within each stretch of 64 windows the rarest
gets a vote, and windows with enough votes are the text's features.  They go
into a chain of Bloom filters, each for a limited number of features.  The bits
that two chains share beyond chance say how alike the texts are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import read_table

WIDTH = 64
LEVELS = 1000
VOTES = 16
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
BLOCK_CHARS = 200_000
#: Fills the gap between texts, so that no window mixes two.
_GAP = 256
_TERMS = np.round(np.arange(WIDTH + 1) * np.log2(np.maximum(np.arange(WIDTH + 1), 1)) * 65536).astype(np.int64)


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with gaps between texts, and each text's start and length."""
    length = np.array([len(text) for text in texts], dtype=np.int64)
    start = tb.offsets(length + WIDTH)[:-1]
    values = np.full(int((length + WIDTH).sum()), _GAP, dtype=np.uint16)
    values[np.arange(length.sum()) + np.repeat(start - tb.offsets(length)[:-1], length)] = np.frombuffer(b"".join(texts), dtype=np.uint8)
    return values, start, length


def _levels(values: np.ndarray) -> np.ndarray:
    """The entropy of the window that starts at each place, from 0 to ``LEVELS``; the last places have none."""
    before, after = np.zeros(len(values), dtype=np.uint8), np.zeros(len(values), dtype=np.uint8)
    for lag in range(1, WIDTH):
        same = values[lag:] == values[:-lag]
        before[lag:] += same
        after[:-lag] += same
    growth = np.diff(_TERMS)
    change = growth[before]
    change[WIDTH:] -= growth[after[:-WIDTH]]
    entropy = np.log2(WIDTH) - np.cumsum(change)[WIDTH - 1 :] / (65536 * WIDTH)
    return np.rint(entropy * (LEVELS / np.log2(WIDTH))).astype(np.int64).clip(0, LEVELS)


def _windows(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all windows and the text of each; a shorter text is one window."""
    count = np.where(length > 0, np.maximum(length - WIDTH + 1, 1), 0)
    owner = np.repeat(np.arange(len(length)), count)
    return np.arange(count.sum()) + np.repeat(start - tb.offsets(count)[:-1], count), owner


def level_counts(texts: list[str]) -> np.ndarray:
    values, start, length = _laid_out([text.encode() for text in texts])
    places, _ = _windows(start, length)
    return np.bincount(_levels(values)[places], minlength=LEVELS + 1)


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Entropy levels ranked from the rarest, counted over all windows of all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for texts in tb.text_blocks(batch["text"], BLOCK_CHARS):
                total += level_counts(texts)
        yield pd.DataFrame({"level": np.arange(LEVELS + 1), "windows": total})

    counted = docs.select("text").mapInPandas(count, "level int, windows long").groupBy("level").agg(F.sum("windows").alias("windows"))
    windows = counted.toPandas().set_index("level")["windows"].reindex(range(LEVELS + 1), fill_value=0).to_numpy()
    ranks = np.empty(LEVELS + 1, dtype=np.int64)
    ranks[np.lexsort((np.arange(LEVELS + 1), windows))] = np.arange(LEVELS + 1)
    return ranks


def fingerprints(texts: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's Bloom filters as rows of bytes; a text without bytes has none."""
    values, start, length = _laid_out([text.encode() for text in texts])
    places, owner = _windows(start, length)
    if not len(places):
        return [np.zeros((0, FILTER_BITS // 8), dtype=np.uint8)] * len(texts)
    rarest = np.full(len(values) + WIDTH, np.iinfo(np.int64).max)
    rarest[places] = (ranks[_levels(values)[places]] << 40) + places
    reach = 1
    while reach < WIDTH:
        rarest[:-reach] = np.minimum(rarest[:-reach], rarest[reach:])
        reach *= 2
    count = np.bincount(owner, minlength=len(texts))
    whole = np.arange(len(places)) - np.repeat(tb.offsets(count)[:-1], count) <= np.repeat(np.maximum(count - WIDTH, 0), count)
    votes = np.bincount(rarest[places[whole]] & ((1 << 40) - 1), minlength=len(values))[places]
    filled = np.flatnonzero(count)
    most = np.zeros(len(texts), dtype=np.int64)
    most[filled] = np.maximum.reduceat(votes, tb.offsets(count)[:-1][filled])
    chosen = votes >= np.minimum(VOTES, most)[owner]
    owner = owner[chosen]
    taken = np.where(values == _GAP, 0, values).astype(np.uint8)[places[chosen][:, None] + np.arange(WIDTH)].view(np.uint64)
    hashes = tb.mix((tb.mix(taken) * (2 * np.arange(WIDTH // 8, dtype=np.uint64) + np.uint64(1))).sum(axis=1, dtype=np.uint64))
    first = np.sort(np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1, return_index=True)[1])
    owner, hashes = owner[first], hashes[first]
    count = np.bincount(owner, minlength=len(texts))
    filters = tb.offsets(-(-count // FILTER_FEATURES))
    row = filters[owner] + (np.arange(len(owner)) - tb.offsets(count)[owner]) // FILTER_FEATURES
    bits = np.zeros((filters[-1], FILTER_BITS), dtype=bool)
    for part in range(FEATURE_BITS):
        bits[row, (hashes >> np.uint64(11 * part)) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b] for a, b in zip(filters[:-1], filters[1:], strict=True)]


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """From 0 (no more shared bits than chance gives) to 1: the mean over the shorter chain of each filter's best match."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    if len(left) > len(right):
        left, right = right, left
    a, b = (np.unpackbits(x, axis=1).astype(np.float32) for x in (left, right))
    sizes_a, sizes_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    chance, most = sizes_a * sizes_b / FILTER_BITS, np.minimum(sizes_a, sizes_b)
    return float(((a @ b.T - chance) / np.maximum(most - chance, 1e-6)).clip(0, 1).max(axis=1).mean())


def written(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``next_text``, the text of the next document by ascending id; the last takes the first's.

    Documents are dealt to ranges of ids.  The first of each range also goes to
    the range before it, so no range needs a look at another.  Null texts are
    empty, null ids come first, and rows with equal ids are ordered by text.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(np.array(docs.agg(F.percentile_approx("place", shares, 10 * ranges)).first()[0] or [], dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy(), side="left").astype(np.int32))

    firsts = docs.select("place").groupBy(range_of("place").alias("range")).agg(F.min("place").alias("first")).orderBy("range").toPandas()
    first_ids, used = firsts["first"].to_numpy(), firsts["range"].to_numpy()

    @F.pandas_udf("array<int>")
    def ranges_of(places: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, places.to_numpy(), side="left")
        number = np.searchsorted(used, own)
        is_first = first_ids[number] == places.to_numpy()
        return pd.Series([[a, used[n - 1]] if guest else [a] for a, n, guest in zip(own, number, is_first, strict=True)], dtype=object)

    dealt = docs.select("*", F.posexplode(ranges_of("place")).alias("guest", "range"))
    following = F.lead("text").over(Window.partitionBy("range").orderBy("guest", "place", "text"))
    return dealt.withColumn("next_text", following).where("guest = 0").select("doc_id", "text", "next_text")


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, and how alike they and the next document's are."""
    docs = read_table(spark, data_dir, "documents")
    ranks = spark.sparkContext.broadcast(level_ranks(docs))

    @F.pandas_udf(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    def described(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, following in batches:
            rows, done = [], 0
            for block in tb.text_blocks(texts, BLOCK_CHARS):
                after = following.iloc[done : done + len(block)].tolist()
                done += len(block)
                edited = [half_replaced(a, b) for a, b in zip(block, after, strict=True)]
                distinct = list(dict.fromkeys([*block, *after, *edited]))
                found = dict(zip(distinct, fingerprints(distinct, ranks.value), strict=True))
                for own, changed, other in zip(block, edited, after, strict=True):
                    a, b, c = found[own], found[changed], found[other]
                    digest = hashlib.sha256(changed.encode()).hexdigest()
                    rows.append((len(own), digest, written(a), written(b), likeness(a, b), likeness(a, c)))
            yield pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_text(docs).select("doc_id", described("text", "next_text").alias("found")).select("doc_id", "found.*")
