"""Near-duplicate documents by weighted min-wise sampling.

A text is the weighted set of its runs of five words: each weighs more the more
often the text repeats it, and less if it stands in over a tenth of all
documents.  Improved consistent weighted sampling draws samples that two texts
share with the probability of their weighted Jaccard similarity.  Texts that
agree in a whole band of samples are candidates; the exact similarity of their
texts decides, and linked texts form classes.  Bands overlap: each permutation
of the samples is cut into bands anew, which finds more at no further sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import read_table, small_batches, stored

SHINGLE_WORDS, SIMILARITY = 5, 0.8
SAMPLES, BAND_SAMPLES, PERMUTATIONS = 64, 6, 4
#: Texts that agree in fewer of their samples are not similar enough; of pairs at the least similarity, about one in fifty million does.
LEAST_AGREEING = SAMPLES // 2
#: The texts on either side of a tile have about so many characters, each counted with some more for its samples.
TILE_CHARS, SAMPLE_CHARS = 8_000_000, 500
#: Documents are counted per bucket of shingles, so the table of counts never grows.
COUNT_BUCKETS = 1 << 16
COMMON_SHARE = 0.1
BLOCK_CHARS = 200_000
_DRAWS = 1 << 18


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, how often each stands in its text, and the start of each text's shingles.

    A text of fewer than five words is one shingle; one without words has none.
    """
    found = tb.words(tb.code_points(texts), punctuation=False)
    grams, starts = tb.ngrams(found, SHINGLE_WORDS)
    rows = tb.owners(starts)
    short = np.flatnonzero((np.diff(found.starts) > 0) & (np.diff(starts) == 0))
    if len(short):
        whole = [tb.mix(np.array([hash(tuple(found.hashes[found.starts[i] : found.starts[i + 1]].tolist())) % (1 << 64)], dtype=np.uint64)) for i in short]
        grams, rows = np.concatenate([grams, *whole]), np.concatenate([rows, short])
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return grams[first], np.diff(first, append=len(grams)), np.searchsorted(rows[first], np.arange(len(texts) + 1))


def log_rarity(docs: DataFrame) -> np.ndarray:
    """The log of each bucket's weight: 0 for shingles in up to a tenth of all documents, falling beyond.

    Every task adds up its own documents; at most one number per bucket is
    shuffled by each and reaches the driver in all.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, documents = np.zeros(COUNT_BUCKETS, dtype=np.int64), 0
        for batch in batches:
            documents += len(batch)
            for texts in tb.text_blocks(batch["text"]):
                grams, _, starts = shingles(texts)
                pairs = np.unique(tb.owners(starts) * COUNT_BUCKETS + (grams % np.uint64(COUNT_BUCKETS)).astype(np.int64))
                total += np.bincount(pairs % COUNT_BUCKETS, minlength=COUNT_BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(used, -1), "documents": np.append(total[used], documents)})

    counted = docs.select("text").mapInPandas(count, "bucket long, documents long")
    rows = counted.groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas().set_index("bucket")["documents"]
    share = rows.reindex(range(COUNT_BUCKETS), fill_value=0).to_numpy() / max(rows.get(-1, 0), 1)
    rarity = np.log(1 / np.clip(share, COMMON_SHARE, 1)) / np.log(1 / COMMON_SHARE)
    return np.log(np.maximum(rarity, 0.05)).astype(np.float32)


def log_weights(grams: np.ndarray, times: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return np.log1p(np.log(times)).astype(np.float32) + rarity[(grams % np.uint64(COUNT_BUCKETS)).astype(np.int64)]


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random draws that a shingle's hash picks from: gamma(2, 1) twice (one as log), uniform, and the value at weight 1."""
    rng = np.random.default_rng(5)
    step, log_c, shift = rng.gamma(2, 1, _DRAWS), np.log(rng.gamma(2, 1, _DRAWS)), rng.uniform(0, 1, _DRAWS)
    return tuple(x.astype(np.float32) for x in (step, log_c, shift, log_c - step * (1 - shift)))


@lru_cache(maxsize=1)
def bands() -> np.ndarray:
    """The samples in each band."""
    rng = np.random.default_rng(7)
    whole = SAMPLES // BAND_SAMPLES * BAND_SAMPLES
    return np.concatenate([rng.permutation(SAMPLES)[:whole].reshape(-1, BAND_SAMPLES) for _ in range(PERMUTATIONS)])


def samples(texts: list[str], rarity: np.ndarray) -> list[np.ndarray | None]:
    """The consistent weighted samples of each text, as numbers; none for a text without words."""
    grams, times, starts = shingles(texts)
    filled = np.flatnonzero(np.diff(starts))
    if not len(filled):
        return [None] * len(texts)
    first, sizes = starts[:-1][filled], np.diff(starts)[filled]
    weights = log_weights(grams, times, rarity)
    uneven = np.flatnonzero(weights)
    step, log_c, shift, plain = _draws()
    multipliers = tb.mix(np.arange(SAMPLES, dtype=np.uint64)) | np.uint64(1)
    drawn = np.zeros((len(filled), SAMPLES), dtype=np.uint64)
    for number, multiplier in enumerate(multipliers):
        draw = ((grams * multiplier) >> np.uint64(46)).astype(np.int64)
        value = plain[draw]
        own = draw[uneven]
        level = np.floor(weights[uneven] / step[own] + shift[own])
        value[uneven] = log_c[own] - step[own] * (level - shift[own] + 1)
        lowest = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, first), sizes))
        lowest = lowest[np.searchsorted(lowest, first)]
        at = np.zeros(len(lowest), dtype=np.int64)
        place = np.searchsorted(uneven, lowest)
        hit = place < len(uneven)
        hit[hit] = uneven[place[hit]] == lowest[hit]
        at[hit] = level[place[hit]].astype(np.int64)
        drawn[:, number] = tb.mix(grams[lowest] + at.astype(np.uint64) * np.uint64(31))
    out: list[np.ndarray | None] = [None] * len(texts)
    for row, own in zip(filled.tolist(), drawn.view(np.int64), strict=True):
        out[row] = own
    return out


def band_keys(drawn: np.ndarray) -> np.ndarray:
    """One key per band, from a text's samples (or from one row of samples per text)."""
    weights = 2 * np.arange(BAND_SAMPLES, dtype=np.uint64) + np.uint64(1)
    return tb.mix((drawn.view(np.uint64)[..., bands()] * weights).sum(axis=-1, dtype=np.uint64)).view(np.int64)


def weighted_sets(texts: list[str], rarity: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct shingles, sorted, and their weights."""
    grams, times, starts = shingles(texts)
    weights = np.exp(log_weights(grams, times, rarity)).astype(float)
    return [(grams[a:b], weights[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]


def overlap(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted sets: summed minima over summed maxima of their weights."""
    (grams, weights), (others, other_weights) = left, right
    if not len(grams) or not len(others):
        return 0.0
    at = np.minimum(np.searchsorted(others, grams), len(others) - 1)
    both = others[at] == grams
    shared = np.minimum(weights[both], other_weights[at[both]]).sum()
    return float(shared / max(weights.sum() + other_weights.sum() - shared, 1e-9))


def similarity(left: str, right: str, rarity: np.ndarray) -> float:
    return overlap(*weighted_sets([left, right], rarity))


def _promising(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The pairs (``member``, ``leader``) that agree in enough samples to be worth reading their texts."""

    @F.pandas_udf("int")
    def agreeing(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series((np.stack(left) == np.stack(right)).sum(axis=1) if len(left) else [], dtype="int32")

    members = distinct.select(F.col("node").alias("member"), F.col("samples").alias("member_samples"))
    leaders = distinct.select(F.col("node").alias("leader"), F.col("samples").alias("leader_samples"))
    joined = pairs.join(members, "member").join(leaders, "leader")
    return joined.where(agreeing("member_samples", "leader_samples") >= LEAST_AGREEING).select("member", "leader")


def _verified(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """The pairs (``member``, ``leader``) whose texts reach the similarity."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        # A text that stands in many pairs is cut into shingles once.
        numbers, texts = pd.factorize(pd.concat([left, right]))
        sets = [own for block in tb.text_blocks(pd.Series(texts), BLOCK_CHARS) for own in weighted_sets(block, rarity.value)]
        return pd.Series([overlap(sets[a], sets[b]) for a, b in zip(numbers[: len(left)], numbers[len(left) :], strict=True)], dtype=float)

    members = texts.select(F.col("node").alias("member"), F.col("text").alias("member_text"))
    leaders = texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
    joined = pairs.join(members, "member").join(leaders, "leader")
    return joined.where(compare("member_text", "leader_text") >= SIMILARITY).select("member", "leader")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to, as (``node``, ``root``).

    Alternates two steps that hang a node's neighbours on the smallest of them,
    until only stars are left.  No node's neighbours are ever gathered in one place.
    """
    edges = stored(links.select(F.greatest("member", "leader").alias("node"), F.least("member", "leader").alias("root")).where("node != root").distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
        large = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("lowest"))
        small = large.join(lowest, "node").where("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        edges = stored(small.unionAll(lowest.select("node", F.col("lowest").alias("root"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def _shared_bands(distinct: DataFrame) -> DataFrame:
    """``node``, ``band``, ``key`` and ``rank`` of texts that share a key; the more texts share a text's keys, the higher its rank."""
    keys = distinct.select("node", F.posexplode("keys").alias("band", "key"))
    sizes = keys.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(sizes, ["band", "key"]), "shared")
    # The lower bits settle ties alike in every band.
    rank = F.sum("size") * F.lit(1 << 31) + F.pmod(F.xxhash64("node"), F.lit(1 << 31))
    return shared.drop("size").join(shared.groupBy("node").agg(rank.alias("rank")), "node")


def linked_classes(distinct: DataFrame, text_of: Callable[[DataFrame], DataFrame], rarity) -> DataFrame:
    """``node`` and ``root`` of the texts that belong to a class with others.

    In each band, the texts that share a key are first compared with the one of highest
    rank, which most of them were likely edited from.  That joins most texts of large
    groups at one comparison each.  Any text may still link two classes, so where a
    group holds several, all its texts then meet those of the other classes.
    """
    shared = _shared_bands(distinct)
    leaders = shared.groupBy("band", "key").agg(F.max_by("node", "rank").alias("other"))
    pairs = shared.join(leaders, ["band", "key"]).where("node != other")
    pairs = stored(pairs.select(F.greatest("node", "other").alias("member"), F.least("node", "other").alias("leader")).distinct(), "pairs")
    texts = stored(text_of(shared.select("node").distinct()), "candidate-texts")
    first = stored(_verified(_promising(pairs, distinct), texts, rarity), "verified")
    members = shared.join(components(first), "node", "left").withColumn("root", F.coalesce("root", "node"))
    return components(first.unionAll(_links_across_classes(members, distinct, texts, rarity)))


def agreeing_pairs(homes: np.ndarray, guests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the guests and homes that agree in enough samples; each side has one row of samples per text."""
    columns = np.ascontiguousarray(homes.T)
    for first in range(0, len(guests), 32):
        some = guests[first : first + 32]
        agreeing = np.zeros((len(some), len(homes)), dtype=np.uint8)
        for number, column in enumerate(columns):
            agreeing += some[:, number, None] == column
        guest, home = np.nonzero(agreeing >= LEAST_AGREEING)
        yield guest + first, home


_TILE = ["band", "key", "home_block", "guest_block"]


def _tiles(rows: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, pd.DataFrame]]:
    """The band, homes and guests of each tile."""
    for (band, *_), tile in rows.groupby(_TILE, sort=False):
        homes, guests = tile[~tile["guest"]], tile[tile["guest"]]
        if len(homes) and len(guests):
            yield band, homes, guests


def _hopeful(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of each tile whose samples leave them a partner that they did not meet in an earlier band."""
    out = [rows.iloc[:0]]
    for band, homes, guests in _tiles(rows):
        drawn = [np.stack(side["samples"]) for side in (homes, guests)]
        keys = [band_keys(x.astype(np.int64))[:, :band] for x in drawn]
        roots = [side["root"].to_numpy() for side in (homes, guests)]
        kept = [np.zeros(len(side), dtype=bool) for side in (homes, guests)]
        for guest, home in agreeing_pairs(*drawn):
            across = roots[1][guest] != roots[0][home]
            guest, home = guest[across], home[across]
            new = ~(keys[1][guest] == keys[0][home]).any(axis=1)
            kept[0][home[new]] = kept[1][guest[new]] = True
        out += [homes[kept[0]], guests[kept[1]]]
    return pd.concat(out).drop(columns=["task", "samples"])


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a guest and a home whose texts reach the similarity; one for each guest and class."""
    out = []
    for _, homes, guests in _tiles(rows):
        sets = [np.frombuffer(x, dtype=np.uint64) for x in homes["grams"]]
        known, place = np.unique(np.concatenate(sets), return_inverse=True)
        starts = tb.offsets([len(x) for x in sets])[:-1]
        weights = np.frombuffer(b"".join(homes["weights"]))
        total, own = np.add.reduceat(weights, starts), np.zeros(len(known))
        names, roots = homes["node"].to_numpy(), homes["root"].to_numpy()
        for node, root, grams, guest_weights in guests[["node", "root", "grams", "weights"]].itertuples(index=False):
            grams, guest_weights = np.frombuffer(grams, dtype=np.uint64), np.frombuffer(guest_weights)
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            both = known[at] == grams
            own[at[both]] = guest_weights[both]
            common = np.add.reduceat(np.minimum(own[place], weights), starts)
            own[at[both]] = 0
            linked = np.flatnonzero((common >= SIMILARITY * (total + guest_weights.sum() - common)) & (roots != root))
            out += [(node, name) for name in dict(zip(roots[linked], names[linked], strict=True)).values()]
    return pd.DataFrame(out, columns=["member", "leader"], dtype=object)


def _links_across_classes(members: DataFrame, distinct: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """Links (``member``, ``leader``) between ``members`` of one group (``band``, ``key``) but of different classes (``root``).

    Guests are the texts outside the class of the group's leader, homes are all.  Both
    are cut into blocks, and every block of one meets every block of the other in a
    tile of bounded size.  Only texts whose samples leave them a partner are read.
    """

    @F.pandas_udf("grams binary, weights binary")
    def weighted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [own for block in tb.text_blocks(batch, BLOCK_CHARS) for own in weighted_sets(block, rarity.value)]
            yield pd.DataFrame([(grams.tobytes(), weights.tobytes()) for grams, weights in sets], columns=["grams", "weights"])

    group = ["band", "key"]
    groups = members.groupBy(group).agg(F.max_by("root", "rank").alias("leader_root"), F.min("root").alias("low"), F.max("root").alias("high"))
    sizes = texts.select("node", (F.length("text") + SAMPLE_CHARS).alias("size"))
    homes = stored(members.join(groups.where("low != high"), group).join(sizes, "node").drop("low", "high", "rank"), "several-classes")
    blocks = lambda size: F.ceil(F.sum(size) / TILE_CHARS).cast("int")
    outside = F.col("root") != F.col("leader_root")
    sides = homes.groupBy(group).agg(blocks("size").alias("home_blocks"), blocks(F.when(outside, F.col("size"))).alias("guest_blocks"))
    homes = homes.join(sides, group)
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    guests = homes.where(outside).withColumn("guest_block", own("guest_blocks")).withColumn("home_block", every("home_blocks"))
    homes = homes.withColumn("home_block", own("home_blocks")).withColumn("guest_block", every("guest_blocks"))
    columns = [*_TILE, "node", "root", "size"]
    rows = stored(homes.select(*columns, F.lit(False).alias("guest")).unionAll(guests.select(*columns, F.lit(True))), "tiles")

    def in_tiles(rows: DataFrame, details: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
        tasks = (rows.agg(F.sum("size")).first()[0] or 0) // TILE_CHARS + 1
        packed = rows.withColumn("task", F.pmod(F.xxhash64(*_TILE), F.lit(tasks))).join(details, "node")
        return stored(packed.groupBy("task").applyInPandas(compare, schema), "compared")

    hopeful = in_tiles(rows, distinct.select("node", "samples"), _hopeful, rows.schema)
    sets = texts.join(hopeful.select("node").distinct(), "node").select("node", weighted("text").alias("found")).select("node", "found.*")
    return in_tiles(hopeful, stored(sets, "weighted-sets"), _links, "member binary, leader binary")


def _node() -> Column:
    """What stands for a text: its digest, the same for null and empty texts."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _classes_of_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``node`` of every row of ``docs``, and ``node`` and ``root`` of every distinct text."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(log_rarity(docs))

    @F.pandas_udf("keys array<long>, samples array<int>")
    def sampled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            drawn = [x for texts in tb.text_blocks(batch, BLOCK_CHARS) for x in samples(texts, rarity.value)]
            keys = [None if x is None else band_keys(x) for x in drawn]
            yield pd.DataFrame({
                "keys": pd.Series(keys, dtype=object),
                "samples": pd.Series([None if x is None else x.astype(np.int32) for x in drawn], dtype=object),
            })

    rows = stored(docs.select("doc_id", _node().alias("node"), sampled("text").alias("found")).select("doc_id", "node", "found.*"), "sampled")
    distinct = stored(rows.drop("doc_id").dropDuplicates(["node"]), "distinct")
    text_of = lambda nodes: docs.select(_node().alias("node"), "text").join(nodes, "node").dropDuplicates(["node"])
    roots = linked_classes(distinct, text_of, rarity)
    classes = distinct.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    return rows.select("doc_id", "node"), stored(classes, "classes")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``class_id``, the smallest id among its near duplicates.

    Equal texts are always one class, null and empty texts among them.  The class
    is null only where none of its documents has an id.
    """
    rows, classes = _classes_of_texts(docs)
    smallest = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(classes, "node").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(classes.join(smallest, "root"), "node").select("doc_id", "class_id")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class, with the smallest id if any has one; all columns unchanged."""
    small_batches(spark)
    rows, classes = _classes_of_texts(docs)
    by_id = rows.groupBy("node", "doc_id").agg(F.count("*").alias("times"))
    by_text = by_id.groupBy("node").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "times")).alias("first"))
    first = by_text.join(classes, "node").groupBy("root").agg(F.min(F.struct("first.unnamed", "first.doc_id", "node", "first.times")).alias("first"))
    kept = stored(first.select(F.col("first.doc_id").alias("_id"), F.col("first.node").alias("_kept"), F.col("first.times").alias("_times")), "kept")
    named = docs.withColumn("_node", _node())
    same = (F.col("_node") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    once = named.join(kept.where("_times = 1"), same, "left_semi").select(*docs.columns)
    repeated = kept.where("_times > 1")
    if repeated.isEmpty():
        return once
    return once.unionAll(named.join(repeated, same, "left_semi").dropDuplicates(["_node"]).select(*docs.columns))
