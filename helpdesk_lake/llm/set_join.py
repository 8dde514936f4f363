"""Documents whose sets of word runs overlap enough, exactly, and the groups they form.

Two sets can only be similar if they share one of their rarest few shingles, so these
bring texts together.  Equal sets count as one.  Texts that meet are compared in tiles of
bounded size, each for one band of set sizes, since sets of too different sizes cannot be
similar.  A bitmap of each set bounds how much two can have in common; only where that is
enough are the sorted sets themselves fetched and intersected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.near_duplicates import components
from helpdesk_lake.llm.storage import read_table, stored

SHINGLE_WORDS = 4
#: Least similarity, in percent of the union.
SIMILARITY = 85
#: Shingles are counted per bucket; each task tells of its fullest buckets only.
BUCKETS, FULLEST = 1 << 20, 1 << 13
#: A tile holds about so many shingles on either side.
TILE_SHINGLES = 2_000_000
#: The tiles compared at once hold about so many times the shingles of all sets.
SETS_AT_ONCE = 8
_EDGE = np.uint64(0x5851F42D4C957F2D)


def words(texts: list[str]) -> tb.Words:
    """Runs of anything but blanks (space and the control characters from tab to carriage return), A to Z in lower case."""
    block = tb.code_points(texts)
    codes = np.where((block.codes >= 65) & (block.codes <= 90), block.codes + 32, block.codes)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    begin = tb.run_starts(blank, block.starts)
    length = np.diff(begin, append=len(codes))
    hashes, kept = tb.hash_runs(codes, begin, length), ~blank[begin]
    begin, length = begin[kept], length[kept]
    return tb.Words(hashes[kept], np.searchsorted(begin, block.starts), begin, length)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted numbers: runs of four words, or all words of a shorter text as one."""
    found = words(texts)
    grams, starts = tb.ngrams(found, SHINGLE_WORDS)
    out = []
    for i, (first, last) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        own = found.hashes[found.starts[i] : found.starts[i + 1]]
        if first == last and len(own):
            whole = np.uint64(len(own))
            for word in own:
                whole = tb.mix(np.array([whole ^ word]) * _EDGE)[0]
            out.append(np.array([whole]))
        else:
            out.append(np.unique(grams[first:last]))
    return out


def crowding(docs: DataFrame) -> np.ndarray:
    """Roughly how many documents hold a shingle of each bucket, 0 for all but crowded ones.

    This only settles which shingles count as rare: any order finds all similar sets,
    but one that puts common shingles last brings fewer others together.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for texts in tb.text_blocks(batch["text"]):
                grams, _ = tb.ngrams(words(texts), SHINGLE_WORDS)
                total += np.bincount((grams % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        top = np.argpartition(total, -FULLEST)[-FULLEST:]
        top = top[total[top] > 0]
        yield pd.DataFrame({"bucket": top, "n": total[top]})

    counted = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    # There are at most as many rows as buckets.
    rows = counted.toPandas()
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return np.minimum(out, np.iinfo(np.int32).max).astype(np.int32)


def rare_shingles(own: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """The shingles of which a similar set must hold at least one: all but what it may miss, least crowded first."""
    count = len(own) - -(-SIMILARITY * len(own) // 100) + 1
    spread = own * _EDGE
    order = np.lexsort((spread, crowded[(own % np.uint64(BUCKETS)).astype(np.int64)]))
    return own[order[:count]]


def signature(own: np.ndarray) -> bytes:
    """A bitmap with four to eight bits for each shingle, at least 128 in all."""
    bits = 1 << max(7, (4 * len(own)).bit_length())
    marks = np.zeros(bits, dtype=np.uint8)
    marks[(own * _EDGE) >> np.uint64(32) & np.uint64(bits - 1)] = 1
    return np.packbits(marks).tobytes()


def _described(docs: DataFrame, crowded) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``node`` (a number for the set, null for an empty one), its ``bitmap`` and ``rare`` shingles."""

    def describe(texts: list[str]) -> Iterator[tuple]:
        for own in shingle_sets(texts):
            if len(own):
                node = tb.mix(own ^ _EDGE).sum(dtype=np.uint64).view(np.int64)
                yield len(own), node, signature(own), rare_shingles(own, crowded.value).view(np.int64)
            else:
                yield 0, None, None, None

    @F.pandas_udf("n_shingles long, node long, bitmap binary, rare array<long>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for texts in tb.text_blocks(batch) for row in describe(texts)]
            yield pd.DataFrame(rows, columns=["n_shingles", "node", "bitmap", "rare"]).astype({"node": "Int64"})

    return docs.select("row", "doc_id", described("text").alias("found")).select("row", "doc_id", "found.*")


def _folded(bitmaps: pd.Series, words: int) -> np.ndarray:
    """A row of ``words`` 64-bit words per bitmap; longer ones are folded onto themselves."""
    return np.stack([np.bitwise_or.reduce(np.frombuffer(x, dtype=np.uint64).reshape(-1, words), axis=0) for x in bitmaps])


def unseen(sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """So many shingles of each set share their bit with another of its own."""
    return sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def most_in_common(own: np.ndarray, own_unseen: int, others: np.ndarray, others_unseen: np.ndarray) -> np.ndarray:
    """At most so many shingles has a set in common with each other one: bits that only one side has set are shingles that only it holds."""
    return np.bitwise_count(own & others).sum(axis=1, dtype=np.uint32) + np.minimum(own_unseen, others_unseen)


def enough_in_common(size, other_size):
    """So many shingles must two sets have in common to be similar."""
    return -(-SIMILARITY * (size + other_size) // (100 + SIMILARITY))


def _pairs_to_try(homes: pd.DataFrame, guests: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each guest's number the home sets (sorted by size) of other classes that it may be similar to, the most hopeful first."""
    words = min(map(len, [*homes["bitmap"], *guests["bitmap"]])) // 8
    # Bits are counted for many homes at a time, which is fastest word by word.
    home_bits, guest_bits = np.asfortranarray(_folded(homes["bitmap"], words)), _folded(guests["bitmap"], words)
    sizes, home_classes = homes["n_shingles"].to_numpy(), homes["class"].to_numpy()
    home_unseen, guest_unseen = unseen(sizes, home_bits), unseen(guests["n_shingles"].to_numpy(), guest_bits)
    for number, (size, own_class) in enumerate(zip(guests["n_shingles"].to_numpy(), guests["class"].to_numpy(), strict=True)):
        low = np.searchsorted(sizes, -(-SIMILARITY * size // 100))
        high = np.searchsorted(sizes, 100 * size // SIMILARITY, side="right")
        most = most_in_common(guest_bits[number], guest_unseen[number], home_bits[low:high], home_unseen[low:high])
        spare = most - enough_in_common(size, sizes[low:high])
        hopeful = np.flatnonzero((spare >= 0) & (home_classes[low:high] != own_class))
        yield number, low + hopeful[np.argsort(-spare[hopeful], kind="stable")]


_TILE = ["home", "band", "home_block", "guest_block"]


def _tiles(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    for _, tile in rows.groupby(_TILE, sort=False):
        homes, guests = tile[~tile["guest"]].sort_values("n_shingles"), tile[tile["guest"]]
        if len(homes) and len(guests):
            yield homes, guests


def _hopeful(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of each tile that the bitmaps leave a partner."""
    out = []
    for homes, guests in _tiles(rows):
        kept = np.zeros(len(homes), dtype=bool)
        staying = np.zeros(len(guests), dtype=bool)
        for number, others in _pairs_to_try(homes, guests):
            kept[others] = True
            staying[number] = len(others) > 0
        out += [homes[kept], guests[staying]]
    columns = ["home", "class", "node", "guest"]
    return pd.concat(out)[columns] if out else rows.iloc[:0][columns]


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a guest and a similar home set; one is enough for any two classes."""
    out = []
    for homes, guests in _tiles(rows):
        home_sets, guest_sets = ([np.frombuffer(x, dtype=np.uint64) for x in side["shingles"]] for side in (homes, guests))
        names, home_classes, linked = homes["node"].to_numpy(), homes["class"].to_numpy(), defaultdict(list)
        for number, others in _pairs_to_try(homes, guests):
            own, done = guest_sets[number], linked[guests["class"].iat[number]]
            others = others[~np.isin(home_classes[others], done)] if done else others
            while len(others):
                at, others = others[0], others[1:]
                places = np.minimum(np.searchsorted(home_sets[at], own), len(home_sets[at]) - 1)
                if (home_sets[at][places] == own).sum() >= enough_in_common(len(own), len(home_sets[at])):
                    out.append((guests["node"].iat[number], names[at]))
                    done.append(home_classes[at])
                    others = others[home_classes[others] != home_classes[at]]
    return pd.DataFrame(out, columns=["member", "leader"], dtype="int64")


def _in_tiles(homes: DataFrame, guests: DataFrame, details: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``compare`` on tiles of home and guest sets with their ``details``.

    A tile holds the home sets of one size band, and those guests that are of this
    band or next to it.  Where either side is large it is cut into blocks, and every
    block of one meets every block of the other.  A set can stand in many tiles, so these
    take turns: what is on disk at once grows with the sets, not with their tiles.
    """
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100 / SIMILARITY))).alias("band")
    size = details.select("node", "n_shingles", band)
    homes, guests = homes.join(size, "node"), guests.join(size, "node")
    blocks = F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int")
    home_blocks = homes.groupBy("home", "band").agg(blocks.alias("home_blocks"))
    near = guests.withColumn("band", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)]))).join(home_blocks, ["home", "band"])
    guest_blocks = near.groupBy("home", "band").agg(blocks.alias("guest_blocks"))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = homes.join(home_blocks, ["home", "band"]).join(guest_blocks, ["home", "band"])
    left = left.withColumn("home_block", own("home_blocks")).withColumn("guest_block", every("guest_blocks"))
    right = near.join(guest_blocks, ["home", "band"])
    right = right.withColumn("guest_block", own("guest_blocks")).withColumn("home_block", every("home_blocks"))
    columns = [*_TILE, "node", "n_shingles", "class"]
    rows = left.select(*columns, F.lit(False).alias("guest")).unionAll(right.select(*columns, F.lit(True)))
    rows = stored(rows, "tiles")
    held = lambda table: table.agg(F.sum("n_shingles")).first()[0] or 0
    in_tiles = held(rows)
    tasks, turns = in_tiles // TILE_SHINGLES + 1, in_tiles // (SETS_AT_ONCE * max(held(details), 1)) + 1
    rows = rows.withColumn("task", F.pmod(F.xxhash64(*_TILE), F.lit(tasks)))
    compared = []
    for turn in range(min(tasks, turns)):
        packed = rows.where(F.col("task") % min(tasks, turns) == turn).join(details.drop("n_shingles"), "node")
        compared.append(stored(packed.groupBy("task").applyInPandas(compare, schema), "compared"))
    return reduce(DataFrame.unionAll, compared)


def links_between(homes: DataFrame, guests: DataFrame, bitmaps: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (``member``, ``leader``) between the ``guests`` (``home``, ``class``, ``node``) and the ``homes`` (alike) of equal ``home``, where classes differ."""
    hopeful = _in_tiles(homes, guests, bitmaps, _hopeful, "home long, class long, node long, guest boolean")
    sets = stored(sets_of(hopeful.select("node").distinct()).join(bitmaps.select("node", "bitmap"), "node"), "shingle-sets")
    homes, guests = (hopeful.where(side).drop("guest").distinct() for side in ("not guest", "guest"))
    return _in_tiles(homes, guests, sets, _links, "member long, leader long")


def _rooted(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def linked_sets(rare: DataFrame, bitmaps: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root`` of all sets that are linked with others.

    ``rare`` holds each set's rare shingles (``node``, ``key``), ``bitmaps`` its size and
    bitmap; ``sets_of`` gives the sets of some nodes.  First every set is compared with one
    leader, which finds most links of large groups at one comparison each.  Then all sets
    that share a rare shingle with a leader meet those outside its class, so no link is missed.
    """
    by_key = rare.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(rare.join(by_key, "key"), "rare-shared")
    # What most copies were edited from shares its shingles with more sets than they do with one another.
    rank = met.groupBy("node").agg(F.struct(F.sum("n").alias("sharing"), "node").alias("rank"))
    leaders = met.join(rank, "node").groupBy("key").agg(F.max_by("node", "rank").alias("leader"))

    shared = met.join(leaders, "key").where("node != leader").groupBy("node", "leader").agg(F.count("*").alias("n"))
    chosen = stored(shared.groupBy("node").agg(F.max_by("leader", F.struct("n", "leader")).alias("home")), "chosen")
    homes = chosen.select("home", F.col("home").alias("class"), F.col("home").alias("node")).distinct()
    first = links_between(homes, chosen.select("home", F.col("node").alias("class"), "node"), bitmaps, sets_of)
    roots = components(first)

    # Keys with one leader have much the same sets, so these meet once for all of them.
    led = stored(_rooted(met.join(leaders, "key").select("leader", "node").distinct(), roots), "led")
    own = led.where("leader = node").select("leader", F.col("root").alias("leader_root"))
    guests = led.join(own, "leader").where("root != leader_root").select(F.col("leader").alias("home"), F.col("root").alias("class"), "node")
    guests = stored(guests, "outside-leaders-class")
    homes = led.select(F.col("leader").alias("home"), F.col("root").alias("class"), "node").join(guests.select("home").distinct(), "home")
    return components(first.unionAll(links_between(homes, guests, bitmaps, sets_of)))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    The component is the smallest id reachable over links between documents whose shingle
    sets are similar.  Null, empty and blank texts have no shingles and no links, so
    theirs is their own id.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    rows = stored(_described(docs, docs.sparkSession.sparkContext.broadcast(crowding(docs))), "described")
    # One row stands for all of an equal set; rows repeated with their ids are told apart only where there are any.
    by_row = rows.where("node IS NOT NULL").groupBy("node", "row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times"))
    distinct = by_row.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("row", "times")).alias("one")).select("node", "doc_id", "one.*")
    distinct = stored(distinct, "distinct-sets")
    repeated = not distinct.where("times > 1").isEmpty()
    of_distinct = rows.drop("doc_id").join(distinct.select("node", "row"), ["node", "row"])
    of_distinct = of_distinct.dropDuplicates(["node"]) if repeated else of_distinct

    @F.pandas_udf("binary")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([own.tobytes() for texts in tb.text_blocks(batch) for own in shingle_sets(texts)], dtype=object)

    def sets_of(nodes: DataFrame) -> DataFrame:
        chosen = docs.join(distinct.join(nodes, "node").select("node", "row"), "row")
        chosen = chosen.dropDuplicates(["node"]) if repeated else chosen
        sets = chosen.select("node", whole("text").alias("shingles"))
        return sets.withColumn("n_shingles", F.floor(F.octet_length("shingles") / 8))

    bitmaps = stored(of_distinct.select("node", "n_shingles", "bitmap"), "bitmaps")
    roots = linked_sets(of_distinct.select("node", F.explode("rare").alias("key")), bitmaps, sets_of)
    smallest = _rooted(distinct.select("node", "doc_id"), roots)
    component = smallest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    known = smallest.join(component, "root").select("node", "component_id")
    return rows.join(known, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their runs of four words."""
    return similar_documents(read_table(spark, data_dir, "documents"))
