"""Which beginnings conversations share, as nodes of a trie over their turns.

A node stands for one sequence of first turns.  Conversations that begin alike go to
one shard, which numbers its turns densely and packs its trie into two arrays: BASE
of a node plus a turn's number is the child's place, and CHECK there names the node.
All conversations of a shard walk these arrays at once.  Nodes that too many
conversations share for one shard, the root among them, are put together from the
shards' results by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import stored

#: Beginnings of more than this many different conversations are not kept in one shard.
SHARD_CONVERSATIONS = 20_000
#: About so many turns share a task's arrays.
SHARD_TURNS = 200_000
NOTHING_ENDS = hashlib.sha256(b"").hexdigest()
_KEY = "struct<a: long, b: long>"
NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    f"ends_sha256 string, top {_KEY}"
)


class DoubleArray:
    """BASE and CHECK of a trie, filled one node's children at a time; node 0 is the root."""

    def __init__(self, labels: int) -> None:
        self.base = np.zeros(labels + 2, dtype=np.int64)
        self.check = np.full(labels + 2, -1, dtype=np.int64)
        self.check[0] = 0
        self._free = 1

    def _reach(self, place: int) -> None:
        if place >= len(self.check):
            more = max(len(self.check), place + 1 - len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])

    def add_children(self, node: int, labels: np.ndarray) -> None:
        """Give ``node`` a child for each of the ascending ``labels``, at the first base where all their places are free."""
        while self._free < len(self.check) and self.check[self._free] >= 0:
            self._free += 1
        place, span = self._free, labels - labels[0]
        while True:
            self._reach(place + int(span[-1]))
            if (self.check[place + span] < 0).all():
                break
            place += 1
        self.base[node] = place - labels[0]
        self.check[place + span] = node

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The child of each node by its label."""
        places = self.base[nodes] + labels
        if not (self.check[places] == nodes).all():
            raise KeyError("no such child")
        return places


def pack(sequences: np.ndarray, starts: np.ndarray) -> tuple[DoubleArray, list[tuple[np.ndarray, np.ndarray]]]:
    """Build the trie of all sequences (dense labels, back to back) and walk it.

    Gives, for each depth, the numbers of the sequences that reach it and their nodes.
    """
    trie = DoubleArray(int(sequences.max(initial=0)) + 1)
    rows, lengths = np.arange(len(starts) - 1), np.diff(starts)
    nodes, levels, depth = np.zeros(len(rows), dtype=np.int64), [], 0
    while True:
        going = lengths[rows] > depth
        rows, nodes = rows[going], nodes[going]
        if not len(rows):
            return trie, levels
        labels = sequences[starts[rows] + depth]
        children = np.unique(np.stack([nodes, labels], axis=1), axis=0)
        cuts = np.flatnonzero(np.diff(children[:, 0])) + 1
        for own in np.split(children, cuts):
            trie.add_children(int(own[0, 0]), own[:, 1])
        nodes = trie.step(nodes, labels)
        levels.append((rows, nodes))
        depth += 1


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of a shard, whose tries hang side by side below node 0."""
    column = {name: shard[name].combine_chunks() for name in shard.column_names}
    starts = tb.offsets(pa.compute.list_value_length(column["labels"]).to_numpy())
    _, labels = np.unique(column["labels"].flatten().to_numpy(), return_inverse=True)
    sizes = column["sizes"].flatten().to_numpy()
    trie, levels = pack(labels, starts)

    places = len(trie.check)
    counts, own_id, times = np.zeros(places, dtype=np.int64), np.full(places, np.iinfo(np.int64).max), column["n_convs"].to_numpy()
    size, depths, end = np.zeros(places, dtype=np.int64), np.zeros(places, dtype=np.int64), np.full(places, -1)
    for depth, (rows, nodes) in enumerate(levels):
        np.add.at(counts, nodes, times[rows])
        np.minimum.at(own_id, nodes, column["conv_id"].to_numpy()[rows])
        size[nodes] = sizes[starts[rows] + depth]
        depths[nodes] = column["above"].to_numpy()[rows] + depth + 1
        last = np.diff(starts)[rows] == depth + 1
        end[nodes[last]] = rows[last]
    children, leaves, saved = (np.zeros(places, dtype=np.int64) for _ in range(3))
    for _, nodes in reversed(levels):
        nodes = np.unique(nodes)
        leaves[nodes] += children[nodes] == 0
        saved[nodes] += (counts[nodes] - 1) * size[nodes]
        for total, own in ((children, 1), (leaves, leaves[nodes]), (saved, saved[nodes])):
            np.add.at(total, trie.check[nodes], own)

    nodes = np.flatnonzero(counts)
    top = trie.check[nodes] == 0
    ends = pa.compute.fill_null(column["ends_sha256"].take(pa.array(end[nodes], mask=end[nodes] < 0)), NOTHING_ENDS)
    first = np.zeros(places, dtype=np.int64)
    first[levels[0][1]] = levels[0][0]
    return pa.table({
        "conv_id": own_id[nodes], "depth": depths[nodes], "parent_conv_id": pa.array(own_id[trie.check[nodes]], mask=top),
        "n_convs": counts[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends_sha256": ends, "top": column["top"].take(pa.array(first[nodes], mask=~top)),
    })


def _with_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the turns' numbers by running sums: one pair of numbers for each sequence of first turns."""
    for batch in batches:
        out = []
        for name in batch.schema.names:
            column = batch.column(name)
            if name in ("a", "b"):
                ends = tb.offsets(pa.compute.list_value_length(column).to_numpy())
                sums = np.cumsum(column.flatten().to_numpy().astype(np.uint64), dtype=np.uint64)
                before = np.concatenate([np.zeros(1, dtype=np.uint64), sums])[ends[:-1]]
                own = (sums - np.repeat(before, np.diff(ends))).view(np.int64)
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own))
            out.append(column)
        yield pa.RecordBatch.from_arrays(out, batch.schema.names)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, comma-joined, from rows sorted by key and id; ids pass through one by one."""
    key, digest = None, None
    for batch in batches:
        found = []
        for a, b, number in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if (a, b) != key:
                if digest:
                    found.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(str(number).encode())
            else:
                digest.update(b",%d" % number)
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found, strict=True))], ["a", "b", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, digest.hexdigest())], ["a", "b", "ends_sha256"])


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per distinct sequence of turns.

    ``path`` holds a key for each sequence of first turns, the root's first, and ``key``
    the last of them; ``turn`` and ``size`` hold each turn's number and characters.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.char_length(text).cast("long").alias("size"))
    own = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        none = F.array().cast(own.schema["turns"].dataType)
        own = ids.join(own, "conv_id", "left").withColumn("turns", F.coalesce("turns", none))
    placed = own.select(
        "conv_id",
        F.transform("turns", lambda t, i: F.xxhash64(t["a"], i)).alias("a"),
        F.transform("turns", lambda t, i: F.xxhash64(t["b"], i)).alias("b"),
        F.transform("turns", lambda t: t["a"]).alias("turn"),
        F.transform("turns", lambda t: t["size"]).alias("size"),
    )
    lists = "a array<long>, b array<long>, turn array<long>, size array<long>"
    summed = placed.mapInArrow(_with_prefixes, f"conv_id long, {lists}")
    root = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    path = F.concat(root, F.arrays_zip("a", "b"))
    rows = stored(summed.select("conv_id", path.alias("path"), "turn", "size").withColumn("key", F.element_at("path", -1)), "conversation-paths")
    sorted_ids = rows.select("key.a", "key.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    ends = sorted_ids.mapInArrow(_ends, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")
    members = rows.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    # The smallest member brings the turns, so no lists are aggregated.
    return members.join(rows, ["key", "conv_id"]).join(ends, "key")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one that all conversations share.

    ``turns`` holds ``conv_id``, ``turn`` (their order, null first; equal numbers are
    ordered by content), ``role`` and ``text`` (null counts as empty).  ``conversations``
    may name further ids, of conversations without turns; null ids are left out.  A node's
    ``conv_id`` is the smallest of its ``n_convs`` members, ``n_leaves`` counts the
    childless nodes from it downwards, ``saved_tokens`` the characters that need not be
    encoded again if each node below is encoded once, and ``ends_sha256`` digests the ids
    of the conversations that end there.  Without conversations there are no rows.  A task holds
    the turns' numbers of a whole conversation, but no texts.
    """
    sequences = stored(_sequences(turns, conversations), "sequences")
    n_turns = sequences.agg(F.sum(F.size("turn"))).first()[0] or 0
    shards = n_turns // shard_turns + 1
    shared = (
        sequences.select("key", F.posexplode("path").alias("place", "node")).where("place > 0")
        .groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > shard_conversations).select("node")
    )
    # Nodes that many share lie on top of each other, so their number is the depth down to which a path is shared.
    above = (
        sequences.select("key", F.explode("path").alias("node")).join(stored(shared, "shared-nodes"), "node", "left_semi")
        .groupBy("key").agg(F.count("*").cast("int").alias("above"))
    )
    sequences = stored(sequences.join(above, "key", "left").withColumn("above", F.coalesce("above", F.lit(0))), "sharded")

    below = sequences.where(F.size("turn") > F.col("above")).withColumn("top", F.get("path", F.col("above") + 1))
    rest = lambda name, skip: F.slice(name, F.col("above") + 1 + skip, F.size(name))
    packed = below.select(
        "conv_id", "n_convs", "ends_sha256", "above", "top",
        # Equal turns below different shared nodes begin different tries, so a top's own number stands for its turn.
        F.concat(F.array("top.a"), rest("turn", 1)).alias("labels"), rest("size", 0).alias("sizes"),
        F.pmod(F.xxhash64("top"), F.lit(shards)).alias("shard"),
    )
    nodes = stored(packed.groupBy("shard").applyInArrow(_shard_nodes, NODE_SCHEMA), "shard-nodes")

    upper = (
        sequences.select("conv_id", "n_convs", "size", F.posexplode(F.slice("path", 1, F.col("above") + 1)).alias("depth", "node"))
        .groupBy("node", F.col("depth").cast("long").alias("depth"))
        .agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.max(F.when(F.col("depth") > 0, F.get("size", F.col("depth") - 1)).otherwise(0)).alias("size"),
        )
    )
    # Any member's path leads to a node; the smallest one's is at hand.
    paths = sequences.select("conv_id", "path")
    upper = stored(upper.join(paths, "conv_id").select("*", F.slice("path", 1, F.col("depth").cast("int") + 1).alias("line")).drop("path"), "upper-nodes")
    tops = nodes.where("top IS NOT NULL").join(paths, "conv_id").select(
        F.slice("path", 1, F.col("depth").cast("int")).alias("line"), "n_leaves", "saved_tokens", F.lit(1).alias("child")
    )
    own = upper.select(F.col("line"), F.lit(0).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"), F.lit(0).alias("child"))
    hung = upper.where("depth > 0").select(F.slice("line", 1, F.col("depth").cast("int")).alias("line"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.lit(1).alias("child"))
    parts = tops.unionAll(own).unionAll(hung).select("n_leaves", "saved_tokens", "child", F.size("line").alias("long"), F.posexplode("line").alias("place", "node"))
    sums = parts.groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.sum(F.when(F.col("place") == F.col("long") - 1, F.col("child")).otherwise(0)).alias("n_children"),
    )
    names = stored(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "upper-names")
    ends = sequences.select(F.col("key").alias("node"), "ends_sha256")
    above_rows = (
        upper.join(sums, "node").join(ends, "node", "left")
        .withColumn("parent", F.when(F.col("depth") > 0, F.get("line", F.col("depth").cast("int") - 1)))
        .join(names, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")).alias("n_leaves"),
            "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING_ENDS)).alias("ends_sha256"),
        )
    )
    columns = above_rows.columns
    inner = nodes.where("top IS NULL").select(*columns)
    parents = nodes.where("top IS NOT NULL").drop("parent_conv_id").join(paths, "conv_id").withColumn("parent", F.get("path", F.col("depth").cast("int") - 1))
    return above_rows.unionAll(inner).unionAll(parents.join(names, "parent").select(*columns))
