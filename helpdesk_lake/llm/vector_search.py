"""Exact top-k search by inner product with ball trees.

Vectors are dealt to shards of bounded size, and each shard gets a ball tree.
A node's centre and radius bound the inner product of a query with anything
inside, so a search opens nodes from the highest bound down and stops at the
first that cannot reach the current k-th score.  Queries are first answered in
the shard they live in; the k-th score found there goes with them to all other
shards, which skip most of their nodes.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpdesk_lake.llm.storage import read_table, stored

TOP = 20
SHARD_ROWS, LEAF_ROWS = 8192, 256
SCALE = 64


class BallTree(NamedTuple):
    """Rows in leaf order; node ``i`` holds rows ``first[i]`` to ``last[i]`` and has the children ``left[i]`` (0: leaf) and the one after."""

    ids: np.ndarray
    rows: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray


def build(ids: np.ndarray, rows: np.ndarray) -> BallTree:
    """Split between two far points at the median until a node has few rows."""
    order, nodes, left = np.arange(len(ids)), [(0, len(ids))], [0]
    centre, radius, at = [], [], 0
    while at < len(nodes):
        first, last = nodes[at]
        own = rows[order[first:last]].astype(float)
        centre.append(own.mean(axis=0))
        away = np.linalg.norm(own - centre[-1], axis=1)
        radius.append(away.max())
        if last - first > LEAF_ROWS and radius[-1] > 0:
            far = own[away.argmax()]
            other = own[np.linalg.norm(own - far, axis=1).argmax()]
            middle = (first + last) // 2
            order[first:last] = order[first:last][np.argsort(own @ (far - other), kind="stable")]
            left[at] = len(nodes)
            nodes += [(first, middle), (middle, last)]
            left += [0, 0]
        at += 1
    span = np.array(nodes)
    return BallTree(ids[order], rows[order], np.array(centre), np.array(radius), span[:, 0], span[:, 1], np.array(left))


def search(tree: BallTree, query_id: int, query: np.ndarray, bounds: np.ndarray, least: int | None, top: int):
    """Ids and scores of up to ``top`` rows that score ``least`` or more, ties to the smaller id, without the query's own."""
    ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        if least is not None and -bound < least:
            break
        if tree.left[node]:
            for child in (tree.left[node], tree.left[node] + 1):
                heapq.heappush(waiting, (-bounds[child], child))
            continue
        inside = slice(tree.first[node], tree.last[node])
        found = tree.rows[inside] @ query
        kept = tree.ids[inside] != query_id
        if least is not None:
            kept &= found >= least
        ids, scores = np.append(ids, tree.ids[inside][kept]), np.append(scores, found[kept].astype(np.int64))
        if len(ids) >= top:
            best = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[best], scores[best]
            least = int(scores[-1]) if least is None else max(least, int(scores[-1]))
    return ids, scores


def _search_all(tree: BallTree, queries: pd.DataFrame, top: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Search for each query; ``queries`` has ``vec_id``, ``row`` and ``least``."""
    if not len(queries):
        return []
    rows = np.stack(queries["row"].tolist())
    # Sums below 2^53 are exact as floating-point numbers, which multiply fastest.
    limit = float(np.abs(rows).max()) * float(np.abs(tree.rows).max()) * rows.shape[1]
    kind = np.float64 if limit < 1 << 53 else np.int64
    tree = tree._replace(rows=tree.rows.astype(kind))
    length = np.linalg.norm(rows.astype(float), axis=1)
    bounds = rows.astype(float) @ tree.centre.T + length[:, None] * tree.radius
    bounds += 1e-9 * (np.abs(bounds) + length[:, None] * np.linalg.norm(tree.centre, axis=1)) + 1e-6
    return [
        (vec_id, *search(tree, vec_id, row.astype(kind), bound, None if pd.isna(least) else int(least), top))
        for vec_id, row, bound, least in zip(queries["vec_id"], rows, bounds, queries["least"], strict=True)
    ]


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's best matches, itself left out.

    ``vectors`` has ``vec_id`` and ``row``, an array of long.  Rows with a null
    id or an empty array take no part, and vectors meet only others of their
    length.  Rows that repeat an id and a vector count once.
    """
    vectors = vectors.where("vec_id is not null and size(row) > 0").distinct()
    shards = -(-vectors.count() // shard_rows) or 1
    dealt = vectors.select("*", is_query.alias("asks"), F.size("row").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        tree = build(rows["vec_id"].to_numpy(), np.stack(rows["row"].tolist()))
        queries = rows.loc[rows["asks"], ["vec_id", "row"]].assign(least=None)
        found = _search_all(tree, queries, top)
        queries["least"] = [int(scores[-1]) if len(scores) == top else None for _, _, scores in found]
        return pd.DataFrame({
            "dims": [rows["dims"].iloc[0]], "shard": [rows["shard"].iloc[0]],
            "tree": [pickle.dumps(tree)], "queries": [pickle.dumps(queries) if len(queries) else None],
        })

    planted = stored(dealt.groupBy("dims", "shard").applyInPandas(plant, "dims int, shard long, tree binary, queries binary"), "ball-trees")
    asked = planted.where("queries is not null").select("dims", "queries", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"))

    @F.pandas_udf("array<struct<query_id: long, vec_id: long, score: long>>")
    def answers(trees: pd.Series, queries: pd.Series) -> pd.Series:
        return pd.Series([
            [(q, int(i), int(s)) for q, ids, scores in _search_all(pickle.loads(tree), pickle.loads(block), top) for i, s in zip(ids, scores, strict=True)]
            for tree, block in zip(trees, queries, strict=True)
        ], dtype=object)

    pairs = asked.join(planted.select("dims", "shard", "tree"), ["dims", "shard"]).repartition(shards * shards)
    found = pairs.select(F.explode(answers("tree", "queries")).alias("found")).select("found.*")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by the inner product of components in 64ths.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    number = F.col("embedding")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(number.isNotNull() & finite)
    rows = vectors.select("vec_id", F.transform(number, lambda x: F.floor(x.cast("double") * SCALE)).alias("row"))
    return nearest(rows, F.col("vec_id") % 20 == 0)
