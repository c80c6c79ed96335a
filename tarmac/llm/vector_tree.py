"""Nearest neighbours by cosine, found with a hierarchical k-means tree.

The tree is built on a bounded sample and every vector is filed under a leaf. A
query walks the tree best bin first: a priority queue holds the branches not yet
taken, nearest centre first, which ranks the leaves for this query. How many
leaves to visit is calibrated: for some queries the true neighbours are found by
comparing with all rows, and visits widen until enough of those lie in the
visited leaves.

Vectors that are null or zero, or that hold a null or non-finite component, take
no part, nor do rows without an id or of another length than most.
Rows with the same id and vector count as one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stores import stored

#: Vectors that the tree is built on, and queries that the visits are calibrated with.
SAMPLE = 16384
CALIBRATION = 128
BRANCHES = 8
#: Sample vectors that a leaf may hold.
LEAF = 64
TARGET_RECALL = 0.97
#: Rows of one leaf that one task compares at a time; larger leaves are split into blocks.
BLOCK = 8192


@dataclass
class Tree:
    """Nodes by number: the centres of a node's branches, and the nodes or leaves they lead to.

    ``links`` holds node numbers, and leaves as ``-1 - leaf``.
    """

    centres: list[np.ndarray]
    links: list[list[int]]
    leaves: int

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector: always the nearest branch."""
        found = np.zeros(len(vectors), int)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            nearest = (vectors[rows] @ self.centres[node].T).argmax(axis=1)
            for branch, link in enumerate(self.links[node]):
                if len(part := rows[nearest == branch]):
                    if link < 0:
                        found[part] = -1 - link
                    else:
                        waiting.append((link, part))
        return found

    def visits(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves in the order in which a best-bin-first walk reaches them."""
        queue = [(0.0, 0)]
        while queue:
            _, link = heapq.heappop(queue)
            if link < 0:
                yield -1 - link
                continue
            for near, branch in zip(self.centres[link] @ vector, self.links[link]):
                heapq.heappush(queue, (-float(near), branch))


def grown(sample: np.ndarray, seed: int = 5) -> Tree:
    """Splits the sample by spherical k-means until no leaf is too large."""
    rng = np.random.default_rng(seed)
    tree = Tree([], [], 0)

    def split(rows: np.ndarray) -> int:
        points = sample[rows]
        distinct = np.unique(points, axis=0)
        if len(rows) <= LEAF and tree.centres or len(distinct) < 2:
            tree.leaves += 1
            return -tree.leaves
        centres = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(12):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.stack([points[nearest == i].sum(axis=0) for i in range(len(centres))])
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
        nearest = (points @ centres.T).argmax(axis=1)
        node = len(tree.centres)
        tree.centres.append(centres)
        tree.links.append([])
        parts = [rows[nearest == i] for i in range(len(centres))]
        if max(map(len, parts)) == len(rows):  # not separable
            tree.links[node] = [0] * len(centres)
            for i in range(len(centres)):
                tree.leaves += 1
                tree.links[node][i] = -tree.leaves
            return node
        tree.links[node] = [split(part) for part in parts]
        return node

    if split(np.arange(len(sample))) < 0:  # too few distinct points to branch
        tree.centres, tree.links = [sample[:1]], [[-1]]
    return tree


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal rows wherever they stand."""
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum()))


def _best(ids: np.ndarray, rows: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``rows`` other than ``own``, ties to the smaller id: positions and cosines."""
    others = np.flatnonzero(ids != own)
    scores = _cosines(rows[others], query)
    order = np.lexsort((ids[others], -scores))[:k]
    return others[order], scores[order]


def usable(vectors: DataFrame, vector_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The rows that take part, each once, as ``vec_id`` and ``vector`` (doubles)."""
    vector = F.col(embedding).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_id).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    length = F.size(embedding)
    # Of lengths equally frequent the longest wins, as the others may be truncated.
    usual = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(length == (usual["length"] if usual else 0))
    # Repeats are dropped before the cast, which doubles the size of single-precision vectors.
    once = rows.select(F.col(vector_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector")).distinct()
    return once.withColumn("vector", F.col("vector").cast("array<double>"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of every row where ``is_query`` (of ``vec_id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine.
    Rows are compared leaf by leaf, large leaves in blocks, and each block sends
    on only its ``k`` best. A query with fewer than ``k`` neighbours in its leaves
    is compared with all rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.stack(sample["vector"].to_numpy())
    tree = grown(_unit(points))
    sent = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=sent.value.leaf(_unit(np.stack(batch["vector"].to_numpy()))))

    filed = stored(rows.mapInPandas(file, "vec_id long, vector array<double>, leaf int"), "vector-tree")
    visits = _calibrated(filed, tree, points[:CALIBRATION], sample["vec_id"].to_numpy()[:CALIBRATION], k)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _unit(np.stack(batch["vector"].to_numpy()))
                leaves = [[leaf for leaf, _ in zip(sent.value.visits(u), range(visits))] for u in units]
                yield batch[["vec_id", "vector"]].assign(leaf=leaves).explode("leaf")

    queries = filed.where(is_query)
    asked = queries.mapInPandas(walk, "vec_id long, vector array<double>, leaf int")
    found = _compared(filed, asked, k)
    found = stored(found, "neighbours")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("done"))
    short = queries.join(enough, F.col("vec_id") == F.col("done"), "left_anti")
    everywhere = short.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(tree.leaves - 1))).alias("leaf"))
    return found.join(enough, F.col("query_id") == F.col("done"), "left_semi").unionByName(_compared(filed, everywhere, k))


def _compared(filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query over the leaves it asks for.

    In a leaf, every block of rows meets every block of queries.
    """
    asked = stored(asked, "queries")
    count = lambda rows, name: rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    # One row per leaf of a tree of fixed size.
    sizes = F.broadcast(count(filed, "blocks").join(count(asked, "parts"), "leaf"))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = filed.join(sizes, "leaf").select("leaf", block("blocks").alias("block"), every("parts").alias("part"), "vec_id", "vector")
    sought = asked.join(sizes, "leaf").select(
        F.col("leaf").alias("in_leaf"), every("blocks").alias("in_block"), block("parts").alias("of_part"),
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
    )

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        owners, found, scores = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        if len(rows) and len(queries):
            ids, points = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
            for own, query in zip(queries["query_id"], queries["query"]):
                at, near = _best(ids, points, own, np.asarray(query), k)
                owners.append(np.full(len(at), own))
                found.append(ids[at])
                scores.append(near)
        return pd.DataFrame({"query_id": np.concatenate(owners), "vec_id": np.concatenate(found), "score": np.concatenate(scores)})

    near = held.groupBy("leaf", "block", "part").cogroup(sought.groupBy("in_leaf", "in_block", "of_part")).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    entry = F.struct((-F.col("score")).alias("far"), "vec_id")
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score")
    )


def _calibrated(filed: DataFrame, tree: Tree, queries: np.ndarray, own: np.ndarray, k: int) -> int:
    """The number of leaves to visit for the target recall, by comparing some queries with all rows."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids, points = batch["vec_id"].to_numpy(), np.stack(batch["vector"].to_numpy())
                for number, query in enumerate(queries):
                    at, scores = _best(ids, points, own[number], query, k)
                    yield pd.DataFrame({"number": number, "leaf": batch["leaf"].to_numpy()[at], "score": scores})

    near = filed.mapInPandas(compare, "number int, leaf int, score double")
    best = near.groupBy("number").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "leaf")), asc=False), 1, k).alias("best"))
    orders = [{leaf: i for i, leaf in enumerate(tree.visits(u))} for u in _unit(queries)]
    needed = sorted(orders[r["number"]][b["leaf"]] + 1 for r in best.collect() for b in r["best"])
    return needed[min(len(needed) - 1, int(np.ceil(TARGET_RECALL * len(needed))))] if needed else 1
