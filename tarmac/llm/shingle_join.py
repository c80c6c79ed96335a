"""Links documents whose word shingles overlap, by a size-aware similarity join.

Two sets link if their Jaccard similarity reaches a threshold. Candidates come from
keys that any two linking sets must share:

* Small sets enumerate their subsets of every size that a link could have in
  common. Equal subsets meet.
* Large sets are divided at random into parts of a few elements, and equal parts
  meet in one inverted list. There are so many parts that two linking sets have
  none in common with a chance below 1e-15, as rare as two hashes colliding. A
  passage that many documents share seldom fills a whole part of an otherwise
  different document, so frequent passages make no long lists.

The boundary between small and large is the size up to which subsets are the
fewer keys. Sets that meet form clusters, in which inverted lists are scanned to
count every overlap, tile by tile, so a large family of near copies is split over
many tasks. A cluster's members are first compared with one block of them, and only
those that do not link to its main group are then compared with all others. Only the
links that connect a tile's members leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, exp, factorial, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.stores import stored
from tarmac.llm.word_hashes import hashed_slices, mix

#: Least mean size of a part, and the fewest elements that make a key.
PART_MEAN = 4
PART_LEAST = 4
#: The chance at which a link may be missed.
MISS = 1e-15
#: Members of a cluster in one block; a tile compares two blocks.
BLOCK = 256
#: Texts whose keys one task holds at a time.
KEY_TEXTS = 2048
#: Up to this many ids are broadcast to pick documents; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``width`` make one shingle."""
    for _, (words,), bounds in hashed_slices(texts):
        runs = words[: max(0, len(words) - width + 1)]
        for i in range(1, width):
            runs = mix(runs * _STEP + words[i : i + len(runs)])
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if stop - start >= width:
                yield np.unique(runs[start : stop - width + 1])
            elif stop > start:
                short = np.array([stop - start], np.uint64)
                for i in range(start, stop):
                    short = mix(short * _STEP + words[i : i + 1])
                yield short
            else:
                yield words[:0]


class Keys:
    """The keys under which sets that may link meet, for a threshold in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        similarity = percent / 100
        differ, common = 2 * (1 - similarity) / (1 + similarity), 2 * similarity / (1 + similarity)

        def missed(mean: float) -> float:
            """The chance that two sets that just link do not share a part of this mean size."""
            thin = sum(exp(-common * mean) * (common * mean) ** k / factorial(k) for k in range(PART_LEAST))
            return 1 - exp(-differ * mean) * (1 - thin)

        # Mean sizes run from just below PART_MEAN, for a set filed one level up, to twice that.
        self.parts = ceil(log(MISS) / log(max(missed(similarity * PART_MEAN), missed(2 * PART_MEAN))))
        self.boundary = 0
        while self._subsets(self.boundary + 1) <= self.parts:
            self.boundary += 1

    def _common(self, size: int) -> int:
        """The fewest elements that a set of this size shares with one it links to."""
        return -(-self.percent * size // 100)

    def _subsets(self, size: int) -> int:
        return sum(comb(size, kept) for kept in range(self._common(size), size + 1))

    def of(self, found: np.ndarray) -> np.ndarray:
        """The keys of one set, given as distinct hashes."""
        size, keys = len(found), []
        if not size:
            return found
        if size <= self.boundary:
            values = mix(found ^ _STEP)
            for n in range(size - self._common(size) + 1):
                left_out = np.array(list(combinations(values, n)), np.uint64).sum(axis=1)
                keys.append(mix(values.sum() - left_out))
        if size >= self._common(self.boundary + 1):
            level = size.bit_length()
            keys.append(self._part_keys(found, level))
            if 100 * size // self.percent >= 1 << level:  # it may link with a set of the next level
                keys.append(self._part_keys(found, level + 1))
        return np.concatenate(keys)

    def _part_keys(self, found: np.ndarray, level: int) -> np.ndarray:
        """Keys of the first parts of as many random divisions of the hashes as it takes."""
        bits = max(0, level - PART_MEAN.bit_length())
        divisions = -(-self.parts // (1 << bits))
        spread = mix(found[None, :] + _STEP * np.arange(1, divisions + 1, dtype=np.uint64)[:, None])
        part = (spread >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(spread.shape, np.int64)
        part += np.arange(divisions)[:, None] << bits
        chosen = part < self.parts
        part, spread = part[chosen], spread[chosen]
        sums = np.zeros(self.parts, np.uint64)
        np.add.at(sums, part, mix(spread))
        filled = np.flatnonzero(np.bincount(part, minlength=self.parts) >= PART_LEAST)
        return mix(sums[filled] + mix(filled.astype(np.uint64) + np.uint64(level << 32)))


def _digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _node(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _link_matrix(sizes: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """Which of some sets link, given by size and with their hashes end to end."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sizes), len(sizes)))
    step = 4096
    for first in range(0, int(column.max(initial=-1)) + 1, step):  # the lists of so many shingles at once
        part = slice(*np.searchsorted(column, [first, first + step]))
        lists = np.zeros((len(sizes), step), np.float32)
        lists[owner[part], column[part] - first] = 1
        overlap += lists @ lists.T
    links = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(links, True)
    return links


def _least_linked(links: np.ndarray) -> np.ndarray:
    """The least member that links within the matrix lead to, for each member."""
    least = np.arange(len(links))
    while True:
        lower = np.where(links, least[None, :], len(links)).min(axis=1)
        lower = lower[lower]
        if (lower == least).all():
            return least
        least = lower


def linked_documents(docs: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links lead to. A null or empty
    text has no shingles and links with nothing. Rows with equal ids are compared
    as separate documents. Other columns than ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select("doc_id", "text")

    @F.arrow_udf("struct<n:bigint,set:binary,node:bigint>")
    def summary(texts: pa.Array) -> pa.Array:
        found = [(len(s), digest := _digest(s), _node(digest)) for s in shingles(texts, width)]
        kinds = {"n": pa.int64(), "set": pa.binary(), "node": pa.int64()}
        return pa.StructArray.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    sets = stored(docs.select("doc_id", summary("text").alias("s")).select("doc_id", "s.*"), "shingle-sets")
    links = _links(docs, sets, components(_meetings(docs, Keys(percent), width)), percent, width)
    joined = components(links)

    classes = sets.groupBy("set").agg(F.min("doc_id").alias("least"))
    in_links = joined.join(classes, F.col("node") == F.col("set")).select("set", "root", "least")
    roots = in_links.groupBy("root").agg(F.min("least").alias("component_id"))
    in_links = in_links.join(roots, "root").select("set", "component_id")
    named = classes.join(in_links, "set", "left").select("set", F.coalesce("component_id", "least").alias("component_id"))
    return sets.join(named, "set").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _stars(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows ordered by key and node: where each key starts, and the distinct pairs of a node and its key's least.

    Members of a large family share most keys, so most of their pairs are the same.
    """
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    least = np.repeat(node[heads], np.diff(heads, append=len(key)))
    pairs = np.stack([node, least], axis=1)
    return heads, np.unique(pairs[node != least], axis=0)


def _meetings(docs: DataFrame, keys: Keys, width: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that connect all sets with a key in common."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (b.column(0).slice(i, KEY_TEXTS) for b in batches for i in range(0, len(b), KEY_TEXTS)):
            nodes, found = [], []
            for s in shingles(texts, width):
                nodes.append(_node(_digest(s)))
                found.append(keys.of(s))
            if not found:
                continue
            node = np.repeat(np.array(nodes, np.int64), [len(f) for f in found])
            key = np.concatenate(found)
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            # Only the least node of the batch goes on with a key; the others meet it under a key of their pair.
            heads, pairs = _stars(key, node)
            pair = mix(mix(pairs[:, 0].astype(np.uint64)) + pairs[:, 1].astype(np.uint64))
            yield pa.record_batch(
                [pa.array(np.concatenate([key[heads], pair, pair]).view(np.int64)), pa.array(np.concatenate([node[heads], pairs[:, 0], pairs[:, 1]]))],
                ["key", "node"],
            )

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            key, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if last is not None:
                key, node = np.concatenate([[last[0]], key]), np.concatenate([[last[1]], node])
            if len(key):
                heads, pairs = _stars(key, node)
                last = key[-1], node[heads[-1]]
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    rows = docs.select("text").mapInArrow(keyed, "key bigint, node bigint")
    return rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(neighbours, "a bigint, b bigint")


def _links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that connect all linking members of each cluster."""
    members = stored(sets.join(clusters, "node").groupBy("set", "root").agg(F.min("doc_id").alias("doc_id")), "cluster-members")
    ids = members.select(F.col("doc_id").alias("member"), F.col("set").alias("expected"), "root")
    if members.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    @F.arrow_udf("struct<set:binary,hashes:array<bigint>>")
    def listed(texts: pa.Array) -> pa.Array:
        found = list(shingles(texts, width))
        ends = np.cumsum([0, *map(len, found)])
        hashes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(map(_digest, found), pa.binary()), hashes], ["set", "hashes"])

    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("member"))).select("expected", "root", listed("text").alias("s"))
    full = texts.where("s.set = expected").select("root", "s.*").dropDuplicates(["set"])

    # One block of each cluster stands for it. Everything is compared with this block, and
    # members that link to its main group need no comparison among themselves.
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = full.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    placed = stored(placed, "cluster-sets")
    own = F.array("block")
    first = placed.withColumn("tile", F.explode(F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)))
    fields = "a binary, b binary"

    def table(pairs: list[tuple[bytes, bytes | None]]) -> pa.Table:
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})

    def matrix(tile: pa.Table) -> tuple[list[bytes], np.ndarray]:
        lists = tile["hashes"].combine_chunks()
        return tile["set"].to_pylist(), _link_matrix(lists.value_lengths().to_numpy(), lists.flatten().to_numpy(), percent)

    def represent(tile: pa.Table) -> pa.Table:
        """Links of a block to the first one, and with a null ``b`` the members that are still to be compared."""
        # In a fixed order, every tile finds the same main group in the first block.
        tile = tile.combine_chunks().sort_by([("block", "ascending"), ("set", "ascending")])
        names, links = matrix(tile)
        least = _least_linked(links)
        pairs = [(names[i], names[j]) for i, j in enumerate(least) if i != j]
        standing = int(np.count_nonzero(tile["block"].to_numpy() == 0))
        if standing < len(names):
            groups = _least_linked(links[:standing, :standing])
            main = np.bincount(groups, minlength=1).argmax() if standing else -1
            settled = least == least[main] if standing else np.zeros(len(names), bool)
            pairs += [(names[i], None) for i in range(standing, len(names)) if not settled[i]]
        return table(pairs)

    def scan(tile: pa.Table) -> pa.Table:
        names, links = matrix(tile.combine_chunks())
        return table([(names[i], names[j]) for i, j in enumerate(_least_linked(links)) if i != j])

    found = stored(first.groupBy("root", "tile").applyInArrow(represent, fields), "cluster-links")
    # What is left meets all members but those of the first block.
    left = found.where(F.col("b").isNull()).select(F.col("a").alias("set")).join(placed, "set")
    counts = left.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    left = left.join(counts, "root").select(
        "root", F.pmod(F.xxhash64("set", F.lit(1)), "parts").cast("int").alias("part"),
        F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)).alias("tile"), "set", "hashes",
    )
    others = placed.where(F.col("block") > 0).join(counts, "root").select(
        "root", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("block").alias("tile"), "set", "hashes"
    )
    # Dealt by tile: the joins above may leave all tiles of a cluster in one partition.
    both = left.unionByName(others).repartition("root", "part", "tile")
    return found.where(F.col("b").isNotNull()).unionByName(both.groupBy("root", "part", "tile").applyInArrow(scan, fields))
