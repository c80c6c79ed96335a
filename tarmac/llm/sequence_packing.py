"""Packs tokenized documents into training sequences by vector best fit.

A document's token ids end with a separator. Only documents longer than a
sequence are cut; their first piece takes the remainder, the others fill a
sequence each. The remaining pieces are dealt evenly into bounded groups, or into
ranges of neighbours where documents have an order to keep. In a group the longest piece goes first, each into the open sequence where the least
capacity is left: tokens, documents and attention cost (the square of a piece's
length) are the dimensions of one vector, and every one must suffice.

Null and empty texts hold the separator alone. Rows with equal ids are packed
as separate documents.
"""

from __future__ import annotations

import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.byte_pairs import encoder
from tarmac.llm.stores import stored
from tarmac.operators.ordering import global_row_number

SEPARATOR = b"\0\0\0\0"
#: Pieces that one task packs together. A group leaves about one sequence part empty.
GROUP_PIECES = 8192
#: The same for documents in order: a sequence's pieces stand at most so far apart.
ORDERED_PIECES = 1024


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. The weights rank sequences by what is left in them."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def pieces(text: Column, tokenizer_dir: str, length: int) -> Column:
    """Each text's pieces: number, start, length and the checksum of their ids."""
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    def cut(text: str) -> list[dict]:
        ids = encoder(tokenizer_dir).ids(text or "") + SEPARATOR
        if sys.byteorder == "big":
            ids = np.frombuffer(ids, ">u4").astype("<u4").tobytes()
        total = len(ids) // 4
        ends = range((total - 1) % length + 1, total + 1, length)
        return [
            {"piece": i, "start": start, "length": end - start, "ids_crc32": zlib.crc32(memoryview(ids)[4 * start : 4 * end])}
            for i, end in enumerate(ends)
            for start in [max(0, end - length)]
        ]

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def tokenized(texts: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py()) for t in texts], kind)

    return tokenized(text)


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece, longest first (``lengths`` falls)."""
    whole = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    left = np.empty((len(lengths), 3))  # of open bins, as a share of the whole
    names = np.empty(len(lengths), int)
    used = np.zeros(len(lengths), int)
    bins, offsets = np.empty(len(lengths), int), np.empty(len(lengths), int)
    count = opened = 0
    least = lengths.min(initial=capacity.tokens) / capacity.tokens
    for i, length in enumerate(lengths):
        demand = np.array([length, 1, length * length]) / whole
        rest = left[:count] - demand
        rest[np.abs(rest) < 1e-12] = 0
        norms = np.where((rest >= 0).all(axis=1), (rest**2) @ weights, np.inf)
        at = int(norms.argmin()) if count else 0
        if not count or norms[at] == np.inf:
            at, count = count, count + 1
            left[at], names[at], opened = 1 - demand, opened, opened + 1
        else:
            left[at] = rest[at]
        bins[i], offsets[i] = names[at], used[names[at]]
        used[names[at]] += length
        if left[at].min() < 0 or left[at, 0] < least - 1e-12:  # nothing more fits
            count -= 1
            left[at], names[at] = left[count], names[count]
    return bins, offsets


def packed(docs: DataFrame, tokenizer_dir: str, capacity: Capacity = Capacity(), order: Column | None = None) -> DataFrame:
    """One row per piece of every document: where it starts, and its sequence and offset there.

    With ``order``, the numbers of sequences follow that order of the documents, but for
    neighbours in a range of ``ORDERED_PIECES``.
    """
    found = docs.select(
        docs["doc_id"], (F.lit(0) if order is None else order).alias("place"),
        F.explode(pieces(docs["text"], tokenizer_dir, capacity.tokens)).alias("p"),
    )
    table = stored(found.select("doc_id", "place", "p.*", F.monotonically_increasing_id().alias("sequence_id")), "pieces")
    full = (F.col("length") == capacity.tokens) & F.lit(capacity.attention >= capacity.tokens**2)
    if order is None:
        groups = max(1, -(-table.where(~full).count() // GROUP_PIECES))
        group = F.pmod(F.xxhash64("sequence_id"), F.lit(groups))
    else:
        table, _ = global_row_number(table, ["place", "piece"], "sequence_id", name="number")
        table = table.withColumn("sequence_id", F.col("number")).drop("number")
        group = F.floor(F.col("sequence_id") / ORDERED_PIECES)
    table = table.drop("place")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "sequence_id"], ascending=[False, True], ignore_index=True)
        bins, group["offset"] = best_fit(group["length"].to_numpy(), capacity)
        # A sequence is named for one of its pieces.
        group["sequence_id"] = group["sequence_id"].groupby(bins).transform("min")
        return group.drop(columns="group")

    dealt = table.where(~full).withColumn("group", group)
    kind = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    rest = dealt.groupBy("group").applyInPandas(pack, kind)
    return table.where(full).withColumn("offset", F.lit(0).cast("long")).unionByName(rest)
