"""Repairs the structure of conversations: blank, repeated, cut off, lost and mislabelled turns.

Blank turns and later copies of a turn are deleted. The others are kept, get another
role or are deleted, and empty turns are inserted, at the least cost that leaves an
optional system turn and then user and assistant turns in pairs
(``tarmac.llm.turn_alignment``). Long conversations are cut into blocks. Each block
reports its costs between any two states, these place its ends on the best way, and
all blocks are then repaired independently.

Turns are ordered by ``turn``, nulls first, then role and the beginning of the text. A null role is no role, a null
text is blank and a null ``conv_id`` names one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm import turn_alignment as alignment
from tarmac.llm.stores import stored

#: Different turns of one block, as a power of two.
BLOCK_BITS = 16

_FILLED = r"[^ \t-\r]"
_COSTS = T.ArrayType(T.LongType())
_ENDS = T.StructType().add("cost", T.LongType()).add("states", T.ArrayType(T.IntegerType()))
_EDITS = T.ArrayType(T.StructType().add("edits", T.StringType()).add("roles", T.ArrayType(T.StringType())))


def _copy_hash() -> Column:
    return F.md5(F.to_json(F.struct("role", "text")))


def _distinct_turns(rows: DataFrame) -> DataFrame:
    """One row for the equal turns of a place, with their number and whether the first of them is new."""
    # Structs are never null, so they join and group as they are.
    role = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    turns = rows.select(
        F.struct("conv_id").alias("conversation"), F.struct(F.col("turn").isNotNull(), "turn").alias("place"), "role",
        F.substring("text", 1, 64).alias("head"), _copy_hash().alias("copy"), role.alias("initial"), (~F.coalesce(F.col("text").rlike(_FILLED), F.lit(False))).alias("blank"),
        (~F.coalesce(F.col("text").rlike(r"[.!?][ \t-\r]*\z"), F.lit(False))).alias("truncated"),
    ).groupBy("conversation", "place", "role", "head", "copy", "initial", "blank", "truncated").agg(F.count("copy").alias("n"))
    first = turns.where(~F.col("blank")).groupBy("conversation", "copy").agg(F.min("place").alias("place"))
    return turns.join(first.withColumn("new", F.lit(True)), ["conversation", "copy", "place"], "left").withColumn(
        "new", F.coalesce("new", F.lit(False))
    )


def _blocks(rows: DataFrame) -> DataFrame:
    """The distinct turns of each conversation in order, cut into blocks of bounded size."""
    order = ["conversation", "place", "role", "head", "copy"]
    # Within the range partitions, ids grow with the order.
    ranged = _distinct_turns(rows).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    turn = F.struct("id", "place", "copy", "role", "initial", "blank", "truncated", "new", "n")
    grouped = ranged.groupBy("conversation", F.shiftright("id", BLOCK_BITS).alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    code = lambda t: F.when(~t["new"], "-").when(t["truncated"], F.upper(t["initial"])).otherwise(t["initial"])
    return stored(grouped.withColumn("codes", F.array_join(F.transform("turns", code), "")), "turn-blocks")


@F.arrow_udf(_COSTS)
def _block_costs(codes: pa.Array) -> pa.Array:
    """Costs and order between all states, flattened; -1 where no way leads."""
    def costs(turns: str) -> list[int]:
        return [n for s in alignment.STATES for way in alignment.costs_after(turns.replace("-", ""), s) for n in way or (-1, -1)]

    return pa.array([costs(c.as_py()) for c in codes], pa.list_(pa.int64()))


@F.arrow_udf(_ENDS)
def _block_ends(costs: pa.Array) -> pa.Array:
    """The cost of a whole conversation, and its state before its first block and after each one."""
    def ends(blocks: list[list[int]]) -> dict:
        ways = [[None if c < 0 else (c, r) for c, r in zip(b[::2], b[1::2])] for b in blocks]
        steps = [tuple(tuple(w[s * 4 : s * 4 + 4]) for s in alignment.STATES) for w in ways]
        cost, last = alignment.best_ending(alignment.costs_after(steps, alignment.START))
        return {"cost": cost, "states": [alignment.START, *alignment.best_states(steps, alignment.START, last)]}

    return pa.array([ends(c.as_py()) for c in costs], pa.struct([("cost", pa.int64()), ("states", pa.list_(pa.int32()))]))


@F.arrow_udf(_EDITS)
def _block_edits(codes: pa.Array, entry: pa.Array, leaving: pa.Array) -> pa.Array:
    def edits(turns: str, state: int, last: int) -> Iterator[dict]:
        after = iter(alignment.best_states(turns.replace("-", ""), state, last))
        for turn in turns:
            if turn == "-":
                yield {"edits": "", "roles": []}
            else:
                before, state = state, next(after)
                way = alignment.turn_moves(turn)[before][state][1]
                yield {"edits": way, "roles": alignment.written_roles(way, before)}

    rows = zip(codes.to_pylist(), entry.to_pylist(), leaving.to_pylist())
    kind = pa.list_(pa.struct([("edits", pa.string()), ("roles", pa.list_(pa.string()))]))
    return pa.array([list(edits(*row)) for row in rows], kind)


def repair_plan(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to do with conversations of ``conv_id``, ``turn``, ``role`` and ``text``: blocks of edits, and a report on each.

    A report has ``gaps`` (turn numbers missing between the first and the last), the
    number of ``blank``, ``duplicate`` and ``truncated`` turns (a turn counts for the
    first of these), ``illegal`` neighbours by role, the ``cost`` of the repair and its
    ``audit``: D, I, K or R for each turn deleted, inserted, kept or given another role.
    """
    blocks = _blocks(rows)
    ends = blocks.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct(
            "block", _block_costs("codes").alias("costs"),
            F.get("turns", 0)["initial"].alias("first"), F.element_at("turns", -1)["initial"].alias("last"),
        ))).alias("blocks")
    ).select(
        "conversation", "blocks", _block_ends(F.transform("blocks", lambda b: b["costs"])).alias("ends")
    )
    ends = stored(ends, "block-ends")
    placed = ends.select("conversation", "ends.states", F.posexplode("blocks").alias("i", "b")).select(
        "conversation", F.col("b.block").alias("block"), F.get("states", F.col("i")).alias("entry"), F.get("states", F.col("i") + 1).alias("leaving")
    )
    edited = stored(
        blocks.join(placed, ["conversation", "block"]).withColumn("edits", _block_edits("codes", "entry", "leaving")).drop("codes"), "edits"
    )

    total = lambda value: F.aggregate("turns", F.lit(0).cast("long"), lambda sum, t: sum + value(t))
    new = lambda t: t["new"].cast("long")
    initials = F.array_join(F.transform("turns", lambda t: t["initial"]), "")
    neighbours = total(lambda t: t["n"]) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    deleted = F.zip_with("turns", "edits", lambda t, e: F.concat(e["edits"], F.repeat(F.lit("D"), (t["n"] - new(t)).cast("int"))))
    # Equal turn numbers stand together, so those that begin in a block can be counted there.
    numbers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["place"]["turn"]), lambda n: n.isNotNull()))
    per_block = edited.select(
        "conversation", "block", F.array_join(deleted, "").alias("audit"), neighbours.alias("illegal"),
        total(lambda t: F.when(t["blank"], t["n"]).otherwise(0)).alias("blank"),
        total(lambda t: F.when(~t["blank"], t["n"] - new(t)).otherwise(0)).alias("duplicate"),
        total(lambda t: (t["new"] & t["truncated"]).cast("long")).alias("truncated"),
        F.size(numbers).alias("numbers"), F.get(numbers, 0).alias("low"), F.element_at(F.when(F.size(numbers) > 0, numbers), -1).alias("high"),
    )
    pieces = per_block.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("block", "audit", "low", "high"))).alias("pieces"),
        *[F.sum(c).alias(c) for c in ("illegal", "blank", "duplicate", "truncated", "numbers")],
        F.min("low").alias("low"), F.max("high").alias("high"),
    )
    # What two neighbouring blocks share: a turn number, and a pair of roles.
    following = lambda column: F.slice(column, 2, F.greatest(F.size(column) - 1, F.lit(0)))
    both = lambda column, test: F.size(F.filter(
        F.zip_with(F.slice(column, F.lit(1), F.size(column) - 1), following(column), test), lambda held: held
    ))
    shared = both("pieces", lambda a, b: F.coalesce(a["high"] == b["low"], F.lit(False)))
    border = both("blocks", lambda a, b: ~F.concat(a["last"], b["first"]).isin("su", "ua", "au"))
    tail = F.get(F.array(*map(F.lit, alignment.ENDINGS)), F.element_at("ends.states", -1))
    reports = pieces.join(ends, "conversation").select(
        "conversation.conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers") + shared, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", (F.col("illegal") + border).alias("illegal"),
        (F.col("ends.cost") + alignment.DELETE * (F.col("blank") + F.col("duplicate"))).alias("cost"),
        F.concat(F.array_join(F.transform("pieces", lambda p: p["audit"]), ""), tail).alias("audit"),
    )
    return edited, reports


def repaired_turns(rows: DataFrame, edited: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (grows from turn to turn), ``role`` and ``text``."""
    texts = rows.groupBy(F.struct("conv_id").alias("conversation"), _copy_hash().alias("copy")).agg(F.first("text").alias("text"))
    turns = edited.select("conversation", "leaving", F.explode(F.arrays_zip("turns", "edits")).alias("t"))
    turns = turns.select("conversation", "t.turns.id", "t.turns.copy", "t.turns.role", "t.edits.edits", "t.edits.roles")
    written = turns.where(F.size("roles") > 0).join(texts, ["conversation", "copy"])
    # Inserted turns have no text. The turn itself comes last, unless it is deleted.
    own = lambda i: (i == F.size("roles") - 1) & ~F.endswith("edits", F.lit("D"))
    filled = F.transform("roles", lambda role, i: F.struct(
        F.struct("id", i.alias("n")).alias("position"), F.coalesce(role, "role").alias("role"), F.when(own(i), F.col("text")).otherwise("").alias("text")
    ))
    last = edited.groupBy("conversation").agg(F.max(F.struct("block", "leaving")).alias("last"))
    endings = F.array(*[
        F.array(*map(F.lit, alignment.written_roles(edits, state))).cast("array<string>") for state, edits in enumerate(alignment.ENDINGS)
    ])
    added = F.transform(F.get(endings, F.col("last.leaving")), lambda role, i: F.struct(
        F.struct(F.lit((1 << 63) - 1).alias("id"), i.alias("n")).alias("position"), role.alias("role"), F.lit("").alias("text")
    ))
    parts = written.select("conversation", F.explode(filled).alias("t")).unionByName(last.select("conversation", F.explode(added).alias("t")))
    return parts.select("conversation.conv_id", "t.position", "t.role", "t.text")


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``sha256`` (lower-case hex) of each conversation's lines ``role:text``, in order.

    A hash is a chain, so each conversation streams through one task, a batch at a time.
    """
    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, chain = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([chain.hexdigest()])], ["conv_id", "sha256"])
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if chain is None or conversation != current:
                    if chain is not None:
                        yield done()
                    current, chain = conversation, hashlib.sha256(line.encode())
                else:
                    chain.update(b"\n" + line.encode())
        if chain is not None:
            yield done()

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"
    return ordered.mapInArrow(digest, schema)
