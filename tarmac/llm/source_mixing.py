"""Mixes sources to target weights along a training curriculum.

Every source gets a number of words in proportion to its weight, at most
``MAX_REPEATS`` times what it holds; what such a source cannot take is shared
among the others. A source's documents stand in a fixed random order, repeated if
its target exceeds its size. Its weight changes over training, so the words it
has delivered by time t are the integral of that schedule; inverting it gives
the time, from 0 to 1, at which each copy of a document is due.

Rows with a null source form a source of their own, ordered last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.stores import stored

MAX_REPEATS = 3
#: Rows of a source that one task may order; larger sources are split into parts of about this size.
PART_ROWS = 16384

#: Weights of the sources in the order of their names, repeating, and how each
#: one's schedule tilts: at -1 it falls from twice its mean weight to 0, at 1 it rises.
WEIGHTS = (1, 2, 3)
TILTS = (-0.5, 0.0, 0.5)


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, tilts: tuple = TILTS) -> DataFrame:
    """Adds ``target`` and ``tilt`` to one row per source (``source``, ``source_size``).

    With the sources ordered by how soon they reach their cap, all up to some
    point are capped and the rest share what is left by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy("ratio", "number")
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.col("number") % len(weights)).cast("int")
    cap = MAX_REPEATS * F.col("source_size")
    level = F.when(F.col("level") <= F.col("ratio"), F.col("level"))
    return (
        sizes.withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
        .withColumn("tilt", F.get(F.array(*map(F.lit, tilts)), turn))
        .withColumn("ratio", cap / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("capped", F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("level", (F.col("total") - F.col("capped")) / F.sum("weight").over(after))
        .withColumn("level", F.first(level, ignorenulls=True).over(everything))
        .select("source", "source_size", "tilt", F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def due(share: Column, tilt: Column) -> Column:
    """The time at which a source has delivered ``share`` of its target.

    The schedule's density at time t is 1 + tilt * (2t - 1).
    """
    return F.coalesce(F.try_divide(2 * share, 1 - tilt + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share)), F.lit(0.0))


def mixed(docs: DataFrame, size: Column, source: Column, order: Column, weights: tuple = WEIGHTS, tilts: tuple = TILTS) -> DataFrame:
    """Adds a struct ``mix`` to every row: size, source_size, target, taken and positions.

    ``positions`` holds the time of each copy that the mix takes; ``taken`` is
    their number times the size. ``order`` fixes the random order, so it must
    depend on a row's content only. A copy is taken if at least half of it lies
    below the target. Sizes are summed in parts of a source, so one source may
    hold any share of the rows. A column of ``docs`` named ``mix`` is replaced.
    """
    parts = max(1, docs.count() // PART_ROWS)
    row = F.struct(*(docs[c] for c in docs.columns if c != "mix")).alias("row")
    rows = docs.select(row, size.cast("long").alias("size"), source.alias("source"), F.xxhash64(order).alias("order"))
    rows = rows.withColumn("part", F.pmod(F.col("order"), F.lit(parts)))
    sums = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mixing")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sums.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, tilts)
    starts = (
        sums.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("source").alias("name"), F.col("part").alias("number"), "part_start", "source_size", "target", "tilt")
    )
    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("number"))
    within = Window.partitionBy("source", "part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("part_start") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    placed = rows.join(starts, same).withColumn("middle", middle)
    copies = F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: F.col("middle") + k * F.col("source_size"))
    taken = F.filter(copies, lambda at: (at <= F.col("target")) & (F.col("target") > 0))
    return placed.withColumn("positions", F.transform(taken, lambda at: due(at / F.col("target"), F.col("tilt")))).select(
        "row.*",
        F.struct(
            "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"), "positions"
        ).alias("mix"),
    )


def in_training_order(mix: DataFrame) -> DataFrame:
    """One row for each taken copy, range-sorted by its position, without ``mix``."""
    copies = mix.withColumn("mix", F.explode("mix.positions"))
    return copies.orderBy("mix").drop("mix")
