"""Exact global row numbers without gathering rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
partition. ``global_row_number`` instead range-partitions on the ordering
columns plus a unique tie-breaker (so a heavily repeated value is still spread
over many partitions), counts rows per partition (one small row per
partition), turns the counts into offsets, and numbers rows inside each
partition. Only the per-partition counts are broadcast, and their size is the
partition count, not the data size.

The range-partitioned rows are checkpointed to the session's checkpoint
folder: range boundaries come from sampling, so the counting pass and the
numbering pass must read the very same partitions, also after a lost executor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.operators.layout import partitions_for

_PID = "_pid"
_POSITION = "_position"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, its lineage cut.

    Only a local-mode session without a checkpoint folder gets a temporary one.
    """
    from tarmac.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_row_number(
    df: DataFrame, order: list[str], tie: str, name: str = "row_number", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """``df`` with a 0-based ``name`` column numbering rows by ``order`` then ``tie``, and the row count.

    ``tie`` must be unique per row so the numbering is exact and repeatable.
    """
    n_parts = partitions or partitions_for(df.count())
    keys = [*order, tie]
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        # The id counts a partition's rows in its low 33 bits.
        .withColumn(_POSITION, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
        .withColumn(_PID, F.spark_partition_id())
    )
    ranged = checkpointed(ranged)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_offset"),
        "_n",
    )
    total = int(counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0])
    numbered = (
        ranged.join(F.broadcast(offsets.drop("_n")), _PID)
        .withColumn(name, F.col("_offset") + F.col(_POSITION))
        .drop(_PID, _POSITION, "_offset")
    )
    return numbered, total


def order_statistics(df: DataFrame, column: str, tie: str, ranks: Callable[[int], list[int]]) -> list:
    """The exact values of ``column`` at some 0-based ranks in ascending order.

    ``ranks`` gets the number of rows. ``tie`` is unique per row, as for ``global_row_number``.
    """
    numbered, total = global_row_number(df.select(column, tie), [column], tie)
    wanted = ranks(total)
    found = {r["row_number"]: r[column] for r in numbered.where(F.col("row_number").isin(wanted)).collect()}
    return [found.get(rank) for rank in wanted]
