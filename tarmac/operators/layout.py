"""Even partitions of training rows, the same on every cluster.

Tree ensembles draw their samples per partition and in row order, so a fit
repeats only if rows always lie in the same partitions in the same order. Both
follow from the rows alone here: the number of partitions from their count, the
place of a row from its unique key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.schema import ROW_KEY

#: Rows of one partition: at least and at most. Between them, the number of partitions stays the same.
LEAST_ROWS = 40_000
MOST_ROWS = 2_000_000
USUAL_PARTITIONS = 256
#: The same for rows to fit on. Each partition sends the statistics of all nodes of a forest's
#: level, however few its rows are, so their cost grows with the partitions.
FIT_PARTITIONS = 24


def partitions_for(rows: int, usual: int = USUAL_PARTITIONS) -> int:
    """Few partitions for few rows, and never so many that each step of a fit mostly starts tasks."""
    size = min(max(-(-rows // usual), LEAST_ROWS), MOST_ROWS)
    return max(1, -(-rows // size))


def keyed_partitions(df: DataFrame) -> DataFrame:
    """``df`` hash-partitioned and sorted by its unique row key."""
    return df.repartition(partitions_for(df.count(), FIT_PARTITIONS), ROW_KEY).sortWithinPartitions(ROW_KEY)
