"""Intermediate tables that later steps reread, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.sinks import work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes ``frame`` as Parquet under the shared checkpoint folder and rereads it.

    The result has no lineage, so a lost executor costs only the tasks it ran,
    and expensive or order-dependent columns are computed once.
    """
    path = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def reading_order(frame: DataFrame) -> Column:
    """Sorts rows as they stand in the files of ``frame``, or as they come if it is no plain file scan.

    A sorted table keeps its order in the names of its files and in the rows of each.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        frame.select(place)
    except AnalysisException:
        return F.monotonically_increasing_id()
    return place
