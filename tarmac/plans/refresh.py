"""Keeps a table of flight history up to date with landed files.

The table is split by ``Year``, as the yearly input files are, and marks in
``from_landing`` which rows came from landed files. A refresh only appends: it finds
the landed flights that the table lacks and leaves all other files as they are, so
its cost follows the landed lines and the years that they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import all_present, is_missing_text
from tarmac.schema import FLIGHT_COLUMN_NAMES, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tarmac.sources.landed_lines import parse_landed_lines

FROM_LANDING = "from_landing"
HISTORY_SCHEMA = T.StructType([*FLIGHT_SCHEMA.fields, T.StructField(FROM_LANDING, T.BooleanType())])
DATE = ("Year", "Month", "DayofMonth")


def same_flight() -> Column:
    """What two equal flights share: all values, with missing text as null.

    A struct is never null itself, so nulls equal nulls in it, and NaN equals NaN.
    """
    text = lambda name: F.when(~is_missing_text(F.col(name)), F.col(name)).alias(name)
    return F.struct(*[text(n) if isinstance(t, T.StringType) else F.col(n) for n, t in FLIGHT_COLUMNS])


def write_history(flights: DataFrame, path: str) -> None:
    """Starts a history table; fails if ``path`` exists."""
    rows = flights.select(*FLIGHT_COLUMN_NAMES, F.lit(False).alias(FROM_LANDING))
    rows.write.mode("errorifexists").partitionBy("Year").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_SCHEMA.names)


def junk_lines(lines: DataFrame) -> DataFrame:
    """Landed data lines without a flight date: file_name, line_no and the line."""
    return parse_landed_lines(lines, ("line",)).where(~all_present(DATE)).select("file_name", "line_no", "line")


def new_flights(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct landed flight that ``history`` lacks, with the values of its first copy.

    The first copy is the one that landed first, then by file name and line.
    """
    landed = parse_landed_lines(lines, ("landed_at",)).where(all_present(DATE))
    first = F.min(F.struct("landed_at", "file_name", "line_no", F.struct(*FLIGHT_COLUMN_NAMES).alias("flight")))
    distinct = landed.groupBy(same_flight().alias("same")).agg(first.alias("first"))
    # Only the years that landed files cover can hold copies of their flights.
    years = landed.agg(F.min("Year"), F.max("Year")).first()
    known = history.where(F.col("Year").between(*years)).select(same_flight().alias("same")).distinct()
    return distinct.join(known, "same", "left_anti").select("first.flight.*")


def refresh_history(path: str, lines: DataFrame) -> None:
    """Appends the landed flights that the history table at ``path`` lacks. A second call adds nothing."""
    added = new_flights(read_history(lines.sparkSession, path), lines)
    added.withColumn(FROM_LANDING, F.lit(True)).write.mode("append").partitionBy("Year").parquet(path)
