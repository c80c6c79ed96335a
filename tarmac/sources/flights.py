"""Readers for flight tables.

Flight records are read with the fixed 29-column schema, never inferred. Each
row also gets a stable key (``_row_key``) derived from where it is stored:
the file's path and the row's position in that file. The key drives sampling,
the hold-out split and cross-validation folds, so they repeat exactly whatever
the partitioning, without a shuffle and without an id column in the data.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_COLUMN_NAMES, FLIGHT_SCHEMA, ROW_KEY
from tarmac.sources.landed_lines import typed_flight_columns
from tarmac.sources.line_numbers import BLOCK, PLACE, with_line_numbers
from tarmac.sources.sinks import work_dir


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A parquet table of a data folder, as stored."""
    return spark.read.parquet(table_path(root, name))


def _file_in_table(paths: Sequence[str]) -> Column:
    """The scanned file's path inside its table, so that a moved table keeps its keys.

    Partition folders are part of it: files of one partitioned write can share
    their names. With several input paths it is the whole path.
    """
    path = F.col("_metadata.file_path")
    name = os.path.basename(os.path.normpath(paths[0])) if len(paths) == 1 else ""
    if not name or re.search(r"[*?\[{]", paths[0]):
        return path
    return F.regexp_replace(path, "^.*?/" + re.escape(name) + "(?=/|$)", "")


def read_flights_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Flight records from parquet, in the 29-column layout, plus ``_row_key``.

    The key hashes the file's path with the row index inside the file, both taken
    from the scan's hidden metadata, so it costs no shuffle and is the same on
    every run over the same files.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.schema(FLIGHT_SCHEMA).parquet(*paths)
    key = F.xxhash64(_file_in_table(paths), F.col("_metadata.row_index"))
    return df.select(*FLIGHT_COLUMN_NAMES, key.alias(ROW_KEY))


def read_flights_csv(spark: SparkSession, paths: str | Sequence[str], keyed: bool = True) -> DataFrame:
    """Flight CSV files with a header line, fields bound by position.

    The header is skipped in every file and its names are ignored. Short rows
    are padded with null and extra fields dropped. Unparseable fields become
    null; flags written 0/1 are read as booleans. ``NA`` stays text in string
    columns.

    Each row is keyed by its file's path and its number in the file, so equal rows
    have keys of their own and keep them however the files are split into tasks. For
    this the typed rows are stored once under the shared checkpoint folder; the many
    scans of a training run then read that copy instead of parsing the text again.
    With ``keyed`` false there is no ``_row_key`` and nothing is stored, which suits
    rows that are only scored.
    """
    if isinstance(paths, str):
        paths = [paths]
    text_schema = ", ".join(f"`{n}` string" for n in FLIGHT_COLUMN_NAMES)
    raw = (
        spark.read.schema(text_schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(list(paths))
    )
    typed = typed_flight_columns({n: F.col(f"`{n}`") for n in FLIGHT_COLUMN_NAMES})
    if not keyed:
        return raw.select(*typed)
    place = [F.col("_metadata.file_block_start").alias(BLOCK), F.monotonically_increasing_id().alias(PLACE)]
    rows = raw.select(*typed, _file_in_table(paths).alias("_file"), *place)
    stored = work_dir(spark, "csv-flights")
    rows.write.parquet(stored)
    numbered = with_line_numbers(spark.read.schema(rows.schema).parquet(stored), "_file", "_number")
    return numbered.select(*FLIGHT_COLUMN_NAMES, F.xxhash64("_file", "_number").alias(ROW_KEY))
