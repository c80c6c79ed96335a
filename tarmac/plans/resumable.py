"""Batch scoring of landed files that can stop anywhere and resume.

Pending files are scored a folder at a time, and a folder holds a month's files.
Each step commits its rows together with the names of the files it covers (see
``tarmac.streaming.commits``): a restart leaves out committed files and scores
the rest. A step interrupted before its commit leaves no visible rows and is
done again, so the final output holds every usable line exactly once and equals
one uninterrupted run.

The fitted pipeline is kept beside the output. A restart loads it, so nothing is
trained twice and one model scores all files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.streaming.commits import commit_outputs, committed_steps, last_step, read_committed
from tarmac.streaming.landed import score_lines

SCORED_SCHEMA = "file_name string, line_no int, Origin string, DepDelay int, prediction double"


def kept_pipeline(spark: SparkSession, out_dir: str, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The pipeline kept in ``out_dir``; the first call trains and saves it."""
    log = os.path.join(out_dir, "_model")
    if last_step(spark, log) is None:
        path = os.path.join(log, uuid.uuid4().hex)
        train().save(path)
        commit_outputs(spark, log, 0, {}, note=path)
    return PipelineModel.load(committed_steps(spark, log).first()["note"])


def score_files_resumably(
    lines: DataFrame,
    pipeline: PipelineModel,
    out_dir: str,
    name_prefix: str = "",
    needs_clock: bool = False,
    max_steps: int | None = None,
) -> int:
    """Scores usable lines of files named ``name_prefix...`` not yet done; returns steps committed.

    ``max_steps`` stops after that many folders (as an interruption would);
    calling again resumes where the committed output ends.
    """
    spark = lines.sparkSession
    wanted = lines.where(F.col("file_name").startswith(name_prefix))
    done = read_committed(spark, out_dir, "files", "file_name string")
    folder = F.regexp_extract("file_name", r"^(.*/)?[^/]*$", 1).alias("folder")
    # Written once, so files that land meanwhile wait for the next run.
    path = os.path.join(out_dir, "_pending", uuid.uuid4().hex)
    wanted.select("file_name", folder).distinct().join(done, "file_name", "left_anti").write.parquet(path)
    pending = spark.read.schema("file_name string, folder string").parquet(path)
    folders = sorted(r[0] for r in pending.select("folder").distinct().collect())[:max_steps]
    last = last_step(spark, out_dir)
    for step, name in enumerate(folders, 0 if last is None else last + 1):
        files = pending.where(F.col("folder") == name).select("file_name")
        part = wanted.where(F.col("file_name").startswith(name)).join(files, "file_name", "left_semi")
        scored = score_lines(part, pipeline, needs_clock).select("file_name", "line_no", "Origin", "DepDelay", "prediction")
        commit_outputs(spark, out_dir, step, {"scored": scored, "files": files})
    return len(folders)


def read_scored_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed scored rows."""
    return read_committed(spark, out_dir, "scored", SCORED_SCHEMA)
