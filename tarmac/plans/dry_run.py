"""Finds out which submitted runs would stop for lack of input, without training anything.

Path patterns meet file names in an equality join, on the folder that a pattern names
before its first wildcard and on the number of folders, and are then compared in full.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans.job_args import job_argument_resolution
from tarmac.plans.landed import usable_counts_by_file

_MATCHERS = T.ArrayType(
    T.StructType().add("folder", T.StringType()).add("depth", T.IntegerType()).add("pattern", T.StringType())
)


def alternatives(path: str) -> list[str]:
    """A path with ``{a,b}`` written out: one path for each choice."""
    start = re.search(r"\{[^{}]*\}", path)
    if not start:
        return [path]
    choices = start.group()[1:-1].split(",")
    return [p for c in choices for p in alternatives(path[: start.start()] + c + path[start.end() :])]


def glob_pattern(path: str) -> str:
    """The regular expression of a path with ``*``, ``?`` and ``[...]``, none of which matches a slash."""
    pattern = ""
    for part in re.findall(r"\[\^?[^\]/]+\]|.", path, re.S):
        if part in "*?":
            pattern += {"*": "[^/]*", "?": "[^/]"}[part]
        elif len(part) > 1:
            negated = part[1] == "^" and len(part) > 3
            inside = re.sub(r"([\\\[\]&^])", r"\\\1", part[1 + negated : -1])
            pattern += f"[^/{inside}]" if negated else f"[{inside}]"
        else:
            pattern += re.sub(r"([^A-Za-z0-9_/ ])", r"\\\1", part) if ord(part) < 128 else part
    return rf"\A{pattern}\z"


@F.arrow_udf(_MATCHERS)
def _matchers(paths: pa.Array) -> pa.Array:
    def matcher(path: str) -> dict:
        fixed = re.match(r"[^*?\[]*", path).group()
        return {"folder": fixed[: fixed.rfind("/") + 1], "depth": path.count("/"), "pattern": glob_pattern(path)}

    kind = pa.struct([("folder", pa.string()), ("depth", pa.int32()), ("pattern", pa.string())])
    return pa.array([[matcher(p) for p in alternatives(path)] for path in paths.to_pylist()], pa.list_(kind))


def matched_files(paths: DataFrame, files: DataFrame) -> DataFrame:
    """Each distinct ``path`` with the rows of ``files`` whose whole ``file_name`` it matches, each once."""
    wanted = paths.where(F.col("path").isNotNull()).distinct().select("path", F.explode(_matchers("path")).alias("m")).select("path", "m.*")
    parts = F.split("file_name", "/", -1)
    depth = F.size(parts) - 1
    folder = lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    placed = files.select("*", depth.alias("depth"), F.explode(F.transform(F.sequence(F.lit(0), depth), folder)).alias("folder"))
    found = placed.join(wanted, ["folder", "depth"]).where(F.rlike("file_name", F.col("pattern")))
    return found.select("path", *files.columns).distinct()


def submission_dry_run(submissions: DataFrame, lines: DataFrame) -> DataFrame:
    """Files and usable rows that each valid submission names, and whether it could run.

    ``outcome`` is the first that applies: missing_input, empty_input,
    missing_predict, empty_predict or ok. A file named by two paths counts twice.
    """
    runs = job_argument_resolution(submissions).select("submission_id", "input_paths", "predict_paths")
    named = lambda column: runs.select("submission_id", F.lit(column).alias("use"), F.explode(column).alias("path"))
    paths = named("input_paths").unionByName(named("predict_paths"))
    found = matched_files(paths.select("path"), usable_counts_by_file(lines)).groupBy("path").agg(
        F.count(F.lit(1)).alias("files"), F.sum("training_rows").alias("training"), F.sum("scoring_rows").alias("scoring")
    )
    of = lambda use, value: F.coalesce(F.sum(F.when(F.col("use") == use, value)), F.lit(0))
    missing = F.col("files").isNull().cast("int")
    sums = paths.join(found, "path", "left").groupBy("submission_id").agg(
        of("input_paths", F.col("files")).alias("input_files"), of("input_paths", F.col("training")).alias("training_rows"),
        of("predict_paths", F.col("files")).alias("predict_files"), of("predict_paths", F.col("scoring")).alias("scoring_rows"),
        of("input_paths", missing).alias("no_input"), of("predict_paths", missing).alias("no_predict"),
    )
    predicts = F.col("predict_paths").isNotNull()
    number = lambda name: F.coalesce(name, F.lit(0))
    outcome = (
        F.when(F.col("no_input") > 0, "missing_input").when(number("training_rows") == 0, "empty_input")
        .when(predicts & (F.col("no_predict") > 0), "missing_predict")
        .when(predicts & (number("scoring_rows") == 0), "empty_predict").otherwise("ok")
    )
    return runs.join(sums, "submission_id", "left").select(
        "submission_id", number("input_files").alias("input_files"), number("training_rows").alias("training_rows"),
        F.when(predicts, number("predict_files")).alias("predict_files"), F.when(predicts, number("scoring_rows")).alias("scoring_rows"),
        outcome.alias("outcome"),
    )
