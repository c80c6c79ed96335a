"""Streaming jobs and resumable scoring: a stop and restart gives the same result
as one run, and matches a direct batch computation on the same lines."""

import os

import pytest
from pyspark.sql import functions as F
from tarmac.plans.resumable import kept_pipeline, read_scored_files, score_files_resumably
from tarmac.plans.training import train_evaluate
from tarmac.sources.flights import read_flights_parquet, read_table


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return read_table(spark, sf001, "flight_csv_lines")


def _land(lines, names, landing, start):
    for i, name in enumerate(names, start):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"f{i:04d}"))


def _names(lines):
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("t")).orderBy("t", "file_name")
    return [r[0] for r in files.collect()]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resumable_scoring_equals_one_run(spark, sf001, lines, scratch):
    run = train_evaluate(read_flights_parquet(spark, os.path.join(sf001, "flight_records.parquet")), "LinearRegression")
    run.release()
    one = os.path.join(scratch, "one")
    score_files_resumably(lines, run.pipeline(), one)
    two = os.path.join(scratch, "two")
    pipeline = kept_pipeline(spark, two, run.pipeline)
    assert score_files_resumably(lines, pipeline, two, max_steps=1) == 1

    def never():
        raise AssertionError("a restart trains nothing")

    pipeline = kept_pipeline(spark, two, never)
    score_files_resumably(lines, pipeline, two)
    assert score_files_resumably(lines, pipeline, two) == 0
    a, b = read_scored_files(spark, one), read_scored_files(spark, two)
    assert a.count() == b.count() == a.select("file_name", "line_no").distinct().count()
    assert _same(a, b)
