"""Row keys, splits and fits on a table in partition folders, whose files share their names."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.prepare import modelling_table
from tarmac.operators.randomness import FOLD, VALIDATION, sample_rows, with_folds, with_holdout_flag
from tarmac.plans.modelling import random_forest_fit
from tarmac.schema import ROW_KEY
from tarmac.sources.flights import read_flights_parquet


@pytest.fixture(scope="module")
def partitioned(spark, sf01, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("flights") / "by_month.parquet")
    flights = spark.read.parquet(os.path.join(sf01, "flight_records.parquet"))
    flights.withColumns({"y": F.col("Year"), "m": F.col("Month")}).coalesce(1).write.partitionBy("y", "m").parquet(path)
    return path


def test_keys_are_unique_and_draws_independent(spark, partitioned):
    flights = read_flights_parquet(spark, partitioned)
    assert flights.count() == flights.select(ROW_KEY).distinct().count()
    rows = modelling_table(flights).cache()
    n = rows.count()
    near = lambda got, p: abs(got - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    for seed in (1, 2, 3044):
        assert near(with_holdout_flag(rows, 0.2, seed).where(VALIDATION).count(), 0.2)
        assert near(sample_rows(rows, 0.25, seed).count(), 0.25)
        folds = with_folds(rows, 3, seed).groupBy(FOLD).count().collect()
        assert len(folds) == 3 and all(near(r["count"], 1 / 3) for r in folds)
    rows.unpersist()


def test_forest_does_not_depend_on_how_the_input_is_split(spark, sf001):
    flights = read_flights_parquet(spark, os.path.join(sf001, "flight_records.parquet"))
    total = lambda df: df.agg(F.max("prediction"), F.min("prediction"), F.count("prediction")).first()
    assert total(random_forest_fit(flights)) == total(random_forest_fit(flights.repartition(5)))
