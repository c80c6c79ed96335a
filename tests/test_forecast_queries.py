"""Queries that judge, explain or extend the forecasts of the tuned linear model."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.least_squares import grouped_least_squares
from tarmac.operators.ordering import order_statistics
from tarmac.operators.randomness import VALIDATION
from tarmac.plans import backtest, jobs, modelling
from tarmac.plans.training import train_evaluate
from tarmac.sources.flights import read_flights_parquet
from tarmac.sources.sinks import PREDICTIONS_SCHEMA


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return read_flights_parquet(spark, os.path.join(sf001, "flight_records.parquet"))


@pytest.fixture(scope="module")
def new(spark, sf001):
    return read_flights_parquet(spark, os.path.join(sf001, "scoring_flights.parquet"))


@pytest.fixture(scope="module")
def run(flights):
    run = train_evaluate(flights, "LinearRegression")
    yield run
    run.release()


def test_nine_in_ten_validation_rows_lie_in_their_range(run):
    ranged = modelling.with_arrival_range(run, run.scored_validation_rows()).toPandas()
    assert ((ranged.low <= ranged.ArrDelay) & (ranged.ArrDelay <= ranged.high)).mean() >= 0.9
    errors = (ranged.ArrDelay - ranged.prediction).to_numpy()
    low, high = modelling.error_range(run)
    within = [e for e in errors if (errors < e).mean() <= 0.05]
    assert low == max(within) and high == min(e for e in errors if (errors > e).mean() <= 0.05)


def test_order_statistics_of_repeated_values(spark):
    rows = spark.range(1000).select((F.col("id") % 7).cast("double").alias("v"), "id")
    expected = sorted(i % 7 for i in range(1000))
    assert order_statistics(rows, "v", "id", lambda n: [0, n // 3, n - 1]) == [expected[i] for i in (0, 333, 999)]
    assert order_statistics(rows.limit(0), "v", "id", lambda n: [0, -1]) == [None, None]


def test_parts_of_a_forecast_add_up(run, new):
    scored = run.score(new)
    got = modelling.explained_forecasts(run, scored).toPandas()
    parts = got[["typical", "from_dep_time", "from_origin", "from_dep_delay", "from_taxi_out"]]
    assert len(got) == scored.count() and np.allclose(parts.sum(axis=1), got.prediction)
    mean = run.pipeline().transform(run.rows).agg(F.avg("prediction")).first()[0]
    assert np.allclose(got.typical, mean)


def test_warnings_cover_all_validation_rows(run):
    scored = run.scored_validation_rows()
    got = modelling.late_arrival_warnings(scored).toPandas().set_index("forecast")
    rows = scored.toPandas()
    for name, value in (("model", rows.prediction), ("departure_delay", rows.DepDelay)):
        late, warned = rows.ArrDelay >= 15, value >= 15
        counts = [(late & warned).sum(), (late & ~warned).sum(), (~late & warned).sum(), (~late & ~warned).sum()]
        assert got.loc[name, ["late_warned", "late_missed", "false_alarms", "quiet"]].tolist() == counts
        assert math.isclose(got.loc[name, "precision"], counts[0] / (counts[0] + counts[2]))
        assert math.isclose(got.loc[name, "recall"], counts[0] / (counts[0] + counts[1]))


def test_scoring_plans_have_no_shuffle(run, new):
    for frame in (run.scored_validation_rows(), run.score(new)):
        assert "Exchange" not in frame._jdf.queryExecution().executedPlan().toString()
    assert run.scored_validation_rows().count() == run.rows.where(VALIDATION).count()


def test_scored_flights_keep_all_columns(spark, sf001, new):
    got = jobs.train_and_score_flights(spark, sf001)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in PREDICTIONS_SCHEMA]
    assert got.count() == jobs.scoring_input_table(spark, sf001).count()


def test_later_years_do_not_influence_a_backtest(flights):
    early = flights.where("Year <= 2006")
    # Later flights with other labels and origins must leave the first row as it is.
    later = flights.where("Year > 2006").limit(200).withColumns(
        {"Year": F.lit(2030), "ArrDelay": F.lit(9999.0), "Origin": F.concat("Origin", F.lit("?")), "TaxiOut": F.lit(5000)}
    )
    alone = backtest.backtest_by_year(early).first()
    both = backtest.backtest_by_year(early.unionByName(later)).orderBy("Year").collect()
    assert [r["Year"] for r in both] == [2006, 2030]
    assert both[0]["best_params"] == alone["best_params"] and math.isclose(both[0]["mse"], alone["mse"], rel_tol=1e-9)
    assert both[1]["unseen_origin_rows"] == both[1]["test_rows"] > 0
    assert both[1]["train_rows"] == both[0]["train_rows"] + both[0]["test_rows"]


def test_airport_models_match_numpy(flights):
    got = {r["Origin"]: r for r in modelling.airport_linear_models(flights).collect()}
    rows = modelling.modelling_table(flights).toPandas()
    assert got.keys() == set(rows.Origin)
    unique = 0
    for origin, part in rows.groupby("Origin"):
        x = np.column_stack([np.ones(len(part)), part.DepTime, part.DepDelay, part.TaxiOut]).astype(float)
        y, r = part.ArrDelay.to_numpy(), got[origin]
        assert r["rows"] == len(part)
        if np.linalg.matrix_rank(x) < 4:
            assert r["intercept"] is None and r["r2"] is None
            continue
        unique += 1
        weights = np.linalg.lstsq(x, y, rcond=None)[0]
        found = [r[c] for c in ("intercept", "dep_time_slope", "dep_delay_slope", "taxi_out_slope")]
        assert np.allclose(found, weights, atol=1e-6)
        assert math.isclose(r["r2"], 1 - ((y - x @ weights) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs_tol=1e-8)
    assert unique > 50


def test_fits_that_are_not_unique_are_null(spark):
    big = 2_000_000_000
    rows = [("line", a, 2.0 * a + 1) for a in (1, 2, big)] + [("point", 3, 1.0)] * 3 + [("flat", a, 4.0) for a in (1, 2)]
    table = spark.createDataFrame(rows, "g string, x int, y double")
    got = {r["g"]: r for r in grouped_least_squares(table, "g", ["x"], "y").collect()}
    assert np.allclose(got["line"]["weights"], [1, 2]) and math.isclose(got["line"]["r2"], 1)
    assert got["point"]["weights"] is None and got["point"]["r2"] is None
    assert got["flat"]["weights"] == [4, 0] and got["flat"]["r2"] is None
