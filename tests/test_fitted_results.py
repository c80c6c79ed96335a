"""What fitted models must satisfy whatever their method, checked without the library's own SQL."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import jobs, modelling
from tarmac.plans.training import train_evaluate
from tarmac.sources.flights import read_flights_parquet


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return read_flights_parquet(spark, os.path.join(sf001, "flight_records.parquet"))


@pytest.fixture(scope="module")
def run(flights):
    run = train_evaluate(flights, "LinearRegression")
    yield run
    run.release()


def _errors(scored):
    rows = scored.select("ArrDelay", "prediction").toPandas()
    label, predicted = rows["ArrDelay"].to_numpy(), rows["prediction"].to_numpy()
    return label, predicted, np.mean((label - predicted) ** 2)


@pytest.mark.parametrize("fit", [modelling.random_forest_fit, modelling.boosted_trees_fit])
def test_ensembles_predict_within_the_labels_and_beat_one_tree_level(flights, fit):
    label, predicted, error = _errors(fit(flights))
    assert np.isfinite(predicted).all()
    assert error < 0.5 * label.var()
    if fit is modelling.random_forest_fit:  # averages of leaf means
        assert label.min() <= predicted.min() and predicted.max() <= label.max()


def test_least_squares_also_fits_when_slots_exceed_the_normal_equations(flights, monkeypatch):
    _, exact, _ = _errors(modelling.least_squares_linear_fit(flights).orderBy("Year", "Month", "DayofMonth", "prediction"))
    monkeypatch.setattr(modelling, "NORMAL_EQUATION_SLOTS", 10)
    _, iterated, _ = _errors(modelling.least_squares_linear_fit(flights).orderBy("Year", "Month", "DayofMonth", "prediction"))
    assert np.abs(np.sort(exact) - np.sort(iterated)).max() < 0.1


def test_best_parameters_are_those_of_the_chosen_candidate(run):
    chosen = [r for r in modelling.linear_grid_scores(run).collect() if r["chosen"]]
    assert len(chosen) == 1
    said = {r[0]: r[1] for r in modelling.best_model_params(run).select("name", "value").collect()}
    assert float(said["elasticNetParam"]) == chosen[0]["elastic_net"]


def test_monitoring_equals_errors_recomputed_from_scored_flights(spark, sf001, run):
    scored = run.score(read_flights_parquet(spark, os.path.join(sf001, "scoring_flights.parquet"))).toPandas()
    known = scored[np.isfinite(scored["ArrDelay"].astype(float))]
    error = (known["prediction"] - known["ArrDelay"]).groupby([known["Year"], known["Month"]])
    got = jobs.scored_vs_actual_monitoring(spark, sf001).toPandas().set_index(["Year", "Month"]).sort_index()
    assert got["rows"].to_dict() == error.size().to_dict()
    np.testing.assert_allclose(got["bias"], error.mean().sort_index(), atol=1e-6)
    np.testing.assert_allclose(got["mae"], error.apply(lambda e: e.abs().mean()).sort_index(), atol=1e-6)


def test_restarted_scoring_job_trains_nothing_and_keeps_its_result(spark, sf001, scratch, monkeypatch):
    first = jobs.resume_batch_scoring(spark, sf001, out_dir=scratch)
    rows = sorted(map(tuple, first.collect()))
    monkeypatch.setattr(jobs, "_train", None)
    again = jobs.resume_batch_scoring(spark, sf001, out_dir=scratch)
    assert sorted(map(tuple, again.collect())) == rows
    assert again.select("file_name", "line_no").distinct().count() == len(rows) > 0
    assert again.where(~F.col("file_name").startswith("landing/2009/")).isEmpty()
