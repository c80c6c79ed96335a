"""Models judged on flights later than those they were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.features import ORIGIN_INDEX
from tarmac.operators.metrics import METRIC_NAMES, regression_metrics
from tarmac.operators.models import LINEAR, ModelFamily
from tarmac.operators.prepare import modelling_table, require_rows, training_rows
from tarmac.plans.training import TrainingRun, train_evaluate

_METRICS = ", ".join(f"{name} double" for name in METRIC_NAMES)


def judged(run: TrainingRun, test: DataFrame) -> dict:
    """A run's metrics on other flights, and ``unseen_origin_rows``, those from origins it does not know."""
    scored = run.pipeline().transform(modelling_table(test))
    unseen = F.count(F.when(F.col(ORIGIN_INDEX) >= run.origins, F.lit(1))).alias("unseen_origin_rows")
    return regression_metrics(scored, extra=(unseen,)).first().asDict()


def backtest_by_year(flights: DataFrame, family: ModelFamily = LINEAR) -> DataFrame:
    """One row per year after the first: a model of all earlier years, measured on that year.

    Known origins, scales, tuning and model follow from the earlier years alone.
    There is one training for each year, as many as the calendar has.
    """
    years = sorted(r["Year"] for r in training_rows(flights).select("Year").distinct().collect() if r["Year"] is not None)
    rows = []
    for year in years[1:]:
        run = train_evaluate(flights.where(F.col("Year") < year), family, validation_share=0.0)
        try:
            found = judged(run, flights.where(F.col("Year") == year))
        finally:
            run.release()
        counts = (run.train_rows, found["rows"], found["unseen_origin_rows"])
        rows.append((year, *counts, run.tuning.best_params_text(), *(found[m] for m in METRIC_NAMES)))
    schema = f"Year int, train_rows bigint, test_rows bigint, unseen_origin_rows bigint, best_params string, {_METRICS}"
    return flights.sparkSession.createDataFrame(rows, schema)


def promote_retrained(current: DataFrame, refreshed: DataFrame, new: DataFrame, save_to: str, family: ModelFamily = LINEAR) -> DataFrame:
    """Trains on the current and on the refreshed history and promotes the model that forecasts better.

    Both are judged on the latest month of ``new`` with usable labelled flights and
    train on earlier flights only. The one with the lower squared error, or else the
    current one, is saved with its features under ``save_to``. Raises when no new
    flight can judge them.
    """
    month = F.struct("Year", "Month")
    test = require_rows(training_rows(new).where(F.col("Year").isNotNull() & F.col("Month").isNotNull()))
    year, number = test.agg(F.max(month).alias("m")).first()["m"]
    latest, rows, best = (F.col("Year") == year) & (F.col("Month") == number), [], None
    for name, history in (("current", current), ("retrained", refreshed)):
        earlier = (F.col("Year") < year) | ((F.col("Year") == year) & (F.col("Month") < number))
        run = train_evaluate(history.where(earlier), family, validation_share=0.0)
        try:
            found = judged(run, new.where(latest))
        finally:
            run.release()
        rows.append([name, run.train_rows, found["rows"], run.tuning.best_params_text(), *(found[m] for m in METRIC_NAMES)])
        if best is None or found["mse"] < best[0]:
            best = found["mse"], name, run.pipeline()
    best[2].save(save_to)
    schema = f"model string, train_rows bigint, test_rows bigint, best_params string, {_METRICS}, promoted boolean"
    return new.sparkSession.createDataFrame([(*row, row[0] == best[1]) for row in rows], schema)
