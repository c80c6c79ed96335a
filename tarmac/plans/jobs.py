"""Runnable jobs over a data folder.

Each function takes a SparkSession and a folder holding the tables as
``<name>.parquet`` (``flight_records``, ``scoring_flights``,
``flight_csv_lines``, ``job_submissions``), and returns a DataFrame. Jobs that
write files put them in a fresh folder under the session's checkpoint folder
(see ``tarmac.sources.sinks.work_dir``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import is_finite
from tarmac.operators import prepare, randomness
from tarmac.operators.features import ORIGIN_INDEX
from tarmac.operators.ordering import checkpointed
from tarmac.operators.models import BOOSTED_TREES, DECISION_TREE, LINEAR, RANDOM_FOREST
from tarmac.plans import backtest, dry_run, job_args, landed, modelling, refresh, reports, resumable
from tarmac.plans.sql import ORIGIN_SUMMARY_SQL, sql_over_scored
from tarmac.plans.training import TrainingRun, train_evaluate
from tarmac.schema import FLIGHT_COLUMN_NAMES, PREDICTION, ROW_KEY
from tarmac.sources.flights import read_flights_parquet, read_table, table_path
from tarmac.sources.sinks import (
    read_metrics_text,
    read_predictions_csv,
    work_dir,
    write_metrics_text,
    write_predictions_csv,
)


def flight_records(spark: SparkSession, root: str) -> DataFrame:
    return read_flights_parquet(spark, table_path(root, "flight_records"))


def scoring_flights(spark: SparkSession, root: str) -> DataFrame:
    return read_flights_parquet(spark, table_path(root, "scoring_flights"))


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_csv_lines")


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_submissions")


def _train(spark: SparkSession, root: str, family=LINEAR, **kw) -> TrainingRun:
    return train_evaluate(
        flight_records(spark, root), family, paths=table_path(root, "flight_records"), **kw
    )


def _with_run(spark: SparkSession, root: str, family, use, **kw) -> DataFrame:
    """Trains, builds the result from the run, and frees the run's cached rows.

    Results are lazy; the rows they read are keyed and the fitted state is
    fixed, so after the cache is freed they recompute to the same values.
    """
    run = _train(spark, root, family, **kw)
    try:
        return use(run)
    finally:
        run.release()


# --- preparation -----------------------------------------------------------


def filter_required_rows(spark, root):
    return prepare.usable(flight_records(spark, root)).select(*FLIGHT_COLUMN_NAMES)


def filter_training_label(spark, root):
    return prepare.training_rows(flight_records(spark, root)).select(*FLIGHT_COLUMN_NAMES)


def drop_leakage_columns(spark, root):
    rows = prepare.with_clock(prepare.drop_leakage(prepare.training_rows(flight_records(spark, root))))
    keep = [c for c in FLIGHT_COLUMN_NAMES if c in rows.columns]
    return rows.select(*keep, "DepHour", "DepMin")


def modelling_table(spark, root):
    return prepare.modelling_table(flight_records(spark, root)).drop(ROW_KEY)


def scoring_input_table(spark, root):
    path = table_path(root, "scoring_flights")
    rows = prepare.scoring_input(scoring_flights(spark, root))
    return prepare.require_rows(rows, path).drop(ROW_KEY)


def sample_rows(spark, root, fraction: float = 0.25):
    return randomness.sample_rows(prepare.modelling_table(flight_records(spark, root)), fraction).drop(ROW_KEY)


def holdout_split(spark, root):
    rows = randomness.with_holdout_flag(prepare.modelling_table(flight_records(spark, root)))
    return rows.drop(ROW_KEY)


def cv_fold_assignment(spark, root):
    rows = randomness.with_holdout_flag(prepare.modelling_table(flight_records(spark, root)))
    fitting = rows.where(~F.col(randomness.VALIDATION)).drop(randomness.VALIDATION)
    return randomness.with_folds(fitting).drop(ROW_KEY)


# --- reports over history --------------------------------------------------


def origin_delay_profile(spark, root):
    return reports.origin_delay_profile(flight_records(spark, root))


def baseline_metrics_by_origin(spark, root):
    return reports.baseline_metrics_by_origin(flight_records(spark, root))


def regression_metrics_baseline(spark, root):
    return reports.naive_forecast_metrics(flight_records(spark, root))


def filter_loss_report(spark, root):
    return reports.filter_loss_report(flight_records(spark, root))


def duplicate_flight_rows(spark, root):
    return reports.duplicate_flight_rows(flight_records(spark, root))


def clock_anomalies(spark, root):
    return reports.clock_anomalies(flight_records(spark, root))


def dep_hour_minute(spark, root):
    return reports.dep_hour_minute(flight_records(spark, root))


def distinct_origins(spark, root):
    return reports.distinct_origins(flight_records(spark, root))


def top_delayed_origins(spark, root):
    return reports.top_delayed_origins(flight_records(spark, root))


def route_delay_top_pairs(spark, root):
    return reports.route_delay_top_pairs(flight_records(spark, root))


def carrier_month_delay_rollup(spark, root):
    return reports.carrier_month_delay_rollup(flight_records(spark, root))


def carrier_origin_cube(spark, root):
    return reports.carrier_origin_cube(flight_records(spark, root))


def delay_cause_shares(spark, root):
    return reports.delay_cause_shares(flight_records(spark, root))


def cancellation_rates_by_origin_month(spark, root):
    return reports.cancellation_rates_by_origin_month(flight_records(spark, root))


def delay_by_weekday_hour(spark, root):
    return reports.delay_by_weekday_hour(flight_records(spark, root))


def taxi_out_by_origin_hour(spark, root):
    return reports.taxi_out_by_origin_hour(flight_records(spark, root))


def hourly_delay_profile_by_carrier(spark, root):
    return reports.hourly_delay_profile_by_carrier(flight_records(spark, root))


def origin_spelling_variants(spark, root):
    return reports.origin_spelling_variants(flight_records(spark, root))


def inbound_aircraft_delay(spark, root):
    return reports.inbound_aircraft_delay(flight_records(spark, root))


def airport_linear_models(spark, root):
    return modelling.airport_linear_models(flight_records(spark, root))


def approx_delay_quantiles_by_origin(spark, root):
    return reports.approx_delay_quantiles_by_origin(flight_records(spark, root))


def approx_distinct_tails_by_carrier(spark, root):
    return reports.approx_distinct_tails_by_carrier(flight_records(spark, root))


def approx_distinct_origins_by_month(spark, root):
    return reports.approx_distinct_origins_by_month(flight_records(spark, root))


def unseen_origins_in_scoring(spark, root):
    return reports.unseen_origins_in_scoring(flight_records(spark, root), scoring_flights(spark, root))


def metrics_text_export(spark, root):
    """Writes the naive forecast's metrics as the five-line text file and reads it back."""
    path = work_dir(spark, "metrics")
    write_metrics_text(reports.naive_forecast_metrics(flight_records(spark, root)), path)
    return read_metrics_text(spark, path)


# --- feature state and single fits ------------------------------------------


def origin_string_index(spark, root):
    return modelling.origin_string_index(flight_records(spark, root))


def origin_one_hot(spark, root):
    return modelling.origin_one_hot(flight_records(spark, root), scoring_flights(spark, root))


def slot_scale_factors(spark, root):
    return modelling.slot_scale_factors(flight_records(spark, root))


def vector_index_slots(spark, root):
    return modelling.vector_index_slots(flight_records(spark, root))


def unseen_slot_values_in_scoring(spark, root):
    return modelling.unseen_slot_values_in_scoring(flight_records(spark, root), scoring_flights(spark, root))


def features_linear(spark, root):
    return modelling.features_linear(flight_records(spark, root))


def features_tree(spark, root):
    return modelling.features_tree(flight_records(spark, root))


def features_forest(spark, root):
    return modelling.features_forest(flight_records(spark, root))


def features_tree_for_scoring(spark, root):
    return modelling.features_tree_for_scoring(flight_records(spark, root), scoring_flights(spark, root))


def least_squares_linear_fit(spark, root):
    return modelling.least_squares_linear_fit(flight_records(spark, root))


def linear_regression_elastic_net(spark, root):
    return modelling.linear_regression_elastic_net(flight_records(spark, root))


def decision_tree_fit(spark, root):
    return modelling.decision_tree_fit(flight_records(spark, root))


def random_forest_fit(spark, root):
    return modelling.random_forest_fit(flight_records(spark, root))


def boosted_trees_fit(spark, root):
    return modelling.boosted_trees_fit(flight_records(spark, root))


def feature_importances(spark, root):
    return modelling.feature_importances(flight_records(spark, root))


def scoring_drift_by_origin(spark, root):
    return modelling.scoring_drift_by_origin(flight_records(spark, root), scoring_flights(spark, root))


# --- tuned jobs -------------------------------------------------------------


def train_evaluate_linear(spark, root):
    return _with_run(spark, root, LINEAR, TrainingRun.summary)


def train_evaluate_decision_tree(spark, root):
    return _with_run(spark, root, DECISION_TREE, TrainingRun.summary)


def train_evaluate_random_forest(spark, root):
    return _with_run(spark, root, RANDOM_FOREST, TrainingRun.summary)


def train_evaluate_boosted_trees(spark, root):
    return _with_run(spark, root, BOOSTED_TREES, TrainingRun.summary)


def _per_family(spark, root, families, result) -> DataFrame:
    """``result(run)`` for each family, all trained from one cached modelling table.

    The flight table is scanned and filtered once; each family's small result
    is collected before its cached rows are freed.
    """
    base = prepare.modelling_table(flight_records(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    rows, schema = [], None
    try:
        for fam in families:
            run = train_evaluate(base, fam, paths=table_path(root, "flight_records"))
            try:
                df = result(run)
                schema = df.schema
                rows.extend(df.collect())
            finally:
                run.release()
    finally:
        base.unpersist()
    return spark.createDataFrame(rows, schema)


def family_comparison(spark, root):
    """All four families tuned on the same keyed split, side by side."""
    summary = lambda run: run.summary().drop("train_rows")
    return _per_family(spark, root, (LINEAR, DECISION_TREE, RANDOM_FOREST, BOOSTED_TREES), summary)


def sampled_training_run(spark, root, fraction: float = 0.25):
    s = _with_run(spark, root, LINEAR, TrainingRun.summary, sample_fraction=fraction)
    return s.select(
        "family",
        (F.col("train_rows") + F.col("validation_rows")).alias("sample_rows"),
        "origins", "train_rows", "validation_rows", "best_params",
        "mse", "rmse", "r2", "mae", "explained_variance",
    )


def cross_validate_linear_grid(spark, root):
    return _with_run(spark, root, LINEAR, modelling.linear_grid_scores)


def cross_validate_tree_grids(spark, root):
    return _per_family(spark, root, (DECISION_TREE, RANDOM_FOREST, BOOSTED_TREES), modelling.candidate_scores)


def best_model_params(spark, root):
    return _with_run(spark, root, LINEAR, modelling.best_model_params)


def score_validation_rows(spark, root):
    return _with_run(spark, root, LINEAR, TrainingRun.scored_validation_rows)


def preview_scored_rows(spark, root, n: int = 20):
    return _with_run(spark, root, LINEAR, lambda run: run.scored_validation_rows().limit(n))


def residual_outliers(spark, root):
    return _with_run(spark, root, LINEAR, lambda run: modelling.residual_outliers(run.scored_validation_rows()))


def validation_error_by_origin(spark, root):
    return _with_run(spark, root, LINEAR, lambda run: modelling.validation_error_by(run.scored_validation_rows(), "Origin"))


def validation_error_by_hour(spark, root):
    return _with_run(spark, root, LINEAR, lambda run: modelling.validation_error_by(run.scored_validation_rows(), "DepHour"))


def calibration_by_decile(spark, root):
    return _with_run(spark, root, LINEAR, lambda run: modelling.calibration_by_decile(modelling.scored_validation_with_key(run)))


def late_arrival_warnings(spark, root):
    return _with_run(spark, root, LINEAR, lambda run: modelling.late_arrival_warnings(run.scored_validation_rows()))


def sql_over_scored_validation(spark, root, statement: str = ORIGIN_SUMMARY_SQL):
    return _with_run(spark, root, LINEAR, lambda run: sql_over_scored(run.validation_view(), statement))


# --- scoring new flights ----------------------------------------------------


def batch_predict_flights(spark, root):
    """New flights scored by the tuned decision-tree family, unseen values included."""
    def use(run: TrainingRun) -> DataFrame:
        scored = run.score(scoring_flights(spark, root), table_path(root, "scoring_flights"))
        return scored.select(*_NEW_FLIGHT_COLUMNS, PREDICTION)

    return _with_run(spark, root, DECISION_TREE, use)


_NEW_FLIGHT_COLUMNS = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "DepTime", "DepDelay", "TaxiOut")


def _scored_new(spark, root, run: TrainingRun) -> DataFrame:
    return run.score(scoring_flights(spark, root), table_path(root, "scoring_flights"))


def train_and_score_flights(spark, root):
    """Default linear job, then new flights scored once, written as a CSV folder and returned with all 32 columns."""
    scored = _with_run(spark, root, LINEAR, lambda run: checkpointed(_scored_new(spark, root, run)))
    write_predictions_csv(scored, work_dir(spark, "predictions"))
    return scored


def predictions_csv_export(spark, root):
    """Scored new flights written as CSV and read back with the 32-column schema."""
    path = work_dir(spark, "predictions")
    _with_run(spark, root, LINEAR, lambda run: write_predictions_csv(_scored_new(spark, root, run), path))
    return read_predictions_csv(spark, path)


def score_from_saved_model(spark, root):
    """Saves the default job's features and model as one pipeline and scores new flights from the saved copy."""
    path = work_dir(spark, "model")
    _with_run(spark, root, LINEAR, lambda run: run.pipeline().save(path))
    rows = prepare.require_rows(prepare.scoring_input(scoring_flights(spark, root)), table_path(root, "scoring_flights"))
    return PipelineModel.load(path).transform(rows).select(*_NEW_FLIGHT_COLUMNS, PREDICTION)


def arrival_delay_ranges(spark, root):
    """New flights with the range of arrival delays that fits nine in ten held-out flights."""
    ranged = lambda run: modelling.with_arrival_range(run, _scored_new(spark, root, run))
    return _with_run(spark, root, LINEAR, ranged).select(*_NEW_FLIGHT_COLUMNS, PREDICTION, "low", "high")


def explain_flight_forecasts(spark, root):
    """New flights with what each input adds to the typical forecast."""
    explained = lambda run: modelling.explained_forecasts(run, _scored_new(spark, root, run).select(*_NEW_FLIGHT_COLUMNS, PREDICTION))
    return _with_run(spark, root, LINEAR, explained)


def backtest_by_year(spark, root):
    return backtest.backtest_by_year(flight_records(spark, root))


def _refreshed_history(spark, root) -> str:
    path = work_dir(spark, "history")
    refresh.write_history(flight_records(spark, root), path)
    refresh.refresh_history(path, landed_lines(spark, root))
    return path


def refresh_history_from_landings(spark, root):
    """The flight history as a table split by year, with landed flights added; junk lines go to a side table."""
    refresh.junk_lines(landed_lines(spark, root)).write.parquet(work_dir(spark, "junk-lines"))
    return refresh.read_history(spark, _refreshed_history(spark, root))


def promote_retrained_model(spark, root):
    """Judges a model of the refreshed history against the current one and saves the better one."""
    # Keys come from where rows are stored, so the table is read like any other flight table.
    refreshed = read_flights_parquet(spark, _refreshed_history(spark, root))
    return backtest.promote_retrained(flight_records(spark, root), refreshed, scoring_flights(spark, root), work_dir(spark, "model"))


def scored_vs_actual_monitoring(spark, root):
    """Month by month: predictions for new flights against their actual delays once known."""
    def use(run: TrainingRun) -> DataFrame:
        rows = prepare.scoring_input(scoring_flights(spark, root))
        scored = run.model.transform(run.feature_model.transform(rows))
        known = scored.where(is_finite("ArrDelay"))
        err = F.col(PREDICTION) - F.col("ArrDelay")
        unseen = F.col(ORIGIN_INDEX) >= F.lit(float(run.origins))
        return known.groupBy("Year", "Month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.abs(err)).alias("mae"),
            F.avg(err).alias("bias"),
            F.count(F.when(unseen, F.lit(1))).alias("unseen_origin_rows"),
        )

    return _with_run(spark, root, LINEAR, use)


# --- landed files -----------------------------------------------------------


def csv_scan_lines(spark, root):
    return landed.csv_scan_lines(landed_lines(spark, root))


def late_landed_files(spark, root):
    return landed.late_landed_files(landed_lines(spark, root))


def parse_errors_by_column(spark, root):
    return landed.parse_errors_by_column(landed_lines(spark, root))


def usable_row_guard_by_file(spark, root):
    lines = landed_lines(spark, root)
    landed.require_training_lines(lines, table_path(root, "flight_csv_lines"))
    return landed.usable_row_guard_by_file(lines)


def train_evaluate_from_landed_files(spark, root):
    """Default linear job over parsed landed files; writes the five-line metrics file."""
    lines = landed_lines(spark, root)
    landed.require_training_lines(lines, table_path(root, "flight_csv_lines"))
    # Training and both reports read the rows; the lines are parsed once.
    rows = prepare.modelling_table(landed.landed_flights(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = train_evaluate(rows, LINEAR, paths=table_path(root, "flight_csv_lines"))
        try:
            write_metrics_text(run.metrics(), work_dir(spark, "metrics"))
            return run.summary()
        finally:
            run.release()
    finally:
        rows.unpersist()


# --- job submissions --------------------------------------------------------


def job_argument_validation(spark, root):
    return job_args.job_argument_validation(submissions(spark, root))


def job_argument_resolution(spark, root):
    return job_args.job_argument_resolution(submissions(spark, root))


def submission_dry_run(spark, root):
    return dry_run.submission_dry_run(submissions(spark, root), landed_lines(spark, root))


def resume_batch_scoring(spark, root, name_prefix: str = "landing/2009/", out_dir: str | None = None):
    """Landed files of 2009 scored by the default linear job, a month at a time.

    Called again with the same ``out_dir`` after a stop, it loads the model
    trained first and skips finished files. Without one it starts a new folder.
    """
    out_dir = out_dir or work_dir(spark, "resumable-scoring")

    def train():
        run = _train(spark, root)
        run.release()
        return run.pipeline()

    pipeline = resumable.kept_pipeline(spark, out_dir, train)
    resumable.score_files_resumably(landed_lines(spark, root), pipeline, out_dir, name_prefix)
    return resumable.read_scored_files(spark, out_dir)
