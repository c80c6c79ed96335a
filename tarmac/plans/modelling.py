"""Queries over the model families: fitted feature state, single fits, tuning
results and the scored validation rows.

Fitted state (origin ranks, category maps, scale factors) is model-sized and
reported as small DataFrames; everything proportional to the data stays in
Spark plans.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.operators.features import (
    FEATURES,
    TREE_SLOT_NAMES,
    at_least_two,
    category_table,
    features_array,
    linear_slot_names,
    origin_labels,
    scale_factor_table,
    scale_stddevs,
)
from tarmac.operators.layout import keyed_partitions, partitions_for
from tarmac.operators.least_squares import grouped_least_squares
from tarmac.operators.metrics import error_summary
from tarmac.operators.models import (
    BOOSTED_TREES,
    DECISION_TREE,
    LINEAR,
    NORMAL_EQUATION_SLOTS,
    RANDOM_FOREST,
    ModelFamily,
    param_text,
)
from tarmac.operators.ordering import global_row_number, order_statistics
from tarmac.operators.prepare import (
    DEP_HOUR_SQL,
    DEP_MIN_SQL,
    TRAINING_ROWS_SQL,
    USABLE_PREDICATE_SQL,
    modelling_table,
    training_rows,
    usable,
    with_clock,
    with_complete_clock,
)
from tarmac.plans.training import TrainingRun, fit_features
from tarmac.schema import DEFAULT_SEED, LABEL, MODELLING_COLUMNS, PREDICTION, ROW_KEY

FIT_OUTPUT = ("DepTime", "Origin", "DepDelay", "TaxiOut", LABEL)


def family_rows(flights: DataFrame, family: ModelFamily) -> DataFrame:
    """Modelling rows a family trains on (clock-complete for families that need it)."""
    rows = modelling_table(flights)
    return with_complete_clock(rows) if family.needs_clock else rows


# --- origin index, one-hot and slot state ----------------------------------


def origin_ranks(training: DataFrame) -> DataFrame:
    """Origin, rows and origin_index: 0 for the most frequent origin, ties in code-point order.

    The window runs over one row per distinct origin, not over flights.
    """
    counts = training.groupBy("Origin").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col("Origin").asc())
    return counts.withColumn("origin_index", (F.row_number().over(order) - 1).cast("double"))


def origin_string_index(flights: DataFrame) -> DataFrame:
    """Origins numbered by descending frequency among training rows."""
    return origin_ranks(modelling_table(flights))


def origin_one_hot(flights: DataFrame, scoring: DataFrame) -> DataFrame:
    """For each origin of usable new flights: one-hot width K and its slot (null when unseen)."""
    training = modelling_table(flights)
    k = int(training.agg(F.count_distinct("Origin")).first()[0])
    ranks = origin_ranks(training)
    seen = usable(scoring).select("Origin").distinct()
    return seen.join(ranks, "Origin", "left").select(
        "Origin", F.lit(k).cast("int").alias("width"), F.col("origin_index").cast("int").alias("slot")
    )


def slot_scale_factors(flights: DataFrame) -> DataFrame:
    """Per linear slot: position, name, sample standard deviation and scale factor."""
    spark = flights.sparkSession
    _, model = fit_features(modelling_table(flights), LINEAR)
    return scale_factor_table(spark, model, linear_slot_names(model))


def vector_index_slots(flights: DataFrame) -> DataFrame:
    """The categorical recoding of the tree features: slot, original value, code."""
    spark = flights.sparkSession
    _, model = fit_features(family_rows(flights, DECISION_TREE), DECISION_TREE)
    return category_table(spark, model, TREE_SLOT_NAMES)


_CLOCK_SLOTS = ("DepHour", "DepMin", "DepDelay", "TaxiOut")


def _slot_values(rows: DataFrame) -> DataFrame:
    wide = rows.select(*[F.col(c).cast("double").alias(c) for c in _CLOCK_SLOTS])
    return wide.unpivot([], list(_CLOCK_SLOTS), "slot", "value")


def unseen_slot_values_in_scoring(flights: DataFrame, scoring: DataFrame) -> DataFrame:
    """Values of categorical tree slots in usable new flights that training never saw.

    A slot is categorical when it has at most K distinct values among training
    rows (K = distinct origins); all of this is distinct-and-count aggregation.
    """
    training = family_rows(flights, DECISION_TREE)
    k = int(training.agg(F.count_distinct("Origin")).first()[0])
    known = _slot_values(training).distinct()
    categorical = (
        known.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") <= F.lit(at_least_two(k)))
        .select("slot")
    )
    new_rows = with_complete_clock(with_clock(usable(scoring)))
    counts = _slot_values(new_rows).groupBy("slot", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(categorical, "slot", "left_semi").join(known, ["slot", "value"], "left_anti")


# --- feature vectors --------------------------------------------------------


def family_features(flights: DataFrame, family: ModelFamily) -> DataFrame:
    """Training rows with the family's feature vector as ``array<double>``."""
    rows = family_rows(flights, family)
    _, model = fit_features(rows, family)
    # The vectors are up to hundreds of times wider than the rows, so a task gets a set number of rows, not of bytes.
    spread = rows.repartition(partitions_for(rows.count()), ROW_KEY)
    return model.transform(spread).select(*FIT_OUTPUT, features_array().alias("features"))


def features_linear(flights: DataFrame) -> DataFrame:
    return family_features(flights, LINEAR)


def features_tree(flights: DataFrame) -> DataFrame:
    return family_features(flights, DECISION_TREE)


def features_forest(flights: DataFrame) -> DataFrame:
    return family_features(flights, RANDOM_FOREST)


def features_tree_for_scoring(flights: DataFrame, scoring: DataFrame) -> DataFrame:
    """Tree features fitted on history applied unchanged to usable, clock-complete new flights."""
    _, model = fit_features(family_rows(flights, DECISION_TREE), DECISION_TREE)
    rows = with_complete_clock(with_clock(usable(scoring)))
    return model.transform(rows).select(
        "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum",
        "DepTime", "Origin", "DepDelay", "TaxiOut", features_array().alias("features"),
    )


# --- single fits on all training rows ---------------------------------------


def _fit(flights: DataFrame, family: ModelFamily, make_estimator) -> tuple[PipelineModel, Model]:
    """The family's features and one model, fitted on all of its rows, which are cached only meanwhile."""
    rows = keyed_partitions(family_rows(flights, family)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        k, fmodel = fit_features(rows, family)
        return fmodel, make_estimator(k).fit(fmodel.transform(rows))
    finally:
        rows.unpersist()


def _fit_and_predict(flights: DataFrame, family: ModelFamily, make_estimator) -> DataFrame:
    """Fits on all of the family's rows and predicts them, straight from the scan."""
    fmodel, model = _fit(flights, family, make_estimator)
    return model.transform(fmodel.transform(family_rows(flights, family))).select(*FIT_OUTPUT, PREDICTION)


def least_squares_linear_fit(flights: DataFrame) -> DataFrame:
    """Unpenalised least squares on the linear features, each row predicted.

    Solved by the normal equations, or iteratively where there are too many origins for them.
    """
    return _fit_and_predict(
        flights,
        LINEAR,
        lambda k: LinearRegression(
            featuresCol=FEATURES, labelCol=LABEL, regParam=0.0, elasticNetParam=0.0, maxIter=500, tol=1e-12,
            solver="normal" if k + 3 <= NORMAL_EQUATION_SLOTS else "l-bfgs",
        ),
    )


def linear_regression_elastic_net(flights: DataFrame, reg_param: float = 0.3, mix: float = 0.2) -> DataFrame:
    """The linear family fitted with an elastic-net penalty on all training rows; its weights per slot."""
    spark = flights.sparkSession
    rows = modelling_table(flights)
    _, fmodel = fit_features(rows, LINEAR)
    model = LinearRegression(
        featuresCol=FEATURES, labelCol=LABEL, maxIter=10, regParam=reg_param, elasticNetParam=mix
    ).fit(fmodel.transform(rows))
    names = linear_slot_names(fmodel)
    weights = [(-1, "intercept", float(model.intercept))] + [
        (i, names[i], float(w)) for i, w in enumerate(model.coefficients.toArray())
    ]
    schema = "position int, slot string, weight double"
    return spark.createDataFrame(weights, schema)


# The settings of the single tree fits, for K distinct origins and a seed.
_TREE_FITS = {
    DECISION_TREE: lambda k, seed: DecisionTreeRegressor(
        featuresCol=FEATURES, labelCol=LABEL, maxDepth=5, maxBins=32, seed=seed
    ),
    RANDOM_FOREST: lambda k, seed: RandomForestRegressor(
        featuresCol=FEATURES, labelCol=LABEL, numTrees=35, maxDepth=9,
        maxBins=at_least_two(k), featureSubsetStrategy="onethird", seed=seed,
    ),
    BOOSTED_TREES: lambda k, seed: GBTRegressor(
        featuresCol=FEATURES, labelCol=LABEL, maxIter=15, stepSize=0.3, maxDepth=5,
        maxBins=at_least_two(k), seed=seed,
    ),
}


def _tree_fit(flights: DataFrame, family: ModelFamily, seed: int) -> DataFrame:
    return _fit_and_predict(flights, family, lambda k: _TREE_FITS[family](k, seed))


def decision_tree_fit(flights: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One regression tree (depth 5, 32 bins) on the tree features; each row predicted."""
    return _tree_fit(flights, DECISION_TREE, seed)


def random_forest_fit(flights: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """35 bootstrapped trees (depth 9, K bins, a third of slots per split); each row predicted."""
    return _tree_fit(flights, RANDOM_FOREST, seed)


def boosted_trees_fit(flights: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """15 rounds of gradient boosting (step 0.3, depth 5, K bins); each row predicted."""
    return _tree_fit(flights, BOOSTED_TREES, seed)


def feature_importances(flights: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """family, slot and importance of each feature slot in the three tree families.

    Each family is fitted once on all its training rows with the settings of its
    single fit. Importances sum to 1 per family.
    """
    rows = []
    for family, make in _TREE_FITS.items():
        _, model = _fit(flights, family, lambda k: make(k, seed))
        for slot, value in zip(family.slot_names, model.featureImportances.toArray()):
            rows.append((family.name, slot, float(value)))
    return flights.sparkSession.createDataFrame(rows, "family string, slot string, importance double")


def scoring_drift_by_origin(flights: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per origin: usable flights, mean departure delay and taxi-out in history and in new flights.

    Both sides are aggregated to one row per origin before the full outer join,
    so an airport present on one side only keeps its row with nulls on the other.
    """
    hist = training_rows(flights).groupBy("Origin").agg(
        F.count(F.lit(1)).alias("history_flights"),
        F.avg("DepDelay").alias("history_dep_delay"),
        F.avg("TaxiOut").alias("history_taxi_out"),
    )
    new = usable(scoring).groupBy("Origin").agg(
        F.count(F.lit(1)).alias("new_flights"),
        F.avg("DepDelay").alias("new_dep_delay"),
        F.avg("TaxiOut").alias("new_taxi_out"),
    )
    joined = hist.join(new, "Origin", "full_outer")
    return joined.select(
        "Origin",
        F.coalesce("history_flights", F.lit(0)).alias("history_flights"),
        F.coalesce("new_flights", F.lit(0)).alias("new_flights"),
        "history_dep_delay",
        "new_dep_delay",
        (F.col("new_dep_delay") - F.col("history_dep_delay")).alias("dep_delay_shift"),
        "history_taxi_out",
        "new_taxi_out",
        (F.col("new_taxi_out") - F.col("history_taxi_out")).alias("taxi_out_shift"),
    )


# --- tuning results ---------------------------------------------------------


def candidate_scores(run: TrainingRun) -> DataFrame:
    """family, position, both parameters, mean R^2 and whether it was chosen."""
    spark = run.rows.sparkSession
    rows = [
        (run.family.name, i, n1, float(v1), n2, float(v2), score, i == run.tuning.best_index)
        for i, (((n1, v1), (n2, v2)), score) in enumerate(zip(run.tuning.candidates, run.tuning.mean_r2))
    ]
    schema = (
        "family string, position int, param1 string, value1 double, param2 string, "
        "value2 double, mean_r2 double, chosen boolean"
    )
    return spark.createDataFrame(rows, schema)


def linear_grid_scores(run: TrainingRun) -> DataFrame:
    return candidate_scores(run).select(
        "position",
        F.col("value1").alias("elastic_net"),
        F.col("value2").alias("reg_param"),
        "mean_r2",
        "chosen",
    )


def best_model_params(run: TrainingRun) -> DataFrame:
    """Every parameter of the tuned, refitted model as name and text value."""
    spark = run.rows.sparkSession
    params = run.model.extractParamMap()
    rows = sorted((p.name, param_text(v)) for p, v in params.items())
    return spark.createDataFrame(rows, "name string, value string")


# --- scored validation rows -------------------------------------------------


def residual_outliers(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` validation rows with the largest absolute error (a distributed top-k)."""
    err = F.abs(F.col(LABEL) - F.col(PREDICTION))
    return (
        scored.select("DepTime", "Origin", "DepDelay", "TaxiOut", LABEL, PREDICTION, err.alias("abs_error"))
        .orderBy(F.col("abs_error").desc())
        .limit(k)
    )


def validation_error_by(scored: DataFrame, column: str) -> DataFrame:
    """rows, mae, bias and rmse of the predictions per value of ``column``."""
    return error_summary(scored, by=(column,))


def calibration_by_decile(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean prediction against mean label in ``bins`` prediction-ordered bins of near-equal size."""
    numbered, total = global_row_number(scored, [PREDICTION], ROW_KEY, name="_rn")
    decile = (F.floor(F.col("_rn") * F.lit(bins) / F.lit(max(total, 1))) + 1).cast("int")
    return numbered.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(PREDICTION).alias("mean_prediction"),
        F.avg(LABEL).alias("mean_arr_delay"),
        F.min(PREDICTION).alias("min_prediction"),
        F.max(PREDICTION).alias("max_prediction"),
    )


#: Arrival delay in minutes from which a flight is late and its causes are recorded.
LATE_MINUTES = 15


def late_arrival_warnings(scored: DataFrame) -> DataFrame:
    """Late flights warned of and missed, by the model and by trusting the departure delay.

    Both forecasts warn from ``LATE_MINUTES`` on. One pass over the scored rows.
    """
    late = F.col(LABEL) >= LATE_MINUTES
    forecasts = [("model", F.col(PREDICTION)), ("departure_delay", F.col("DepDelay").cast("double"))]
    both = F.array(*[F.struct(F.lit(n).alias("forecast"), (v >= LATE_MINUTES).alias("warns")) for n, v in forecasts])
    count = lambda condition, name: F.count(F.when(condition, F.lit(1))).alias(name)
    warns = F.col("f.warns")
    counts = scored.select(late.alias("late"), F.explode(both).alias("f")).groupBy(F.col("f.forecast").alias("forecast")).agg(
        count(F.col("late") & warns, "late_warned"), count(F.col("late") & ~warns, "late_missed"),
        count(~F.col("late") & warns, "false_alarms"), count(~F.col("late") & ~warns, "quiet"),
    )
    share = lambda other: F.try_divide(F.col("late_warned"), F.col("late_warned") + F.col(other))
    return counts.withColumn("precision", share("false_alarms")).withColumn("recall", share("late_missed"))


def error_range(run: TrainingRun, outside: int = 20) -> tuple[float | None, float | None]:
    """Errors (label minus prediction) that at most one in ``outside`` validation rows lies below, or above."""
    errors = scored_validation_with_key(run).select((F.col(LABEL) - F.col(PREDICTION)).alias("error"), ROW_KEY)
    return tuple(order_statistics(errors, "error", ROW_KEY, lambda n: [n // outside, n - 1 - n // outside]))


def with_arrival_range(run: TrainingRun, scored: DataFrame) -> DataFrame:
    """``scored`` with ``low`` and ``high``, between which nine in ten held-out flights arrived."""
    low, high = (F.lit(e).cast("double") for e in error_range(run))
    return scored.withColumn("low", F.col(PREDICTION) + low).withColumn("high", F.col(PREDICTION) + high)


def explained_forecasts(run: TrainingRun, scored: DataFrame) -> DataFrame:
    """What each input adds to a linear run's ``typical`` prediction, in minutes.

    ``scored`` holds predictions of that run. Parts compare an input with its mean
    over all training rows; an unseen origin has the weight 0.
    """
    scales = scale_stddevs(run.feature_model)
    weights = [float(w) / s if s else 0.0 for w, s in zip(run.model.coefficients.toArray(), scales)]
    labels = origin_labels(run.feature_model)
    spark = scored.sparkSession
    origins = spark.createDataFrame([*zip(labels, weights[1 : 1 + len(labels)])], "Origin string, origin_weight double")
    inputs = {"DepTime": weights[0], "DepDelay": weights[-2], "TaxiOut": weights[-1]}
    means = run.rows.join(origins, "Origin").agg(*[F.avg(c).alias(c) for c in (*inputs, "origin_weight")]).first()
    typical = float(run.model.intercept) + means["origin_weight"] + sum(w * means[c] for c, w in inputs.items())
    part = lambda c: ((F.col(c) - means[c]) * inputs[c])
    return scored.join(origins, "Origin", "left").select(
        *scored.columns, F.lit(typical).alias("typical"), part("DepTime").alias("from_dep_time"),
        (F.coalesce("origin_weight", F.lit(0.0)) - means["origin_weight"]).alias("from_origin"),
        part("DepDelay").alias("from_dep_delay"), part("TaxiOut").alias("from_taxi_out"),
    )


def airport_linear_models(flights: DataFrame) -> DataFrame:
    """A least-squares model of the arrival delay for each origin; null where it is not unique."""
    inputs = {"DepTime": "dep_time_slope", "DepDelay": "dep_delay_slope", "TaxiOut": "taxi_out_slope"}
    fits = grouped_least_squares(training_rows(flights), "Origin", [*inputs], LABEL)
    names = ("intercept", *inputs.values())
    return fits.select("Origin", "rows", *[F.get("weights", i).alias(n) for i, n in enumerate(names)], "r2")


def scored_validation_with_key(run: TrainingRun) -> DataFrame:
    """Scored validation rows: modelling columns, prediction and the row key, from the run's cached rows."""
    return run.scored_validation(cached=True).select(*MODELLING_COLUMNS, PREDICTION, ROW_KEY)


# --- reference SQL (DuckDB dialect) -----------------------------------------

_ORIGIN_RANKS_SQL = f"""
SELECT Origin, COUNT(*) AS rows,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, Origin) - 1 AS DOUBLE) AS origin_index
FROM ({TRAINING_ROWS_SQL}) GROUP BY Origin
"""

ORIGIN_STRING_INDEX_SQL = _ORIGIN_RANKS_SQL

ORIGIN_ONE_HOT_SQL = f"""
WITH r AS ({_ORIGIN_RANKS_SQL})
SELECT s.Origin, CAST((SELECT COUNT(*) FROM r) AS INTEGER) AS width, CAST(r.origin_index AS INTEGER) AS slot
FROM (SELECT DISTINCT Origin FROM scoring_flights WHERE {USABLE_PREDICATE_SQL}) s
LEFT JOIN r ON s.Origin = r.Origin
"""

_TREE_ROWS_SQL = f"""
SELECT *, {DEP_HOUR_SQL} AS DepHour, {DEP_MIN_SQL} AS DepMin FROM ({TRAINING_ROWS_SQL})
WHERE {DEP_HOUR_SQL} IS NOT NULL AND {DEP_MIN_SQL} IS NOT NULL
"""

_TREE_SLOT_VALUES_SQL = f"""
WITH t AS ({_TREE_ROWS_SQL}),
r AS (SELECT Origin, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, Origin) - 1 AS DOUBLE) AS origin_index
      FROM t GROUP BY Origin),
vals AS (
  SELECT DISTINCT slot, value FROM (
    SELECT 'DepHour' AS slot, CAST(DepHour AS DOUBLE) AS value FROM t
    UNION ALL SELECT 'DepMin', CAST(DepMin AS DOUBLE) FROM t
    UNION ALL SELECT 'origin_rank', origin_index FROM r
    UNION ALL SELECT 'DepDelay', CAST(DepDelay AS DOUBLE) FROM t
    UNION ALL SELECT 'TaxiOut', CAST(TaxiOut AS DOUBLE) FROM t)),
cat AS (SELECT slot FROM vals GROUP BY slot
        HAVING COUNT(*) <= (SELECT greatest(COUNT(DISTINCT Origin), 2) FROM t))
SELECT slot, value FROM vals WHERE slot IN (SELECT slot FROM cat)
"""

VECTOR_INDEX_SLOTS_SQL = f"""
SELECT slot, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1 AS DOUBLE) AS code
FROM ({_TREE_SLOT_VALUES_SQL})
"""

UNSEEN_SLOT_VALUES_IN_SCORING_SQL = f"""
WITH known AS ({_TREE_SLOT_VALUES_SQL}),
s AS (SELECT *, {DEP_HOUR_SQL} AS DepHour, {DEP_MIN_SQL} AS DepMin FROM scoring_flights
      WHERE {USABLE_PREDICATE_SQL} AND {DEP_HOUR_SQL} IS NOT NULL AND {DEP_MIN_SQL} IS NOT NULL),
v AS (SELECT 'DepHour' AS slot, CAST(DepHour AS DOUBLE) AS value FROM s
      UNION ALL SELECT 'DepMin', CAST(DepMin AS DOUBLE) FROM s
      UNION ALL SELECT 'DepDelay', CAST(DepDelay AS DOUBLE) FROM s
      UNION ALL SELECT 'TaxiOut', CAST(TaxiOut AS DOUBLE) FROM s)
SELECT slot, value, COUNT(*) AS rows FROM v
WHERE slot IN (SELECT DISTINCT slot FROM known)
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.slot = v.slot AND k.value = v.value)
GROUP BY slot, value
"""

SCORING_DRIFT_BY_ORIGIN_SQL = f"""
WITH h AS (SELECT Origin, COUNT(*) AS n, AVG(DepDelay) AS d, AVG(TaxiOut) AS t
           FROM ({TRAINING_ROWS_SQL}) GROUP BY Origin),
     s AS (SELECT Origin, COUNT(*) AS n, AVG(DepDelay) AS d, AVG(TaxiOut) AS t
           FROM scoring_flights WHERE {USABLE_PREDICATE_SQL} GROUP BY Origin)
SELECT COALESCE(h.Origin, s.Origin) AS Origin,
       COALESCE(h.n, 0) AS history_flights, COALESCE(s.n, 0) AS new_flights,
       h.d AS history_dep_delay, s.d AS new_dep_delay, s.d - h.d AS dep_delay_shift,
       h.t AS history_taxi_out, s.t AS new_taxi_out, s.t - h.t AS taxi_out_shift
FROM h FULL OUTER JOIN s ON h.Origin = s.Origin
"""
