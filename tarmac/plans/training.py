"""The training job: prepare, fit features, split, tune, score and measure.

``train_evaluate`` runs the whole job for one family on a flight DataFrame and
returns a ``TrainingRun`` holding the fitted feature pipeline and tuned model,
so callers can score new flights without refitting. Steps:

1. Keep training rows (required inputs present, finite label), drop the
   columns unknown at take-off and project the seven-column modelling table.
2. Optionally sample it; families using the clock parts drop rows without them.
3. Persist the narrow table, hash-partitioned on the row key, and check that
   it has rows. Count K, the distinct origins (exact).
4. Fit the family's feature pipeline on all rows, then split 80/20 by keyed
   draws and tune on the 80 % by 3-fold cross-validated R^2.
5. Score the 20 % with the best model and compute the five metrics.

Least-squares families need neither the shuffle nor the persisted table: one scan
gives the moments of the rows of each origin and fold. The features follow from them,
and tuning runs on a few weighted points that have the same moments.

Nothing collects rows to the driver: only K, row counts, per-candidate scores
and model-sized state come back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.features import linear_features
from tarmac.operators.layout import keyed_partitions
from tarmac.operators.metrics import regression_metrics
from tarmac.operators.models import NORMAL_EQUATION_SLOTS, ModelFamily, family_by_name
from tarmac.operators.moments import WEIGHT, group_moments, joint_deviations, points_of
from tarmac.operators.prepare import (
    modelling_table,
    require_rows,
    scoring_input,
    with_complete_clock,
)
from tarmac.operators.randomness import (
    FOLD,
    VALIDATION,
    check_fraction,
    sample_rows,
    with_folds,
    with_holdout_flag,
)
from tarmac.operators.tuning import TuningResult, cross_validate
from tarmac.schema import (
    DEFAULT_SEED,
    DEP_HOUR,
    DEP_MIN,
    FLIGHT_COLUMN_NAMES,
    LABEL,
    MODELLING_COLUMNS,
    PREDICTION,
    ROW_KEY,
)

SUMMARY_COLUMNS = (
    "family",
    "origins",
    "train_rows",
    "validation_rows",
    "best_params",
    "mse",
    "rmse",
    "r2",
    "mae",
    "explained_variance",
)


@dataclass
class TrainingRun:
    """Everything a training run produced; ``release()`` frees its cached rows."""

    family: ModelFamily
    origins: int
    feature_model: PipelineModel
    tuning: TuningResult
    source: DataFrame  # modelling rows with validation and fold flags, as scanned
    rows: DataFrame  # the same rows, evenly partitioned and persisted if the fits read them
    train_rows: int
    validation_rows: int
    sample_fraction: float = 0.0
    _cached: list = field(default_factory=list)

    @property
    def model(self) -> Model:
        return self.tuning.best_model

    def pipeline(self) -> PipelineModel:
        """Features and tuned model as one pipeline, which can be saved and loaded."""
        return PipelineModel([self.feature_model, self.model])

    def scored_validation(self, cached: bool = False) -> DataFrame:
        """Validation rows scored by the tuned model (all feature columns kept).

        Scored straight from the scan, without a shuffle. ``cached`` reads the rows that the
        run persisted, if any, for results that are computed before ``release()``.
        """
        rows = (self.rows if cached else self.source).where(F.col(VALIDATION))
        return self.pipeline().transform(rows)

    def validation_view(self) -> DataFrame:
        """Scored validation rows as exposed to SQL: modelling columns, the family's
        feature columns (index, indicators or recoded slots, vectors) and ``prediction``."""
        return self.scored_validation().drop(ROW_KEY, VALIDATION, FOLD)

    def scored_validation_rows(self) -> DataFrame:
        """Validation rows as the modelling columns plus ``prediction``."""
        return self.scored_validation().select(*MODELLING_COLUMNS, PREDICTION)

    def metrics(self) -> DataFrame:
        """One row: the five validation metrics."""
        return regression_metrics(self.scored_validation(cached=True)).drop("rows")

    def summary(self) -> DataFrame:
        """One row: family, origins, row counts, chosen parameters and metrics.

        Computed at once, while the run's rows are cached.
        """
        m = self.metrics().first()
        counts = (self.origins, self.train_rows, self.validation_rows)
        names = ("mse", "rmse", "r2", "mae", "explained_variance")
        row = (self.family.name, *counts, self.tuning.best_params_text(), *(m[n] for n in names))
        schema = "family string, origins bigint, train_rows bigint, validation_rows bigint, best_params string, "
        return self.rows.sparkSession.createDataFrame([row], schema + ", ".join(f"{n} double" for n in names))

    def score(self, flights: DataFrame, paths: Sequence[str] | str | None = None) -> DataFrame:
        """Scores new flights with the fitted features and model, refitting nothing.

        Keeps usable rows (the label may be missing), adds DepHour and DepMin,
        and returns the 29 input columns, DepHour, DepMin and ``prediction``;
        the feature scratch columns are dropped. Families that use the clock
        parts skip rows where they are null. Raises when no usable row remains.
        """
        rows = scoring_input(flights)
        if self.family.needs_clock:
            rows = with_complete_clock(rows)
        require_rows(rows, paths)
        scored = self.model.transform(self.feature_model.transform(rows))
        return scored.select(*FLIGHT_COLUMN_NAMES, DEP_HOUR, DEP_MIN, PREDICTION)

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def prepare_training_rows(
    flights: DataFrame,
    family: ModelFamily,
    sample_fraction: float = 0.0,
    seed: int = DEFAULT_SEED,
    validation_share: float = 0.2,
    num_folds: int = 3,
) -> DataFrame:
    """Modelling rows (sampled, clock-complete if needed) with validation and fold flags."""
    rows = sample_rows(modelling_table(flights), sample_fraction, seed)
    if family.needs_clock:
        rows = with_complete_clock(rows)
    return with_folds(with_holdout_flag(rows, validation_share, seed), num_folds, seed)


def train_evaluate(
    flights: DataFrame,
    family: str | ModelFamily = "LinearRegression",
    sample_fraction: float = 0.0,
    seed: int = DEFAULT_SEED,
    num_folds: int = 3,
    parallelism: int = 4,
    validation_share: float = 0.2,
    paths: Sequence[str] | str | None = None,
) -> TrainingRun:
    """Runs the training job on raw flight rows (the 29 columns plus ``_row_key``).

    Arguments are checked before any data is read: an unknown family name or
    a sampling fraction above 1 raises at once. Raises ``EmptyInputError``
    naming ``paths`` when no training row remains.
    """
    fam = family if isinstance(family, ModelFamily) else family_by_name(family)
    check_fraction(sample_fraction)
    source = prepare_training_rows(flights, fam, sample_fraction, seed, validation_share, num_folds)
    cached = []
    try:
        if fam.least_squares_inputs:
            columns, by = [*fam.least_squares_inputs, LABEL], [FOLD, "Origin"]
            # Their number depends on the origins alone, and a fit sends its own large sums for each part of them.
            moments = group_moments(source, [VALIDATION, *by], columns).repartition(1).persist()
            cached.append(moments)
            groups = require_rows(moments, paths).collect()
            origins: Counter[str] = Counter()
            for g in groups:
                origins[g["Origin"]] += g["rows"]
            k, n_all = len(origins), origins.total()
            n_valid = sum(g["rows"] for g in groups if g[VALIDATION])
            feature_model = linear_features(source.sparkSession, origins, joint_deviations(groups)[:-1])
        if fam.least_squares_inputs and k + len(columns) - 1 <= NORMAL_EQUATION_SLOTS:
            rows, weight = source, WEIGHT
            fitting = points_of(moments.where(~F.col(VALIDATION)), by, columns).persist()
            cached.append(fitting)
        else:
            # One shuffle on the unique row key: even partitions whatever the input
            # files, and fits that do not depend on how the input was split.
            rows, weight = keyed_partitions(source).persist(StorageLevel.MEMORY_AND_DISK), None
            cached.append(rows)
            fitting = rows.where(~F.col(VALIDATION))
        if not fam.least_squares_inputs:
            require_rows(rows, paths)
            stats = rows.agg(
                F.count_distinct("Origin").alias("k"),
                F.sum(F.when(F.col(VALIDATION), 1).otherwise(0)).alias("v"),
                F.count(F.lit(1)).alias("n"),
            ).first()
            k, n_valid, n_all = int(stats["k"]), int(stats["v"]), int(stats["n"])
            feature_model = fam.features(k).fit(rows)
        tuning = cross_validate(feature_model.transform(fitting), fam, k, seed, num_folds, parallelism, weight)
    except BaseException:
        for df in cached:
            df.unpersist()
        raise
    return TrainingRun(
        family=fam,
        origins=k,
        feature_model=feature_model,
        tuning=tuning,
        source=source,
        rows=rows,
        train_rows=n_all - n_valid,
        validation_rows=n_valid,
        sample_fraction=sample_fraction,
        _cached=cached,
    )


def fit_features(training: DataFrame, family: ModelFamily) -> tuple[int, PipelineModel]:
    """K and the family's feature pipeline fitted on the given modelling rows."""
    k = int(training.agg(F.count_distinct("Origin")).first()[0])
    return k, family.features(k).fit(training)
