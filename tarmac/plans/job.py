"""The whole training job with its seven settings, as one call.

``run_job`` reads flight CSV files by position, trains and tunes the chosen
family, optionally writes the five-line metrics file, optionally scores new
CSV files and writes them as a CSV folder, and returns the training run (whose
scored validation rows can be queried with ``sql_over_scored``).

``settings_from_args`` turns an argument vector into settings with the rules
of ``tarmac.plans.job_args`` (run over a one-row frame, so the command line and
the submission audit share one implementation) and raises the first error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tarmac.plans.job_args import DEFAULT_FAMILY, DEFAULT_INPUT_PATHS, DEFAULT_PREDICTIONS_PATH, resolved_settings
from tarmac.plans.training import TrainingRun, train_evaluate
from tarmac.sources.flights import read_flights_csv
from tarmac.sources.sinks import write_metrics_text, write_predictions_csv


@dataclass
class JobSettings:
    input_paths: list[str] = field(default_factory=lambda: list(DEFAULT_INPUT_PATHS))
    family: str = DEFAULT_FAMILY
    fraction: float = 0.0
    metrics_path: str | None = None
    prompt_sql: bool = False
    predict_paths: list[str] | None = None
    predictions_path: str = DEFAULT_PREDICTIONS_PATH


class JobArgumentError(ValueError):
    """An argument vector the job rejects; ``kind`` and ``option`` say why."""

    def __init__(self, kind: str, option: str | None):
        super().__init__(f"{kind}" + (f": {option}" if option else ""))
        self.kind = kind
        self.option = option


def settings_from_args(spark: SparkSession, argv: Sequence[str]) -> JobSettings:
    frame = spark.createDataFrame([(0, list(argv))], "submission_id bigint, args array<string>")
    r = resolved_settings(frame).first()
    if r["error"] is not None:
        raise JobArgumentError(r["error"], r["option"])
    return JobSettings(
        input_paths=list(r["input_paths"]),
        family=r["family"],
        fraction=float(r["fraction"]),
        metrics_path=r["metrics_path"],
        prompt_sql=bool(r["prompt_sql"]),
        predict_paths=list(r["predict_paths"]) if r["predict_paths"] is not None else None,
        predictions_path=r["predictions_path"],
    )


def run_job(spark: SparkSession, settings: JobSettings, seed: int | None = None) -> TrainingRun:
    """Trains and evaluates, then writes metrics and predictions as the settings ask."""
    kw = {} if seed is None else {"seed": seed}
    flights = read_flights_csv(spark, settings.input_paths)
    run = train_evaluate(flights, settings.family, settings.fraction, paths=settings.input_paths, **kw)
    if settings.metrics_path:
        write_metrics_text(run.metrics(), settings.metrics_path)
    if settings.predict_paths is not None:
        new = read_flights_csv(spark, settings.predict_paths, keyed=False)
        write_predictions_csv(run.score(new, settings.predict_paths), settings.predictions_path)
    return run
