"""Repeatable sampling, hold-out split and cross-validation folds.

Each row's draw comes from a salted hash of its stable key (see
``tarmac.sources.flights``), never from a per-partition random generator, so
the same seed selects the same rows whatever the partitioning or the number of
executors, and re-running a failed task reproduces its rows exactly. No
shuffle or sort is needed. Different purposes use independent draws.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import uniform_draw
from tarmac.schema import DEFAULT_SEED, ROW_KEY

VALIDATION = "validation"
FOLD = "fold"


def _key(df: DataFrame):
    if ROW_KEY not in df.columns:
        raise ValueError(f"frame has no {ROW_KEY} column; read it with a tarmac reader")
    return F.col(ROW_KEY)


def check_fraction(fraction: float) -> None:
    """A sampling fraction above 1 is an error (sampling is without replacement)."""
    if fraction is not None and not math.isnan(fraction) and fraction > 1:
        raise ValueError(f"sampling fraction must be at most 1 without replacement, got {fraction}")


def sample_rows(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keeps each row independently with probability ``fraction``.

    A fraction at most 0, or NaN, means no sampling: all rows are returned.
    """
    check_fraction(fraction)
    if fraction is None or math.isnan(fraction) or fraction <= 0:
        return df
    return df.where(uniform_draw(_key(df), "sample", seed) < F.lit(float(fraction)))


def with_holdout_flag(df: DataFrame, validation_share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds a boolean ``validation`` column, true with probability ``validation_share``."""
    draw = uniform_draw(_key(df), "split", seed)
    return df.withColumn(VALIDATION, draw >= F.lit(1.0 - validation_share))


def with_folds(df: DataFrame, num_folds: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds an integer ``fold`` column in [0, num_folds), each with probability 1/num_folds."""
    draw = uniform_draw(_key(df), "fold", seed)
    return df.withColumn(FOLD, F.floor(draw * F.lit(num_folds)).cast("int"))
