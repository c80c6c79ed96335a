"""The five regression metrics, computed in one aggregation pass.

With label y, prediction p and m the mean label of the rows measured:

* mse  = mean((y - p)^2), rmse = sqrt(mse), mae = mean(|y - p|)
* r2   = 1 - sum((y - p)^2) / sum((y - m)^2); may be negative
* explained_variance = mean((p - m)^2), in squared label units (not a ratio)

A value that is undefined (no rows, or a constant label for r2) is null.
The aggregate is partial-then-final, so it scales with map-side combining and
never holds rows in one task; grouping columns give the metrics per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schema import LABEL, PREDICTION

METRIC_NAMES = ("mse", "rmse", "r2", "mae", "explained_variance")

# Names and order of the lines of the metrics text file.
METRIC_LINE_NAMES = ("MSE", "RMSE", "R-squared", "MAE", "Explained variance")


def _partials(p: Column, y: Column) -> list[Column]:
    err = y - p
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(p).alias("_var_p"),
        F.avg(p).alias("_mean_p"),
        F.avg(y).alias("_mean_y"),
    ]


def _finals() -> list[Column]:
    mse = F.col("_mse")
    shift = F.col("_mean_p") - F.col("_mean_y")
    return [
        F.col("rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.when(F.col("_var_y") > 0, F.col("_var_y")))).alias("r2"),
        F.col("_mae").alias("mae"),
        (F.col("_var_p") + shift * shift).alias("explained_variance"),
    ]


def regression_metrics(
    df: DataFrame,
    prediction: str = PREDICTION,
    label: str = LABEL,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """rows and the five metrics, overall or per group of ``by`` columns, then any ``extra`` aggregates."""
    p = F.col(prediction).cast("double")
    y = F.col(label).cast("double")
    partials = _partials(p, y)
    agg = df.groupBy(*by).agg(*partials, *extra)
    return agg.select(*by, *_finals(), *agg.columns[len(by) + len(partials) :])


def error_summary(
    df: DataFrame,
    prediction: str = PREDICTION,
    label: str = LABEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """rows, mae, bias = mean(prediction - label) and rmse, per group of ``by``."""
    err = F.col(prediction) - F.col(label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
