"""A few weighted points that stand for many rows in a least-squares fit.

Least squares, penalised or not, sees its rows only through their number, means and
covariances. Each group of rows is therefore replaced by points with the same ones,
found in one aggregation: a fit on them gives the model of all rows, and their
squared errors add up to those of all rows, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHT = "weight"


def _spread(means: list[float], covariances: list[float]) -> list[list[float]]:
    """Points around ``means``, two for each column, whose covariances are the given ones."""
    n = len(means)
    matrix = np.reshape(covariances, (n, n))
    scale = np.sqrt(np.diag(matrix))
    unit = np.where(scale > 0, scale, 1.0)
    values, vectors = np.linalg.eigh(matrix / np.outer(unit, unit))
    steps = (scale[:, None] * vectors * np.sqrt(n * np.maximum(values, 0.0))).T
    return [*(means + steps).tolist(), *(means - steps).tolist()]


@F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _points(means: pa.Array, covariances: pa.Array) -> pa.Array:
    rows = zip(means.to_pylist(), covariances.to_pylist())
    return pa.array([_spread(*row) for row in rows], pa.list_(pa.list_(pa.float64())))


def group_moments(df: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """``by``, ``rows``, ``means`` and ``covariances`` (the matrix, row after row) of each group.

    ``columns`` hold finite numbers without nulls.
    """
    values = [F.col(c).cast("double") for c in columns]
    n = len(values)
    # Each pair once; the matrix repeats it on the other side of its diagonal.
    pairs = {(i, j): F.covar_pop(values[i], values[j]).alias(f"_{i}_{j}") for i in range(n) for j in range(i, n)}
    moments = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.avg(v) for v in values]).alias("means"), *pairs.values())
    matrix = F.array(*[F.col(f"_{min(i, j)}_{max(i, j)}") for i in range(n) for j in range(n)])
    return moments.select(*by, "rows", "means", matrix.alias("covariances"))


def points_of(moments: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """``by``, ``columns`` as doubles and ``weight``: points with the moments of each group of ``group_moments``.

    The weights of a group add up to its rows.
    """
    weight = F.col("rows") / (2 * len(columns))
    points = moments.select(*by, weight.alias(WEIGHT), F.explode(_points("means", "covariances")).alias("_point"))
    return points.select(*by, *[F.get("_point", i).alias(c) for i, c in enumerate(columns)], WEIGHT)


def equivalent_points(df: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Points with the moments of each group's rows."""
    return points_of(group_moments(df, by, columns), by, columns)


def joint_deviations(groups: list[Row]) -> list[float]:
    """Sample standard deviation of each column over the rows of all ``groups`` of ``group_moments``."""
    rows, means = np.array([float(g["rows"]) for g in groups]), np.array([g["means"] for g in groups])
    n = means.shape[1]
    within = np.array([g["covariances"][:: n + 1] for g in groups])
    centre = rows @ means / rows.sum()
    squares = rows @ (within + (means - centre) ** 2)
    return np.sqrt(squares / max(rows.sum() - 1, 1)).tolist()
