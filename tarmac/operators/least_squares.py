"""Least-squares models for every group of a table, from one aggregation.

The normal equations need only sums, which combine before they are shuffled, so a
large group costs no more memory than a small one. Each group's few sums are then
solved as exact fractions: whether the solution is unique is a matter of rank, which
rounded numbers cannot settle.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction] | None:
    """The only solution of a square system of equations, or None."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def _fit(products: list, with_label: list, squares: float) -> list[float] | None:
    """Coefficients, and the sum of squared errors that they leave."""
    n = len(with_label)
    matrix = [[Fraction(0)] * n for _ in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    for (i, j), value in zip(pairs, products):
        matrix[i][j] = matrix[j][i] = Fraction(value)
    right = [Fraction(v) for v in with_label]
    weights = solve(matrix, right)
    if weights is None:
        return None
    left = Fraction(squares) - sum(w * v for w, v in zip(weights, right))
    return [float(v) for v in (*weights, max(left, 0))]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _solved(products: pa.Array, with_label: pa.Array, squares: pa.Array) -> pa.Array:
    rows = zip(products.to_pylist(), with_label.to_pylist(), squares.to_pylist())
    return pa.array([_fit(*row) for row in rows], pa.list_(pa.float64()))


def grouped_least_squares(df: DataFrame, by: str, inputs: list[str], label: str) -> DataFrame:
    """Per ``by``: ``rows``, ``weights`` (intercept first) and ``r2`` of the least-squares fit.

    ``inputs`` are integer columns, and neither they nor ``label`` hold nulls.
    ``weights`` and ``r2`` are null if more than one fit is best, and ``r2`` also if
    the label is constant.
    """
    terms: list[Column] = [F.lit(1), *[F.col(c).cast("long") for c in inputs]]
    y = F.col(label)
    # A product of two integers fits a long; their sum may not.
    exact = lambda value: F.sum(value.cast("decimal(20,0)"))
    products = [exact(terms[i] * terms[j]) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*products).alias("products"), F.array(*[F.sum(t * y) for t in terms]).alias("with_label"),
        F.sum(y * y).alias("squares"), F.var_pop(y).alias("variance"), (F.min(y) == F.max(y)).alias("constant"),
    )
    fitted = sums.withColumn("fit", _solved("products", "with_label", "squares"))
    r2 = 1 - F.element_at("fit", -1) / (F.col("variance") * F.col("rows"))
    return fitted.select(
        by, "rows", F.slice("fit", 1, len(terms)).alias("weights"), F.when(~F.col("constant"), r2).alias("r2")
    )
