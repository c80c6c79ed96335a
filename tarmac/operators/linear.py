"""Linear models whose tuning candidates share the fit without a penalty.

``elasticNetParam`` only mixes two kinds of penalty. Candidates with a ``regParam`` of 0
have no penalty to mix, so they are one model whatever their mix.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression

from tarmac.operators.shared_fits import SharedFits


class SharedPlainLinearRegression(LinearRegression):
    """``LinearRegression`` that fits all candidates without a penalty once."""

    def fitMultiple(self, dataset, paramMaps):
        penalised = lambda params: params.get(self.regParam, self.getRegParam()) != 0
        distinct = [{p: v for p, v in params.items() if p != self.elasticNetParam or penalised(params)} for params in paramMaps]
        return SharedFits(self.copy(), dataset, distinct, (), lambda model, wanted: dict.fromkeys(wanted, model))
