"""Feature vectors against a brute-force build in pandas and NumPy."""

import numpy as np
import pytest

from tarmac.functions.columns import dep_hour, dep_minute
from tarmac.plans import jobs

KEY = ["DepTime", "Origin", "DepDelay", "TaxiOut", "ArrDelay"]


def _ranks(origins):
    counts = origins.value_counts()
    order = sorted(counts.index, key=lambda o: (-counts[o], o))
    return {o: i for i, o in enumerate(order)}


def _scaled(x):
    std = x.std(axis=0, ddof=1)
    return x * np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 0.0)


def _compare(spark_frame, rows, expected):
    got = {}
    for r in spark_frame.itertuples(index=False):
        got[tuple(getattr(r, k) for k in KEY)] = np.array(r.features)
    for key, vec in zip(rows[KEY].itertuples(index=False, name=None), expected):
        assert np.allclose(got[key], vec, rtol=1e-9, atol=1e-12), key


@pytest.fixture(scope="module")
def table(spark, sf001):
    return jobs.modelling_table(spark, sf001).toPandas()


def test_linear_features(spark, sf001, table):
    rank = _ranks(table.Origin)
    k = len(rank)
    x = np.zeros((len(table), k + 3))
    x[:, 0] = table.DepTime
    x[np.arange(len(table)), 1 + table.Origin.map(rank).to_numpy()] = 1.0
    x[:, k + 1] = table.DepDelay
    x[:, k + 2] = table.TaxiOut
    _compare(jobs.features_linear(spark, sf001).toPandas(), table, _scaled(x))


def _recode(column, k):
    values = sorted(set(column))
    if len(values) > k:
        return column.astype(float)
    ordered = ([0.0] if 0.0 in values else []) + [v for v in values if v != 0.0]
    code = {v: float(i) for i, v in enumerate(ordered)}
    return column.map(code).astype(float)


def test_tree_features(spark, sf001, table):
    rows = table.dropna(subset=["DepHour", "DepMin"]).reset_index(drop=True)
    rank = _ranks(rows.Origin)
    k = max(len(rank), 2)
    slots = [rows.DepHour.astype(float), rows.DepMin.astype(float), rows.Origin.map(rank).astype(float),
             rows.DepDelay.astype(float), rows.TaxiOut.astype(float)]
    x = np.column_stack([_recode(s, k).to_numpy() for s in slots])
    _compare(jobs.features_tree(spark, sf001).toPandas(), rows, _scaled(x))


def test_forest_features(spark, sf001, table):
    rank = _ranks(table.Origin)
    k = max(len(rank), 2)
    slots = [table.DepTime.astype(float), table.Origin.map(rank).astype(float),
             table.DepDelay.astype(float), table.TaxiOut.astype(float)]
    x = np.column_stack([_recode(s, k).to_numpy() for s in slots])
    _compare(jobs.features_forest(spark, sf001).toPandas(), table, _scaled(x))


def _clock_part(text):
    try:
        return int(text)
    except ValueError:
        return None


def test_clock_columns_agree_with_python(spark, sf001):
    from pyspark.sql import functions as F

    times = spark.read.parquet(f"{sf001}/flight_records.parquet").where(F.col("DepTime").isNotNull()).select("DepTime").distinct()
    for t, hour, minute in times.select("DepTime", dep_hour(), dep_minute()).collect():
        text = str(t).rjust(4, "0")[:4]
        assert (hour, minute) == (_clock_part(text[:2]), _clock_part(text[2:4])), t


def test_slot_scale_factors(spark, sf001, table):
    rank = _ranks(table.Origin)
    k = len(rank)
    x = np.zeros((len(table), k + 3))
    x[:, 0] = table.DepTime
    x[np.arange(len(table)), 1 + table.Origin.map(rank).to_numpy()] = 1.0
    x[:, k + 1] = table.DepDelay
    x[:, k + 2] = table.TaxiOut
    std = x.std(axis=0, ddof=1)
    got = jobs.slot_scale_factors(spark, sf001).toPandas().sort_values("position")
    names = ["DepTime", *sorted(rank, key=rank.get), "DepDelay", "TaxiOut"]
    assert list(got.slot) == names
    assert np.allclose(got.stddev, std, rtol=1e-9, atol=1e-12)
    assert np.allclose(got.factor, np.where(std > 0, 1 / np.where(std > 0, std, 1), 0), rtol=1e-9)


def test_elastic_net_objective_beats_the_mean(spark, sf001):
    feats = jobs.features_linear(spark, sf001).toPandas()
    weights = jobs.linear_regression_elastic_net(spark, sf001).toPandas().sort_values("position")
    x = np.vstack(feats.features.to_numpy())
    y = feats.ArrDelay.to_numpy()
    b, w = weights.weight.iloc[0], weights.weight.iloc[1:].to_numpy()

    def objective(b, w):
        r = y - x @ w - b
        return 0.5 * np.mean(r * r) + 0.3 * (0.2 * np.abs(w).sum() + 0.4 * (w * w).sum())

    assert objective(b, w) <= objective(y.mean(), np.zeros_like(w))
