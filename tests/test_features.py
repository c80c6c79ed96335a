"""Hand-checkable values of the feature stages."""

import math

from pyspark.ml.functions import vector_to_array

from tarmac.operators.features import indexed_pipeline, linear_pipeline

ROWS = [("B", -5), ("B", 0), ("A", 7), ("A", 0), ("C", 7), ("C", -5), ("C", 0)]


def _frame(spark, rows):
    return spark.createDataFrame(
        [(k, x, 100, 1, 1) for k, x in rows], "Origin string, x int, DepTime int, DepDelay int, TaxiOut int"
    )


def test_origin_index_and_one_hot(spark):
    model = linear_pipeline().fit(_frame(spark, ROWS))
    assert model.stages[0].labels == ["C", "A", "B"]
    out = model.transform(_frame(spark, [("C", 0), ("B", 0), ("Z", 0)]))
    got = {r["Origin"]: (r["Origin_n"], r["oh"]) for r in out.select("Origin", "Origin_n", vector_to_array("Origin_numb").alias("oh")).collect()}
    assert got["C"] == (0.0, [1.0, 0.0, 0.0])
    assert got["B"] == (2.0, [0.0, 0.0, 1.0])
    assert got["Z"] == (3.0, [0.0, 0.0, 0.0])


def test_vector_index_and_scale(spark):
    model = indexed_pipeline(["Origin_n", "x"], 3).fit(_frame(spark, ROWS))
    cat = model.stages[2].categoryMaps
    assert cat[1] == {0.0: 0, -5.0: 1, 7.0: 2}
    std = model.stages[3].std.toArray()
    assert all(math.isclose(s, 0.8997354108, rel_tol=1e-9) for s in std)
    unseen = model.transform(_frame(spark, [("Z", 99)]))
    raw = unseen.select(vector_to_array("featuresNotSC")).first()[0]
    assert raw == [3.0, 3.0]


def test_constant_slot_scales_to_zero(spark):
    model = linear_pipeline().fit(_frame(spark, ROWS))
    out = model.transform(_frame(spark, [("A", 0)])).select(vector_to_array("features")).first()[0]
    assert out[0] == 0.0 and out[-1] == 0.0 and out[-2] == 0.0
