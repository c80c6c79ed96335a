"""Feature pipelines of the model families, and views of their fitted state.

All stages are stock ``pyspark.ml.feature`` transformers:

* ``StringIndexer`` numbers origins 0..K-1 by descending frequency, ties in
  code-point order; an origin not seen when fitting gets K.
* ``OneHotEncoder`` (linear family) turns the index into K indicator slots; the
  unseen index K is the dropped last category, so an unseen origin is all zeros.
* ``VectorAssembler`` concatenates the slots.
* ``VectorIndexer`` (tree families) recodes every slot with at most K distinct
  values to codes 0, 1, ... (0.0 first if present, the rest ascending). With
  ``handleInvalid="keep"`` an unseen value gets the next code instead of
  failing, so new airports and out-of-range values still score.
* ``StandardScaler`` divides each slot by its sample standard deviation,
  without centring (a constant slot becomes 0).

The pipeline is fitted once on all training rows, before the hold-out split,
so validation rows take part in the vocabulary and the scale (labels do not).
Fitting collects only model-sized state (K labels, per-slot category maps and
standard deviations) on the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexer,
    VectorIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORIGIN_INDEX = "Origin_n"
ORIGIN_ONE_HOT = "Origin_numb"
ASSEMBLED = "featuresNotIndexed"
UNSCALED = "featuresNotSC"
FEATURES = "features"


def at_least_two(n: int) -> int:
    """Bin and category thresholds must be at least 2 for Spark's tree code."""
    return max(int(n), 2)


def origin_indexer() -> StringIndexer:
    return StringIndexer(
        inputCol="Origin",
        outputCol=ORIGIN_INDEX,
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def scaler() -> StandardScaler:
    return StandardScaler(inputCol=UNSCALED, outputCol=FEATURES, withStd=True, withMean=False)


def linear_pipeline() -> Pipeline:
    """Slots: DepTime, K origin indicators, DepDelay, TaxiOut; scaled."""
    return Pipeline(
        stages=[
            origin_indexer(),
            OneHotEncoder(inputCol=ORIGIN_INDEX, outputCol=ORIGIN_ONE_HOT, dropLast=True),
            VectorAssembler(
                inputCols=["DepTime", ORIGIN_ONE_HOT, "DepDelay", "TaxiOut"], outputCol=UNSCALED
            ),
            scaler(),
        ]
    )


def linear_features(spark: SparkSession, origins: dict[str, int], deviations: list[float]) -> PipelineModel:
    """``linear_pipeline`` fitted to rows of which only a summary is at hand.

    ``origins`` holds the number of rows of each origin, ``deviations`` the sample
    standard deviations of DepTime, DepDelay and TaxiOut.
    """
    _, encoder, assembler, scale = linear_pipeline().getStages()
    labels, rows = sorted(origins, key=lambda o: (-origins[o], o)), sum(origins.values())
    indexer = StringIndexerModel.from_labels(labels, inputCol="Origin", outputCol=ORIGIN_INDEX, handleInvalid="keep")
    # The encoder takes the number of origins from the column's metadata.
    encoding = encoder.fit(indexer.transform(spark.createDataFrame([], "Origin string")))
    indicators = [math.sqrt(n / rows * (rows - n) / max(rows - 1, 1)) for n in map(origins.get, labels)]
    # Two points at this distance from 0 have the deviations of all rows.
    point = [d / math.sqrt(2) for d in (deviations[0], *indicators, *deviations[1:])]
    points = [(Vectors.dense(point),), (Vectors.dense([-x for x in point]),)]
    return PipelineModel([indexer, encoding, assembler, scale.fit(spark.createDataFrame(points, [UNSCALED]))])


def indexed_pipeline(slots: list[str], k: int) -> Pipeline:
    """Slots assembled, recoded with K as categorical threshold, then scaled."""
    return Pipeline(
        stages=[
            origin_indexer(),
            VectorAssembler(inputCols=slots, outputCol=ASSEMBLED),
            VectorIndexer(
                inputCol=ASSEMBLED,
                outputCol=UNSCALED,
                maxCategories=at_least_two(k),
                handleInvalid="keep",
            ),
            scaler(),
        ]
    )


TREE_SLOTS = ["DepHour", "DepMin", ORIGIN_INDEX, "DepDelay", "TaxiOut"]
FOREST_SLOTS = ["DepTime", ORIGIN_INDEX, "DepDelay", "TaxiOut"]

# Slot names used when reporting fitted state; the origin slot is its rank.
TREE_SLOT_NAMES = ["DepHour", "DepMin", "origin_rank", "DepDelay", "TaxiOut"]
FOREST_SLOT_NAMES = ["DepTime", "origin_rank", "DepDelay", "TaxiOut"]


def tree_pipeline(k: int) -> Pipeline:
    """Decision tree and boosted trees: DepHour, DepMin, origin rank, DepDelay, TaxiOut."""
    return indexed_pipeline(TREE_SLOTS, k)


def forest_pipeline(k: int) -> Pipeline:
    """Random forest: DepTime, origin rank, DepDelay, TaxiOut."""
    return indexed_pipeline(FOREST_SLOTS, k)


def features_array(col: str = FEATURES) -> Column:
    """The feature vector as ``array<double>``."""
    return vector_to_array(F.col(col))


# --- fitted state as small DataFrames --------------------------------------


def _stage(model: PipelineModel, kind):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    raise ValueError(f"pipeline has no {kind.__name__}")


def origin_labels(model: PipelineModel) -> list[str]:
    """Origins in index order (index i is ``labels[i]``)."""
    return list(_stage(model, StringIndexerModel).labels)


def scale_stddevs(model: PipelineModel) -> list[float]:
    """Per-slot sample standard deviations the scaler divides by."""
    return [float(v) for v in _stage(model, StandardScalerModel).std.toArray()]


def category_maps(model: PipelineModel) -> dict[int, dict[float, int]]:
    """Per categorical slot: original value to code."""
    cmap = _stage(model, VectorIndexerModel).categoryMaps
    return {int(i): {float(v): int(c) for v, c in m.items()} for i, m in cmap.items()}


def linear_slot_names(model: PipelineModel) -> list[str]:
    """DepTime, one slot per origin (its text, in rank order), DepDelay, TaxiOut."""
    return ["DepTime", *origin_labels(model), "DepDelay", "TaxiOut"]


def scale_factor_table(spark: SparkSession, model: PipelineModel, slot_names: list[str]) -> DataFrame:
    """position, slot, stddev and factor (1/stddev, 0 for a constant slot)."""
    rows = [
        (i, name, sd, (1.0 / sd) if sd != 0 else 0.0)
        for i, (name, sd) in enumerate(zip(slot_names, scale_stddevs(model)))
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("slot", T.StringType()),
            T.StructField("stddev", T.DoubleType()),
            T.StructField("factor", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def category_table(spark: SparkSession, model: PipelineModel, slot_names: list[str]) -> DataFrame:
    """slot, value, code for every categorical slot of a fitted tree pipeline."""
    rows = [
        (slot_names[i], value, float(code))
        for i, m in sorted(category_maps(model).items())
        for value, code in sorted(m.items())
    ]
    schema = T.StructType(
        [
            T.StructField("slot", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("code", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
