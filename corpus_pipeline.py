"""Prepares a document corpus for training, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import line_dedup, sequence_packing, shingle_join, source_mixing, toxicity
from tarmac.llm.stores import reading_order, stored
from tarmac.llm.text_columns import word_count
from tarmac.sources.flights import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a model trained on the labelled ones takes for toxic."""
    model = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.toxicity(docs, model) < toxicity.TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes later copies of runs of lines with 50 words or more; drops documents left without a word."""
    kept = line_dedup.without_repeated_lines(docs)
    some = (F.col("deleted_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]")
    length = F.when(F.col("deleted_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return kept.where(some).withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row, that of the least id, of each group linked by five-word shingles at 0.8 or more.

    Ids may repeat or be null, so a document is known by its id and text; rows equal in both are one document.
    """
    # Documents without an id come last. The struct itself is never null, so it joins as it is.
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = shingle_join.linked_documents(docs.select(document.alias("doc_id"), "text"), percent=80, width=5)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("document")).distinct()
    kept = docs.withColumn("document", document).join(copies, "document", "left_anti")
    return kept.dropDuplicates(["document"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their weights, in the curriculum's order."""
    mix = source_mixing.mixed(docs, word_count(docs["text"]), docs["source"], F.xxhash64(docs["doc_id"], docs["text"]))
    return source_mixing.in_training_order(mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences of 2048, numbered in the curriculum's order."""
    return sequence_packing.packed(docs, os.environ["TOKENIZER_DIR"], order=reading_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
