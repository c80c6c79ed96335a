"""The corpus operators over a folder of ``<table>.parquet`` files, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    host_rules, line_dedup, page_text, personal_data, secret_scan, sequence_packing, shingle_join, source_mixing, toxicity,
    vector_tree,
)
from tarmac.llm.text_columns import word_count
from tarmac.sources.flights import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether it and its source pass the quality rules."""
    docs = _table(spark, root, "documents")
    return host_rules.quality_verdicts(docs, docs["source"])


def _span_report(docs: DataFrame, spans: Column, base: tuple[str, ...]) -> DataFrame:
    """Each document's spans as text, with the number and a hash of those of the ``base`` kinds."""
    found = docs.select("doc_id", spans.alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts per kind, and where the spans are."""
    docs = _table(spark, root, "documents")
    return _span_report(docs, personal_data.personal_data(docs["text"]), personal_data.KINDS[:4])


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document: counts per kind, and where the spans are."""
    docs = _table(spark, root, "documents")
    return _span_report(docs, secret_scan.secrets(docs["text"]), secret_scan.KINDS[:3])


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of the held-out third."""
    docs = _table(spark, root, "documents")
    held_out = lambda row: F.coalesce(F.crc32(row["doc_id"].cast("string")) % 3 == 1, F.lit(False))
    labels = _table(spark, root, "labels")
    model = toxicity.train(docs, labels.where(~held_out(labels)))
    scored = docs.select("doc_id", held_out(docs).alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document, in order of first use."""
    docs = _table(spark, root, "documents")
    sized = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    mix = source_mixing.mixed(sized, sized["size"], sized["source"], sized["key"])
    first = F.get("mix.positions", 0)
    return mix.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", first.alias("first_position")
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies: four-word shingles with a similarity of 0.85 or more."""
    return shingle_join.linked_documents(_table(spark, root, "documents"), percent=85, width=4)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return vector_tree.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 2048 tokens."""
    return sequence_packing.packed(_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, root, "pages")
    found = pages.select("page_id", "url", page_text.main_text(pages["html"]).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select("doc_id", F.col("deleted_lines").cast("long"), "text")
