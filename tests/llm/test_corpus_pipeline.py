import os

from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm.stores import stored
from tests.llm.texts import SCHEMA, documents, prose


def test_one_row_of_each_group_of_near_copies_stays(spark):
    first, second, third, fourth = (prose(seed, 60) for seed in range(4))
    near = lambda text: " ".join([*text[:-1], "end"])
    texts = [
        (1, " ".join(first)), (1, " ".join(first)),  # a repeated row
        (2, near(first)), (2, " ".join(second)),  # one id, a near copy and a text of its own
        (None, " ".join(third)), (None, " ".join(third)), (None, near(third)),
        (3, " ".join(fourth)), (3, near(fourth)), (None, " ".join(fourth)),
        (4, None), (4, None), (5, ""), (6, ""),
    ]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"] or 0, (r["text"] or "").split(" ")[0]) for r in kept.collect()))
    assert got == [(0, third[0]), (1, first[0]), (2, second[0]), (3, fourth[0]), (4, ""), (5, ""), (6, "")]


def test_each_stage_keeps_the_columns_and_its_decisions_take_effect(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    toxic = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("toxic = 1").select("doc_id")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, sf001), "stage")
        assert [(f.name, f.dataType) for f in kept.schema] == [(f.name, f.dataType) for f in docs.schema]
        if name == "toxicity":
            # The smallest table has few labels to learn from.
            assert kept.join(toxic, "doc_id").count() < 0.5 * docs.join(toxic, "doc_id").count()
        if name != "mixing sources to target weights":  # this one repeats documents
            assert kept.exceptAll(docs).select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
            assert kept.count() <= docs.count()
        counts.append(kept.count())
        docs = kept
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, sf001).count() == packed.count() > 0 and min(counts) > 100


def test_repeated_lines_go_and_clean_documents_stay(spark):
    passage = "\n".join(" ".join(prose(seed, 9)) for seed in range(8))
    texts = [f"first\n{passage}\nend", f"second\n{passage}\nanother end", passage, "clean text\nof two lines"]
    docs = documents(spark, texts, odd=False)
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    expected = {0: texts[0], 1: "second\nanother end", 3: texts[3]}
    assert got == {i: (t, len(t)) for i, t in expected.items()}


def test_later_sequences_hold_later_positions(spark):
    docs = documents(spark, [" ".join(prose(i, 400)) for i in range(3000)], odd=False)
    mixed = stored(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    place = mixed.select("doc_id", F.struct("_metadata.file_path", "_metadata.row_index").alias("place")).orderBy("place").collect()
    first = {}
    for i, r in enumerate(place):
        first.setdefault(r["doc_id"], i / len(place))
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    number = {s: n for n, s in enumerate(sorted({r["sequence_id"] for r in packed}))}
    copies = {}
    for r in packed:
        copies.setdefault(r["doc_id"], []).append(number[r["sequence_id"]] / len(number))
    gaps = [abs(min(copies[i]) - first[i]) for i in first]
    assert sum(gaps) / len(gaps) < 0.15
