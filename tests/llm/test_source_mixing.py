from pyspark.sql import functions as F

from tarmac.llm.source_mixing import MAX_REPEATS, due, in_training_order, mixed
from tarmac.llm.text_columns import word_count
from tests.llm.texts import documents, prose


def targets(sizes):
    """Targets by repeated resharing; ``sizes`` in the order of the sources."""
    weights = [1 + i % 3 for i in range(len(sizes))]
    result, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        level = rest / sum(weights[i] for i in free)
        over = {i for i in free if level * weights[i] > MAX_REPEATS * sizes[i]}
        if not over:
            for i in free:
                result[i] = level * weights[i]
            return result
        for i in over:
            result[i] = MAX_REPEATS * sizes[i]
            rest -= result[i]
        free -= over
    return result


def mix_of(docs):
    return mixed(docs, word_count(docs["text"]), docs["source"], F.xxhash64("doc_id", "text"))


def test_targets_and_taken_words(spark):
    rows = [(i, " ".join(prose(i, 5 + i % 40)), "en", s, 0) for i, s in enumerate(["b"] * 900 + ["a"] * 30 + ["c"] * 200 + [None] * 50 + ["B"] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").withColumn("mix", F.lit("clash"))
    got = mix_of(docs).select("doc_id", "source", "mix.*").collect()
    names = ["B", "a", "b", "c", None]
    sizes = [sum(r["size"] for r in got if r["source"] == n) for n in names]
    assert sum(sizes) == sum(len(r[1].split()) for r in rows)
    for name, size, target in zip(names, sizes, targets(sizes)):
        own = [r for r in got if r["source"] == name]
        assert all(r["source_size"] == size and abs(r["target"] - target) < 1e-6 for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
        assert all(r["taken"] <= MAX_REPEATS * r["size"] for r in own)
    again = mix_of(docs.repartition(7)).select("doc_id", "source", "mix.*").collect()
    assert sorted(got, key=lambda r: r["doc_id"]) == sorted(again, key=lambda r: r["doc_id"])


def test_positions_follow_the_schedule(spark):
    for tilt in (-1.0, -0.5, 0.0, 0.5, 1.0):
        row = spark.range(101).select(due(F.col("id") / 100, F.lit(tilt)).alias("t"), (F.col("id") / 100).alias("u")).collect()
        for r in row:
            assert abs(r["t"] + tilt * (r["t"] ** 2 - r["t"]) - r["u"]) < 1e-9  # the integral of the density


def test_training_order_repeats_rows_and_keeps_columns(spark):
    docs = documents(spark, [" ".join(prose(i, 30)) for i in range(60)])
    mix = mix_of(docs)
    copies = sum(len(r["mix"]["positions"]) for r in mix.collect())
    ordered = in_training_order(mix)
    assert ordered.columns == docs.columns and ordered.count() == copies
    empty = documents(spark, [], odd=False)
    assert mix_of(empty).count() == 0
