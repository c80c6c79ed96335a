import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.llm.toxicity import TOXIC, fit, term_slots, toxicity, train
from tests.llm.texts import documents, prose

# Made-up terms that stand for insults.
INSULTS = ["grumblewit", "snorkface", "dullbrick"]


def labelled(n, seed):
    pick = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words, toxic = prose(seed * 1000 + i, pick.randrange(20, 200)), pick.random() < 0.3
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_held_out_accuracy_and_odd_texts(spark):
    texts, labels = labelled(600, 1)
    docs = documents(spark, texts).withColumn("toxicity", F.lit("clash"))
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i < 400] + [(None, 1), (7777, 1), (5, None)], "doc_id long, toxic int")
    model = train(docs, known)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity(docs, model)).collect()}
    held = range(400, 600)
    assert np.mean([(scores[i] >= TOXIC) == labels[i] for i in held]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[901] == scores[902] == scores[903] < TOXIC


def test_pairs_weigh_more_than_their_parts():
    # Either term alone is harmless as often as not; only both together are toxic.
    pick, texts, labels = random.Random(3), [], []
    for i in range(1200):
        a, b = pick.random() < 0.5, pick.random() < 0.5
        texts.append(" ".join(prose(i, 15) + ["insulting"] * a + ["grouping"] * b))
        labels.append(int(a and b))
    rows, labels = list(term_slots(pa.array(texts))), np.array(labels)
    scores = fit(rows[:900], labels[:900]).probability(rows[900:])
    assert np.mean((scores >= 0.5) == labels[900:]) > 0.97


def test_without_labels_every_score_is_one_half(spark):
    docs = documents(spark, ["some text"], odd=False)
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(toxicity(docs, model)).collect()] == [0.5]
    assert documents(spark, [], odd=False).select("doc_id").count() == 0
