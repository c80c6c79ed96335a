"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"

#: Null, empty, blank and very long texts, a repeated row, a repeated id and a null id.
ODD = [
    (901, None, None, None, None),
    (902, "", "en", "a", 0),
    (903, " \n\t \n", "en", "a", 5),
    (904, "word " * 30_000, "en", "b", 150_000),
    (905, "the same row", "en", "b", 12),
    (905, "the same row", "en", "b", 12),
    (906, "one text of this id with some words", "en", None, 35),
    (906, "another text of this id with other words", "en", "c", 40),
    (None, "a text without an id", "en", "c", 20),
]


def prose(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts: list[str], odd: bool = True):
    """One row per text, with ids from 0 and two sources, followed by the odd rows."""
    rows = [(i, t, "en", "src0" if i % 3 else "src1", len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + (ODD if odd else []), SCHEMA)
