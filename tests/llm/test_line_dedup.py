import random

from pyspark.sql import functions as F

from tarmac.llm.line_dedup import without_repeated_lines
from tests.llm.texts import ODD, documents, prose


def plain(texts, min_words):
    """Lines to delete, from comparing every run of every text with all earlier places."""
    lines = [[(at, line) for at, line in enumerate(t.split("\n")) if line.split()] for t in texts]
    deleted = [set() for _ in texts]
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if tuple(x for _, x in own[i:j]) in earlier_runs(lines, d, i, j - i):
                    if sum(len(x.split()) for _, x in own[i:j]) >= min_words:
                        deleted[d] |= {at for at, _ in own[i:j]}
        for (a, _), (b, _) in zip(own, own[1:]):
            if {a, b} <= deleted[d]:
                deleted[d] |= set(range(a, b))
    return ["\n".join(x for at, x in enumerate(t.split("\n")) if at not in gone) for t, gone in zip(texts, deleted)]


def earlier_runs(lines, d, i, length):
    return {
        tuple(x for _, x in lines[e][k : k + length])
        for e in range(d + 1) for k in range(len(lines[e]) - length + 1) if e < d or k < i
    }


def test_equals_comparing_all_runs(spark):
    pick = random.Random(4)
    pool = [" ".join(prose(i, pick.randrange(1, 9))) for i in range(7)] + [""]
    texts = ["\n".join(pick.choice(pool) for _ in range(pick.randrange(1, 12))) for _ in range(40)]
    docs = documents(spark, texts, odd=False).withColumn("deleted_lines", F.lit("clash"))
    for min_words in (1, 12, 20):
        got = {r["doc_id"]: r["text"] for r in without_repeated_lines(docs, min_words).collect()}
        assert [got[i] for i in range(40)] == plain(texts, min_words)


def test_odd_rows_and_columns_stay(spark):
    passage = "\n".join(" ".join(prose(i, 20)) for i in range(3))
    docs = documents(spark, [f"first\n{passage}\nend", f"{passage}", f"second\n{passage}\nfin"])
    got = without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "deleted_lines"]
    rows = got.collect()
    assert [(r["text"], r["deleted_lines"]) for r in sorted((r for r in rows if r["doc_id"] in (0, 1, 2)), key=lambda r: r["doc_id"])] == [
        (f"first\n{passage}\nend", 0), ("", 3), ("second\nfin", 3),
    ]
    assert sorted(str(r["text"]) for r in rows if r["doc_id"] not in (0, 1, 2)) == sorted(str(o[1]) for o in ODD)
    assert without_repeated_lines(docs.limit(0)).count() == 0
