import re
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm.host_rules import host_verdicts, quality_verdicts
from tests.llm.texts import ODD, documents, prose

SPACE = " \t\n\x0b\x0c\r"


def measures(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    run = prose(1, 12)
    texts = [
        " ".join(prose(2, 60)),
        " ".join(run + prose(3, 20) + run + prose(4, 5) + run[2:11]),
        "a b c\n\n a b c\na b c\n#x $y |\x0bz\x0c é日 w",
        "\n".join(["same line here"] * 20),
    ]
    docs = documents(spark, texts)
    got = quality_verdicts(docs, docs["source"]).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    expected = [measures(t) for t in texts + [row[1] for row in ODD]]
    assert sorted(map(tuple, got.collect())) == sorted((*m, m[0] < 20 or 100 * m[4] > 30 * m[0]) for m in expected)


def test_a_bad_host_takes_its_good_documents_along(spark):
    good, bad = " ".join(prose(5, 50)), "too short"
    rows = [(i, good, f"good{i % 20}") for i in range(400)]
    rows += [(1000 + i, bad if i else good, "farm") for i in range(60)] + [(2000, bad, "new"), (2001, good, "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string").withColumn("kept", F.lit("clash"))
    got = {r["doc_id"]: r["kept"] for r in quality_verdicts(docs, docs["host"]).collect()}
    assert not got[1000] and not got[1001]  # the good document of a host that fails
    assert got[2001] and all(got[i] for i in range(400))  # one failure does not condemn a small host


def test_empty_table(spark):
    docs = documents(spark, [], odd=False)
    assert quality_verdicts(docs, docs["source"]).count() == 0
    empty = spark.createDataFrame([], "host string, fails_short boolean, fails_repetitive boolean, fails_symbols boolean, fails_duplicate_lines boolean")
    assert host_verdicts(empty).count() == 0
