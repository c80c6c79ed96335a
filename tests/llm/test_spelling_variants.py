import random

from pyspark.sql import functions as F

from tarmac.llm.spelling_variants import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words):
    counts = {w: words.count(w) for w in set(words) if w and len(w) >= 5 and words.count(w) >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_groups_match_all_pairs(spark):
    pick = random.Random(3)
    words = []
    for _ in range(120):
        word = "".join(pick.choice("aeént") for _ in range(pick.randrange(4, 9)))
        n = pick.choice([2, 3, 12, 40])
        for _ in range(4):
            words += [word] * n
            i, n = pick.randrange(len(word)), max(n // pick.choice([1, 2, 3]), 2)
            word = pick.choice([word[:i] + word[i + 1 :], word[:i] + "o" + word[i:], word[:i] + "ü" + word[i + 1 :]])
    long = "ab" * 20_000
    words += [long] * 6 + [long + "a"] * 3 + ["aaaaa", "aaaaaa", "aaaaaaa"] * 3 + [None, "", ""] * 5
    # A chain of forms, each twice as frequent as the one before.
    words += [w for i, w in enumerate(["zzzzzzzz", "zzzzzzzy", "zzzzzzxy", "zzzzzwxy", "zzzzvwxy"]) for _ in range(3 * 2**i)]
    table = spark.createDataFrame([(w,) for w in words], "word string").withColumn("n", F.lit("clash"))
    got = spelling_variants(table).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(words)
    assert max(r["n_near"] for r in got) > 3
    assert {r["root"] for r in got if r["word"].startswith("zzzz")} == {"zzzzvwxy"}


def test_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
