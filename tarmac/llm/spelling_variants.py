"""Groups spelling variants: words that differ by one letter, led by the more frequent form.

A word counts as the set of its letters, each numbered by occurrence, so one
replaced letter changes two members and one letter more or less changes one. The
possible members are dealt into four parts. Of two words two members apart, two
whole parts agree; of two words one member apart, one half of the parts. Every word
enumerates these combinations as signatures, joined with the half of the word that a
single edit leaves alone. Equal signatures propose pairs, the edit distance decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stores import stored
from tarmac.llm.text_columns import let

PARTS = 4

#: Shorter and rarer words take no part.
MIN_LENGTH = 5
MIN_COUNT = 3


def frequent_words(words: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words long and frequent enough. Null words do not count."""
    long = words.where(F.length("word") >= MIN_LENGTH)
    return long.groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= MIN_COUNT)


def _part_hashes(word: Column) -> Column:
    """One hash for each part of the word's set of numbered letters."""
    letters = F.transform(
        F.array_sort(F.array_distinct(F.filter(F.split(word, ""), lambda c: c != ""))),
        lambda c: F.struct(F.ascii(c).alias("code"), (F.length(word) - F.length(F.replace(word, c, F.lit("")))).alias("n")),
    )

    def part(letters: Column, p: int) -> Column:
        # The k-th occurrence of a letter belongs to part (code + k) % PARTS.
        before = lambda last: F.floor((last + PARTS - p) / PARTS)
        held = F.transform(letters, lambda c: F.struct(c["code"], (before(c["code"] + c["n"]) - before(c["code"])).alias("n")))
        return F.xxhash64(F.filter(held, lambda c: c["n"] > 0))

    return let(letters, lambda letters: F.array(*[part(letters, p) for p in range(PARTS)]))


def _signatures(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The signatures of the two sides of the join.

    Words of one length meet on both sides. For words of two lengths, the shorter
    stands on the left and the longer on the right, cut as the shorter one is.
    """
    word, parts, length = F.col("word"), F.col("parts"), F.length("word")
    replaced = list(combinations(range(PARTS), PARTS - 2))
    inserted = [tuple(range(PARTS // 2)), tuple(range(PARTS // 2, PARTS))]

    def keys(shorter: Column, chosen: list[tuple[int, ...]], tag: str) -> list[Column]:
        head = F.floor(shorter / 2).cast("int")
        halves = (F.substring(word, F.lit(1), head), F.substring(word, length - shorter + head + 1, shorter - head))
        return [
            F.xxhash64(F.lit(f"{tag}{side}{parts_kept}"), shorter, half, *[parts[p] for p in parts_kept])
            for side, half in zip(("head", "tail"), halves) for parts_kept in chosen
        ]

    hashed = words.withColumn("parts", _part_hashes(word))
    same = keys(length, replaced, "same")
    side = lambda more: hashed.select(F.explode(F.array(*same, *more)).alias("signature"), "word", "n")
    return side(keys(length, inserted, "longer")), side(keys(length - 1, inserted, "longer"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (``word``, ``n``) one edit apart, both ways round."""
    left, right = _signatures(words)
    a, b = left.alias("a"), right.alias("b")
    pairs = a.join(b, F.col("a.signature") == F.col("b.signature")).where(
        ((F.length("a.word") < F.length("b.word")) | (F.col("a.word") < F.col("b.word")))
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    way = lambda x, y: F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
    return pairs.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from word to word. Each step at least doubles the count, so chains are short."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        # Every round doubles the length of the way that is known.
        ways = stored(ways.join(onward, "root", "left"), "forms")
        if ways.where(F.col("onward").isNotNull()).isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", F.coalesce("onward", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each frequent word's form and root.

    ``words`` has one row for each occurrence of a ``word``. A word's ``form`` is the
    most frequent word one edit away (ties: the least), if at least twice as frequent.
    Its ``root`` is the last form reached from it, or the word itself. ``n``, ``n_near``
    and ``form_n`` count its occurrences, its near words and its form's occurrences.
    """
    counted = stored(frequent_words(words), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    joined = counted.join(near, "word", "left")
    leads = -F.col("best.less") >= 2 * F.col("n")
    grouped = stored(joined.select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.less")).alias("form_n"),
    ), "variants")
    rooted = grouped.join(_roots(grouped.where(F.col("form").isNotNull())), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
