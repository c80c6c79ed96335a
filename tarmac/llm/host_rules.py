"""Host-level quality rules: hosts whose documents mostly fail are dropped as a whole.

Each document is measured and judged by simple rules. Failures are counted per
host, and each host's failure rate is drawn towards the rate of all hosts by a
beta prior estimated from the hosts themselves, so a host with few documents is
not condemned by chance. A host is rejected if a shrunken rate exceeds the limit,
and its verdict is joined back to every one of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stores import stored
from tarmac.llm.text_columns import let, words

WINDOW = 8
#: A host is rejected if it is expected to fail one rule in more than this share of its documents.
MAX_FAILURE_RATE = 0.5


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more in ``found``.

    Windows are compared by 64-bit hashes built by doubling. Only a text with a
    repeated window sorts them to learn where the repeats are.
    """

    def joined(hashes: Column, step: int) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + step)),
        )

    def covered(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            same = lambda e, j: F.coalesce(F.get(ordered, j)["h"] == e["h"], F.lit(False))
            again = F.filter(ordered, lambda e, j: same(e, j - 1) | same(e, j + 1))
            return F.array_sort(F.transform(again, lambda e: e["i"]))

        def total(starts: Column) -> Column:
            last = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at"))
            step = lambda s, at: F.struct((s["n"] + F.least(at - s["at"], F.lit(WINDOW))).alias("n"), at.alias("at"))
            return F.aggregate(starts, last, step, lambda s: s["n"])

        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), let(let(ordered, places), total)
        ).otherwise(0)

    windows = F.transform(found, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        windows = let(windows, lambda h, step=step: joined(h, step))
    return let(windows, covered)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the same text."""
    with_word = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(with_word, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def measured(docs: DataFrame, host: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``host`` and the measures the rules use."""
    text = F.coalesce(docs["text"], F.lit(""))
    split = docs.select(docs["doc_id"], host.alias("host"), text.alias("text"), words(text).alias("words"))
    return split.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


#: Rules that each document can fail: name and SQL condition.
RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "duplicate_lines": "n_dup_lines > 10 AND 5 * n_dup_lines > n_words",
}


def host_verdicts(judged: DataFrame) -> DataFrame:
    """One row per host: its documents, its shrunken failure rate per rule, and ``host_kept``.

    ``judged`` has ``host`` and one boolean column ``fails_<rule>`` per rule. The
    prior's mean and strength come from the mean and spread of the hosts' rates
    (method of moments); if they spread no more than chance, the prior is strong
    and every host gets about the common rate. A null host counts as one host.
    """
    counts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        *(F.sum(F.col(f"fails_{r}").cast("long")).alias(f"n_{r}") for r in RULES),
    )
    moments = [F.avg(1 / F.col("n_docs")).alias("noise")]
    for r in RULES:
        rate = F.col(f"n_{r}") / F.col("n_docs")
        moments += [F.avg(rate).alias(f"mean_{r}"), F.var_samp(rate).alias(f"var_{r}")]
    prior = counts.agg(*moments).first()
    rates = []
    for r in RULES:
        mean = prior[f"mean_{r}"] or 0.0
        chance = mean * (1 - mean)
        spread = max((prior[f"var_{r}"] or 0.0) - chance * (prior["noise"] or 0.0), chance / 1000)
        strength = max(chance / spread - 1, 1.0) if spread else 1.0
        rates.append(((F.col(f"n_{r}") + mean * strength) / (F.col("n_docs") + strength)).alias(f"rate_{r}"))
    shrunk = counts.select("host", "n_docs", *rates)
    return shrunk.withColumn("host_kept", F.greatest(*(F.col(f"rate_{r}") for r in RULES)) <= MAX_FAILURE_RATE)


def quality_verdicts(docs: DataFrame, host: Column) -> DataFrame:
    """Measures every document, judges its host, and keeps it if both pass.

    Returns one row per row of ``docs`` with its measures, ``base_failed`` (too
    short or too repetitive), the host's verdict and rates, and ``kept``. A null
    text counts as empty, so it fails as too short. Other columns of ``docs``
    are not read.
    """
    judged = stored(measured(docs, host), "quality").withColumns({f"fails_{r}": F.coalesce(F.expr(rule), F.lit(False)) for r, rule in RULES.items()})
    hosts = host_verdicts(judged).withColumnRenamed("host", "host_")
    failed = F.col("fails_short") | F.col("fails_repetitive")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("host_"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("host_kept")).alias("kept"),
        "host", "host_kept", *(f"rate_{r}" for r in RULES),
    )
