"""Finds credentials in texts with column expressions alone.

Three patterns propose secrets by form: values assigned to telling names, access
keys by their prefix, and long runs of hexadecimal digits. Further long strings
count as secrets if they look random: a window slides over each, symbol counts are
updated by the symbol that enters and the one that leaves, and the window's Shannon
entropy must reach the limit of the string's character class. Strings on the
allow-list, such as UUIDs and checksums named as such, are not random secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm.text_columns import let, pattern_spans

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

_NAMES = "(?i:pass(?:word|wd)|secret|token|api_?key)"
_NAMED = _NAMES + r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = _NAMED + r"[A-Za-z0-9+/_.=-]+"
_ASSIGN_LONG = "^" + _NAMED + r"[A-Za-z0-9+/_.=-]{8,}$"
_ACCESS = r"AKIA[A-Z0-9]{12,}"
_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"

#: Symbols of one window, and so the shortest random secret.
WINDOW = 24
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SYMBOL = "[A-Za-z0-9+/_=-]"
# A whole run of symbols, unless it is the value assigned to a telling name.
_RANDOM = (
    rf"(?<!{_SYMBOL})(?={_SYMBOL}{{{WINDOW}}})" + rf"""(?<!{_NAMES}["']?\x20{{0,9}}[:=]\x20{{0,9}}["']?)""" + _SYMBOL + "+"
)

#: Character classes of random strings: what a string must match, and bits of entropy that a window must reach.
CLASSES = (
    (r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+$", 3.2),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).*$", 4.0),
)

#: Random-looking strings that are no secrets.
ALLOWED = "|".join([
    _ACCESS, _HEX,  # reported as such
    "^" + _NAMED,
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",  # UUID
    r"^sha(?:1|256|384|512)[-_=]",  # named checksum
    r"(?i:example|changeme|placeholder|abcdefgh|0123456789|1234567890)",
    r"^/?(?:[A-Za-z0-9_-]{1,15}/){2,}",  # path
])


def window_entropy(value: Column) -> Column:
    """The greatest Shannon entropy, in bits, of any ``WINDOW`` consecutive symbols of ``value``.

    Null if the value is shorter. Symbols are those of base64 and its URL variant.
    """
    # The entropy of a window is log2(WINDOW) - sum(c * log2(c)) / WINDOW over its symbol counts c.
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    term = lambda count: F.get(terms, count)
    start = F.struct(
        F.array_repeat(F.lit(0), len(_SYMBOLS)).alias("counts"), F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("best")
    )

    def slide(codes: Column, state: Column, i: Column) -> Column:
        enters, leaves = F.get(codes, i), F.when(i >= WINDOW, F.get(codes, i - WINDOW))
        counts = F.transform(
            state["counts"],
            lambda c, symbol: c + (symbol == enters).cast("int") - F.coalesce((symbol == leaves).cast("int"), F.lit(0)),
        )
        more = F.get(state["counts"], enters)
        added = state["total"] + term(more + 1) - term(more)
        # The symbol that enters may be the one that leaves.
        fewer = F.get(state["counts"], leaves) + (enters == leaves).cast("int")
        total = F.coalesce(added - term(fewer) + term(fewer - 1), added)
        return let(
            F.struct(counts.alias("counts"), total.alias("total")),
            lambda now: F.struct(
                now["counts"].alias("counts"), now["total"].alias("total"),
                F.when(i >= WINDOW - 1, F.greatest(state["best"], math.log2(WINDOW) - now["total"] / WINDOW)).alias("best"),
            ),
        )

    symbols = F.filter(F.split(value, ""), lambda s: s != "")
    codes = F.transform(symbols, lambda s: F.instr(F.lit(_SYMBOLS), s) - 1)
    return let(codes, lambda codes: F.aggregate(
        F.sequence(F.lit(0), F.size(codes) - 1), start, lambda state, i: slide(codes, state, i), lambda state: state["best"]
    ))


def looks_random(value: Column) -> Column:
    """Whether a string is not on the allow-list and reaches the entropy of its character class."""
    limit = F.lit(None)
    for form, bits in reversed(CLASSES):
        limit = F.when(value.rlike(form), bits).otherwise(limit)
    candidate = ~value.rlike(ALLOWED) & limit.isNotNull()
    return F.when(candidate, window_entropy(value) >= limit).otherwise(False)


def secrets(text: Column) -> Column:
    """The spans of secrets in each whole text: kind, start and end (exclusive) in code points.

    Ordered by start, then kind. Spans of one kind do not overlap; those of different
    kinds may. Null and empty texts hold none.
    """
    rank = {kind: i for i, kind in enumerate(KINDS)}
    spans = lambda kind, pattern, holds=None: F.transform(
        pattern_spans(text, pattern, holds), lambda s: F.struct(s["start"].alias("start"), F.lit(rank[kind]).alias("rank"), s["end"].alias("end"))
    )
    found = F.concat(
        spans("assign", _ASSIGN, lambda value: value.rlike(_ASSIGN_LONG)),
        spans("access", _ACCESS), spans("hex", _HEX), spans("random", _RANDOM, looks_random),
    )
    kinds = F.array(*map(F.lit, KINDS))
    return F.transform(
        F.array_sort(found), lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
