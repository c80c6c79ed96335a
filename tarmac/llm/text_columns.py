"""Column expressions over whole texts. White space is space, tab, line feed,
vertical tab, form feed and carriage return; a null text counts as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words of a text, as a long."""
    return F.size(words(text)).cast("long")


#: Elements summed in one go; the time for each grows with this number and with that of the blocks.
_BLOCK = 512


def _running(values: Column) -> Column:
    grown = lambda sums, v: F.concat(sums, F.array(F.coalesce(F.element_at(sums, -1), F.lit(0)) + v))
    return F.aggregate(values, F.array().cast("array<int>"), lambda sums, v: F.when(F.size(sums) == 0, F.array(v)).otherwise(grown(sums, v)))


def running_sums(values: Column) -> Column:
    """The sums of the first 1, 2, ... elements of an array of integers that is not empty."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda b: _running(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))
    return let(blocks, lambda blocks: let(
        _running(F.transform(blocks, lambda b: F.element_at(b, -1))),
        lambda totals: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(b, lambda s: s + F.when(i > 0, F.get(totals, i - 1)).otherwise(0))
        )),
    ))


def pattern_spans(text: Column, pattern: str, holds=None) -> Column:
    """Start and end (exclusive), in code points, of a pattern's matches, leftmost first and without overlap.

    The pattern must not match nothing. ``holds`` tells from a match's text whether it counts.
    """
    none = F.array().cast("array<struct<start:int,end:int>>")

    def located(found: Column) -> Column:
        # What stands between the matches gives their places.
        lengths = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
        ends = running_sums(F.zip_with(F.slice(lengths, F.lit(1), F.size(found)), found, lambda gap, m: gap + F.length(m)))
        spans = F.zip_with(ends, found, lambda end, m: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), (holds(m) if holds else F.lit(True)).alias("holds")
        ))
        kept = F.filter(spans, lambda s: s["holds"])
        return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))
