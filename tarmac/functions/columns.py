"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation. None raises under ANSI mode: parsing uses
``try_cast`` and a regular-expression gate instead of a plain cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import DEFAULT_SEED


def _clock_text(dep_time: Column) -> Column:
    # HHMM as text, left-padded with 0 to four characters; lpad also cuts longer text to four.
    return F.lpad(dep_time.cast("string"), 4, "0")


def dep_hour(dep_time: Column | str = "DepTime") -> Column:
    """Hour part of an unvalidated HHMM time: characters 1-2 of the padded text.

    No range check: 930 gives 9, 2400 gives 24, 2512 gives 25, 12345 gives 12,
    and -45 gives null because its first two characters are ``0-``.
    """
    col = F.col(dep_time) if isinstance(dep_time, str) else dep_time
    return F.substring(_clock_text(col), 1, 2).try_cast("int")


def dep_minute(dep_time: Column | str = "DepTime") -> Column:
    """Minute part of an unvalidated HHMM time: characters 3-4 of the padded text.

    930 gives 30, 5 gives 5, 1275 gives 75, -5 gives -5, -45 gives 45.
    """
    col = F.col(dep_time) if isinstance(dep_time, str) else dep_time
    return F.substring(_clock_text(col), 3, 2).try_cast("int")


def is_finite(col: Column | str) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def all_present(names) -> Column:
    """True when every named column is non-null."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


# --- repeatable randomness -------------------------------------------------

_MANTISSA = (1 << 53) - 1


def uniform_draw(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """A repeatable draw in [0, 1) for each row, from a salted hash of its key.

    The same key, purpose and seed always give the same value, however the data
    is partitioned. Different purposes give independent draws, so a sample, the
    hold-out split and the folds do not line up with each other.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), k)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


# --- strict text parsers for landed files ----------------------------------

# Optional sign and decimal digits; the value must also fit in 32 bits.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Decimal numbers with optional exponent, NaN, and signed Inf or Infinity.
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Inf(inity)?)$"
# Boolean words accepted in the flag columns, compared in lower case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def parse_int(text: Column) -> Column:
    """Integer from text with an optional sign and digits only; else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Double from decimal text, NaN or signed Inf/Infinity; else null."""
    value = (
        F.when(text == F.lit("NaN"), F.lit(float("nan")))
        .when(text.rlike(r"^\+?Inf(inity)?$"), F.lit(float("inf")))
        .when(text.rlike(r"^-Inf(inity)?$"), F.lit(float("-inf")))
        .otherwise(text.try_cast("double"))
    )
    return F.when(text.rlike(DOUBLE_PATTERN), value)


def parse_bool(text: Column) -> Column:
    """Boolean from the accepted words in any case; else null."""
    low = F.lower(text)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))


def is_missing_text(text: Column) -> Column:
    """A field that holds no value: null, empty or the text NA."""
    return text.isNull() | (text == F.lit("")) | (text == F.lit("NA"))
