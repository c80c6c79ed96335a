"""Row preparation: the filters, derived clock columns and projections.

Every filter is a plain predicate, so Catalyst pushes it into the scan
(``PushedFilters`` on parquet) and prunes unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import all_present, dep_hour, dep_minute, is_finite
from tarmac.schema import (
    DEP_HOUR,
    DEP_MIN,
    FLIGHT_COLUMN_NAMES,
    LABEL,
    LEAKAGE,
    MODELLING_COLUMNS,
    REQUIRED,
    ROW_KEY,
)


class EmptyInputError(ValueError):
    """Raised when no usable rows remain after filtering."""


def usable(df: DataFrame) -> DataFrame:
    """Rows whose four required model inputs are all present.

    Nothing is imputed and the Cancelled flag is not consulted; NaN in other
    columns does not matter.
    """
    return df.where(all_present(REQUIRED))


def training_rows(df: DataFrame) -> DataFrame:
    """Usable rows with a finite label: null, NaN and infinite ArrDelay are dropped."""
    return usable(df).where(is_finite(LABEL))


def with_clock(df: DataFrame) -> DataFrame:
    """Adds DepHour and DepMin derived from the unvalidated HHMM DepTime."""
    return df.withColumn(DEP_HOUR, dep_hour("DepTime")).withColumn(DEP_MIN, dep_minute("DepTime"))


def drop_leakage(df: DataFrame) -> DataFrame:
    """Removes the ten columns that are not known at take-off."""
    return df.drop(*LEAKAGE)


def carry_key(df: DataFrame) -> list[str]:
    """The row-key column, when the frame has one."""
    return [ROW_KEY] if ROW_KEY in df.columns else []


def modelling_table(df: DataFrame) -> DataFrame:
    """The seven-column modelling table from raw flight rows (row key kept if present).

    Rows keep DepHour null or above 23 and DepMin above 59; families that need
    the clock parts drop null ones themselves.
    """
    rows = with_clock(drop_leakage(training_rows(df)))
    return rows.select(*MODELLING_COLUMNS, *carry_key(rows))


def scoring_input(df: DataFrame) -> DataFrame:
    """New flights ready to score: usable rows, 29 columns unchanged, then DepHour and DepMin.

    The label may be missing; leakage columns and unseen origins stay.
    """
    rows = with_clock(usable(df))
    return rows.select(*FLIGHT_COLUMN_NAMES, DEP_HOUR, DEP_MIN, *carry_key(rows))


def with_complete_clock(df: DataFrame) -> DataFrame:
    """Rows whose DepHour and DepMin are both integers (tree families need both)."""
    return df.where(F.col(DEP_HOUR).isNotNull() & F.col(DEP_MIN).isNotNull())


def require_rows(df: DataFrame, paths: Sequence[str] | str | None = None) -> DataFrame:
    """Returns ``df`` unchanged, or raises ``EmptyInputError`` naming the input when it has no rows.

    Only emptiness is tested, which stops at the first row found.
    """
    if df.isEmpty():
        where = paths if isinstance(paths, str) else ",".join(paths or ["<input>"])
        raise EmptyInputError(f"No usable rows (empty input or wrong format): {where}")
    return df


# --- reference SQL (DuckDB dialect) over the flight tables --------------------

# Usable rows: the four required model inputs present.
USABLE_PREDICATE_SQL = "DepTime IS NOT NULL AND DepDelay IS NOT NULL AND Origin IS NOT NULL AND TaxiOut IS NOT NULL"

# Training rows: usable with a finite label.
TRAINING_ROWS_SQL = f"SELECT * FROM flight_records WHERE {USABLE_PREDICATE_SQL} AND isfinite(ArrDelay)"

# DepHour and DepMin from the HHMM text padded to four characters.
DEP_HOUR_SQL = "TRY_CAST(substr(lpad(CAST(DepTime AS VARCHAR), 4, '0'), 1, 2) AS INTEGER)"
DEP_MIN_SQL = "TRY_CAST(substr(lpad(CAST(DepTime AS VARCHAR), 4, '0'), 3, 2) AS INTEGER)"

FILTER_REQUIRED_ROWS_SQL = f"SELECT * FROM flight_records WHERE {USABLE_PREDICATE_SQL}"

FILTER_TRAINING_LABEL_SQL = TRAINING_ROWS_SQL

DROP_LEAKAGE_COLUMNS_SQL = f"""
SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum,
       TailNum, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut, Cancelled,
       CancellationCode, {DEP_HOUR_SQL} AS DepHour, {DEP_MIN_SQL} AS DepMin
FROM ({TRAINING_ROWS_SQL})
"""

MODELLING_TABLE_SQL = f"""
SELECT DepTime, {DEP_HOUR_SQL} AS DepHour, {DEP_MIN_SQL} AS DepMin, ArrDelay, Origin, DepDelay, TaxiOut
FROM ({TRAINING_ROWS_SQL})
"""

SCORING_INPUT_TABLE_SQL = f"""
SELECT *, {DEP_HOUR_SQL} AS DepHour, {DEP_MIN_SQL} AS DepMin
FROM scoring_flights WHERE {USABLE_PREDICATE_SQL}
"""
