"""Column names, types and roles of the flight record layout.

The layout is the one of the yearly on-time flight files: 29 columns, bound
by position. Names and order below must stay as they are, because CSV input
binds fields by position and downstream code refers to these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 flight columns in file order, with the type each is read as.
FLIGHT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("Year", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("CRSDepTime", T.StringType()),
    ("ArrTime", T.StringType()),
    ("CRSArrTime", T.StringType()),
    ("UniqueCarrier", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("ActualElapsedTime", T.IntegerType()),
    ("CRSElapsedTime", T.IntegerType()),
    ("AirTime", T.IntegerType()),
    ("ArrDelay", T.DoubleType()),
    ("DepDelay", T.IntegerType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("Distance", T.IntegerType()),
    ("TaxiIn", T.IntegerType()),
    ("TaxiOut", T.IntegerType()),
    ("Cancelled", T.BooleanType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.BooleanType()),
    ("CarrierDelay", T.IntegerType()),
    ("WeatherDelay", T.IntegerType()),
    ("NASDelay", T.IntegerType()),
    ("SecurityDelay", T.IntegerType()),
    ("LateAircraftDelay", T.IntegerType()),
)

FLIGHT_COLUMN_NAMES: tuple[str, ...] = tuple(name for name, _ in FLIGHT_COLUMNS)

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

LABEL = "ArrDelay"
PREDICTION = "prediction"

# Model inputs that must be present for a row to be usable, in training and scoring.
REQUIRED = ("DepTime", "DepDelay", "Origin", "TaxiOut")

# Columns not known at take-off; removed before training.
LEAKAGE = (
    "ArrTime",
    "ActualElapsedTime",
    "AirTime",
    "TaxiIn",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

DEP_HOUR = "DepHour"
DEP_MIN = "DepMin"

# The seven-column table every model family trains on.
MODELLING_COLUMNS = ("DepTime", DEP_HOUR, DEP_MIN, LABEL, "Origin", "DepDelay", "TaxiOut")

# The five delay-cause columns, in file order.
DELAY_CAUSES = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")

# Helper column carrying a stable per-row key used for repeatable sampling.
ROW_KEY = "_row_key"

# Seed of the hold-out split, folds and model fits unless a caller gives another.
DEFAULT_SEED = 3044
