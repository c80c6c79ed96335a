"""Loader edge cases: position binding, nulls, clock parts, empty-input guard."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.prepare import EmptyInputError, require_rows, scoring_input, training_rows, usable, with_clock
from tarmac.schema import ROW_KEY
from tarmac.sources.flights import read_flights_csv

# Made-up flight rows for the test; FlightNum names the case.
HEADER = (
    "Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,"
    "ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,"
    "CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay"
)
ROWS = [
    "2001,3,5,1,930,925,1108,1100,C1,1,N101,98,95,80,8,5,A00,A01,400,6,12,0,,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,5,10,138,145,C1,2,N102,93,95,75,-7,-5,A00,A01,400,6,12,false,,false,NA,NA,NA,NA,NA",
    "2001,3,5,1,2400,2355,138,130,C1,3,N103,98,95,80,8,5,A01,A02,400,6,12,0,,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,2512,2350,250,125,C1,4,N104,98,95,80,85,82,A01,A02,400,6,12,0,,0,82,0,3,0,0",
    "2001,3,5,1,NA,925,NA,1100,C1,5,N105,NA,95,NA,NA,NA,A02,A01,400,NA,NA,1,A,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,930,925,NA,1100,C1,6,N106,NA,95,NA,NA,5,A02,A01,400,NA,12,0,,1,NA,NA,NA,NA,NA",
    "2001,3,5,1,930,925,1108,1100,C1,7,N107,98,95,80,8,5,,A01,400,6,12,0,,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,930,925,1108,1100,C1,8,N108,98,95,80,8,5,NA,A01,400,6,12,0,,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,930,925,1108,1100,C1,9,N109,98,95,80,8,5,A00,A01,400,6,NA,0,,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,930.0,925,1108,1100,C1,10,N110,98,95,80,8,5,A00,A01,400,6,12,0,,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,930,925,1108,1100,C1,11,N111,98,95,80,8,5,A00,A01,400,6,12",
    "2001,3,5,1,-45,925,1108,1100,C1,12,N112,98,95,80,8,5,A00,A01,400,6,12,0,,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,930,925,1108,1100,C1,13,N113,98,95,80,NaN,5,A00,A01,400,6,12,0,,0,NA,NA,NA,NA,NA",
    "2001,3,5,1,930,925,1108,1100,C1,14,N114,98,95,80,8,NA,A00,A01,400,6,12,0,,0,NA,NA,NA,NA,NA",
]

SCORING_CASES = {1, 2, 3, 4, 6, 8, 11, 12, 13}
TRAINING_CASES = {1, 2, 3, 4, 8, 11, 12}
CLOCK = {1: (9, 30), 2: (0, 5), 3: (24, 0), 4: (25, 12), 6: (9, 30), 8: (9, 30), 11: (9, 30), 12: (None, 45), 13: (9, 30)}


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.fixture()
def two_copies(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "a.csv", [HEADER, *ROWS])
    _write(folder, "b.csv", [HEADER.lower(), *ROWS])
    return read_flights_csv(spark, os.path.join(folder, "*.csv"))


def test_glob_reads_both_files_skipping_each_header(two_copies):
    assert two_copies.count() == 28


def test_equal_rows_have_keys_that_do_not_depend_on_how_files_are_split(spark, scratch):
    _write(os.path.join(scratch, "in"), "a.csv", [HEADER, *ROWS, *ROWS * 9])
    _write(os.path.join(scratch, "in"), "b.csv", [HEADER, *ROWS[:1] * 40])
    _write(os.path.join(scratch, "in"), "c.csv", [HEADER])

    def keys(split_bytes):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            scan = spark.read.text(os.path.join(scratch, "in"))
            rows = read_flights_csv(spark, os.path.join(scratch, "in"))
            return scan.rdd.getNumPartitions(), sorted((r[ROW_KEY], r["FlightNum"]) for r in rows.collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    (few, whole), (many, split) = keys("128m"), keys("700b")
    assert many > 10 > few
    assert whole == split and len({key for key, _ in whole}) == len(whole) == 180


def test_filters(two_copies):
    scoring = [r[0] for r in usable(two_copies).select("FlightNum").collect()]
    training = [r[0] for r in training_rows(two_copies).select("FlightNum").collect()]
    assert sorted(scoring) == sorted(list(SCORING_CASES) * 2)
    assert sorted(training) == sorted(list(TRAINING_CASES) * 2)


def test_clock_parts_and_flags(two_copies):
    rows = scoring_input(two_copies).select("FlightNum", "DepHour", "DepMin", "Cancelled", "Origin").collect()
    for r in rows:
        assert (r["DepHour"], r["DepMin"]) == CLOCK[r["FlightNum"]]
    flags = {r["FlightNum"]: r["Cancelled"] for r in rows}
    assert flags[1] is False and flags[2] is False
    assert {r["Origin"] for r in rows if r["FlightNum"] == 8} == {"NA"}


def test_short_row_is_padded_and_decimal_time_is_null(two_copies):
    short = two_copies.where(F.col("FlightNum") == 11).first()
    assert short["TaxiOut"] == 12 and short["Cancelled"] is None and short["LateAircraftDelay"] is None
    assert two_copies.where(F.col("FlightNum") == 10).first()["DepTime"] is None


def test_empty_input_guard(spark, scratch):
    folder = os.path.join(scratch, "empty")
    _write(folder, "h.csv", [HEADER])
    _write(folder, "c.csv", [HEADER, ROWS[4]])
    df = read_flights_csv(spark, os.path.join(folder, "*.csv"))
    with pytest.raises(EmptyInputError, match="h.csv|\\*.csv"):
        require_rows(training_rows(df), os.path.join(folder, "*.csv"))
    assert with_clock(usable(df)).count() == 0
