"""Refreshing the flight history; all flights and lines are made up for the tests."""

import math

from pyspark.sql import functions as F

from tarmac.plans import refresh
from tarmac.schema import FLIGHT_COLUMN_NAMES, FLIGHT_SCHEMA

FLIGHT = {n: None for n in FLIGHT_COLUMN_NAMES} | {"Year": 2008, "Month": 3, "DayofMonth": 1, "Origin": "AAA", "ArrDelay": 5.0}
LINES = "file_name string, line_no int, landed_at timestamp, line string"


def flight(**values):
    return tuple({**FLIGHT, **values}[n] for n in FLIGHT_COLUMN_NAMES)


def line(missing="NA", **values):
    fields = {**FLIGHT, **values}
    return ",".join(missing if fields[n] is None else str(fields[n]) for n in FLIGHT_COLUMN_NAMES)


def test_new_flights_are_added_once(spark, scratch):
    history = [flight(), flight(), flight(TailNum="NA", ArrDelay=math.nan), flight(Year=2007)]
    landed = [
        line(), line(""), line("", ArrDelay="NaN"),  # known, however missing values are written
        line(TailNum="T1"), line(TailNum="T1"), line(TailNum="t1"), line(Origin=" AAA"),  # three new flights
        line("", CancellationCode="A"), line(CancellationCode="A"), "junk, not a flight",
    ]
    files = [("b.csv", "2008-04-01"), ("a.csv", "2008-04-02")]  # the same lines twice
    rows = [(f, i, day, t) for f, day in files for i, t in enumerate(["header", *landed], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, landed_at string, line string")
    lines = lines.withColumn("landed_at", F.col("landed_at").cast("timestamp"))

    path = f"{scratch}/history"
    refresh.write_history(spark.createDataFrame(history, FLIGHT_SCHEMA), path)
    refresh.refresh_history(path, lines)
    got = refresh.read_history(spark, path)
    assert got.schema == refresh.HISTORY_SCHEMA
    assert got.where("not from_landing").count() == 4
    added = {(r["TailNum"], r["Origin"], r["CancellationCode"]) for r in got.where("from_landing").collect()}
    # Of equal flights the values of the first copy stay: line 8 of b.csv has empty fields.
    assert added == {("T1", "AAA", "NA"), ("t1", "AAA", "NA"), ("NA", " AAA", "NA"), (None, "AAA", "A")}
    assert got.where("from_landing").count() == 4

    refresh.refresh_history(path, lines)
    assert refresh.read_history(spark, path).count() == 8
    junk = refresh.junk_lines(lines).collect()
    assert [(r["file_name"], r["line_no"]) for r in sorted(junk)] == [("a.csv", 11), ("b.csv", 11)]
