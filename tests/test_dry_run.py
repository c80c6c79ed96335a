"""Dry runs of submissions; files and submissions are made up for the test."""

from tarmac.plans.dry_run import matched_files, submission_dry_run
from tarmac.schema import FLIGHT_COLUMN_NAMES

VALUES = {"DepTime": 930, "DepDelay": 1, "Origin": "AAA", "TaxiOut": 9, "ArrDelay": 5}


def line(**values):
    return ",".join(str({**VALUES, **values}.get(n, "")) for n in FLIGHT_COLUMN_NAMES)


def test_outcomes(spark):
    files = {
        "in/2008/a.csv": [line(), line(), line(ArrDelay="NA")], "in/2008/b.csv": [line()], "in/2009/new.csv": [line(ArrDelay="")] * 2,
        "in/2009/none.csv": [],
    }
    rows = [(f, i, t) for f, lines in files.items() for i, t in enumerate(["header", *lines], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    submitted = {
        1: ["--inputFilePaths", "in/2008/*.csv", "--predict", "in/2009/new.csv"],
        2: ["--inputFilePaths", "in/2008/a.csv", "in/2008/?.csv"],
        3: ["--inputFilePaths", "in/2008/*.csv", "in/*.csv"],
        4: ["--inputFilePaths", "in/2009/*.csv", "--predict", "gone.csv"],
        5: ["--inputFilePaths", "in/{2008,2009}/[a-b].csv", "--predict", "gone.csv"],
        6: ["--inputFilePaths", "in/2008/b.csv", "--predict", "in/2009/no*"],
        7: [], 8: ["--trainingModel", "none"],
    }
    table = spark.createDataFrame(list(submitted.items()), "submission_id bigint, args array<string>")
    got = {r[0]: tuple(r)[1:] for r in submission_dry_run(table, lines).collect()}
    assert got == {
        1: (2, 3, 1, 2, "ok"), 2: (3, 5, None, None, "ok"), 3: (2, 3, None, None, "missing_input"),
        4: (2, 0, 0, 0, "empty_input"), 5: (2, 3, 0, 0, "missing_predict"), 6: (1, 1, 1, 0, "empty_predict"),
        7: (0, 0, None, None, "missing_input"),
    }


def test_patterns(spark):
    names = ["a.csv", "b/a.csv", "b/c/a.csv", "/r/a.csv", "b/[x].csv", "b/a+b.csv", "b/é.csv"]
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    expected = {
        "*": {"a.csv"}, "*/*": {"b/a.csv", "b/[x].csv", "b/a+b.csv", "b/é.csv"}, "/r/?.csv": {"/r/a.csv"}, "b/[^b-z]*": {"b/a.csv", "b/[x].csv", "b/a+b.csv", "b/é.csv"},
        "{a,b/{a,c/a}}.csv": {"a.csv", "b/a.csv", "b/c/a.csv"}, "{b,?}/a.csv": {"b/a.csv"}, "b/a+b.csv": {"b/a+b.csv"}, "b/?.csv": {"b/a.csv", "b/é.csv"},
        "": set(), "A.csv": set(), "b/": set(), "b/[": set(),
    }
    found = matched_files(spark.createDataFrame([(p,) for p in [*expected, None]], "path string"), files).collect()
    assert len(found) == len(set(found))
    assert {p: {r["file_name"] for r in found if r["path"] == p} for p in expected} == expected
