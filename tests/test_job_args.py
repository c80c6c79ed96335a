"""Argument validation and resolution on made-up argument vectors."""

import math

import pytest

from tarmac.plans.job_args import job_argument_resolution, job_argument_validation

CASES = [
    (1, [], True, None, None),
    (2, ["--promptSqlCLI"], True, None, None),
    (3, ["--trainingModel", "GBT", "--sampleTrainingDf", "0.5d"], True, None, None),
    (4, ["--trainingModel", "--inputFilePaths", "a.csv"], False, "misused_option", "--trainingModel"),
    (5, ["--sampleTrainingDf", "0,3", "--trainingModel", "GBT"], False, "bad_fraction_format", "--sampleTrainingDf"),
    (6, ["--sampleTrainingDf", "1.5", "--trainingModel", "SVM"], False, "fraction_above_one", None),
    (7, ["--trainingModel", "linearregression", "--promptSqlCLI"], False, "unknown_model", None),
    (8, ["train", "--trainingModel", "GBT"], False, "misused_option", "train"),
    (9, ["--sampleTrainingDf", "NaN", "--inputFilePaths", "", "x.csv"], True, None, None),
    (10, ["--trainingModel", "GBT", "--trainingModel", "DecisionTree"], True, None, None),
    (11, ["--sampleTrainingDf", "Infinity", "--predict"], False, "fraction_above_one", None),
    (12, ["--numFolds", "5", "--trainingModel", "GBT"], False, "misused_option", "--numFolds"),
    (13, ["--trainingModel", "GBT ", "--promptSqlCLI"], True, None, None),
    (14, ["--sampleTrainingDf", " 0.2", "--promptSqlCLI"], False, "misused_option", "--sampleTrainingDf"),
    (15, ["--promptSqlCLI", "yes", "--trainingModel", "GBT"], False, "misused_option", "--promptSqlCLI"),
]


@pytest.fixture(scope="module")
def submissions(spark):
    rows = [(i, args) for i, args, *_ in CASES]
    return spark.createDataFrame(rows, "submission_id bigint, args array<string>")


def test_validation(submissions):
    got = {r["submission_id"]: (r["ok"], r["error"], r["option"]) for r in job_argument_validation(submissions).collect()}
    assert got == {i: (ok, err, opt) for i, _, ok, err, opt in CASES}


def test_resolution(submissions):
    got = {r["submission_id"]: r for r in job_argument_resolution(submissions).collect()}
    assert set(got) == {i for i, _, ok, *_ in CASES if ok}
    d = got[1]
    assert (d.input_paths, d.family, d.fraction, d.sample_all, d.metrics_path, d.prompt_sql, d.predict_paths, d.predictions_path) == (
        ["*.csv"], "LinearRegression", 0.0, True, None, False, None, "Predicted")
    assert got[2].prompt_sql is False
    assert got[3].family == "GBT" and got[3].fraction == 0.5 and got[3].sample_all is False
    assert math.isnan(got[9].fraction) and got[9].sample_all is True and got[9].input_paths == ["", "x.csv"]
    assert got[10].family == "DecisionTree"
    assert got[13].family == "GBT" and got[13].prompt_sql is True


# A plain-Python statement of the same rules, for checking every submitted vector.
_OPTIONS_ALL = {"--inputFilePaths", "--predict"}
_OPTIONS_ONE = {"--trainingModel", "--sampleTrainingDf", "--saveOutputMeasures", "--predictedDfPath"}
_FAMILIES = {"LinearRegression", "DecisionTree", "RandomForest", "GBT"}
_JVM_DOUBLE = r"^[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*$"


def _python_rules(args):
    import re

    settings = {"family": "LinearRegression", "fraction": 0.0}
    if len(args) <= 1:
        return None, None, settings
    joined = " ".join(args)
    pieces = re.split(r"(?=--)", joined)
    if pieces and pieces[0] == "" and joined.startswith("--"):
        pieces = pieces[1:]
    for piece in pieces:
        words = piece.split(" ")
        while words and words[-1] == "":
            words.pop()
        first = words[0] if words else None
        n = len(words)
        if first in _OPTIONS_ALL:
            continue
        if first in _OPTIONS_ONE and n == 2:
            if first == "--sampleTrainingDf":
                if not re.match(_JVM_DOUBLE, words[1]):
                    return "bad_fraction_format", first, settings
                settings["fraction"] = float(words[1].strip().rstrip("dDfF"))
            if first == "--trainingModel":
                settings["family"] = words[1]
            continue
        if first == "--promptSqlCLI" and n == 1:
            continue
        return "misused_option", first, settings
    f = settings["fraction"]
    if f == f and f > 1:
        return "fraction_above_one", None, settings
    if settings["family"] not in _FAMILIES:
        return "unknown_model", None, settings
    return None, None, settings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_submission_matches_plain_rules(spark, data_dir, folder):
    import os

    subs = spark.read.parquet(os.path.join(data_dir, folder, "job_submissions.parquet"))
    got = {r["submission_id"]: (r["error"], r["option"]) for r in job_argument_validation(subs).collect()}
    resolved = {r["submission_id"]: r for r in job_argument_resolution(subs).collect()}
    for sid, args in subs.select("submission_id", "args").collect():
        error, option, settings = _python_rules(list(args))
        assert got[sid] == (error, option), (sid, args)
        if error is None:
            r = resolved[sid]
            assert r["family"] == settings["family"]
            f = settings["fraction"]
            assert (math.isnan(r["fraction"]) and f != f) or r["fraction"] == f
