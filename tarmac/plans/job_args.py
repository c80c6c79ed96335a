"""Validation and resolution of the training job's command-line arguments.

The job reads its options from an argument vector:

* ``--inputFilePaths p...`` and ``--predict p...`` take all following words;
* ``--trainingModel``, ``--sampleTrainingDf``, ``--saveOutputMeasures`` and
  ``--predictedDfPath`` take exactly one word; ``--promptSqlCLI`` takes none.

A vector with at most one element is ignored and defaults apply. Otherwise the
elements are joined with single spaces, cut before every ``--``, and each
piece is split on single spaces with trailing empty words dropped; the first
word names the option. The first piece that fails decides the error; later
options override earlier ones. After parsing, a fraction above 1 is an error,
then a model name that is not one of the four families.

Submissions are a table, so the rules run as Spark array expressions over it
(no per-row Python).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.models import FAMILIES

# Option names of the job.
OPT_INPUT = "--inputFilePaths"
OPT_MODEL = "--trainingModel"
OPT_SAMPLE = "--sampleTrainingDf"
OPT_METRICS = "--saveOutputMeasures"
OPT_PROMPT = "--promptSqlCLI"
OPT_PREDICT = "--predict"
OPT_PREDICTED_PATH = "--predictedDfPath"

# Defaults of the job's settings.
DEFAULT_INPUT_PATHS = ["*.csv"]
DEFAULT_FAMILY = "LinearRegression"
DEFAULT_PREDICTIONS_PATH = "Predicted"

# Decimal text as a JVM double parser accepts it: sign, digits, point, exponent,
# d/f suffix, NaN, Infinity, surrounded by optional control or space characters.
FRACTION_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*$"
)


_PIECES_TYPE = "array<struct<first:string,words:array<string>,error:string>>"


def _words(piece: Column) -> Column:
    """Words of a piece split on single spaces, trailing empty words dropped."""
    trimmed = F.regexp_replace(piece, " +$", "")
    return F.when((trimmed == F.lit("")) & (piece != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def _piece_error(words: Column) -> Column:
    first = F.try_element_at(words, F.lit(1))
    n = F.size(words)
    one_word = (n == 2)
    valid = (
        F.when(first.isin(OPT_INPUT, OPT_PREDICT), F.lit(True))
        .when(first.isin(OPT_MODEL, OPT_SAMPLE, OPT_METRICS, OPT_PREDICTED_PATH), one_word)
        .when(first == F.lit(OPT_PROMPT), n == 1)
        .otherwise(F.lit(False))
    )
    bad_fraction = (first == F.lit(OPT_SAMPLE)) & one_word & ~F.try_element_at(words, F.lit(2)).rlike(FRACTION_PATTERN)
    return F.when(~valid, F.lit("misused_option")).when(bad_fraction, F.lit("bad_fraction_format"))


def parsed_pieces(submissions: DataFrame) -> DataFrame:
    """submission_id, whether the vector is parsed, and its pieces with words and error."""
    pieces = F.split(F.array_join(F.col("args"), " "), "(?=--)")
    info = F.transform(
        pieces,
        lambda p: F.struct(
            F.try_element_at(_words(p), F.lit(1)).alias("first"),
            _words(p).alias("words"),
            _piece_error(_words(p)).alias("error"),
        ),
    )
    parsed = F.size(F.col("args")) > 1
    return submissions.select(
        "submission_id",
        parsed.alias("parsed"),
        F.when(parsed, info).otherwise(F.array().cast(_PIECES_TYPE)).alias("pieces"),
    )


def _last(option: str) -> Column:
    """The last piece naming ``option``, or null."""
    matches = F.filter(F.col("pieces"), lambda x: x["first"] == F.lit(option))
    return F.try_element_at(matches, F.lit(-1))


def _value(option: str) -> Column:
    return F.try_element_at(_last(option)["words"], F.lit(2))


def _rest(option: str) -> Column:
    piece = _last(option)
    return F.when(piece.isNotNull(), F.slice(piece["words"], 2, F.size(piece["words"])))


def resolved_settings(submissions: DataFrame) -> DataFrame:
    """Every submission with its parse error (if any) and its effective settings."""
    pieces = parsed_pieces(submissions)
    first_error = F.try_element_at(F.filter(F.col("pieces"), lambda x: x["error"].isNotNull()), F.lit(1))
    fraction = F.coalesce(_value(OPT_SAMPLE).try_cast("double"), F.lit(0.0))
    family = F.coalesce(_value(OPT_MODEL), F.lit(DEFAULT_FAMILY))
    above_one = ~F.isnan(fraction) & (fraction > F.lit(1.0))
    known = family.isin(*FAMILIES.keys())
    error = (
        F.when(first_error.isNotNull(), first_error["error"])
        .when(above_one, F.lit("fraction_above_one"))
        .when(~known, F.lit("unknown_model"))
    )
    return pieces.select(
        "submission_id",
        error.alias("error"),
        F.when(first_error.isNotNull(), first_error["first"]).alias("option"),
        F.coalesce(_rest(OPT_INPUT), F.array(*[F.lit(p) for p in DEFAULT_INPUT_PATHS])).alias("input_paths"),
        family.alias("family"),
        fraction.alias("fraction"),
        (F.isnan(fraction) | (fraction <= F.lit(0.0))).alias("sample_all"),
        _value(OPT_METRICS).alias("metrics_path"),
        F.exists(F.col("pieces"), lambda x: x["first"] == F.lit(OPT_PROMPT)).alias("prompt_sql"),
        _rest(OPT_PREDICT).alias("predict_paths"),
        F.coalesce(_value(OPT_PREDICTED_PATH), F.lit(DEFAULT_PREDICTIONS_PATH)).alias("predictions_path"),
    )


def job_argument_validation(submissions: DataFrame) -> DataFrame:
    """Per submission: ok, the first error the job would raise, and the failing option."""
    s = resolved_settings(submissions)
    return s.select("submission_id", F.col("error").isNull().alias("ok"), "error", "option")


def job_argument_resolution(submissions: DataFrame) -> DataFrame:
    """Effective run settings of every submission that the job would accept."""
    s = resolved_settings(submissions).where(F.col("error").isNull())
    return s.select(
        "submission_id",
        "input_paths",
        "family",
        "fraction",
        "sample_all",
        "metrics_path",
        "prompt_sql",
        "predict_paths",
        "predictions_path",
    )
