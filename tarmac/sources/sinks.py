"""Writers for scored flights and metrics, and a shared work folder.

Both writers fail when the target exists (Spark's ``errorifexists`` mode), so
an earlier result is never overwritten. Predictions are written as a folder of
CSV part files with a header, one part per task, never through one task.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tarmac.operators.metrics import METRIC_LINE_NAMES, METRIC_NAMES
from tarmac.schema import DEP_HOUR, DEP_MIN, FLIGHT_COLUMNS, PREDICTION

PREDICTIONS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS]
    + [
        T.StructField(DEP_HOUR, T.IntegerType(), True),
        T.StructField(DEP_MIN, T.IntegerType(), True),
        T.StructField(PREDICTION, T.DoubleType(), True),
    ]
)

_CSV_OPTIONS = {
    "header": "true",
    # Keep leading and trailing spaces of text fields as they are.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_predictions_csv(scored: DataFrame, path: str) -> None:
    """Writes scored rows as a CSV folder with a header; fails if ``path`` exists."""
    scored.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a predictions folder back with its fixed 32-column schema."""
    return spark.read.schema(PREDICTIONS_SCHEMA).options(**_CSV_OPTIONS).csv(path)


def metric_lines(metrics: DataFrame) -> DataFrame:
    """The five ``name = value`` lines of a one-row metrics frame, in file order.

    Values are written so they read back as the same double; undefined is NaN.
    """
    texts = [
        F.concat(F.lit(f"{label} = "), F.coalesce(F.col(name).cast("string"), F.lit("NaN")))
        for label, name in zip(METRIC_LINE_NAMES, METRIC_NAMES)
    ]
    return metrics.select(F.posexplode(F.array(*texts)).alias("pos", "value"))


def write_metrics_text(metrics: DataFrame, path: str) -> None:
    """Writes the five metric lines as one text file in a single part; fails if ``path`` exists."""
    lines = metric_lines(metrics).orderBy("pos").select("value")
    lines.coalesce(1).write.mode("errorifexists").text(path)


def read_metrics_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads a metrics file back: position 1-5, name, value and the whole line."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("_order"), F.col("value").alias("line")
    )
    parts = F.split(F.col("line"), " = ", 2)
    # A five-line file is one partition; its line order is the id order.
    return lines.select(
        F.row_number().over(Window.orderBy("_order")).cast("int").alias("position"),
        parts[0].alias("name"),
        parts[1].try_cast("double").alias("value"),
        "line",
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the context's checkpoint folder or ``spark.checkpoint.dir``. Only
    a local-mode session without one gets a fresh local temporary folder, set as
    its checkpoint folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="tarmac-")
    sc.setCheckpointDir(base)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for job outputs under the session's checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
