"""Command-line entry: ``spark-submit -m tarmac`` or ``python -m tarmac`` with the job's options.

Options: --inputFilePaths p..., --trainingModel name, --sampleTrainingDf f,
--saveOutputMeasures dir, --promptSqlCLI, --predict p..., --predictedDfPath dir.
With --promptSqlCLI, each line read from standard input is run as Spark SQL
over the scored validation rows (view ``data``); a line starting with ``:q``
ends the session.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tarmac.plans.job import run_job, settings_from_args
from tarmac.plans.sql import sql_over_scored


def main(argv: list[str]) -> int:
    spark = SparkSession.builder.appName("tarmac").getOrCreate()
    settings = settings_from_args(spark, argv)
    run = run_job(spark, settings)
    run.summary().show(truncate=False)
    if settings.prompt_sql:
        scored = run.validation_view()
        scored.show(20, truncate=False)
        for line in sys.stdin:
            if line.startswith(":q"):
                break
            try:
                sql_over_scored(scored, line.strip()).show(100, truncate=False)
            except Exception as exc:
                print(f"error: {exc}", file=sys.stderr)
    run.release()
    return 0


def run() -> None:
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    run()
