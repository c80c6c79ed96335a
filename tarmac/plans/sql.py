"""Spark SQL over scored validation rows.

The scored rows are registered as a temporary view (``data`` by default) and
any statement runs against it through ``spark.sql``, so grouping, joins,
windows and set operations come from Spark SQL itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_VIEW = "data"

# A per-origin view of the scored rows, as a typical first question.
ORIGIN_SUMMARY_SQL = """
SELECT Origin,
       COUNT(*) AS rows,
       AVG(ArrDelay) AS mean_arr_delay,
       AVG(prediction) AS mean_prediction,
       AVG(ABS(ArrDelay - prediction)) AS mae
FROM data
GROUP BY Origin
"""


def sql_over_scored(scored: DataFrame, statement: str, view: str = DEFAULT_VIEW) -> DataFrame:
    """Registers ``scored`` as ``view`` and returns the result of ``statement``."""
    scored.createOrReplaceTempView(view)
    return scored.sparkSession.sql(statement)
