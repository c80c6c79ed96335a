"""tarmac: flight arrival-delay prediction on Spark.

Loads flight records, cleans them, derives clock features, trains and tunes
linear, decision-tree, random-forest and gradient-boosted regressors with
``pyspark.ml``, reports hold-out metrics, scores new flights in batch or as a
stream, and exposes the scored rows to Spark SQL. Every step is a function
from DataFrames to DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
