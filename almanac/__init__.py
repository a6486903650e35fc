"""almanac: many-series time-series analytics on Spark.

Operators take and return Spark DataFrames. They profile a fact table, roll
it up into gap-free monthly series, measure trend, seasonality and
stationarity, fit classical and neural forecasting models per series in
parallel, score them on a chronological holdout, and compare series through
shape features, principal components and clustering.

Layout:

* ``sources``   - reading and writing tables (parquet, CSV, JSON, workbooks).
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - named jobs of the form ``job(spark, folder) -> DataFrame``.
* ``streaming`` - incremental jobs on Structured Streaming.
"""

__version__ = "0.1.0"
