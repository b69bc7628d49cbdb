"""demandkit: demand and capacity time-series analytics on Spark.

The package cleans raw usage feeds, keeps a current table of the capacity feed,
derives calendar, lag, rolling and spike features per series, scores submitted
forecasts, and runs rolling-origin backtests of naive, ARIMA, boosted-tree and
recurrent-network forecasters over every series at once.

Every public operator takes and returns a ``pyspark.sql.DataFrame`` (or a
``Column``), so jobs compose with ``DataFrame.transform`` and Catalyst plans
the whole chain.
"""

__version__ = "0.1.0"
