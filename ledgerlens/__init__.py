"""Revenue-concentration analytics on invoice lines, built on Spark DataFrames.

The package ingests delivered invoice files (CSV or workbooks), validates and
cleans the lines, stores them as a Parquet table, profiles that table, ranks
products by revenue with individual and cumulative shares, splits them into
Pareto segments and publishes detail and summary datasets.  Every operator is a
plain ``DataFrame -> DataFrame`` function so that steps compose with
``DataFrame.transform`` and run as one Catalyst plan.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
