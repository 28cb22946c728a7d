"""docframe: batch and streaming jobs over facility-site and spacewalk records on Spark.

The package is a set of plain functions over DataFrames and Columns that compose with
``DataFrame.transform``. Everything runs as Spark SQL expressions, joins, aggregations
and Structured Streaming queries; Python code only builds plans.
"""

__all__ = ["schemas", "functions", "operators", "sources", "plans", "streaming"]
