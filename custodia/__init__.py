"""custodia: brokerage account reporting and supervisory task lists on Spark.

Every job is a function from DataFrames (or a table folder) to a lazy DataFrame.
Heavy work stays inside Spark: joins, aggregations, windows and writes.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "sinks"]
