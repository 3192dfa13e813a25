"""ledgerflow: loyalty points, click statistics, citation analysis and related
table jobs, written on the Spark DataFrame, SQL and Structured Streaming APIs.

Every job takes DataFrames (or a folder of Parquet tables) plus plain
parameters and returns lazy DataFrames; the caller decides where to write.
"""

__version__ = "0.1.0"
