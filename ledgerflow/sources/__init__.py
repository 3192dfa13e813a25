"""Readers and writers: Parquet tables with declared schemas, JDBC, delimited
text, workbooks, snapshots and partitioned sinks."""
