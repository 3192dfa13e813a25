"""Delimited-text readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_tagged_tsv(spark: SparkSession, path: str, schema: str, tag: str = "city",
                    as_column: str = "cityname") -> DataFrame:
    """Tab-separated files without header under ``<path>/<tag>=<value>/``; the
    folder value becomes column ``as_column`` (placed after the file columns)."""
    df = spark.read.schema(f"{schema}, {tag} string").option("sep", "\t").option("header", False).csv(path)
    return df.withColumnRenamed(tag, as_column)


def write_tagged_tsv(df: DataFrame, path: str, tag_column: str, tag: str = "city") -> None:
    """Write ``df`` as tab-separated text, one folder ``<tag>=<value>`` per value of ``tag_column``."""
    (df.withColumnRenamed(tag_column, tag).write.mode("overwrite").partitionBy(tag)
     .option("sep", "\t").option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


DICTIONARY_SCHEMA = "id bigint, purpose string, trigger string, event_name string, mark_type string"
LAYOUT_SCHEMA = "idx bigint, event_name string"


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The tracking-code dictionary from city-tagged tab-separated files."""
    return read_tagged_tsv(spark, path, DICTIONARY_SCHEMA).select(
        "id", "purpose", "trigger", "cityname", "event_name", "mark_type")


def load_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Report layouts (idx, event_name) from city-tagged tab-separated files."""
    return read_tagged_tsv(spark, path, LAYOUT_SCHEMA).select("idx", "cityname", "event_name")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (or folder of them) as one row per line, column ``value``."""
    return spark.read.text(path)
