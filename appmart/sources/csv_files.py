"""Headed CSV files with quoted text.

Text may hold commas, quotes and newlines, so files are written with quotes
escaped by doubling and read back as multi-line records. Spark's CSV writer
trims white space by default; that is switched off so padded text
round-trips unchanged. An empty field reads back as NULL, whether it was
NULL or empty text; readers re-apply their defaults (empty review text,
``Anonymous``) after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder; ``mode="overwrite"`` replaces earlier output at ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headed CSV; with no schema every column is text (no type guessing)."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
