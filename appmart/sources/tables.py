"""The raw input tables of the workload, stored as one Parquet file or folder per table.

* ``app_records``    one catalogue record per scrape file position
* ``review_records`` one parsed line of a scraped review file
* ``review_lines``   raw text lines of later review batches
* ``review_pages``   one review fetch of one app, with its list of reviews
* ``search_hits``    ranked catalogue search results
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("app_records", "review_records", "review_lines", "review_pages", "search_hits")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(data_dir: str, name: str) -> str:
    """A pattern for the table's path: file streams take a single file only by pattern."""
    return f"{data_dir.rstrip('/')}/{name}.[p]arquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
