"""Helpers shared by the jobs: reading inputs and storing outputs in the workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from appmart.session import configure, workspace
from appmart.sources import store
from appmart.sources.tables import read_table


def inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, name) for name in names]


def store_table(spark: SparkSession, data_dir: str, area: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the new current version of table ``area/name`` and return it read back."""
    return store.write_version(df, workspace(spark, data_dir, area, name), name)


def stored_table(spark: SparkSession, data_dir: str, area: str, name: str) -> DataFrame | None:
    return store.read_current(spark, workspace(spark, data_dir, area, name))
