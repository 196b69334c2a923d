"""Keep one row per key by an explicit order.

``row_number() == 1`` over a key lets Spark plan a partial group limit on
the map side: every task keeps only its best row per key before the
shuffle, so a key holding a large share of all rows does not reach one
task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str | Column], order: list[Column | str]) -> DataFrame:
    """The first row of each key group under ``order`` (NULL keys form one group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_top_n(df: DataFrame, keys: list[str | Column], order: list[Column | str], n: int,
               rank_column: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key group under ``order``, with their 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= n)
