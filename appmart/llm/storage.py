"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from appmart.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of ids and numbers that a join may send to every executor: some 40 MB.
BROADCAST_ROWS = 1_000_000


def within_reach(table: DataFrame) -> DataFrame:
    """Mark a stored table of a few numbers per row for broadcast if it is small enough.

    A join of texts with a small table then doesn't shuffle the texts; with a
    larger one Spark shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


# Characters of text that the driver and every task hold at once of a table that all of them need.
LOCAL_CHARS = 4_000_000


def local_blocks(rows: DataFrame, text_column: str) -> Iterator[list[Row]]:
    """All rows of a table in blocks of about ``LOCAL_CHARS`` characters of text, one at a time on the driver."""
    chars = rows.agg(F.sum(F.length(text_column))).first()[0] or 0
    n = 1 + chars // LOCAL_CHARS
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(n)) == k).collect()
        if block:
            yield block
