"""Incremental maintenance: high-water-mark deltas, schema sync and upserts by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appmart.functions.time import ntz_literal
from appmart.operators.dedup import keep_first


def sync_schema(target: DataFrame, schema: StructType) -> DataFrame:
    """``target`` in the column set and types of ``schema``: new columns NULL, removed ones dropped.

    A value that its column's new type can't hold becomes NULL.
    """
    present = set(target.columns)
    return target.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Delta rows replace target rows with the same key; other target rows stay."""
    kept = sync_schema(target, delta.schema).join(delta.select(key), key, "left_anti")
    return kept.unionByName(delta)


def high_water_delta(source: DataFrame, high_water, column: str = "_loaded_at") -> DataFrame:
    """Source rows strictly above the high-water mark (all rows when the mark is None)."""
    if high_water is None:
        return source
    return source.where(F.col(column) > ntz_literal(high_water))


def latest_version_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key."""
    return keep_first(rows, [key], [F.desc(c) for c in order])
