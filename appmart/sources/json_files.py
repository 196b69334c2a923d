"""JSON array and JSON Lines files.

Spark writes JSON Lines natively. A JSON array per file is built on the
executors: rows are dealt evenly over partitions of bounded size, and each
partition's objects are joined into one array text, which becomes one file.
Dealing looks at no key, so copies of one record spread like any other rows,
and a task that is run again gets the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def write_json_array_files(
    df: DataFrame,
    path: str,
    order_by: list[str],
    records_per_file: int = 2000,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as files that each hold one JSON array of objects; NULLs are written as null.

    Rows are dealt over ``ceil(n / records_per_file)`` files; inside a file the
    objects follow ``order_by``. ``mode="overwrite"`` replaces earlier output at ``path``.
    """
    n_files = max(1, -(-df.count() // records_per_file))

    # A local function travels to the Python workers by value, with no package import there.
    def join_objects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        objects = [text for frame in frames for text in frame["_json"]]
        if objects:
            yield pd.DataFrame({"value": ["[" + ",\n".join(objects) + "]"]})

    (
        df.repartition(n_files)
        .sortWithinPartitions(*order_by)
        .select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_WRITE_OPTIONS).alias("_json"))
        .mapInPandas(join_objects, "value STRING")
        .write.mode(mode)
        .option("compression", "none")
        .text(path)
    )


def read_json_array_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files that each hold one JSON array; one row per element, with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .json(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line, NULLs written as null; ``mode="overwrite"`` replaces earlier output."""
    df.write.mode(mode).options(**JSON_WRITE_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with a declared schema; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
