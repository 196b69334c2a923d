"""Stored tables that jobs both read and replace.

A table that a job both reads and replaces (a history, an incremental fact)
cannot be overwritten in place: Spark would delete the files it is still
reading. Data is therefore written to new folders and a small pointer file
lists the folders that make up the current table; readers follow the
pointer. A new version replaces the list; an appended part extends it, so a
load that only adds rows writes just those rows. Writes are committed by
Spark's file commit protocol before the pointer moves, so a stopped job
leaves the previous state current. Nothing is ever deleted: a pointer is a
numbered file, and a new value is a new number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """No rows with the columns of ``schema``, made without starting Python workers."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Text of the newest numbered file ``path.<n>`` (see :func:`write_text_file`), or None."""
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}.*"))
    numbered = []
    for status in statuses or []:
        suffix = str(status.getPath().getName()).rsplit(".", 1)[-1]
        if suffix.isdigit():
            numbered.append((int(suffix), status.getPath()))
    if not numbered:
        return None
    stream = fs.open(max(numbered, key=lambda item: item[0])[1])
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines) if lines else None
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Record a new value of a small text file without deleting anything.

    Each value is a new file ``path.<n>`` with the next number, written under
    a temporary name and renamed into place; readers take the highest number.
    """
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}.*")) or []
    numbers = [int(str(st.getPath().getName()).rsplit(".", 1)[-1]) for st in statuses
               if str(st.getPath().getName()).rsplit(".", 1)[-1].isdigit()]
    target = jvm.org.apache.hadoop.fs.Path(f"{path}.{max(numbers, default=0) + 1:09d}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}-{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not record {target}")


def publish_folder(spark: SparkSession, written: str, name: str) -> None:
    """Give a folder that this run has written completely its final name, which must be free."""
    fs, source = _fs(spark, written)
    if exists(spark, name) or not fs.rename(source, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)):
        raise RuntimeError(f"could not publish {name}")


def current_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders that make up the current table; empty if nothing was stored yet."""
    text = read_text_file(spark, f"{table_dir}/{POINTER}")
    return [] if not text else [f"{table_dir.rstrip('/')}/{name}" for name in text.split("\n") if name]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current table, or None.

    The newest part gives the columns: one that older parts lack is NULL in
    their rows, and one that the newest part no longer has is dropped.
    """
    parts = current_parts(spark, table_dir)
    if not parts:
        return None
    return spark.read.schema(spark.read.parquet(parts[-1]).schema).parquet(*parts)


def _write_part(df: DataFrame, table_dir: str, label: str) -> str:
    folder = f"{label}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{table_dir}/{folder}")
    return folder


def write_fresh(df: DataFrame, parent: str, label: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> str:
    """Write ``df`` to a new folder below ``parent`` in format ``fmt``, record it as the latest, return its path."""
    spark = df.sparkSession
    folder = f"{label}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(f"{parent}/{folder}")
    write_text_file(spark, f"{parent}/{POINTER}", folder)
    return f"{parent}/{folder}"


def latest_fresh(spark: SparkSession, parent: str) -> str | None:
    """Path of the folder last recorded by :func:`write_fresh`, or None."""
    name = read_text_file(spark, f"{parent}/{POINTER}")
    return None if not name else f"{parent}/{name}"


def write_version(df: DataFrame, table_dir: str, label: str) -> DataFrame:
    """Write ``df`` as the whole new table named ``label``, make it current and return it read back."""
    spark = df.sparkSession
    folder = _write_part(df, table_dir, label)
    write_text_file(spark, f"{table_dir}/{POINTER}", folder)
    return spark.read.parquet(f"{table_dir}/{folder}")


def append_part(df: DataFrame, table_dir: str, label: str) -> DataFrame:
    """Add the rows of ``df`` (with the table's schema) as a new part and return the whole table."""
    spark = df.sparkSession
    names = [p.rsplit("/", 1)[1] for p in current_parts(spark, table_dir)]
    folder = _write_part(df, table_dir, label)
    write_text_file(spark, f"{table_dir}/{POINTER}", "\n".join([*names, folder]))
    return read_current(spark, table_dir)


def adopt_part(spark: SparkSession, table_dir: str, part_dir: str, replace: bool = False) -> None:
    """Make an already written folder below ``table_dir`` a part of the table (or the whole table)."""
    prefix = table_dir.rstrip("/") + "/"
    if not part_dir.startswith(prefix):
        raise ValueError(f"{part_dir} is not below {table_dir}")
    names = [] if replace else [p[len(prefix):] for p in current_parts(spark, table_dir)]
    if part_dir[len(prefix):] in names:
        raise ValueError(f"{part_dir} is already part of the table")
    write_text_file(spark, f"{table_dir}/{POINTER}", "\n".join([*names, part_dir[len(prefix):]]))


def new_part_path(table_dir: str, label: str) -> str:
    """A fresh folder below ``table_dir`` for a part that is not yet in the table."""
    return f"{table_dir}/{label}-{uuid.uuid4().hex[:8]}"
