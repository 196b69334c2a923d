"""Landing of catalogue scrapes and review files.

The landing review table is partitioned by landing job and ``_source_file``.
A file name is landed at most once: a file counts as landed only after its
name and job are recorded in the table's ``_files`` list, which is written
after the data commits. Readers take only recorded jobs, so the partial
output of a stopped job is ignored, and a rerun lands those files again
under a new job. Nothing is overwritten or deleted.

A batch that is delivered again under the same name can replace its earlier
delivery. Its rows lie beside the others, and the list ``_corrections`` names
it. Readers choose whether they see the table with or without corrections.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmart.functions import ntz_literal
from appmart.operators.dedup import keep_first
from appmart.operators.ingest import METADATA_FIELDS, app_metadata
from appmart.sources import store
from appmart.sources.review_lines import malformed_lines, parse_review_lines

log = logging.getLogger(__name__)

REVIEW_TEXT_FIELDS = ["app_id", "reviewId", "userName", "score", "content", "thumbsUpCount", "at"]
LANDING_REVIEW_SCHEMA = (
    "app_id STRING, reviewId STRING, userName STRING, score STRING, content STRING, thumbsUpCount STRING, "
    "at STRING, _loaded_at TIMESTAMP_NTZ, _line_no BIGINT, _source_file STRING"
)
LANDING_REVIEW_COLUMNS = [*REVIEW_TEXT_FIELDS, "_loaded_at", "_source_file", "_line_no"]
LANDED_FILES_SCHEMA = "_source_file STRING, _loaded_at TIMESTAMP_NTZ, _job STRING"
QUARANTINE_SCHEMA = "source_file STRING, file_time TIMESTAMP_NTZ, line_no BIGINT, line STRING, _job STRING"


def base_name(c: str | F.Column) -> F.Column:
    """The text after the last slash of a path."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(c, "/", -1)


def stamp_lineage(records: DataFrame, loaded_at) -> DataFrame:
    """Stamp every row with one load time and the base name of its source file."""
    return records.select(
        "source_file", "line_no", *REVIEW_TEXT_FIELDS,
        ntz_literal(loaded_at).alias("_loaded_at"),
        base_name("source_file").alias("_source_file"),
    )


def catalog_run_rows(app_records: DataFrame, run) -> DataFrame:
    """Landing rows of one catalogue scrape run: metadata as text, load time, source file, position."""
    rows = app_metadata(app_records.where(F.col("scraped_at") == ntz_literal(run)))
    return rows.select(
        *METADATA_FIELDS,
        ntz_literal(run).alias("_loaded_at"),
        F.col("source_file").alias("_source_file"),
        F.col("record_no").alias("_seq"),
    )


# File names that a join may send to every executor: some 50 MB.
BROADCAST_FILES = 500_000


def listed(files: DataFrame) -> DataFrame:
    """Mark a cached list of files for broadcast unless it is very long: the rows of the files then aren't shuffled."""
    return F.broadcast(files) if files.count() <= BROADCAST_FILES else files


class ReviewLanding:
    """The landing review table in ``folder``: data partitioned by file name plus the list of landed files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.data_path = f"{folder}/data"
        self.files_path = f"{folder}/_files"
        self.corrections_path = f"{folder}/_corrections"
        self.quarantine_path = f"{folder}/_quarantine"

    def landed_files(self, corrected: bool = False) -> DataFrame:
        """One row per landed file name: its first delivery, or its latest if ``corrected``."""
        if not store.exists(self.spark, self.files_path):
            return store.empty_table(self.spark, LANDED_FILES_SCHEMA)
        files = self.spark.read.schema(LANDED_FILES_SCHEMA).parquet(self.files_path)
        if not corrected or not store.exists(self.spark, self.corrections_path):
            return files
        later = self.spark.read.schema(LANDED_FILES_SCHEMA).parquet(self.corrections_path)
        return keep_first(files.unionByName(later), ["_source_file"], [F.desc("_loaded_at")])

    def table(self, corrected: bool = False) -> DataFrame:
        """Landed rows of every recorded file, from its latest delivery if ``corrected``."""
        if not store.exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], LANDING_REVIEW_SCHEMA).select(*LANDING_REVIEW_COLUMNS)
        data = self.spark.read.schema(LANDING_REVIEW_SCHEMA + ", _job STRING").parquet(self.data_path)
        recorded = self.landed_files(corrected).select("_source_file", "_job")
        return data.join(recorded, ["_source_file", "_job"], "left_semi").select(*LANDING_REVIEW_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        """Malformed batch lines of recorded landing jobs."""
        if not store.exists(self.spark, self.quarantine_path):
            return None
        lines = self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path)
        return lines.join(self.landed_files().select("_job").distinct(), "_job", "left_semi").drop("_job")

    def _append(self, rows: DataFrame, deliveries: DataFrame, job: str, files_path: str | None = None) -> None:
        """Write the rows of new files under job ``job``, then record the files as landed by it."""
        (
            rows.select(*LANDING_REVIEW_COLUMNS)
            .withColumn("_job", F.lit(job))
            .write.mode("append")
            .partitionBy("_job", "_source_file")
            .parquet(self.data_path)
        )
        deliveries.select("_source_file", "_loaded_at", F.lit(job).alias("_job")).write.mode("append").parquet(
            files_path or self.files_path
        )

    def land_review_files(self, review_records: DataFrame) -> None:
        """Append every review file whose name is not landed yet; the file time is the load time."""
        files = review_records.groupBy(F.col("source_file").alias("_source_file")).agg(
            F.min("file_time").alias("_loaded_at")
        )
        new_files = files.join(self.landed_files().select("_source_file"), "_source_file", "left_anti").cache()
        if new_files.isEmpty():
            new_files.unpersist()
            return
        rows = review_records.join(
            listed(new_files.withColumnRenamed("_source_file", "source_file")), "source_file", "left_semi"
        ).select(
            *REVIEW_TEXT_FIELDS,
            F.col("file_time").alias("_loaded_at"),
            F.col("source_file").alias("_source_file"),
            F.col("line_no").alias("_line_no"),
        )
        self._append(rows, new_files, uuid.uuid4().hex)
        new_files.unpersist()

    def land_batch_file(self, path: str, loaded_at) -> None:
        """Land one batch file by name, unless it is missing or a file of that name was landed before.

        ``.jsonl`` files go through the batch line parser; other files are read
        as CSV and their header names resolved with the same aliases.
        """
        from appmart.sources.batch_files import read_batch_csv, read_batch_lines

        name = path.rstrip("/").rsplit("/", 1)[-1]
        landed = self.landed_files().where(F.col("_source_file") == name)
        if not landed.isEmpty():
            log.warning("Skipped %s: a file of that name is landed already", path)
            return
        if not store.exists(self.spark, path):
            log.warning("Skipped %s: there is no such file", path)
            return
        if name.endswith(".jsonl"):
            self.land_review_batches(read_batch_lines(self.spark, path, loaded_at))
            return
        rows = read_batch_csv(self.spark, path, loaded_at)
        files = self.spark.createDataFrame([(name,)], "_source_file STRING").select(
            "_source_file", ntz_literal(loaded_at).alias("_loaded_at")
        )
        self._append(rows, files, uuid.uuid4().hex)

    def land_review_batches(self, review_lines: DataFrame) -> None:
        """Append batch deliveries whose file name is not landed yet, one delivery per name (the earliest).

        Field names are resolved per delivery; lines that are not JSON objects go
        to the quarantine table instead.
        """
        first_delivery = review_lines.groupBy("source_file").agg(F.min("file_time").alias("file_time"))
        landed = self.landed_files().select(F.col("_source_file").alias("source_file"))
        self._land_deliveries(review_lines, first_delivery.join(landed, "source_file", "left_anti"), self.files_path)

    def correct_review_batches(self, review_lines: DataFrame, review_records: DataFrame) -> None:
        """Land the latest delivery of every landed batch that was delivered again, as its correction.

        A latest delivery without any review withdraws the batch. Names that
        scraped review files have are left alone.
        """
        latest = review_lines.groupBy("source_file").agg(F.max("file_time").alias("file_time"))
        landed = self.landed_files(corrected=True).select(F.col("_source_file").alias("source_file"), "_loaded_at")
        newer = (
            latest.join(landed, "source_file").where("file_time > _loaded_at")
            .join(review_records.select("source_file").distinct(), "source_file", "left_anti")
            .select("source_file", "file_time")
        )
        self._land_deliveries(review_lines, newer, self.corrections_path)

    def _land_deliveries(self, review_lines: DataFrame, deliveries: DataFrame, files_path: str) -> None:
        """Land the batch deliveries named in ``deliveries`` and record them in the list ``files_path``."""
        new = deliveries.cache()
        if new.isEmpty():
            new.unpersist()
            return
        lines = review_lines.join(listed(new), ["source_file", "file_time"], "left_semi")
        job = uuid.uuid4().hex
        malformed_lines(lines).withColumn("_job", F.lit(job)).write.mode("append").partitionBy("_job").parquet(
            self.quarantine_path
        )
        rows = parse_review_lines(lines).select(
            *REVIEW_TEXT_FIELDS,
            F.col("file_time").alias("_loaded_at"),
            F.col("source_file").alias("_source_file"),
            F.col("line_no").alias("_line_no"),
        )
        self._append(rows, new.select(F.col("source_file").alias("_source_file"),
                                      F.col("file_time").alias("_loaded_at")), job, files_path)
        new.unpersist()
