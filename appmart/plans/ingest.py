"""Ingest jobs: search results, catalogue metadata files and review page exports.

Every run writes its files to a new folder and records it as the current
output of that export, so a rerun replaces what readers see without
deleting the files of earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from appmart.operators import clean as clean_ops
from appmart.operators import ingest as ops
from appmart.plans.common import inputs
from appmart.session import workspace
from appmart.sources import store
from appmart.sources.json_files import (
    read_json_array_files,
    read_json_lines,
    write_json_array_files,
    write_json_lines,
)

INGEST = "ingest"
APP_FILE_SCHEMA = (
    "source_file STRING, record_no BIGINT, appId STRING, title STRING, developer STRING, score STRING, "
    "ratings STRING, installs STRING, genre STRING, price STRING, description STRING, updated STRING, "
    "version STRING"
)
REVIEW_FILE_SCHEMA = (
    "app_id STRING, reviewId STRING, userName STRING, score STRING, content STRING, thumbsUpCount STRING, "
    "at STRING, replyContent STRING, repliedAt STRING, page_id BIGINT, pos INT"
)
REVIEW_FILE_COLUMNS = [
    "page_id", "pos", "app_id", "reviewId", "userName", "score", "content", "thumbsUpCount", "at",
    "replyContent", "repliedAt",
]


def _export(spark: SparkSession, data_dir: str, name: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then record it as the current output ``name``; returns its path.

    If ``write`` fails, the earlier output stays current.
    """
    parent = workspace(spark, data_dir, INGEST, name)
    path = store.new_part_path(parent, "run")
    write(path)
    store.adopt_part(spark, parent, path, replace=True)
    return path


def _export_json_array(spark: SparkSession, data_dir: str, name: str, records: DataFrame) -> str:
    return _export(spark, data_dir, name,
                   lambda path: write_json_array_files(records, path, ["source_file", "record_no"]))


def _export_json_lines(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> str:
    return _export(spark, data_dir, name, lambda path: write_json_lines(rows, path))


def search_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct app ids among the top 20 hits of every search of every term."""
    (hits,) = inputs(spark, data_dir, "search_hits")
    return ops.search_app_ids(hits)


def _metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    (app_records,) = inputs(spark, data_dir, "app_records")
    return ops.app_metadata(app_records)


def app_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project catalogue records to the metadata fields and write them as JSON array files."""
    metadata = _metadata(spark, data_dir)
    _export_json_array(spark, data_dir, "app_metadata_json", metadata)
    return metadata


def export_apps_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metadata records as JSON array files and return them read back with an all-text schema."""
    path = _export_json_array(spark, data_dir, "apps_json_array", _metadata(spark, data_dir))
    return read_json_array_files(spark, path, APP_FILE_SCHEMA)


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    (pages,) = inputs(spark, data_dir, "review_pages")
    return ops.flatten_review_pages(pages)


def flatten_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review of every fetched page, with its position and the page it came from."""
    return _flat(spark, data_dir)


def newest_reviews_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest distinct reviews of each app, each in its latest fetched version."""
    return ops.newest_reviews_per_app(_flat(spark, data_dir), 50)


def nested_timestamps_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review pages with every nested review time rewritten as ISO-8601 text."""
    (pages,) = inputs(spark, data_dir, "review_pages")
    return ops.nested_timestamps_to_iso(pages)


def export_reviews_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flattened review pages as JSON Lines review files and return them read back as text."""
    path = _export_json_lines(spark, data_dir, "reviews_jsonl", ops.review_export_rows(_flat(spark, data_dir)))
    return read_json_lines(spark, path, REVIEW_FILE_SCHEMA).select(*REVIEW_FILE_COLUMNS)


def ingest_found_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For apps found by the searches: write their latest catalogue records and newest 50 reviews as raw files."""
    hits, app_records, pages = inputs(spark, data_dir, "search_hits", "app_records", "review_pages")
    found = ops.search_app_ids(hits).select("app_id")
    records = ops.app_metadata(clean_ops.latest_run(app_records))
    found_records = records.join(found.withColumnRenamed("app_id", "appId"), "appId", "left_semi")
    _export_json_array(spark, data_dir, "found_apps_json",
                       found_records.select("source_file", "record_no", *ops.METADATA_FIELDS))
    reviews = ops.newest_reviews_per_app(ops.flatten_review_pages(pages), 50).join(found, "app_id", "left_semi")
    written = reviews.select(
        "app_id", "reviewId", "rank", "userName", "score", "content", "thumbsUpCount",
        ops.iso_timestamp_text("at").alias("at"), ops.iso_timestamp_text("fetched_at").alias("fetched_at"),
    )
    _export_json_lines(spark, data_dir, "found_reviews_jsonl", written)
    return reviews
