"""JSON array and JSON Lines exports read back without loss."""

from appmart.plans import ingest


def test_apps_json_array_round_trip(spark, small):
    written = sorted((tuple(r) for r in ingest.export_apps_json_array(spark, small).collect()), key=repr)
    source = sorted((tuple(r) for r in ingest.app_metadata(spark, small).collect()), key=repr)
    assert written == source and len(written) > 0


def test_reviews_jsonl_round_trip(spark, small):
    back = {(r.page_id, r.pos): r for r in ingest.export_reviews_jsonl(spark, small).collect()}
    flat = ingest.flatten_review_pages(spark, small).collect()
    assert len(back) == len(flat)
    for r in flat:
        b = back[(r.page_id, r.pos)]
        assert b.reviewId == r.reviewId and b.content == r.content
        assert b.score == (None if r.score is None else str(r.score))


def test_json_array_files_hold_one_bounded_array_each(spark, tmp_path):
    import glob
    import json

    from appmart.sources.json_files import read_json_array_files, write_json_array_files

    # Made-up records with quotes, newlines, non-ASCII text and NULLs.
    rows = [(i, f'title "{i}"\nline é 😀' if i % 3 else None) for i in range(1, 50)]
    df = spark.createDataFrame(rows, "record_no bigint, title string")
    out = str(tmp_path / "arrays")
    write_json_array_files(df, out, ["record_no"], records_per_file=7)
    files = sorted(glob.glob(f"{out}/part-*"))
    assert len(files) == 7
    for path in files:
        with open(path, encoding="utf-8") as f:
            items = json.load(f)
        assert isinstance(items, list) and 0 < len(items) <= 14
        assert all("title" in item for item in items)
    back = sorted(map(tuple, read_json_array_files(spark, out, df.schema).collect()))
    assert back == sorted(rows)


def test_nested_timestamps_parse_back(spark, small):
    from pyspark.sql import functions as F

    flat = ingest.flatten_review_pages(spark, small).select("page_id", "pos", "at", "repliedAt")
    texts = ingest.nested_timestamps_to_iso(spark, small).select(
        "page_id", F.posexplode("reviews").alias("p", "r")
    ).select("page_id", (F.col("p") + 1).alias("pos"), F.col("r.at").alias("at_text"),
             F.col("r.repliedAt").alias("replied_text"))
    joined = flat.join(texts, ["page_id", "pos"])
    bad = joined.where(
        ~F.col("at").eqNullSafe(F.col("at_text").cast("timestamp_ntz"))
        | ~F.col("repliedAt").eqNullSafe(F.col("replied_text").cast("timestamp_ntz"))
    )
    assert joined.count() == flat.count() and bad.count() == 0


def test_repeated_keys_spread_over_files(spark, tmp_path):
    import glob
    import json

    from appmart.sources.json_files import write_json_array_files

    # One made-up record repeated 60 times: copies must not all land in one file.
    df = spark.createDataFrame([(1, "same")] * 60, "record_no bigint, title string")
    out = str(tmp_path / "copies")
    write_json_array_files(df, out, ["record_no"], records_per_file=10)
    sizes = []
    for path in glob.glob(f"{out}/part-*"):
        with open(path, encoding="utf-8") as f:
            sizes.append(len(json.load(f)))
    assert sum(sizes) == 60 and max(sizes) < 60


def test_a_failed_export_leaves_the_earlier_output_current(spark, small):
    import pytest

    from appmart.session import workspace
    from appmart.sources import store

    ingest.export_reviews_jsonl(spark, small)
    folder = workspace(spark, small, ingest.INGEST, "reviews_jsonl")
    before = store.latest_fresh(spark, folder)

    def fail(path):
        raise OSError("the disk is full")

    with pytest.raises(OSError):
        ingest._export(spark, small, "reviews_jsonl", fail)
    assert store.latest_fresh(spark, folder) == before
    ingest.export_reviews_jsonl(spark, small)
    assert store.latest_fresh(spark, folder) != before
