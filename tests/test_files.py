"""CSV round trips and batch files of unknown layout (contents made up for the test)."""

import datetime as dt

from appmart.operators.landing import ReviewLanding
from appmart.sources.batch_files import conform_to_schema, resolve_column_aliases
from appmart.sources.csv_files import read_csv, write_csv

T = dt.datetime(2025, 3, 1)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [("a", 'He said "hi", then left\nnext line', "  padded  "), ("b", "", None)]
    df = spark.createDataFrame(rows, "k string, text string, other string")
    write_csv(df, str(tmp_path / "out"))
    back = sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect()))
    # Padding, quotes, commas and newlines survive; empty text reads back as NULL.
    assert back == [rows[0], ("b", None, None)]


def test_column_aliases_follow_priority(spark):
    both = spark.createDataFrame([("r1", "4", "2")], "id string, rating string, stars string")
    assert resolve_column_aliases(both).columns == ["reviewId", "score", "stars"]
    has_score = spark.createDataFrame([("r1", "4", "2")], "reviewId string, score string, rating string")
    assert resolve_column_aliases(has_score).columns == ["reviewId", "score", "rating"]
    conformed = conform_to_schema(resolve_column_aliases(both), ["reviewId", "score", "content"])
    assert conformed.first().asDict() == {"reviewId": "r1", "score": "4", "content": None}


def test_batch_files_land_once(spark, tmp_path):
    jsonl = tmp_path / "b2.jsonl"
    jsonl.write_text('{"id": "r3", "stars": 5, "author": "x", "appId": "app.a", "created_at": "2025-01-01T00:00:00"}\n'
                     "\n"
                     '{"id": "r4", "stars": 2, "appId": "app.b"}\n')
    csv = tmp_path / "b3.csv"
    csv.write_text('review_id,rating,text,application_id\nr5,4,"a, ""quoted""\nline",app.a\n')
    landing = ReviewLanding(spark, str(tmp_path / "landing"))
    landing.land_batch_file(str(jsonl), T)
    landing.land_batch_file(str(csv), T)
    landing.land_batch_file(str(jsonl), T)
    rows = {r.reviewId: r for r in landing.table().collect()}
    assert set(rows) == {"r3", "r4", "r5"}
    assert (rows["r3"].score, rows["r3"].userName, rows["r3"].app_id) == ("5", "x", "app.a")
    assert rows["r5"].content == 'a, "quoted"\nline' and rows["r5"]._source_file == "b3.csv"
