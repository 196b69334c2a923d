"""Column expressions on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from appmart.functions import (
    calendar_columns,
    installs_digits,
    installs_strict,
    iso_timestamp_text,
    number_or_null,
    parse_review_time,
    price_from_text,
    round2,
    round_int_half_even,
    short_label,
    trim_spaces,
)
from appmart.sources.review_lines import malformed_lines


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_installs_strict_and_digits(spark):
    values = ["1,000,000+", "500", "10M+", "1000.0", "", None, "-5"]
    assert _one_column(spark, values, installs_strict) == [1000000, 500, 0, 0, 0, 0, -5]
    assert _one_column(spark, values, installs_digits) == [1000000, 500, 10, 10000, None, None, 5]


def test_price_from_text(spark):
    values = ["$4.99", "4,99 €", "-2.5", "Free", "1.2.3", None, "0", "2.99", "."]
    assert _one_column(spark, values, price_from_text) == [4.99, 499.0, 2.5, 0.0, 0.0, 0.0, 0.0, 2.99, 0.0]


def test_number_or_null_rejects_nan_and_suffixes(spark):
    values = ["4", "4.0", " 3 ", "1.2e3", "NaN", "Infinity", "1d", "five", "", None, "3000000000"]
    got = _one_column(spark, values, number_or_null)
    assert got == [4.0, 4.0, 3.0, 1200.0, None, None, None, None, None, None, 3.0e9]


def test_round_int_half_even(spark):
    values = [4.0, 4.6, 4.5, 3.5, None, 3.0e9]
    assert _one_column(spark, values, round_int_half_even, "double") == [4, 5, 4, 4, None, None]


def test_round2_halves_to_even_on_scaled_value(spark):
    values = [33 / 8, 49 / 40, 51 / 40, 10 / 3]
    assert _one_column(spark, values, round2, "double") == [4.12, 1.23, 1.27, 3.33]


def test_parse_review_time_forms(spark):
    want = dt.datetime(2025, 1, 15, 10, 30, 0)
    values = [
        "2025-01-15T10:30:00.987",
        "2025-01-15T10:30:00-05:00",
        "2025-01-15 10:30:00Z",
        '{"$date": 1736937000000}',
        '{"$date":1736937000000}',
        "1736937000000000000",
        "not a date",
        "",
        None,
        "2025-02-30T10:00:00",
        "123456789012345",
    ]
    got = _one_column(spark, values, parse_review_time)
    assert got[:6] == [want] * 6
    assert got[6:] == [None] * 5


def test_iso_timestamp_text(spark):
    values = [dt.datetime(2025, 1, 15, 10, 30), dt.datetime(2025, 1, 15, 10, 30, 0, 250), None]
    got = _one_column(spark, values, iso_timestamp_text, "timestamp_ntz")
    assert got == ["2025-01-15T10:30:00", "2025-01-15T10:30:00.000250", None]


def test_trim_spaces_keeps_tabs(spark):
    values = ["  a b  ", " x ", "\tx\t", "   ", None]
    assert _one_column(spark, values, trim_spaces) == ["a b", "x", "\tx\t", "", None]


def test_short_label(spark):
    values = ["Jot: quick memos", "A very long title", ":x", None, "Émoji 😀 title: more"]
    got = _one_column(spark, values, lambda c: short_label(c, 12))
    assert got == ["Jot", "A very long ", "", None, "Émoji 😀 titl"]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 19),)], "d date")
    row = df.select(*calendar_columns(F.col("d"))).first()
    assert (row.date_key, row.quarter, row.day_of_week, row.is_weekend) == (20250119, 1, 7, True)
    assert (row.month_name, row.day_name, row.year_month) == ("January", "Sunday", "2025-01")


def test_ntz_literal_ignores_process_and_session_zones(spark):
    import os
    import time

    from appmart.functions import ntz_literal

    wall = dt.datetime(2025, 1, 15, 10, 30, 0, 250)
    old_tz, old_session = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.range(1).select(ntz_literal(wall).alias("a"), ntz_literal("2025-01-15T10:30:00").alias("b")).first()
    finally:
        if old_tz is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = old_tz
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", old_session)
    assert row.a == wall and row.b == dt.datetime(2025, 1, 15, 10, 30)


def test_nanoseconds_are_cut_and_numbers_beyond_doubles_are_missing(spark):
    row = spark.sql("select '1736937000999999999' as t, '1e999' as n, repeat('9', 400) as p").select(
        parse_review_time("t").cast("string").alias("t"), number_or_null("n").alias("n"), price_from_text("p").alias("p")
    ).first()
    assert (row.t, row.n, row.p) == ("2025-01-15 10:30:00", None, 0.0)


def test_only_lines_of_one_json_object_are_accepted(spark):
    lines = ['{"id":"a"}', ' {"id": "b", "x": [1, {"y": 2}]} ', "{}", '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}]',
             '{"a":1},{"b":2}', "[1]", "null", '{"a":', "text", " "]
    table = spark.createDataFrame(
        [("f", None, k, line) for k, line in enumerate(lines)], "source_file string, file_time timestamp_ntz, line_no long, line string"
    )
    assert sorted(r.line_no for r in malformed_lines(table).collect()) == list(range(3, 11))
