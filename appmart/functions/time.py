"""Timestamp parsing, formatting and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time with T or a space, optional fraction and optional zone. The
# zone is dropped without shifting, so the wall time is kept.
ISO_DATETIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, independent of every time zone setting.

    ``value`` is a ``datetime`` (its wall time is used; any zone is dropped),
    a date-time text, or None. A Python datetime given to ``lit`` would be read
    in the local zone of the Python process, so it is passed as text instead.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def _from_epoch_seconds(seconds: Column) -> Column:
    """Wall-clock timestamp without zone for whole seconds since the epoch, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))


def parse_review_time(c: Column | str) -> Column:
    """Parse a review time text into TIMESTAMP_NTZ truncated to whole seconds.

    Accepted forms: ISO date-time (T or space, optional fraction, optional Z
    or +hh:mm/-hh:mm which is ignored), ``{"$date": epoch_millis}`` and a text
    of 16 or more ASCII digits holding epoch nanoseconds. Anything else is NULL.
    """
    c = _col(c)
    # Under the match guard below, one replacement leaves exactly "date time".
    iso = F.regexp_replace(c, ISO_DATETIME_PATTERN, "$1 $2").try_cast("timestamp_ntz")
    millis = F.get_json_object(c, "$['$date']")
    millis_ts = F.when(
        c.startswith("{") & millis.rlike(r"^-?[0-9]+$"),
        _from_epoch_seconds(F.floor(millis.try_cast("long") / F.lit(1000))),
    )
    nanos_ts = F.when(
        c.rlike(r"^[0-9]{16,}$"),
        _from_epoch_seconds(F.call_function("div", c.try_cast("long"), F.lit(1000000000))),
    )
    return F.when(c.rlike(ISO_DATETIME_PATTERN), iso).otherwise(F.coalesce(millis_ts, nanos_ts))


def iso_timestamp_text(ts: Column | str) -> Column:
    """ISO-8601 text of a timestamp: seconds always, six fraction digits only when non-zero."""
    ts = _col(ts)
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


def date_key(d: Column | str) -> Column:
    """Integer YYYYMMDD key of a date or timestamp."""
    d = F.to_date(_col(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column | str) -> list[Column]:
    """Calendar attributes of a date: key, year, month, quarter, ISO weekday, weekend flag, names, YYYY-MM."""
    d = _col(d)
    weekday = (F.weekday(d) + 1).cast("int")
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        weekday.alias("day_of_week"),
        F.when(weekday >= 6, F.lit(True)).otherwise(F.lit(False)).alias("is_weekend"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    ]
