"""Column expressions shared by the operators.

Each function takes and returns a ``Column`` and is built from Spark's
built-in expressions, so it stays inside whole-stage code generation.
"""

from appmart.functions.numbers import (
    installs_digits,
    installs_strict,
    number_or_null,
    price_from_text,
    round2,
    round_int_half_even,
)
from appmart.functions.text import short_label, trim_spaces
from appmart.functions.time import (
    calendar_columns,
    date_key,
    iso_timestamp_text,
    ntz_literal,
    parse_review_time,
)

__all__ = [
    "calendar_columns",
    "date_key",
    "installs_digits",
    "installs_strict",
    "iso_timestamp_text",
    "ntz_literal",
    "number_or_null",
    "parse_review_time",
    "price_from_text",
    "round2",
    "round_int_half_even",
    "short_label",
    "trim_spaces",
]
