"""Numeric parsing and rounding of loosely typed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space. Spark's own cast also accepts NaN, Infinity and a
# trailing d or f; the guard keeps those out.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The same without sign or exponent: what is left of a price after keeping
# only digits and dots.
UNSIGNED_DECIMAL_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    """NULL for a number beyond the range of doubles, which a cast turns into infinity."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def number_or_null(c: Column | str) -> Column:
    """The double a text denotes, NULL when it is NULL, empty, NaN, infinite or not a number."""
    c = _col(c)
    return _finite(F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double")))


def round_int_half_even(x: Column | str) -> Column:
    """Round a double to the nearest 32-bit integer, halves to even; NULL when out of range."""
    return F.rint(_col(x)).try_cast("int")


def round2(x: Column | str) -> Column:
    """Round to two decimals with halves to even on the scaled value: rint(x * 100) / 100."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def installs_strict(c: Column | str) -> Column:
    """Install bucket text to an integer: drop every + and comma; a signed integer remains or it is 0."""
    stripped = F.translate(_col(c), "+,", "")
    return F.coalesce(
        F.when(stripped.rlike(r"^-?[0-9]+$"), stripped.try_cast("long")),
        F.lit(0).cast("long"),
    )


def installs_digits(c: Column | str) -> Column:
    """Install text to the integer of its ASCII digits; NULL when there are none."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def price_from_text(c: Column | str) -> Column:
    """Price text to a number: keep ASCII digits and dots; their decimal value, else 0.0."""
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.coalesce(
        _finite(F.when(kept.rlike(UNSIGNED_DECIMAL_PATTERN), kept.try_cast("double"))),
        F.lit(0.0),
    )
