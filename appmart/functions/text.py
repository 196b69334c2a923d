"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


OUTER_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators (including no-break space; tabs stay)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, OUTER_SPACES, "")


def short_label(title: Column | str, length: int) -> Column:
    """Display label: the title before its first colon, cut to ``length`` code points, untrimmed."""
    title = F.col(title) if isinstance(title, str) else title
    return F.substring(F.substring_index(title, ":", 1), 1, length)


def words(text: Column | str) -> Column:
    """The words of a text in order: runs of letters and combining marks of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def distinct_words(text: Column | str) -> Column:
    """The different words of a text (see :func:`words`), sorted."""
    return F.array_sort(F.array_distinct(words(text)))
