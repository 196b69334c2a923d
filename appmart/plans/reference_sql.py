"""Reference SQL of the jobs, for DuckDB over the raw tables registered as views.

Each statement states independently what a job returns; the tests run it on
DuckDB and compare with the Spark result. Shared parts (the clean tables)
are spliced into the statements that read them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Formatter

# Placeholders for a parsed time, and the text column that each parses.
TIME_COLUMNS = {"review_time": '"at"', "reply_time": "repliedAt"}
SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    """Statement text without its leading comment lines."""
    return "\n".join(line for line in _read(name).splitlines() if not line.startswith("--"))


def review_time(column: str) -> str:
    return _body("review_time").format(col=column)


@cache
def statement(name: str) -> str:
    """The reference SQL of job ``name``; each ``{other}`` placeholder splices in statement ``other``."""
    text = _body(name)
    needed = {}
    for _, field, _, _ in Formatter().parse(text):
        if field and field not in needed:
            needed[field] = review_time(TIME_COLUMNS[field]) if field in TIME_COLUMNS else statement(field)
    # Every file is a template: literal braces in the SQL are written doubled.
    return text.format(**needed)


def available() -> list[str]:
    shared = {"review_time", "landing_catalog"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in shared)
