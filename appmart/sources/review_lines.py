"""Review batch lines with drifting field names.

Later review batches arrive as JSON Lines whose field names differ from file
to file. A delivery is one ``(source_file, file_time)``. Its field set is the
union of the keys of its parsed lines; each canonical review field that the
set lacks is fed by the first alias the set holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical review fields and their aliases in priority order.
FIELD_ALIASES = {
    "reviewId": ["review_id", "id"],
    "score": ["rating", "stars"],
    "content": ["review_text", "text", "body"],
    "thumbsUpCount": ["thumbs_up_count", "helpful"],
    "at": ["review_date", "created_at", "date"],
    "userName": ["user_name", "author"],
    "app_id": ["appId", "application_id"],
}
CANONICAL_FIELDS = list(FIELD_ALIASES)
DELIVERY = ["source_file", "file_time"]


def _parsed(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest into a map of field name to JSON value text.

    Spark's parser stops after the first JSON value and ignores what follows.
    So the line is parsed as the first element of an array that ends with a
    marker: text after the object breaks the array or moves the marker.
    """
    parsed = F.from_json(F.concat(F.lit("["), "line", F.lit(',{"_end":"1"}]')), "array<map<string,string>>")
    first = F.try_element_at(parsed, F.lit(1))
    complete = (F.size(parsed) == 2) & (F.try_element_at(F.try_element_at(parsed, F.lit(2)), F.lit("_end")) == "1")
    return lines.where(~F.col("line").rlike(r"^\s*$")).withColumn("_fields", F.when(complete, first))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object, for the quarantine table."""
    return _parsed(lines).where(F.col("_fields").isNull()).select(
        "source_file", "file_time", "line_no", "line"
    )


def _source_field(fields: Column, canonical: str) -> Column:
    """The field feeding ``canonical``: itself when present, else the first alias present."""
    expr = F.when(F.array_contains(fields, canonical), F.lit(canonical))
    for alias in FIELD_ALIASES[canonical]:
        expr = expr.when(F.array_contains(fields, alias), F.lit(alias))
    return expr


def delivery_field_sources(parsed: DataFrame) -> DataFrame:
    """Per delivery with parsed lines: its field set and the source field of every canonical field."""
    keys = (
        parsed.where(F.col("_fields").isNotNull())
        .select(*DELIVERY, F.explode_outer(F.map_keys("_fields")).alias("_key"))
        .groupBy(*DELIVERY)
        .agg(F.array_sort(F.collect_set("_key")).alias("field_set"))
    )
    return keys.select(
        *DELIVERY,
        "field_set",
        *[_source_field(F.col("field_set"), c).alias(f"_src_{c}") for c in CANONICAL_FIELDS],
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Canonical review fields of every line that is a JSON object.

    Values are the JSON text of each field: strings unquoted, numbers and
    booleans as text, objects and arrays as JSON text, null as NULL.
    """
    parsed = _parsed(lines).where(F.col("_fields").isNotNull())
    sources = delivery_field_sources(parsed).drop("field_set")
    joined = parsed.join(sources, DELIVERY, "inner")
    return joined.select(
        "source_file",
        "file_time",
        "line_no",
        *[F.try_element_at("_fields", F.col(f"_src_{c}")).alias(c) for c in
          ["reviewId", "app_id", "score", "content", "thumbsUpCount", "at", "userName"]],
    )


def resolve_batch_aliases(lines: DataFrame) -> DataFrame:
    """Per delivery and canonical field: the source field, whether it was renamed, and the unused field count."""
    sources = delivery_field_sources(_parsed(lines))
    chosen = F.array_compact(F.array(*[F.col(f"_src_{c}") for c in CANONICAL_FIELDS]))
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("canonical"), F.col(f"_src_{c}").alias("source_field"))
            for c in CANONICAL_FIELDS
        ]
    )
    return sources.select(
        *DELIVERY,
        F.inline(pairs),
        F.size(F.array_except("field_set", chosen)).cast("long").alias("n_extra"),
    ).select(
        *DELIVERY,
        "canonical",
        "source_field",
        (F.col("source_field").isNotNull() & (F.col("source_field") != F.col("canonical"))).alias("renamed"),
        "n_extra",
    )
