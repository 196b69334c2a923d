"""Secrets in texts, with credentials linked from their parts.

Assignments of a secret, access identifiers and long hexadecimal strings are
secrets by themselves. A bare random string or an endpoint is only a weak
candidate: either may be harmless alone. An interval join holds the weak
candidates of a document against its access identifiers, and reports a key
within reach of an identifier, and an endpoint within reach of an identifier
that also has a key. Everything is built from SQL functions; all positions
count characters (code points), and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appmart.llm.storage import stored

# Kinds in the order in which spans with one start are listed. The first three are reported by themselves.
KINDS = ("assign", "access", "hex", "key", "endpoint")

PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    # A key may follow "=", as in NAME=value.
    "key": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""",
}
# The value of an assignment has at least so many characters.
LEAST_VALUE = 6

# Characters between the parts of one credential, at most.
REACH = 400

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _found(text: Column, kind: str) -> Column:
    """Spans of all matches of a kind, leftmost first and without overlap.

    Splitting a text at the matches gives the lengths between them, which
    with the matches' own lengths add up to the positions.
    """
    pattern = F.lit(PATTERNS[kind])
    number = F.lit(KINDS.index(kind))
    between = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, 0), F.length)
    if kind == "assign":
        values = F.regexp_extract_all(text, pattern, 2)
        valid = F.transform(values, lambda v: F.length(v) >= LEAST_VALUE)
    else:
        valid = F.transform(sizes, lambda _: F.lit(True))
    steps = F.arrays_zip(between.alias("gap"), sizes.alias("size"), valid.alias("valid"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, item: Column) -> Column:
        begin = done["at"] + item["gap"]
        end = begin + F.coalesce(item["size"], F.lit(0))
        span = F.struct(begin.alias("start"), number.alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(F.coalesce(item["valid"], F.lit(False)), F.concat(done["spans"], F.array(span)))
            .otherwise(done["spans"])
            .alias("spans"),
        )

    spans = F.aggregate(steps, start, step, lambda done: done["spans"])
    # Most texts have no match: the first test spares them the rest.
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(F.array().cast(_SPANS))


def _linked(rows: DataFrame, text: Column, reach: int) -> DataFrame:
    """Weak candidates that belong to an access identifier: ``id``, ``digest`` and their spans."""
    # Few texts name an identifier. Their parts are stored, so that the texts are searched once.
    parts = stored(rows.where(text.contains("AKIA")).select(
        "id", "digest", F.explode(F.concat(*[_found(text, k) for k in ("access", "key", "endpoint")])).alias("span")
    ).select("id", "digest", "span.*").distinct())
    access, key, endpoint = (parts.where(F.col("kind") == KINDS.index(k)) for k in ("access", "key", "endpoint"))

    def near(identifiers: DataFrame, candidates: DataFrame) -> DataFrame:
        """Pairs within reach. Both sides meet in stretches of the text as long as the reach."""
        a = identifiers.select(
            "id",
            "digest",
            F.col("start").alias("a_start"),
            F.col("end").alias("a_end"),
            F.explode(
                F.sequence(F.floor((F.col("start") - reach) / reach), F.floor((F.col("end") + reach) / reach))
            ).alias("stretch"),
        )
        b = candidates.withColumns(
            {"c_id": F.col("id"), "c_digest": F.col("digest"), "c_stretch": F.explode(
                F.sequence(F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)))}
        ).drop("id", "digest")
        return a.join(
            b,
            F.col("id").eqNullSafe(F.col("c_id"))
            & (F.col("digest") == F.col("c_digest"))
            & (F.col("stretch") == F.col("c_stretch"))
            & (F.col("start") <= F.col("a_end") + reach)
            & (F.col("end") >= F.col("a_start") - reach),
        )

    keys = near(access, key)
    complete = keys.select("id", "digest", F.col("a_start").alias("start"), F.col("a_end").alias("end")).distinct()
    columns = ["id", "digest", F.struct("start", "kind", "end").alias("span")]
    return (
        keys.select(*columns)
        .unionByName(near(complete, endpoint).select(*columns))
        .groupBy("id", "digest")
        .agg(F.collect_set("span").alias("linked"))
    )


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", reach: int = REACH) -> DataFrame:
    """Find secrets in every text.

    Returns ``row`` (the input row as a struct, so that its column names
    can't clash), ``found`` (secrets by themselves) and ``spans`` (these and
    the linked parts), both arrays of ``start``, ``kind`` (a position in
    ``KINDS``) and ``end``, sorted by start. A NULL or empty text has none.
    Rows may repeat an id or have none.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).withColumns(
        {"id": F.col("row")[id_column], "digest": F.xxhash64(F.col("row")[text_column])}
    )
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    linked = _linked(rows, text, reach).select(F.col("id").alias("l_id"), F.col("digest").alias("l_digest"), "linked")
    found = rows.withColumn("found", F.array_sort(F.concat(*[_found(text, k) for k in KINDS[:3]])))
    return found.join(
        linked, F.col("id").eqNullSafe(F.col("l_id")) & (F.col("digest") == F.col("l_digest")), "left"
    ).select(
        "row",
        "found",
        F.array_sort(F.concat("found", F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans"),
    )


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def redact_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = "[secret]"
) -> DataFrame:
    """Replace every secret and every linked part by ``mask``; texts without any, and other columns, stay as they are."""
    found = find_secrets(docs, id_column, text_column)
    text = F.col("row")[text_column]
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["upto"] + 1, F.greatest(span["start"] - done["upto"], F.lit(0)))
        # Spans may overlap: one mask stands for all that do.
        return F.struct(
            F.when(span["start"] < done["upto"], done["text"]).otherwise(F.concat(done["text"], gap, F.lit(mask))).alias("text"),
            F.greatest(done["upto"], span["end"]).alias("upto"),
        )

    masked = F.aggregate(
        "spans", start, step, lambda done: F.concat(done["text"], F.substring(text, done["upto"] + 1, F.length(text)))
    )
    clean = F.when(F.size("spans") > 0, masked).otherwise(text)
    return found.select(*[(clean if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns])
