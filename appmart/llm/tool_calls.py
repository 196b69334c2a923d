"""Tool calls of chat transcripts, linked to their results and put in order.

Calls and results meet by conversation and identifier in one hash join. A call
may use results of other calls; its level is one more than the highest level
of these, so sorting by level (then turn) runs every call after those it
needs. Arguments are validated against the JSON schema of their tool, and each
call is written as one line of canonical JSON for training.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.llm.storage import stored

_TYPES = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, int | float) and not isinstance(v, bool),
    "integer": lambda v: (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer()),
}

# Schema keywords that are checked, and those that only describe.
KEYWORDS = frozenset(
    "type enum minimum maximum minLength items properties required additionalProperties".split()
    + "$schema title description default examples".split()
)


def schema_errors(value: object, schema: dict, path: str = "$") -> list[str]:
    """What breaks a JSON schema: types, enumerations, bounds, required and unknown properties, and items."""
    kinds = schema.get("type")
    if kinds is not None:
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if not any(_TYPES[k](value) for k in kinds):
            return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not one of the values allowed")
    if _TYPES["number"](value):
        if value < schema.get("minimum", value):
            errors.append(f"{path}: below the minimum")
        if value > schema.get("maximum", value):
            errors.append(f"{path}: above the maximum")
    if isinstance(value, str) and len(value) < schema.get("minLength", 0):
        errors.append(f"{path}: too short")
    if isinstance(value, list) and "items" in schema:
        for k, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{k}]")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, item in value.items():
            if name in known:
                errors += schema_errors(item, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{name}: unknown")
    return errors


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no spare white space and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _finite(text: str) -> float:
    """A number with a fraction or exponent; one beyond the range of doubles is refused."""
    number = float(text)
    return number if math.isfinite(number) else _refuse(text)


def write_message(call: dict, schemas: dict[str, dict]) -> tuple[list[str], str]:
    """Errors in a call's arguments, and the call with its result as canonical JSON.

    Arguments that can't be read, also because they are nested too deeply, are written as the text they are.
    """
    message = {"id": call["call_id"], "result": call["content"]}
    if call["status"] == "orphan":
        return [], canonical_json(message)
    message["name"] = call["name"]
    try:
        arguments = json.loads(call["arguments"] or "", parse_constant=_refuse, parse_float=_finite)
        schema = schemas.get(call["name"])
        errors = ["unknown tool"] if schema is None else schema_errors(arguments, schema)
        return errors, canonical_json(message | {"arguments": arguments})
    except RecursionError:
        error = "$: nested too deeply"
    except ValueError:
        error = "$: not JSON"
    return [error], canonical_json(message | {"arguments": call["arguments"]})


def unknown_keywords(schema: dict) -> set[str]:
    """Keywords in a schema, or in those inside it, that :func:`schema_errors` doesn't check."""
    inner = [*schema.get("properties", {}).values(), *(s for k in ("items", "additionalProperties") if isinstance(s := schema.get(k), dict))]
    return (set(schema) - KEYWORDS).union(*map(unknown_keywords, inner))


def _levels(calls: DataFrame) -> DataFrame:
    """Level of every call; NULL for calls in a cycle and those that need one. Takes one round for each level."""
    needs = stored(
        calls.select("conv_id", "call_id", F.explode("needs").alias("needed"))
        .join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"])
        .distinct()
    )
    open_calls = needs.select("conv_id", "call_id").distinct()
    placed = stored(
        calls.select("conv_id", "call_id").join(open_calls, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0))
    )
    newest, level = placed, 0
    while not needs.isEmpty():
        done = newest.select("conv_id", F.col("call_id").alias("needed"))
        left = stored(needs.join(done, ["conv_id", "needed"], "left_anti"))
        level += 1
        newest = stored(
            needs.select("conv_id", "call_id")
            .distinct()
            .join(left.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "left_anti")
            .withColumn("level", F.lit(level))
        )
        if newest.isEmpty():
            break
        placed, needs = placed.unionByName(newest), left
    return placed


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link calls to results, order and validate them, and write them as JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON text) and ``needs`` (identifiers of the calls whose results it
    uses); ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``content``;
    ``schemas`` gives the schema of each tool's arguments. Other columns are
    not read. Rows without a conversation or identifier are left out; where an
    identifier repeats, the first turn counts, and needed identifiers that no
    call has are ignored.

    Returns one row per identifier: ``conv_id``, ``call_id``, ``turn``,
    ``level`` (NULL in a cycle), ``status`` (``answered``, ``unanswered`` or
    ``orphan`` for a result without a call), ``errors`` and ``message``. Very
    long or deeply nested arguments are allowed; what can't be read is an
    error of its call. Empty tables give an empty result. A schema with
    keywords that aren't checked is refused.
    """
    if unchecked := set().union(*map(unknown_keywords, schemas.values())):
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unchecked))}")
    key = ["conv_id", "call_id"]
    first_call = (
        calls.where("conv_id is not null and call_id is not null")
        .groupBy(*key)
        .agg(F.min(F.struct("turn", "name", "arguments", "needs")).alias("call"))
        .select(*key, "call.*")
    )
    first_call = stored(first_call)
    first_result = (
        results.where("conv_id is not null and call_id is not null")
        .groupBy(*key)
        .agg(F.min(F.struct("turn", "content")).alias("result"))
        .select(*key, F.col("result.turn").alias("result_turn"), "result.content", F.lit(True).alias("has_result"))
    )
    linked = (
        first_call.withColumn("has_call", F.lit(True))
        .join(first_result, key, "full")
        .join(_levels(first_call), key, "left")
        .select(
            *key,
            F.coalesce("turn", "result_turn").cast("long").alias("turn"),
            F.col("level").cast("int").alias("level"),
            F.when(F.col("has_call").isNull(), "orphan")
            .when(F.col("has_result").isNull(), "unanswered")
            .otherwise("answered")
            .alias("status"),
            "name",
            "arguments",
            "content",
        )
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [write_message(row, schemas) for row in batch.to_pylist()]
            errors, messages = [m[0] for m in made], [m[1] for m in made]
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(errors, pa.list_(pa.string())), pa.array(messages, pa.string())],
                [*key, "turn", "level", "status", "errors", "message"],
            )

    kinds = dict(linked.dtypes)
    return linked.mapInArrow(
        write,
        f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, turn long, level int, status string, "
        "errors array<string>, message string",
    )
