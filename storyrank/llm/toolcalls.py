"""Link tool calls in conversations to their results, and write them as training messages.

Calls and results meet by their identifier.  A call may build on the result of another one;
following those references by doubling steps gives every call its place in a topological
order, however long the chains and however large a conversation.  Arguments are checked
against the tool's JSON Schema, and each call is written as canonical JSON.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from fractions import Fraction
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyrank.session import Scratch

NUMBER = (int, float)
TYPES = {"string": str, "object": dict, "array": list, "number": NUMBER, "integer": int, "boolean": bool, "null": type(None)}
ID = ["conv_id", "call_id"]
#: Schema keywords that only describe.
NOTES = {"$schema", "$id", "$comment", "$defs", "definitions", "title", "description", "default", "examples", "format",
         "deprecated", "readOnly", "writeOnly"}
#: Keywords that ``first_problem`` follows into values or other schemas.
NESTED = {"type", "enum", "const", "$ref", "allOf", "anyOf", "oneOf", "not", "required", "properties", "additionalProperties", "items"}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, so that equal values are equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def read_json(text: str) -> object:
    """``text`` as JSON; NaN, infinities and repeated keys are errors."""
    def unique(pairs: list[tuple[str, object]]) -> dict:
        if len(found := dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return found

    def constant(name: str) -> None:
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=unique, parse_constant=constant)


def has_type(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def comparable(value: object) -> str:
    """Equal for values that JSON Schema takes as equal, such as 1 and 1.0."""
    def whole(v: object) -> object:
        if isinstance(v, dict):
            return {k: whole(x) for k, x in v.items()}
        if isinstance(v, list):
            return [whole(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() else v

    return canonical(whole(value))


def matches(pattern: str, text: str) -> bool:
    """Whether ``pattern`` occurs in ``text``; ``$`` is the very end, as in JavaScript."""
    pattern = re.sub(r"(\\.|\[(?:\\.|[^\]\\])*\])|\$", lambda m: m[1] or r"\Z", pattern, flags=re.DOTALL)
    return re.search(pattern, text, re.ASCII) is not None


def exact(number: float) -> Fraction:
    return Fraction(str(number))


#: Limits: the type of value they hold for, the test, and what is wrong otherwise.
LIMITS: dict[str, tuple[str, Callable, str]] = {
    "minimum": ("number", lambda v, x: v >= x, "is less than"),
    "maximum": ("number", lambda v, x: v <= x, "is more than"),
    "exclusiveMinimum": ("number", lambda v, x: v > x, "is not more than"),
    "exclusiveMaximum": ("number", lambda v, x: v < x, "is not less than"),
    "multipleOf": ("number", lambda v, x: exact(v) % exact(x) == 0, "is not a multiple of"),
    "minLength": ("string", lambda v, x: len(v) >= x, "is shorter than"),
    "maxLength": ("string", lambda v, x: len(v) <= x, "is longer than"),
    "pattern": ("string", lambda v, x: matches(x, v), "does not match"),
    "minItems": ("array", lambda v, x: len(v) >= x, "has fewer items than"),
    "maxItems": ("array", lambda v, x: len(v) <= x, "has more items than"),
    "uniqueItems": ("array", lambda v, x: not x or len(set(map(comparable, v))) == len(v), "repeats an item, uniqueItems is"),
    "minProperties": ("object", lambda v, x: len(v) >= x, "has fewer names than"),
    "maxProperties": ("object", lambda v, x: len(v) <= x, "has more names than"),
}


def referred(root: object, ref: str) -> object:
    """The part of the schema ``root`` that ``ref`` (such as ``#/$defs/city``) points to."""
    if ref != "#" and not ref.startswith("#/"):
        raise ValueError(f"$ref {ref} is not supported")
    for step in unquote(ref).split("/")[1:]:
        step = step.replace("~1", "/").replace("~0", "~")
        root = root[int(step)] if isinstance(root, list) else root[step]
    return root


def first_problem(schema: dict | bool, value: object, path: str = "arguments", root: dict | bool | None = None) -> str | None:
    """Where ``value`` first breaks ``schema``, a part of ``root``.

    A keyword that isn't known here is an error, as the value can't be called valid then.
    """
    root = schema if root is None else root
    if isinstance(schema, bool):
        return None if schema else f"{path} is not allowed"
    if unknown := sorted(schema.keys() - NOTES - NESTED - LIMITS.keys()):
        raise ValueError(f"{unknown[0]} is not supported")

    def problem_in(part: dict | bool, inner: object = value, at: str = path) -> str | None:
        return first_problem(part, inner, at, root)

    if "type" in schema:
        kinds = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        if not any([has_type(value, k) for k in kinds]):
            return f"{path} is not of type {' or '.join(kinds)}"
    for allowed in (schema.get("enum"), [schema["const"]] if "const" in schema else None):
        if allowed is not None and comparable(value) not in map(comparable, allowed):
            return f"{path} is not one of the allowed values"
    for name, (kind, holds, wrong) in LIMITS.items():
        if name in schema and has_type(value, kind) and not holds(value, schema[name]):
            return f"{path} {wrong} {schema[name]}"
    for part in [*([referred(root, schema["$ref"])] if "$ref" in schema else []), *schema.get("allOf", [])]:
        if problem := problem_in(part):
            return problem
    if "anyOf" in schema and all(problem_in(p) for p in schema["anyOf"]):
        return f"{path} fits none of anyOf"
    if "oneOf" in schema and (fit := [problem_in(p) for p in schema["oneOf"]].count(None)) != 1:
        return f"{path} fits {fit} of oneOf"
    if "not" in schema and problem_in(schema["not"]) is None:
        return f"{path} fits what it must not"
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name} is missing"
        for name, part in sorted(value.items()):
            if name not in known and others is False:
                return f"{path}.{name} is not known"
            if problem := problem_in(known.get(name, others), part, f"{path}.{name}"):
                return problem
    if isinstance(value, list) and "items" in schema:
        for i, part in enumerate(value):
            if problem := problem_in(schema["items"], part, f"{path}[{i}]"):
                return problem
    return None


def written(call_id: str, name: str | None, arguments: str | None, schema: str | None, result: str | None,
            problem: str | None) -> tuple[str | None, str | None]:
    """The problem of a call, if any, and the call with its result as canonical JSON otherwise."""
    if problem or schema is None:
        return problem or "unknown tool", None
    try:
        rules = json.loads(schema)
    except ValueError:
        return "schema is not JSON", None
    try:
        value = read_json(arguments or "")
        message = canonical({"id": call_id, "name": name, "arguments": value, "result": result})
        message.encode()  # escapes can make text that UTF-8 has no bytes for
    except (ValueError, RecursionError):
        return "arguments are not JSON", None
    try:
        problem = first_problem(rules, value)
    except (ArithmeticError, AttributeError, LookupError, RecursionError, TypeError, ValueError, re.error) as e:
        return f"schema can't be used: {type(e).__name__}: {e}", None
    return problem, None if problem else message


def write_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``problem`` and ``message`` to (conv_id, step, turn, call_id, name, arguments, schema, result, fault)."""
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns[3:]), strict=True)
        problems, messages = zip(*(written(*row) for row in rows), strict=True) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(problems, pa.string()), pa.array(messages, pa.string())],
                                         ["conv_id", "step", "turn", "call_id", "problem", "message"])


def steps(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """(conv_id, call_id, step): how many calls each call builds on, one after another.

    ``step`` is null for calls in a circle and for those that build on one.
    ``calls`` (conv_id, call_id, after) holds each call once.  Each turn doubles the
    distance looked back, so a chain of n calls takes log2(n) turns.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("there"))
    state = scratch.table(calls.join(ids, ["conv_id", "after"], "left").select(
        *ID, F.when(F.col("there"), F.col("after")).alias("after"), F.when(F.col("there"), 1).otherwise(0).alias("step")))
    left = state.where("after is not null").count()
    while left:
        back = state.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("further"), F.col("step").alias("more"))
        moved = scratch.table(state.join(back, ["conv_id", "after"], "left").select(
            *ID, F.col("further").alias("after"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")))
        scratch.drop(state)
        state, before = moved, left
        left = state.where("after is not null").count()
        if left == before:
            break  # only circles are left
    return state.select(*ID, F.when(F.col("after").isNull(), F.col("step")).alias("step"))


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """(conv_id, step, turn, call_id, problem, message) for each call, and for each result without one.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON) and ``after``, the call
    of the conversation whose result it uses, or null; ``results`` has conv_id, turn, call_id and
    content; ``tools`` has name and schema.  Ordered by ``step``, then ``turn``, a call comes
    after those it builds on.  ``message`` is the canonical JSON of the call with its result;
    a faulty call has a ``problem`` instead.  Of rows that repeat an identifier the earliest
    counts.  An ``after`` that names no call is ignored.  Rows without conv_id or call_id are
    kept with a problem, each distinct one once.
    """
    scratch = Scratch(calls.sparkSession, "tool-calls")

    def earliest(df: DataFrame, *columns: str) -> DataFrame:
        first: Column = F.min(F.struct("turn", *columns)).alias("first")
        return df.where("conv_id is not null and call_id is not null").groupBy(*ID).agg(first).select(*ID, "first.*")

    once = scratch.table(earliest(calls, "name", "arguments", "after"))
    answers = earliest(results, "content").withColumnRenamed("turn", "answered")
    known = tools.where("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))
    linked = (once.join(steps(once.select(*ID, "after"), scratch), ID).join(answers, ID, "left").join(known, "name", "left"))
    fault = (F.when(F.col("step").isNull(), "builds on itself").when(F.col("answered").isNull(), "no result")
             .when(F.col("answered") < F.col("turn"), "result before the call"))
    columns = ["conv_id", "step", "turn", "call_id", "name", "arguments", "schema", F.col("content").alias("result"), fault.alias("fault")]
    kinds = {f.name: f.dataType.simpleString() for f in calls.schema}
    messages = linked.select(*columns).mapInArrow(
        write_messages, f"conv_id {kinds['conv_id']}, step int, turn {kinds['turn']}, call_id string, problem string, message string")

    def faulty(df: DataFrame, problem: str) -> DataFrame:
        return df.select("conv_id", F.lit(None).cast("int").alias("step"), "turn", "call_id", F.lit(problem).alias("problem"),
                         F.lit(None).cast("string").alias("message"))

    nameless = calls.select("conv_id", "turn", "call_id").unionByName(results.select("conv_id", "turn", "call_id")).where(
        "conv_id is null or call_id is null").distinct()
    orphans = answers.join(once, ID, "left_anti").withColumnRenamed("answered", "turn")
    return messages.unionByName(faulty(orphans, "result without a call")).unionByName(faulty(nameless, "no identifier"))
