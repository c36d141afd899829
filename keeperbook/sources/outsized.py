"""Fallback parser for response bodies that Spark's JSON parser rejects.

Spark rejects valid JSON that exceeds its limits on document size, string length, number length or
nesting depth. Such bodies are parsed here and returned as individual instructions within the limits.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The parser's lowest limit is 1,000 digits or nesting levels, so a shorter body cannot hit any.
_MIN_OVERSIZED_LENGTH = 1_000

_MAX_NESTING_DEPTH = 300
_MAX_STRING_LENGTH = 10_000

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)

_FALLBACK_RESULT_SCHEMA = (
    StructType()
    .add("verdict", StringType())
    .add("elements", ArrayType(StringType()))
    .add("long_texts", ArrayType(MapType(StringType(), StringType())))
)


def _parse_number(text: str) -> int | float:
    if len(text) <= 38 and text.lstrip("-").isdigit():
        return int(text)
    return max(min(float(text), sys.float_info.max), -sys.float_info.max)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _parse_json(text: str):
    return json.loads(
        text,
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
    )


def _prune_deep_containers(body: str) -> str:
    """Validate each deeply nested container separately, then replace it with an empty one."""
    stack: list[list[str]] = [[]]
    depth = offset = 0
    for token in _STRING_OR_BRACKET.finditer(body):
        if token[0] in "[{":
            depth += 1
            if depth % _MAX_NESTING_DEPTH == 0 and depth > 0:
                stack[-1].append(body[offset : token.start()])
                stack.append([])
                offset = token.start()
        elif token[0] in "]}":
            if depth % _MAX_NESTING_DEPTH == 0 and depth > 0:
                _parse_json("".join([*stack.pop(), body[offset : token.end()]]))
                stack[-1].append("[]" if token[0] == "]" else "{}")
                offset = token.end()
            depth -= 1
    return "".join([*(chunk for chunks in stack for chunk in chunks), body[offset:]])


def _trim_to_limits(value, path: tuple[str, ...], long_texts: dict[str, str]):
    """Trim a value to the parser limits, keeping its shape. Long strings move to ``long_texts``.

    Arrays are treated as leaves and emptied, because nothing downstream reads their contents.
    """
    if isinstance(value, dict) and len(path) < _MAX_NESTING_DEPTH:
        return {
            key[:_MAX_STRING_LENGTH]: _trim_to_limits(member, (*path, key), long_texts)
            for key, member in value.items()
        }
    if isinstance(value, str) and len(value) > _MAX_STRING_LENGTH:
        if (
            not any("." in key for key in path)
            and (field_path := ".".join(path)).isascii()
        ):
            long_texts[field_path] = value.encode(errors="replace").decode()
        return ""
    return type(value)() if isinstance(value, dict | list) else value


def _validate_body(body: str) -> dict:
    try:
        try:
            parsed = _parse_json(body)
        except RecursionError:
            parsed = _parse_json(_prune_deep_containers(body))
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return {"verdict": "not_json"}
    if "errors" in parsed:
        return {"verdict": "errors"}
    for key in ("data", "solana", "instructions"):
        parsed = parsed.get(key) if isinstance(parsed, dict) else None
    if not isinstance(parsed, list):
        return {"verdict": "no_instructions"}
    long_texts = [{} for _ in parsed]
    elements = [
        json.dumps(_trim_to_limits(element, (), texts))
        for element, texts in zip(parsed, long_texts)
    ]
    return {"verdict": "accepted", "elements": elements, "long_texts": long_texts}


def revalidate_oversized_body(rejected_body: Column) -> Column:
    """Return the ``verdict`` for a rejected body, or null if it is null or too short to hit a limit.

    An accepted result also includes the ``elements`` as JSON and, for each element, its
    ``long_texts`` keyed by field path.
    """

    @F.arrow_udf(_FALLBACK_RESULT_SCHEMA)
    def validate_bodies(bodies: pa.Array) -> pa.Array:
        results = [body and _validate_body(body) for body in bodies.to_pylist()]
        return pa.array(results, to_arrow_type(_FALLBACK_RESULT_SCHEMA))

    return validate_bodies(
        F.when(F.octet_length(rejected_body) >= _MIN_OVERSIZED_LENGTH, rejected_body)
    )
