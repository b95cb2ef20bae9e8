"""Fallback parser, without size or depth limits, for JSON that Spark's parser rejects.

Spark's parser fails in the same way on malformed input as on very long strings or numbers, very deep nesting and
very large documents, so only this fallback classifies input as invalid. It extracts just the requested fields,
encoding each scalar as a one-letter type tag followed by its text.
"""

import json
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starforge.functions.convert import (
    INTEGER_TYPES,
    TEXT_TYPES,
    base_type,
    try_convert,
)

# Fields to project from each object in an array: None for a scalar, or a nested projection for an array of objects.
Outline = Mapping[str, "Outline | None"]

_STRING = "s"
_INTEGER = "i"
_FRACTION = "f"
_OTHER = "o"
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
# Python's parser is recursive, so containers at every multiple of this depth are validated separately.
_DEPTH_STEP = 200


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _loads(text: str) -> object:
    """Parse JSON, returning numbers as (type tag, text) pairs so that they can be arbitrarily long."""
    return json.loads(
        text,
        parse_int=lambda digits: (_INTEGER, digits),
        parse_float=lambda digits: (_FRACTION, digits),
        parse_constant=_reject_constant,
    )


def _prune_deep_containers(text: str) -> str:
    """Validate deeply nested containers and replace them with empty arrays."""
    stack, depth, cursor = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        char = text[token.start()]
        depth += char in "[{"
        if char in "[{" and depth == _DEPTH_STEP * len(stack):
            stack[-1].append(text[cursor : token.start()])
            stack.append([])
            cursor = token.start()
        elif (
            char in "]}" and len(stack) > 1 and depth == _DEPTH_STEP * (len(stack) - 1)
        ):
            _loads("".join(stack.pop()) + text[cursor : token.end()])
            stack[-1].append("[]")
            cursor = token.end()
        depth -= char in "]}"
    if len(stack) > 1:
        raise ValueError("A container is never closed")
    return "".join(stack[0]) + text[cursor:]


def _parse(text: str) -> object:
    try:
        return _loads(text)
    except RecursionError:
        return _loads(_prune_deep_containers(text))


def _encode_tagged_value(value: object) -> bytes | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = (_STRING, value)
    return "".join(value if isinstance(value, tuple) else _OTHER).encode(
        errors="replace"
    )


def _project_fields(value: object, projection: Outline) -> list | None:
    def project_object(entry: dict) -> dict:
        fields = {key: entry.get(key) for key in projection}
        return {
            key: (
                _project_fields(fields[key], nested)
                if nested
                else _encode_tagged_value(fields[key])
            )
            for key, nested in projection.items()
        }

    return (
        [project_object(entry) if isinstance(entry, dict) else None for entry in value]
        if isinstance(value, list)
        else None
    )


def _projection_arrow_type(projection: Outline) -> pa.DataType:
    return pa.list_(
        pa.struct(
            {
                key: _projection_arrow_type(nested) if nested else pa.string()
                for key, nested in projection.items()
            }
        )
    )


def read_large_json(
    text: Column,
    name: Column,
    projection: Outline | None = None,
    root: str | None = None,
) -> Column:
    """Parse one strict JSON value into a struct, or null if invalid. On out-of-memory, fail the job and report `name`.

    The struct contains the value's `shape` and, for an array, its `length`. With a projection it also contains the
    `objects` of the top-level array, or of the array under the key `root`, in the same layout as `json_objects`.
    """
    fields = {
        "shape": pa.string(),
        "length": pa.int32(),
        **({"objects": _projection_arrow_type(projection)} if projection else {}),
    }
    result_type = pa.struct(fields)

    def parse_document(content: str) -> dict | None:
        try:
            value = _parse(content)
        except ValueError:
            return None
        shape = {list: "array", dict: "object"}.get(type(value), "scalar")
        array = (
            value if root is None else value.get(root) if shape == "object" else None
        )
        length = len(value) if shape == "array" else None
        return {
            "shape": shape,
            "length": length,
            "objects": projection and _project_fields(array, projection),
        }

    @F.arrow_udf(from_arrow_type(result_type))
    def read_batch(texts: pa.Array, names: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row_index in texts.is_valid().to_numpy(zero_copy_only=False).nonzero()[0]:
            try:
                results[row_index] = parse_document(texts[row_index].as_py())
            except MemoryError as error:
                raise RuntimeError(
                    f"{names[row_index]} is too large to be parsed in one task"
                ) from error
        return pa.array(results, result_type)

    return read_batch(text, name.cast("string"))


def tagged_scalar(member: Column, sql_type: str) -> Column:
    """Like `json_scalar`, but for a type-tagged member returned by `read_large_json`."""
    tag = F.substring(member, 1, 1)
    text = F.substr(member, F.lit(2))
    type_name = base_type(sql_type)
    if type_name in TEXT_TYPES or type_name == "date":
        return F.when(tag == _STRING, try_convert(text, sql_type))
    return F.when(
        tag.isin([_INTEGER] if type_name in INTEGER_TYPES else [_INTEGER, _FRACTION]),
        text.try_cast(sql_type),
    )
