"""Strict JSON parsing using Spark's variant type, which distinguishes `5` from `"5"`."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.convert import (
    INTEGER_TYPES,
    TEXT_TYPES,
    base_type,
    try_convert,
)

BYTE_ORDER_MARK = "\ufeff"
# Parsing uses ten times the input size in executor heap, which is shared by all of the executor's tasks.
_MAX_VARIANT_TEXT_BYTES = 16 << 20


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def parse_strict_json(text: Column) -> Column:
    """Parse exactly one JSON value as a variant, ignoring a leading BOM. Return null if invalid or over parser limits.

    Spark stops reading after the first value. To detect trailing content, the text is wrapped in a
    two-element array whose last element must parse back to a sentinel: the hash of the text.
    """
    body = strip_byte_order_mark(text)
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped.cast("array<variant>")),
        lambda elements: (F.size(elements) == 2)
        & (F.get(elements, 1).try_cast("bigint") == sentinel),
    )
    return F.when(
        F.octet_length(text) <= _MAX_VARIANT_TEXT_BYTES, F.get(F.get(validated, 0), 0)
    )


def json_member(value: Column, key: str) -> Column:
    """Return the variant at a case-sensitive key, or null if the key is missing or the value is not an object."""
    return F.try_variant_get(value, f'$["{key}"]', "variant")


def json_objects(value: Column, keys: list[str]) -> Column:
    """Convert a JSON array to an array of structs with a variant field for each of `keys`.

    Non-object elements become null and keep their position. Returns null if the value is not an array.
    """
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    return F.try_variant_get(value, "$", f"array<struct<{fields_ddl}>>")


def json_scalar(value: Column, sql_type: str) -> Column:
    """Convert a variant to `sql_type`, returning null if its JSON type does not match."""
    variant_type = F.schema_of_variant(value)
    type_name = base_type(sql_type)
    if type_name in TEXT_TYPES or type_name == "date":
        return F.when(
            variant_type == "STRING", try_convert(value.cast("string"), sql_type)
        )
    type_pattern = (
        "^BIGINT" if type_name in INTEGER_TYPES else "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return F.when(variant_type.rlike(type_pattern), value.try_cast(sql_type))


def is_filled(value: Column) -> Column:
    """Check whether a member is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_struct(columns_by_key: Mapping[str, str]) -> Column:
    """Build a struct with JSON keys as field names from a key-to-column mapping."""
    return F.struct(
        *(F.col(column).alias(key) for key, column in columns_by_key.items())
    )


def render_json(value: Column) -> Column:
    """Serialize a value as compact JSON, omitting null fields."""
    return F.to_json(value, {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"})
