"""Strict string parsers. Each returns null unless the input exactly matches the expected format.

Spark's built-in casts are more lenient: they accept exponents, partial dates and trailing text.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import fixed_width

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
TEXT_TYPES = ("string", "char", "varchar")


def try_parse_digits(text: Column, sql_type: str) -> Column:
    """Parse unsigned ASCII digits as the given integer type, returning null on overflow."""
    return F.when(text.rlike(r"^\d+\z"), text.try_cast(sql_type))


def is_plain_number(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional sign and at most one decimal point."""
    return text.rlike(r"^[+-]?(?=\.?\d)\d*+(\.\d*+)?\z")


def try_parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if the rounded value overflows the type."""
    # The regex rejects most out-of-range numbers, which is far cheaper than a failed cast.
    fits_precision = text.rlike(
        rf"^[+-]?(?=\.?\d)0*+\d{{0,{precision - scale}}}(\.\d*+)?\z"
    )
    return F.when(fits_precision, text.try_cast(f"decimal({precision},{scale})"))


def normalize_decimal_comma(text: Column) -> Column:
    """Convert decimal-comma notation to decimal-point notation, e.g. `1.204,50` to `1204.50`."""
    return F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def try_parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def try_parse_time_of_day(text: Column) -> Column:
    """Parse a valid `HH:mm:ss` time as an interval since midnight."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).cast("int") for start in (1, 4, 7)
    )
    elapsed = (hours * 3600 + minutes * 60 + seconds).cast("interval second")
    return F.when(text.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"), elapsed)


def try_parse_day_first_timestamp(text: Column) -> Column:
    """Parse a valid `dd/MM/yyyy HH:mm` timestamp as `timestamp_ntz`."""
    pattern = r"^(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d)\z"
    iso_text = F.regexp_replace(text, pattern, "$3-$2-$1 $4")
    return F.when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))


def base_type(sql_type: str) -> str:
    """Return the SQL type name without its parameters, e.g. `char` for `char(20)`."""
    return sql_type.partition("(")[0].strip().lower()


def try_convert(text: Column, sql_type: str) -> Column:
    """Convert text to `sql_type`. Whitespace around numbers is trimmed; `char` and `varchar` are truncated."""
    type_name = base_type(sql_type)
    type_params = [int(digits) for digits in re.findall(r"\d+", sql_type)]
    if type_name == "string":
        return text
    if type_name == "char":
        return fixed_width(text, *type_params)
    if type_name == "varchar":
        return F.substring(text, 1, *type_params)
    if type_name == "date":
        return try_parse_date(text)
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    if type_name in INTEGER_TYPES:
        return F.when(trimmed.rlike(r"^[+-]?\d+\z"), trimmed.try_cast(type_name))
    if type_name == "decimal":
        return try_parse_decimal(trimmed, *type_params)
    if type_name == "double":
        return F.when(is_plain_number(trimmed), trimmed.try_cast(type_name))
    raise ValueError(f"Text can't be converted to {sql_type}")


def require_converted(converted: Column, text: Column, expected: str) -> Column:
    """Return `converted`, failing the job if a non-null `text` was converted to null."""
    error = F.raise_error(F.concat(F.lit(f"Not a valid {expected}: "), text))
    return F.when(text.isNotNull(), F.coalesce(converted, error))


def convert(text: Column, sql_type: str) -> Column:
    """Like `try_convert`, but fail the job on invalid input."""
    return require_converted(try_convert(text, sql_type), text, sql_type)
