"""Parsing for the room sensor log format.

Each line has seven unquoted, semicolon-delimited fields: device number, date, time, temperature (Fahrenheit),
humidity (%), CO2 (ppm) and dew point (Fahrenheit). Numbers use a decimal comma, as in `1.204,00`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.convert import (
    normalize_decimal_comma,
    try_parse_date,
    try_parse_decimal,
    try_parse_digits,
    try_parse_time_of_day,
)
from starforge.operators.ordering import last_per_group
from starforge.operators.rows import first_matching_reason, with_computed
from starforge.sources.files import split_delimited

MEASURES = ("temperature", "humidity", "co2", "dew_point")
FIELDS = ("device_number", "reading_date", "reading_time", *MEASURES)
RAW_FIELDS = tuple(f"raw_{name}" for name in FIELDS)

# Decimal scale and precision per measure. The typed table holds CO2 up to 999.99; analyses need a wider range.
SCALE = 2
TABLE_PRECISION = {"temperature": 4, "humidity": 4, "co2": 5, "dew_point": 4}
ANALYSIS_PRECISION = {**TABLE_PRECISION, "co2": 6}


def measure_columns(precision: Mapping[str, int]) -> dict[str, str]:
    return {name: f"decimal({digits},{SCALE})" for name, digits in precision.items()}


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Split `line_text` into the seven unparsed `RAW_FIELDS`; all are null unless there are exactly seven."""
    return split_delimited(lines_df, RAW_FIELDS, ";")


def normalize_decimal_separator(measure: str) -> Column:
    """Convert a raw measure from decimal-comma to decimal-point notation."""
    return normalize_decimal_comma(F.trim(f"raw_{measure}"))


def convert_fields(raw_df: DataFrame, precision: Mapping[str, int]) -> DataFrame:
    """Parse the device number, date and measures listed in `precision`. Invalid values become null.

    `reason` holds the rejection reason: 'line', 'device_number' or 'reading_date'. Measures never reject a line.
    """
    required_columns = {
        "device_number": try_parse_digits(F.trim("raw_device_number"), "int"),
        "reading_date": try_parse_date(F.trim("raw_reading_date")),
    }
    reason = first_matching_reason(
        {
            "line": F.isnull("raw_device_number"),
            **{name: F.isnull(name) for name in required_columns},
        }
    )
    measures = {
        name: try_parse_decimal(normalize_decimal_separator(name), digits, SCALE)
        for name, digits in precision.items()
    }
    return with_computed(raw_df, required_columns).withColumns(
        {**measures, "reason": reason}
    )


def parse_readings(lines_df: DataFrame) -> DataFrame:
    """Parse every line into typed fields and a `read_at` timestamp. Invalid lines get a rejection `reason`."""
    typed_df = convert_fields(split_fields(lines_df), ANALYSIS_PRECISION)
    read_at = F.col("reading_date").cast("timestamp_ntz") + try_parse_time_of_day(
        F.trim("raw_reading_time")
    )
    reason = F.coalesce("reason", F.when(F.isnull("read_at"), "reading_time"))
    return (
        with_computed(typed_df, {"read_at": read_at})
        .withColumn("reason", reason)
        .drop(*RAW_FIELDS)
    )


def get_valid_readings(lines_df: DataFrame) -> DataFrame:
    """Return all valid readings, including re-sent duplicates."""
    valid_df = parse_readings(lines_df).filter(F.isnull("reason"))
    return valid_df.select("device_number", "read_at", "file_id", "line_no", *MEASURES)


def get_deduplicated_readings(lines_df: DataFrame) -> DataFrame:
    """Deduplicate readings by device and timestamp, keeping the last one sent."""
    return last_per_group(
        get_valid_readings(lines_df),
        ["read_at", "device_number"],
        ["file_id", "line_no"],
    )
