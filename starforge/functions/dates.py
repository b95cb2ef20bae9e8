"""Column expressions for dates and `timestamp_ntz` values, independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"
MONTH_NAMES = "January February March April May June July August September October November December"


def date_literal(day: date | None) -> Column:
    """Build a literal for any date or None. `F.lit` fails before the year 1000 and leaves None untyped."""
    return F.lit(day and day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight on `day` as a literal that supports Parquet predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def month_label(date_col: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring_index(date_col.cast("string"), "-", 2)


def date_attributes(date_col: Column) -> dict[str, Column]:
    """Return date dimension attributes: full English weekday and month names, and weekday number (Sunday = 1)."""
    return {
        "weekday_name": F.element_at(
            F.split(F.lit(WEEKDAY_NAMES), " "), F.dayofweek(date_col)
        ),
        "month_name": F.element_at(F.split(F.lit(MONTH_NAMES), " "), F.month(date_col)),
        "weekday_number": F.dayofweek(date_col).cast("smallint"),
    }
