"""Incremental updates to hourly metrics and each device's latest reading from sensor log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.ordering import last_per_group
from starforge.plans.sensors.ingest import QUARANTINE_SENSOR
from starforge.plans.sensors.readings import (
    ANALYSIS_PRECISION,
    get_valid_readings,
    measure_columns,
    parse_readings,
)
from starforge.sources import statements
from starforge.sources.shop import SENSOR_LINES
from starforge.sources.table import Table
from starforge.sources.warehouse import Draft, Warehouse
from starforge.streaming.inbox import Inbox, apply_batches

_READING_COLUMNS = {
    "device_number": "int",
    "read_at": "timestamp_ntz",
    **measure_columns(ANALYSIS_PRECISION),
}
_AVERAGED_MEASURES = ("temperature", "co2")

STAGE_READINGS = Table("stage_readings", {**_READING_COLUMNS, "reading_date": "date"})
DISTINCT_READINGS = Table(
    "distinct_readings", STAGE_READINGS.columns, day="reading_date"
)
QUARANTINE_READINGS = Table("quarantine_readings", QUARANTINE_SENSOR.columns)
SENSOR_HOURS = Table(
    "sensor_hours",
    {
        "hour_start": "timestamp_ntz",
        "device_number": "int",
        "reading_count": "bigint",
        **{f"{name}_sum": "decimal(28,2)" for name in _AVERAGED_MEASURES},
        **{f"{name}_count": "bigint" for name in _AVERAGED_MEASURES},
    },
    primary_key=("hour_start", "device_number"),
    day="date(hour_start)",
)
SENSOR_LATEST = Table(
    "sensor_latest",
    {**_READING_COLUMNS, "file_id": "bigint", "line_no": "int"},
    primary_key=("device_number",),
)


def _aggregate_readings_by_hour(readings: DataFrame) -> DataFrame:
    day_start = F.col("read_at").cast("date").cast("timestamp_ntz")
    hour_start = day_start + F.hour("read_at").cast("interval hour")
    return readings.groupBy(hour_start.alias("hour_start"), "device_number").agg(
        F.count("*").alias("reading_count"),
        *(F.sum(name).alias(f"{name}_sum") for name in _AVERAGED_MEASURES),
        *(F.count(name).alias(f"{name}_count") for name in _AVERAGED_MEASURES),
    )


def _combine_hourly_aggregates(rows: DataFrame) -> DataFrame:
    keys = SENSOR_HOURS.primary_key
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in SENSOR_HOURS.columns if name not in keys)
    )


def update_hourly_figures(inbox: Inbox, warehouse: Warehouse) -> None:
    """Merge incoming readings into the hourly aggregates, deduplicating across all files and batches.

    The aggregates and previously seen readings are partitioned by day, so a batch touches only its own partitions.
    Lines that can't be parsed as readings are quarantined.
    """

    def merge_batch(draft: Draft, parsed_df: DataFrame) -> None:
        draft.append_or_quarantine(STAGE_READINGS, QUARANTINE_READINGS, parsed_df)
        incoming_df = draft.read(STAGE_READINGS)
        existing_df = draft.read(
            DISTINCT_READINGS,
            statements.get_partition_days(DISTINCT_READINGS, incoming_df),
        )
        new_df = draft.append(
            DISTINCT_READINGS, incoming_df.distinct().subtract(existing_df)
        )
        statements.merge_via_staging(
            draft,
            SENSOR_HOURS,
            _aggregate_readings_by_hour(new_df),
            _combine_hourly_aggregates,
        )
        draft.drop(STAGE_READINGS)

    apply_batches(
        parse_readings(inbox.stream(warehouse.spark, SENSOR_LINES)),
        warehouse,
        "sensor_hourly",
        merge_batch,
    )


def get_hourly_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the reading count, mean temperature and mean CO2 per device and hour."""
    means = (
        F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_count")).alias(
            f"mean_{name}"
        )
        for name in _AVERAGED_MEASURES
    )
    return warehouse.read(SENSOR_HOURS).select(
        "device_number", "hour_start", "reading_count", *means
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return last_per_group(
        readings, ["device_number"], ["read_at", "file_id", "line_no"]
    )


def update_latest_readings(inbox: Inbox, warehouse: Warehouse) -> None:
    """Upsert each device's latest reading by event time. Late data never overwrites a newer reading."""

    def upsert(draft: Draft, readings: DataFrame) -> None:
        statements.merge_via_staging(
            draft, SENSOR_LATEST, _get_latest_readings(readings), _get_latest_readings
        )

    apply_batches(
        get_valid_readings(inbox.stream(warehouse.spark, SENSOR_LINES)),
        warehouse,
        "sensor_latest",
        upsert,
    )
