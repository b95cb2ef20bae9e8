"""Room sensor analysis: daily summaries, logging gaps and high-CO2 episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.series import find_gaps, find_runs
from starforge.plans.sensors.readings import (
    get_valid_readings,
    get_deduplicated_readings,
)
from starforge.sources.shop import SENSOR_LINES, Source

READING_INTERVAL_SECONDS = 120
OUTAGE_SECONDS = 180
STALE_AIR_PPM = 1000
EPISODE_MAX_GAP_SECONDS = 300


def sensor_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute temperature range, mean humidity and peak CO2 per device and day from deduplicated readings."""
    readings = get_deduplicated_readings(
        Source(spark, source_dir).read_for_parsing(SENSOR_LINES)
    )
    return readings.groupBy(
        "device_number", F.col("read_at").cast("date").alias("reading_date")
    ).agg(
        F.count("*").alias("reading_count"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.try_divide(F.sum("humidity").cast("double"), F.count("humidity")).alias(
            "mean_humidity"
        ),
        F.max("co2").alias("max_co2"),
        F.count_if(F.col("co2") >= STALE_AIR_PPM).alias("high_co2_count"),
    )


def sensor_logging_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in each device's time series and estimate the number of missed readings per gap."""
    readings = get_valid_readings(
        Source(spark, source_dir).read_for_parsing(SENSOR_LINES)
    )
    gaps = find_gaps(readings, "device_number", "read_at", OUTAGE_SECONDS)
    interval_count = F.floor(F.col("gap_seconds") / READING_INTERVAL_SECONDS + 0.5)
    return gaps.withColumn("missed_readings", interval_count - 1)


def sensor_co2_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs of consecutive readings per device with CO2 at or above `STALE_AIR_PPM`."""
    readings = get_deduplicated_readings(
        Source(spark, source_dir).read_for_parsing(SENSOR_LINES)
    ).filter(F.isnotnull("co2"))
    is_high_co2 = F.col("co2") >= STALE_AIR_PPM
    episodes = find_runs(
        readings,
        "device_number",
        "read_at",
        "co2",
        is_high_co2,
        EPISODE_MAX_GAP_SECONDS,
    )
    return episodes.withColumnsRenamed(
        {"point_count": "reading_count", "peak": "peak_co2"}
    )
