"""All-or-nothing loading of sensor log files: one invalid device number or date fails the whole file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.convert import convert, require_converted, try_parse_digits
from starforge.operators.lookups import balanced_join
from starforge.operators.rows import first_matching_reason, union_all
from starforge.plans.sensors.ingest import QUARANTINE_SENSOR, SENSOR_RAW
from starforge.plans.sensors.readings import (
    MEASURES,
    TABLE_PRECISION,
    convert_fields,
    measure_columns,
    split_fields,
)
from starforge.sources import statements
from starforge.sources.files import read_lines
from starforge.sources.shop import SENSOR_LINES, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Draft, Warehouse

STAGE_RAW_FILES = Table("stage_sensor_files", SENSOR_RAW.columns)
FILE_READINGS = Table(
    "sensor_file_readings",
    {
        "file_id": "bigint",
        "device_number": "int",
        "reading_date": "date",
        "reading_time": "string",
        **measure_columns(TABLE_PRECISION),
    },
)
QUARANTINE_LINES = Table("quarantine_sensor_lines", QUARANTINE_SENSOR.columns)
QUARANTINE_FILES = Table(
    "quarantine_sensor_files",
    {
        "file_id": "bigint",
        "raw_rows": "bigint",
        "bad_line_no": "int",
        "reason": "string",
    },
)
_STAGE_DELIVERIES = Table("stage_sensor_deliveries", QUARANTINE_FILES.columns)


def append_readings(draft: Draft, raw_df: DataFrame) -> DataFrame:
    """Parse, append and read back the raw rows. An invalid device number or date raises and nothing is appended."""
    raw_device_number = F.trim("raw_device_number")
    key_columns = {
        "device_number": require_converted(
            try_parse_digits(raw_device_number, "int"),
            raw_device_number,
            "device number",
        ),
        "reading_date": convert(F.trim("raw_reading_date"), "date"),
        "reading_time": F.nullif("raw_reading_time", F.lit("")),
    }
    return draft.append(
        FILE_READINGS, convert_fields(raw_df, TABLE_PRECISION).withColumns(key_columns)
    )


def _validate_files(raw_df: DataFrame, malformed_df: DataFrame) -> DataFrame:
    """Return each file's `raw_rows` count and first invalid line, with the invalid field as the `reason`."""
    lines_df = union_all(
        [
            convert_fields(raw_df, {}).select("file_id", "line_no", "reason"),
            malformed_df.select("file_id"),
        ]
    )
    required_fields = ("device_number", "reading_date")
    first_invalid_lines = (
        F.min(F.when(F.col("reason") == name, F.col("line_no"))).alias(name)
        for name in required_fields
    )
    files_df = lines_df.groupBy("file_id").agg(
        F.count("line_no").alias("raw_rows"), *first_invalid_lines
    )
    reason = first_matching_reason(
        {name: F.col(name) == F.least(*required_fields) for name in required_fields}
    )
    return files_df.withColumns(
        {"bad_line_no": F.least(*required_fields), "reason": reason}
    )


def load_logs_strictly(
    files: DataFrame | str, warehouse: Warehouse, encoding: str = "cp1252"
) -> DataFrame:
    """Load the log files whose device numbers and dates are all valid, and return each file's load status.

    `files` is a folder path or a DataFrame of lines, as in `ingest_logs`. Lines without seven fields are quarantined
    without failing their file. A redelivered file replaces all its previously stored rows, so reruns are idempotent
    and corrected files can be reloaded.
    """
    lines_df = (
        files
        if isinstance(files, DataFrame)
        else read_lines(warehouse.spark, files, encoding)
    )
    with warehouse.load() as draft:
        malformed_table = Table("stage_sensor_lines", QUARANTINE_LINES.columns)
        draft.create(STAGE_RAW_FILES, malformed_table)
        split_df = split_fields(lines_df).withColumn(
            "reason", F.when(F.isnull("raw_device_number"), "line")
        )
        malformed_df = draft.append_or_quarantine(
            STAGE_RAW_FILES, malformed_table, split_df
        )
        raw_df = draft.read(STAGE_RAW_FILES)
        deliveries_df = draft.replace(
            _STAGE_DELIVERIES, _validate_files(raw_df, malformed_df)
        )
        for table in (FILE_READINGS, QUARANTINE_LINES, QUARANTINE_FILES):
            statements.delete_by_keys(draft, table, deliveries_df.select("file_id"))
        draft.append(QUARANTINE_LINES, malformed_df)
        draft.drop(malformed_table)
        failed_files_df = draft.append(
            QUARANTINE_FILES, deliveries_df.filter(F.isnotnull("reason"))
        )
        loaded_df = append_readings(
            draft,
            balanced_join(
                raw_df, failed_files_df.select("file_id"), "file_id", "left_anti"
            ),
        )

    null_count = sum(F.count_if(F.isnull(name)) for name in MEASURES)
    counts_df = loaded_df.groupBy("file_id").agg(
        F.count("*").alias("loaded_rows"), null_count.alias("null_measures")
    )
    return deliveries_df.join(counts_df, "file_id", "left").select(
        "file_id",
        F.when(F.isnull("reason"), "loaded").otherwise("failed").alias("status"),
        "raw_rows",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("loaded_rows", "null_measures")
        ),
        "bad_line_no",
        F.col("reason").alias("bad_field"),
    )


def sensor_strict_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the load status of each landed log file, with the line and field that caused any failure."""
    return load_logs_strictly(
        Source(spark, source_dir).read_for_parsing(SENSOR_LINES),
        Warehouse.scratch(spark),
    )
