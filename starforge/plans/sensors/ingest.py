"""Two-stage sensor log ingestion (raw strings, then typed columns) and auditing of type conversion failures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.convert import is_plain_number
from starforge.plans.sensors.readings import (
    RAW_FIELDS,
    TABLE_PRECISION,
    convert_fields,
    measure_columns,
    normalize_decimal_separator,
    split_fields,
)
from starforge.sources.files import read_lines
from starforge.sources.shop import SENSOR_LINES, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

_LINE_KEY_COLUMNS = {"file_id": "bigint", "line_no": "int"}
SENSOR_RAW = Table(
    "sensor_raw", {**_LINE_KEY_COLUMNS, **dict.fromkeys(RAW_FIELDS, "string")}
)
QUARANTINE_SENSOR = Table(
    "quarantine_sensor",
    {**_LINE_KEY_COLUMNS, "line_text": "string", "reason": "string"},
)


def ingest_logs(
    files: DataFrame | str,
    warehouse: Warehouse,
    precision: Mapping[str, int] = TABLE_PRECISION,
    encoding: str = "cp1252",
) -> DataFrame:
    """Overwrite the raw table and the typed `sensor_readings` table, and return the typed readings.

    `files` is a directory of headerless files or a DataFrame with `file_id`, `line_no` and `line_text` columns.
    `precision` maps each measure to its numeric precision; values that overflow become null.
    """
    lines = (
        files
        if isinstance(files, DataFrame)
        else read_lines(warehouse.spark, files, encoding)
    )
    id_columns = {
        "device_number": "int",
        "reading_date": "date",
        "reading_time": "string",
    }
    readings_table = Table(
        "sensor_readings", {**id_columns, **measure_columns(precision)}
    )
    with warehouse.load() as txn:
        txn.create(SENSOR_RAW, readings_table, QUARANTINE_SENSOR)
        raw_df = split_fields(lines).withColumn(
            "reason", F.when(F.isnull("raw_device_number"), "line")
        )
        txn.append_or_quarantine(SENSOR_RAW, QUARANTINE_SENSOR, raw_df)

        typed_df = convert_fields(txn.read(SENSOR_RAW), precision).withColumns(
            {
                "reading_time": F.nullif("raw_reading_time", F.lit("")),
                "line_text": F.concat_ws(";", *RAW_FIELDS),
            }
        )
        txn.append_or_quarantine(readings_table, QUARANTINE_SENSOR, typed_df)
    return warehouse.read(readings_table)


def audit_conversion(
    lines: DataFrame, precision: Mapping[str, int] = TABLE_PRECISION
) -> DataFrame:
    """Return one row per line that `ingest_logs` rejects and one per non-blank measure that it converts to null."""
    reason = F.col("reason")

    def build_error(field_name: Column, error_type: Column, raw_text: Column) -> Column:
        return F.struct(
            field_name.alias("field_name"),
            error_type.alias("problem"),
            raw_text.alias("raw_text"),
        )

    invalid_text = (
        F.when(reason == "line", F.col("line_text"))
        .when(reason == "device_number", F.trim("raw_device_number"))
        .otherwise(F.trim("raw_reading_date"))
    )
    errors = [
        F.when(reason.isNotNull(), build_error(reason, F.lit("rejected"), invalid_text))
    ]
    for name in precision:
        text = F.trim(f"raw_{name}")
        error_type = F.when(
            is_plain_number(normalize_decimal_separator(name)), "overflow"
        ).otherwise("not_a_number")
        errors.append(
            F.when(
                reason.isNull() & F.isnull(name) & (text != ""),
                build_error(F.lit(name), error_type, text),
            )
        )
    typed_df = convert_fields(split_fields(lines), precision)
    return typed_df.select(*_LINE_KEY_COLUMNS, F.inline(F.array(*errors))).filter(
        F.isnotnull("problem")
    )


def sensor_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the landed logs and return typed rows for lines with seven fields, a device number and a valid date."""
    return ingest_logs(
        Source(spark, source_dir).read_for_parsing(SENSOR_LINES),
        Warehouse.scratch(spark),
    )


def sensor_conversion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the landed logs for rejected lines and measures that fail type conversion."""
    return audit_conversion(Source(spark, source_dir).read_for_parsing(SENSOR_LINES))
