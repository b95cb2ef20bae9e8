"""Import promotion files: plain-text name lists, and CSV files that list each promotion's products.

Both jobs take `files`: a directory path, or a DataFrame with one row per file and columns `file_id` and `file_bytes`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.convert import try_parse_day_first_timestamp, try_parse_digits
from starforge.operators.lookups import balanced_join
from starforge.operators.ordering import number_rows
from starforge.operators.rows import first_matching_reason, with_computed
from starforge.sources.files import read_lines, split_lines
from starforge.sources.shop import PROMOTION_FILES, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

MAX_NAME_LENGTH = 50

_LINE_KEY_COLUMNS = {"file_id": "bigint", "line_no": "int"}
_PROMOTION_COLUMNS = {
    "promotion_name": "string",
    "start_at": "timestamp_ntz",
    "end_at": "timestamp_ntz",
}
# Uniquely identifies a promotion across all input files.
PROMOTION_BUSINESS_KEY = tuple(_PROMOTION_COLUMNS)

PROMOTION_NAMES = Table(
    "promotion_names", {**_LINE_KEY_COLUMNS, "promotion_name": "string"}
)
QUARANTINE_NAMES = Table(
    "quarantine_promotion_names", {**PROMOTION_NAMES.columns, "reason": "string"}
)
STAGE_PROMOTIONS = Table(
    "stage_promotions", {**_PROMOTION_COLUMNS, "product_id": "bigint"}
)
QUARANTINE_PROMOTIONS = Table(
    "quarantine_promotions",
    {**_LINE_KEY_COLUMNS, "raw_text": "string", "reason": "string"},
)
DIM_PROMOTION = Table(
    "dim_promotion",
    {"promotion_key": "bigint", **_PROMOTION_COLUMNS, "product_count": "bigint"},
    primary_key=("promotion_key",),
)
PROMOTION_BRIDGE = Table(
    "promotion_bridge",
    {"promotion_key": "bigint", "product_id": "bigint"},
    primary_key=("promotion_key", "product_id"),
    foreign_keys={"promotion_key": DIM_PROMOTION},
)

# Match exactly four CSV fields with a regex, because Spark's CSV reader silently repairs malformed quoting.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE_PATTERN = "^" + ",".join([_CSV_FIELD_PATTERN] * 4) + r"\z"


def read_landed_files(source: Source, layout: str) -> DataFrame:
    return source.read_for_parsing(PROMOTION_FILES).filter(F.col("layout") == layout)


def _read_file_lines(
    spark: SparkSession, files: DataFrame | str, encoding: str, skip_header: bool
) -> DataFrame:
    lines = (
        split_lines(files, encoding)
        if isinstance(files, DataFrame)
        else read_lines(spark, files, encoding)
    )
    return lines.filter(F.col("line_no") > 1) if skip_header else lines


def import_promotion_names(
    files: DataFrame | str,
    warehouse: Warehouse,
    encoding: str = "cp1252",
    skip_header: bool = False,
) -> DataFrame:
    """Overwrite `promotion_names` with one row per line and return it. Lines that are too long are quarantined."""
    names = _read_file_lines(warehouse.spark, files, encoding, skip_header).withColumns(
        {
            "promotion_name": F.nullif("line_text", F.lit("")),
            "reason": F.when(F.length("line_text") > MAX_NAME_LENGTH, "too_long"),
        }
    )
    with warehouse.load() as draft:
        draft.create(PROMOTION_NAMES, QUARANTINE_NAMES)
        draft.append_or_quarantine(PROMOTION_NAMES, QUARANTINE_NAMES, names)
    return warehouse.read(PROMOTION_NAMES)


def _extract_csv_field(position: int) -> Column:
    field = F.regexp_extract("line_text", _CSV_LINE_PATTERN, position)
    return F.replace(F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"'))


def parse_promotions(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into one row per product list entry, or a single row if the line is rejected.

    Rejected lines and entries have a `reason` and keep their `raw_text`.
    """
    field_names = ("promotion_name", "product_list", "start_text", "end_text")
    fields = with_computed(
        lines,
        {name: _extract_csv_field(i) for i, name in enumerate(field_names, start=1)},
    )
    timestamps = {
        f"{bound}_at": try_parse_day_first_timestamp(F.col(f"{bound}_text"))
        for bound in ("start", "end")
    }
    line_rejection_reason = first_matching_reason(
        {
            "not_four_csv_fields": ~F.col("line_text").rlike(_CSV_LINE_PATTERN),
            "empty_name": F.col("promotion_name") == "",
            "unreal_date": F.isnull("start_at") | F.isnull("end_at"),
            "ends_before_start": F.col("end_at") < F.col("start_at"),
        }
    )
    raw_entries = F.when(F.isnull("reason"), F.split("product_list", ",")).otherwise(
        F.array("line_text")
    )
    entry_rejection_reason = F.when(F.isnull("product_id"), "not_a_product_id")
    return (
        with_computed(
            with_computed(fields, timestamps), {"reason": line_rejection_reason}
        )
        .select(
            *_LINE_KEY_COLUMNS,
            *_PROMOTION_COLUMNS,
            "reason",
            F.explode(raw_entries).alias("raw_text"),
        )
        .withColumn("product_id", try_parse_digits(F.trim("raw_text"), "bigint"))
        .withColumn("reason", F.coalesce("reason", entry_rejection_reason))
    )


def import_promotions(
    files: DataFrame | str, warehouse: Warehouse, encoding: str = "cp1252"
) -> DataFrame:
    """Overwrite the promotion dimension and the promotion-product bridge table, and return their join."""
    business_key = list(PROMOTION_BUSINESS_KEY)
    with warehouse.load() as draft:
        draft.create(STAGE_PROMOTIONS, QUARANTINE_PROMOTIONS)
        entries = parse_promotions(
            _read_file_lines(warehouse.spark, files, encoding, skip_header=True)
        )
        draft.append_or_quarantine(STAGE_PROMOTIONS, QUARANTINE_PROMOTIONS, entries)

        staged = draft.read(STAGE_PROMOTIONS)
        deduplicated = staged.distinct()
        promotions = deduplicated.groupBy(*business_key).agg(
            F.count("*").alias("product_count")
        )
        promotions = draft.replace(
            DIM_PROMOTION, number_rows(promotions, business_key, "promotion_key")
        )
        bridge = draft.replace(
            PROMOTION_BRIDGE,
            balanced_join(deduplicated, promotions, business_key, scan=staged),
        )
    return balanced_join(bridge, promotions, "promotion_key")


def promotion_names_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the landed name lists and return every line within the length limit, including headers."""
    return import_promotion_names(
        read_landed_files(Source(spark, source_dir), "names"), Warehouse.scratch(spark)
    )


def promotion_bridge_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the landed CSV files and return one row per promotion and product, with the promotion's product count."""
    bridge = import_promotions(
        read_landed_files(Source(spark, source_dir), "products"),
        Warehouse.scratch(spark),
    )
    return bridge.select(*PROMOTION_BUSINESS_KEY, "product_id", "product_count")
