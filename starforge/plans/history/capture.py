"""Change data capture (CDC) on the product catalogue: inserts, deletes and updates between snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import ignoring_case
from starforge.operators.changes import (
    Collation,
    added_rows,
    changed_rows,
    deleted_rows,
    exactly,
    row_differences,
)
from starforge.sources.shop import SNAPSHOTS, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("product_name", "product_number")

STAGE_PRODUCT_UPDATES = Table(
    "stage_product_updates",
    {
        "product_id": "bigint",
        "snapshot_date": "date",
        "product_name": "string",
        "product_number": "string",
        "old_name": "string",
        "old_number": "string",
    },
)


def detect_product_updates(source: Source, collation: Collation = exactly) -> DataFrame:
    """Detect name or number changes since the previous snapshot. Old values are null for re-added products."""
    changed = changed_rows(
        source.read(SNAPSHOTS),
        "product_id",
        TRACKED_COLUMNS,
        source.snapshot_dates,
        collation,
    )
    return changed.select(
        "product_id", "snapshot_date", *TRACKED_COLUMNS, "old.*"
    ).toDF(*STAGE_PRODUCT_UPDATES.columns)


def cdc_added_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first snapshot row of each product added after the initial snapshot."""
    source = Source(spark, source_dir)
    return added_rows(
        source.read(SNAPSHOTS).drop("subcategory_id"),
        "product_id",
        source.snapshot_dates,
    )


def cdc_deleted_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per product deletion, with the `valid_to` date that closes its version."""
    source = Source(spark, source_dir)
    deleted = deleted_rows(
        source.read(SNAPSHOTS), "product_id", TRACKED_COLUMNS, source.snapshot_dates
    )
    valid_to = F.date_sub("snapshot_date", 1).alias("valid_to")
    return deleted.select("product_id", "snapshot_date", valid_to, *TRACKED_COLUMNS)


def cdc_changed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write renamed, renumbered and re-added products to the updates staging table and return its contents."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        draft.replace(
            STAGE_PRODUCT_UPDATES, detect_product_updates(Source(spark, source_dir))
        )
    return warehouse.read(STAGE_PRODUCT_UPDATES)


def cdc_changed_ignoring_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return changes between consecutive snapshots, ignoring case and trailing spaces."""
    return detect_product_updates(Source(spark, source_dir), ignoring_case).filter(
        F.isnotnull("old_name")
    )


def snapshot_row_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff the earliest and latest snapshots across all columns, including untracked ones."""
    source = Source(spark, source_dir)
    earliest = source.snapshot(min(source.snapshot_dates, default=None)).drop(
        "snapshot_date"
    )
    return row_differences(earliest, source.latest_snapshot(), "product_id")
