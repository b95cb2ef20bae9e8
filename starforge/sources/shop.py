"""Schemas and a reader for the shop's order system extracts and the raw files landed alongside them."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.session import apply_job_settings
from starforge.sources.table import Table

ACCOUNTS = Table(
    "customer_accounts",
    {"customer_id": "bigint", "person_id": "bigint", "store_id": "bigint"},
)
PERSONS = Table(
    "persons",
    {
        "person_id": "bigint",
        "first_name": "string",
        "middle_name": "string",
        "last_name": "string",
        "demographics": "string",
        "employment": "struct<job_title: string, birth_date: date, marital_status: string>",
    },
)
ADDRESSES = Table(
    "addresses", {"address_id": "bigint", "address_line": "string", "city": "string"}
)
ADDRESS_LINKS = Table(
    "person_addresses",
    {
        "person_id": "bigint",
        "address_id": "bigint",
        "address_type": "int",
        "linked_on": "date",
    },
)
ORDERS = Table(
    "order_headers",
    {
        "sales_order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "timestamp_ntz",
        "online_order_flag": "boolean",
        "received_at": "timestamp_ntz",
    },
)
ORDER_LINES = Table(
    "order_details",
    {
        "sales_order_id": "bigint",
        "product_id": "bigint",
        "order_qty": "smallint",
        "unit_price": "decimal(19,4)",
    },
)
SNAPSHOTS = Table(
    "product_snapshots",
    {
        "product_id": "bigint",
        "snapshot_date": "date",
        "product_name": "string",
        "product_number": "string",
        "subcategory_id": "bigint",
        "safety_stock_level": "smallint",
        "reorder_point": "smallint",
        "standard_cost": "decimal(19,4)",
        "list_price": "decimal(19,4)",
        "days_to_manufacture": "int",
        "sell_start_date": "timestamp_ntz",
        "product_line": "string",
        "style": "string",
    },
)
SUBCATEGORIES = Table(
    "product_subcategories",
    {"subcategory_id": "bigint", "category_id": "bigint", "subcategory_name": "string"},
)
CATEGORIES = Table(
    "product_categories", {"category_id": "bigint", "category_name": "string"}
)
SENSOR_LINES = Table(
    "sensor_log_lines",
    {
        "file_id": "bigint",
        "line_no": "int",
        "received_at": "timestamp_ntz",
        "line_text": "string",
    },
)
PEOPLE_FILES = Table(
    "people_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "file_text": "string",
    },
)
PROMOTION_FILES = Table(
    "promotion_files", {"file_id": "bigint", "layout": "string", "file_bytes": "binary"}
)

CUSTOMER_TABLES = (ACCOUNTS, PERSONS, ADDRESSES, ADDRESS_LINKS)
# Table name prefix for the second customer extract, stored in the same folder as the first.
LATER = "later_"


class Source:
    """Reader for a folder that stores each source table as `<name>.parquet`, either a file or a directory.

    A table's files are listed once, so all steps of a run see the same rows. Create a new `Source` for each run.
    If the folder holds several extracts, `prefix` selects one by its table name prefix.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str = ""):
        self.spark = apply_job_settings(spark)
        self.folder = str(folder).rstrip("/")
        self.prefix = prefix
        self._scans: dict[str, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table.name not in self._scans:
            path = f"{self.folder}/{self.prefix}{table.name}.parquet"
            self._scans[table.name] = self.spark.read.schema(table.ddl).parquet(path)
        return self._scans[table.name]

    def read_for_parsing(self, table: Table) -> DataFrame:
        """Read a table of text that is far more expensive to parse than to shuffle.

        Such text compresses so well that a small table may have only a few partitions, in which case it is
        repartitioned across all cores. Large tables are not shuffled.
        """
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if 2 * df.rdd.getNumPartitions() <= parallelism
            else df
        )

    @cached_property
    def snapshot_dates(self) -> list[date]:
        """The product catalogue's snapshot dates, in ascending order.

        There is at most one per calendar day, so they can be collected and used as literals for predicate pushdown.
        """
        date_rows = self.read(SNAPSHOTS).select("snapshot_date").distinct().collect()
        return sorted(day for (day,) in date_rows)

    @property
    def latest_snapshot_date(self) -> date | None:
        return max(self.snapshot_dates, default=None)

    def snapshot(self, day: date | None) -> DataFrame:
        """Return the catalogue snapshot for `day`, or an empty DataFrame if there is none."""
        return self.read(SNAPSHOTS).filter(F.col("snapshot_date") == date_literal(day))

    def latest_snapshot(self) -> DataFrame:
        return self.snapshot(self.latest_snapshot_date)
