"""Maintenance of tables without history: in-place DML, SCD Type 1 upserts and identity keys."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import start_of_day
from starforge.operators.constraints import primary_key_violations, run_checks
from starforge.operators.history import upsert_scd_type1
from starforge.operators.ordering import next_key
from starforge.plans import extracts
from starforge.plans.loads.dimensions import (
    record_applied_snapshot,
    check_snapshot_order,
)
from starforge.plans.model import FIRST_INCREMENT_DATE, PRODUCT, PRODUCT_COLUMNS
from starforge.session import run_in_parallel
from starforge.sources import statements
from starforge.sources.shop import ORDERS, SNAPSHOTS, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

CATALOGUE = Table("catalogue", SNAPSHOTS.columns, primary_key=("product_id",))
STATEMENT_LOG = Table(
    "statement_log",
    {"table_name": "string", "statement": "string", "rows_affected": "bigint"},
)
CURRENT_PRODUCTS = Table(
    "current_products",
    {
        "product_key": "bigint",
        **PRODUCT_COLUMNS,
        "first_seen": "date",
        "last_seen": "date",
    },
    primary_key=("product_key",),
)
ORDER_KEYS = Table(
    "order_keys",
    {"sales_order_id": "bigint", "load_no": "int", "order_key": "bigint"},
    primary_key=("order_key",),
)

SAMPLE_PRODUCT = {
    "product_name": "Sample Crate",
    "product_number": "SC-0001",
    "standard_cost": Decimal(12),
    "list_price": Decimal(9),
}
DISCONTINUED_LINE = "E"


def maintain_catalogue(
    warehouse: Warehouse, new_product: dict, discontinued_line: str
) -> dict[str, int]:
    """Insert a product, delete a product line, then raise any below-cost list price to the standard cost.

    Returns the affected row count per statement and appends these counts to the statement log.
    """
    price_updates = {
        "list_price": F.col("standard_cost"),
        "product_name": F.concat("product_name", F.lit(" (repriced)")),
    }
    with warehouse.load() as draft:
        product = {
            "product_id": next_key(draft.read(CATALOGUE), "product_id"),
            **new_product,
        }
        row_counts = {
            "insert": statements.insert_values(draft, CATALOGUE, [product]),
            "delete": statements.delete(
                draft, CATALOGUE, F.col("product_line") == discontinued_line
            ),
            "update": statements.update(
                draft,
                CATALOGUE,
                F.col("list_price") < F.col("standard_cost"),
                price_updates,
            ),
        }
        log_rows = [
            dict(zip(STATEMENT_LOG.columns, (CATALOGUE.name, *entry)))
            for entry in row_counts.items()
        ]
        statements.insert_values(draft, STATEMENT_LOG, log_rows)
    return row_counts


def upsert_products(source: Source, warehouse: Warehouse, snapshot_date: date) -> None:
    """Upsert a snapshot as SCD Type 1. New products get the next surrogate keys; absent products are retained."""
    dimension = replace(PRODUCT, table=CURRENT_PRODUCTS)
    snapshot = source.snapshot(snapshot_date)
    key_violations = primary_key_violations(snapshot, ["product_id"])
    with warehouse.load() as draft:
        check_snapshot_order(draft, CURRENT_PRODUCTS, snapshot_date)
        existing = draft.read(CURRENT_PRODUCTS)
        incoming = extracts.products(source, snapshot)
        run_in_parallel(
            draft.spark,
            lambda: run_checks(
                {f"{CURRENT_PRODUCTS.name}.business_key": key_violations}
            ).require(),
            lambda: draft.replace(
                CURRENT_PRODUCTS,
                upsert_scd_type1(existing, incoming, dimension, snapshot_date),
            ),
        )
        record_applied_snapshot(draft, CURRENT_PRODUCTS, snapshot_date)


def product_source_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a stored copy of the latest catalogue after an insert, a delete and an update."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        draft.replace(CATALOGUE, Source(spark, source_dir).latest_snapshot())
    maintain_catalogue(warehouse, SAMPLE_PRODUCT, DISCONTINUED_LINE)
    columns = ("product_id", "product_name", "product_number", "subcategory_id")
    return warehouse.read(CATALOGUE).select(
        *columns, "standard_cost", "list_price", "product_line"
    )


def product_overwrite_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each snapshot in order and return every product with its latest known attributes."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for snapshot_date in source.snapshot_dates:
        upsert_products(source, warehouse, snapshot_date)
    return warehouse.read(CURRENT_PRODUCTS)


def order_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to orders received by the initial load cutoff, then to the rest."""
    orders = Source(spark, source_dir).read(ORDERS)
    warehouse = Warehouse.scratch(spark)
    in_initial_load = F.col("received_at") < start_of_day(FIRST_INCREMENT_DATE)
    for load_no, batch_filter in enumerate(
        (in_initial_load, ~in_initial_load), start=1
    ):
        batch = orders.filter(batch_filter).select(
            "sales_order_id", F.lit(load_no).alias("load_no")
        )
        with warehouse.load() as draft:
            statements.insert_with_identity(
                draft, ORDER_KEYS, batch, ["sales_order_id"]
            )
    return warehouse.read(ORDER_KEYS)
