"""The sales star schema: one fact table and three dimensions."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.history import Dimension
from starforge.operators.lookups import balanced_join
from starforge.sources.table import Table
from starforge.sources.warehouse import Version, Warehouse

# Date of the first catalogue snapshot, used as `valid_from` for all initial dimension versions.
HISTORY_START = date(2011, 5, 31)
# Last order date included in the initial load.
INITIAL_CUTOFF = date(2013, 12, 31)
FIRST_INCREMENT_DATE = INITIAL_CUTOFF + timedelta(days=1)

CALENDAR_START = date(2010, 1, 1)
CALENDAR_DAYS = 4096
CALENDAR_END = CALENDAR_START + timedelta(days=CALENDAR_DAYS - 1)

# Placeholder for a missing category or subcategory.
NO_CATEGORY = "NONE"

MONEY = "decimal(19,4)"
MONEY_LIMIT = 10**15
MONEY_TOTAL = "decimal(38,4)"

# Tables with one row per sale account for most of a load's write volume.
SALES_COMPRESSION = "zstd"

CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "customer_name": "string",
    "city": "string",
}
PRODUCT_COLUMNS = {
    "product_id": "bigint",
    "product_name": "string",
    "product_number": "string",
    "product_category": "string",
    "product_subcategory": "string",
}
_VALIDITY_COLUMNS = {"valid_from": "date", "valid_to": "date"}

DIM_CUSTOMER = Table(
    "dim_customer",
    {"customer_key": "bigint", **CUSTOMER_COLUMNS, **_VALIDITY_COLUMNS},
    ("customer_key",),
)
DIM_PRODUCT = Table(
    "dim_product",
    {"product_key": "bigint", **PRODUCT_COLUMNS, **_VALIDITY_COLUMNS},
    ("product_key",),
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "bigint",
        "calendar_date": "date",
        "weekday_name": "string",
        "month_name": "string",
        "weekday_number": "smallint",
    },
    primary_key=("date_key",),
)

# Grain: one row per order and product. An order has one customer and one date; `run_id` identifies the load.
FACT_SALES = Table(
    "fact_sales",
    {
        "sales_order_id": "bigint",
        "product_key": "bigint",
        "customer_key": "bigint",
        "date_key": "bigint",
        "order_qty": "bigint",
        "line_total": MONEY,
        "run_id": "bigint",
    },
    primary_key=("sales_order_id", "product_key"),
    foreign_keys={
        "customer_key": DIM_CUSTOMER,
        "product_key": DIM_PRODUCT,
        "date_key": DIM_DATE,
    },
    compression=SALES_COMPRESSION,
)

CUSTOMER = Dimension(DIM_CUSTOMER, "customer_id", ("customer_name", "city"))
PRODUCT = Dimension(
    DIM_PRODUCT,
    "product_id",
    ("product_name", "product_number", "product_category", "product_subcategory"),
)


@dataclass(frozen=True)
class Star:
    """The facts and dimensions of one warehouse version."""

    version: Version

    @classmethod
    def open(cls, warehouse: Warehouse) -> "Star":
        """Open the current star schema. Raises if none exists, so a mistyped path doesn't produce empty reports."""
        version = warehouse.current()
        if not version.has(FACT_SALES):
            raise FileNotFoundError(f"No star has been loaded at {warehouse.location}")
        return cls(version)

    @property
    def facts(self) -> DataFrame:
        return self.version.read(FACT_SALES)

    def members(self, dimension: Table, *columns: str) -> DataFrame:
        """Select a dimension's surrogate key and the given columns, which may be SQL expressions."""
        return self.version.read(dimension).selectExpr(*dimension.primary_key, *columns)

    def describe(self, df: DataFrame, dimension: Table, *columns: str) -> DataFrame:
        """Join dimension columns onto facts, or rows derived from them, handling skewed join keys.

        Only the date dimension, with one row per day, is guaranteed to be small enough to broadcast.
        """
        (join_key,) = dimension.primary_key
        members = self.members(dimension, *columns)
        if dimension is DIM_DATE:
            return df.join(F.broadcast(members), join_key)
        # Salt by the primary key, which distinguishes fact rows without a sort. Sorting would also hurt compression.
        row_key = (
            F.struct(*FACT_SALES.primary_key)
            if set(FACT_SALES.primary_key) <= set(df.columns)
            else None
        )
        return balanced_join(df, members, join_key, scan=self.facts, spread_by=row_key)

    def sales(self, *customer_columns: str) -> DataFrame:
        """Return the facts with their business keys, order date and product version start date.

        `customer_columns` selects additional columns from the referenced customer version.
        """
        # Join customers first to minimise shuffle size: an order's facts are colocated and share a customer.
        sales = self.describe(
            self.facts, DIM_CUSTOMER, "customer_id", *customer_columns
        )
        sales = self.describe(
            sales, DIM_PRODUCT, "product_id", "valid_from AS product_valid_from"
        )
        return self.describe(sales, DIM_DATE, "calendar_date AS order_day")
