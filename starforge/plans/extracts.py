"""What the warehouse takes from the source tables: who is a customer, what a product and a sale are.

A person with several homes would repeat in every join with the address links. The extracts count the
homes per person first and carry the number along, so one person with very many multiplies nothing.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import start_of_day
from starforge.functions.text import concat_name_parts
from starforge.operators.lookups import (
    balanced_join,
    flatten_hierarchy,
    partitioned_join,
)
from starforge.plans.model import (
    CALENDAR_END,
    CALENDAR_START,
    NO_CATEGORY,
    PRODUCT_COLUMNS,
)
from starforge.sources import shop
from starforge.sources.scratch import materialize
from starforge.sources.shop import Source

HOME_ADDRESS_TYPE = 2


def customer_name() -> Column:
    return concat_name_parts("first_name", "middle_name", "last_name").alias(
        "customer_name"
    )


def line_total() -> Column:
    """Return the order line amount before discount and tax."""
    return (F.col("unit_price") * F.col("order_qty")).alias("line_total")


def is_in_calendar(date_column: str) -> Column:
    return F.col(date_column).between(CALENDAR_START, CALENDAR_END).eqNullSafe(True)


def read_home_address_links(source: Source) -> DataFrame:
    return source.read(shop.ADDRESS_LINKS).filter(
        F.col("address_type") == HOME_ADDRESS_TYPE
    )


def read_home_addresses(source: Source) -> DataFrame:
    """Join home address links to their addresses, dropping orphaned links."""
    return balanced_join(
        read_home_address_links(source), source.read(shop.ADDRESSES), "address_id"
    )


def get_individual_accounts(source: Source, people: DataFrame) -> DataFrame:
    """Return non-store accounts joined to `people` on `person_id`."""
    accounts = source.read(shop.ACCOUNTS).filter(F.isnull("store_id")).drop("store_id")
    return balanced_join(accounts, people, "person_id")


def staged_customers(source: Source) -> DataFrame:
    """Return individual accounts whose holder has an existing home address.

    Each row aggregates `home_count` (account, home address) pairs; `city` is the minimum of their cities.
    """
    per_person = (
        read_home_addresses(source)
        .groupBy("person_id")
        .agg(F.min("city").alias("city"), F.count("*").alias("home_count"))
    )
    people = (
        source.read(shop.PERSONS)
        .select("person_id", customer_name())
        .join(per_person, "person_id")
    )
    return get_individual_accounts(source, people)


def customer_rejection_reason() -> Column:
    """Return the rejection reason for a staged customer, or null if it is valid."""
    return F.when(F.col("home_count") > 1, "repeated_business_key").when(
        F.isnull("city"), "null_city"
    )


def customers(source: Source) -> DataFrame:
    """Return valid customers: individual accounts with exactly one existing home address and a non-null city."""
    return (
        staged_customers(source)
        .filter(customer_rejection_reason().isNull())
        .drop("home_count")
    )


def with_categories(source: Source, snapshots: DataFrame) -> DataFrame:
    """Add subcategory and category names to snapshot rows, leaving nulls where a hierarchy lookup has no match."""
    subcategories = source.read(shop.SUBCATEGORIES).withColumnRenamed(
        "subcategory_name", "product_subcategory"
    )
    categories = source.read(shop.CATEGORIES).withColumnRenamed(
        "category_name", "product_category"
    )
    flattened = flatten_hierarchy(
        snapshots, [("subcategory_id", subcategories), ("category_id", categories)]
    )
    return flattened.select(*PRODUCT_COLUMNS, "snapshot_date")


def fill_missing_categories(staged_products: DataFrame) -> DataFrame:
    return staged_products.fillna(
        NO_CATEGORY, ["product_category", "product_subcategory"]
    )


def products(source: Source, snapshots: DataFrame) -> DataFrame:
    """Conform snapshot rows to the product dimension's attributes."""
    return fill_missing_categories(with_categories(source, snapshots))


def orders(
    source: Source, after: date | None = None, through: date | None = None
) -> DataFrame:
    """Read orders and add `order_day`. The optional date bounds are pushed down to the Parquet scan."""
    df = source.read(shop.ORDERS)
    if after is not None:
        df = df.filter(F.col("order_date") >= start_of_day(after + timedelta(days=1)))
    if through is not None:
        df = df.filter(F.col("order_date") < start_of_day(through + timedelta(days=1)))
    return df.withColumn("order_day", F.col("order_date").cast("date"))


def read_online_orders(
    source: Source, after: date | None = None, through: date | None = None
) -> DataFrame:
    return orders(source, after, through).filter("online_order_flag")


def measured(lines: DataFrame) -> DataFrame:
    """Filter to order lines with a non-null quantity and price, and add `line_total`."""
    return lines.filter(F.isnotnull("order_qty") & F.isnotnull("unit_price")).select(
        "*", line_total()
    )


def join_orders(
    lines: DataFrame, orders_df: DataFrame, products_df: DataFrame | None = None
) -> DataFrame:
    """Inner join order lines to `orders_df` and, if given, to `products_df`.

    Orders are joined last, so the lines stay partitioned by order for downstream per-order aggregations.
    """
    filtered_lines = (
        lines
        if products_df is None
        else balanced_join(lines, products_df, "product_id")
    )
    return partitioned_join(filtered_lines, orders_df, "sales_order_id", scan=lines)


def get_current_product_ids(source: Source) -> DataFrame:
    return source.latest_snapshot().select("product_id")


def get_staged_buyers(source: Source) -> DataFrame:
    """Return individual accounts whose holder is in `PERSONS` and has home address links, counted in `copies`."""
    link_counts = (
        read_home_address_links(source)
        .groupBy("person_id")
        .agg(F.count("*").alias("copies"))
    )
    account_holders = link_counts.join(
        source.read(shop.PERSONS), "person_id", "left_semi"
    )
    return get_individual_accounts(source, account_holders).drop("person_id")


def staged_sales(
    source: Source, after: date | None = None, through: date | None = None
) -> DataFrame:
    """Extract raw online order lines for current products and the accounts from `get_staged_buyers`.

    Rows are not aggregated or cleansed. Each line is weighted by `copies`, its buyer's number of home address links.
    """
    buyer_orders = balanced_join(
        read_online_orders(source, after, through),
        get_staged_buyers(source),
        "customer_id",
    )
    # Materialize the IDs, or Spark estimates their size from all snapshots and shuffles the lines even for a few IDs.
    current_product_ids = materialize(
        get_current_product_ids(source), "current-products"
    )
    lines = join_orders(
        source.read(shop.ORDER_LINES), buyer_orders, current_product_ids
    )
    return lines.select(
        "customer_id",
        "product_id",
        "sales_order_id",
        "order_day",
        "order_qty",
        line_total(),
        "copies",
    )


def get_loadable_lines(source: Source) -> DataFrame:
    """Return the lines, joined to their orders, that a full refresh loads if the account is a valid customer."""
    orders_in_range = read_online_orders(
        source, CALENDAR_START - timedelta(days=1), CALENDAR_END
    )
    return join_orders(
        measured(source.read(shop.ORDER_LINES)),
        orders_in_range,
        get_current_product_ids(source),
    )
