"""Exact profiles of the source tables and of the raw sales extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import profiling
from starforge.operators.lookups import balanced_join, lookup_join, not_in
from starforge.operators.ordering import lower_median
from starforge.operators.rows import first_matching_reason, union_all
from starforge.plans import extracts
from starforge.plans.model import HISTORY_START, MONEY
from starforge.sources import shop
from starforge.sources.scratch import materialize
from starforge.sources.shop import Source

NULL_PROFILE_TABLES = (
    shop.ACCOUNTS,
    shop.PERSONS,
    shop.ADDRESS_LINKS,
    shop.ADDRESSES,
    shop.ORDERS,
    shop.ORDER_LINES,
    shop.SNAPSHOTS,
)
VALUE_PROFILE_COLUMNS = (
    (shop.ADDRESSES, ("city",)),
    (shop.PERSONS, ("middle_name",)),
    (shop.ADDRESS_LINKS, ("address_type",)),
    (shop.ORDERS, ("online_order_flag",)),
    (shop.ORDER_LINES, ("order_qty", "product_id")),
    (shop.SNAPSHOTS, ("product_line", "style")),
)

_DAILY_GRAIN = ("customer_id", "product_id", "order_day")
_MEASURES = ("order_qty", "line_total")
CANDIDATE_GRAINS = {
    "day": _DAILY_GRAIN,
    "day_measures": (*_DAILY_GRAIN, *_MEASURES),
    "order": (*_DAILY_GRAIN, "sales_order_id"),
    "whole_row": (*_DAILY_GRAIN, "sales_order_id", *_MEASURES),
}


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows, nulls and blank strings for every column of the tables that the loads read."""
    source = Source(spark, source_dir)
    return union_all(
        profiling.null_profile(source.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in NULL_PROFILE_TABLES
    )


def source_value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the frequency distribution of selected source columns to find unexpected, rare and dominant values."""
    source = Source(spark, source_dir)
    frequencies = union_all(
        profiling.value_frequencies(source.read(table), columns).withColumn(
            "table_name", F.lit(table.name)
        )
        for table, columns in VALUE_PROFILE_COLUMNS
    )
    source_column = F.concat_ws(".", "table_name", "column_name").alias("source_column")
    return frequencies.select(source_column, "value_text", "row_count", "row_share")


def customers_without_middle_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts whose null middle name leaves a gap in the full name, one row per existing home address."""
    source = Source(spark, source_dir)
    people = extracts.read_home_addresses(source).join(
        source.read(shop.PERSONS).filter(F.isnull("middle_name")), "person_id"
    )
    return lookup_join(source.read(shop.ACCOUNTS), people, "person_id").select(
        "customer_id",
        "address_id",
        "person_id",
        "store_id",
        "first_name",
        "last_name",
        "city",
    )


def unused_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return addresses that are not linked to any person and therefore never appear in an extract."""
    source = Source(spark, source_dir)
    return not_in(
        source.read(shop.ADDRESSES), source.read(shop.ADDRESS_LINKS), "address_id"
    )


def sales_grain_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the uniqueness of the staged sales at each candidate grain."""
    return profiling.nested_grain_profile(
        extracts.staged_sales(Source(spark, source_dir)), CANDIDATE_GRAINS, "copies"
    )


def repeat_purchase_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate staged sales, ignoring the order ID, and count the distinct orders in each group."""
    staged_sales = extracts.staged_sales(Source(spark, source_dir))
    order_count = F.count_distinct("sales_order_id").alias("order_count")
    groups = profiling.duplicate_groups(
        staged_sales, CANDIDATE_GRAINS["day_measures"], order_count, weight="copies"
    )
    return groups.withColumn("line_total", F.col("line_total").cast(MONEY))


def unresolved_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the staged sales that would fail each dimension lookup after the initial load.

    Only key existence matters, so no surrogate keys are generated.
    """
    source = Source(spark, source_dir)
    customers = extracts.customers(source).selectExpr(
        "customer_id", "true AS customer_key"
    )
    products = source.snapshot(HISTORY_START).selectExpr(
        "product_id", "true AS product_key"
    )
    buyers = extracts.get_staged_buyers(source).join(customers, "customer_id", "left")
    current_products = extracts.get_current_product_ids(source).join(
        products, "product_id", "left"
    )
    orders = balanced_join(extracts.read_online_orders(source), buyers, "customer_id")
    orders = orders.withColumn(
        "date_key", F.when(extracts.is_in_calendar("order_day"), True)
    )
    sales = extracts.join_orders(
        source.read(shop.ORDER_LINES), orders, current_products
    )
    lookups = {
        "customer": ("customer_id", "customer_key"),
        "product": ("product_id", "product_key"),
        "date": ("order_day", "date_key"),
    }
    return profiling.unresolved_keys(sales, lookups, "copies")


def order_lines_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the order lines and count the occurrences of each."""
    return profiling.distinct_rows(Source(spark, source_dir).read(shop.ORDER_LINES))


def order_line_outliers(
    spark: SparkSession, source_dir: str, factor: int = 10
) -> DataFrame:
    """Find lines priced over `factor` times above or below the product median, e.g. from a misplaced decimal point."""
    lines = Source(spark, source_dir).read(shop.ORDER_LINES)
    price = F.col("unit_price")
    median = F.col("median_price")
    medians = lower_median(lines, "product_id", "unit_price", "median_price").filter(
        median > 0
    )
    direction = first_matching_reason(
        {"high": price > median * factor, "low": price * factor < median}
    )
    return (
        balanced_join(lines, materialize(medians, "medians"), "product_id")
        .select(*lines.columns, median, direction.alias("direction"))
        .filter(F.isnotnull("direction"))
    )
