"""Point-in-time sales reports that show the errors caused by current-key lookups and watermark-based loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.history import open_versions
from starforge.operators.lookups import join_as_of, lookup_as_of, lookup_period
from starforge.operators.skew import salt_hot_keys
from starforge.plans import extracts
from starforge.plans.history.versions import customer_versions, product_versions
from starforge.plans.model import INITIAL_CUTOFF, MONEY_TOTAL
from starforge.sources.scratch import materialize
from starforge.sources.shop import ORDER_LINES, SNAPSHOTS, Source

# Placeholder category for a product that is missing from a snapshot.
ABSENT = "ABSENT"


def _read_dated_online_orders(source: Source) -> DataFrame:
    return extracts.read_online_orders(source).filter(F.isnotnull("order_date"))


def _join_as_of_and_current_versions(
    sales: DataFrame, versions: DataFrame, join_keys: list[str]
) -> DataFrame:
    current_versions = open_versions(versions).selectExpr(
        *join_keys, "valid_from AS current_valid_from"
    )
    return join_as_of(sales, versions, join_keys, "order_day").join(
        current_versions, join_keys, "left"
    )


def fact_version_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the product version as of the order date with the current version, per online order and product."""
    source = Source(spark, source_dir)
    versions = materialize(
        product_versions(source).select("product_id", "valid_from", "valid_to"),
        "versions",
    )
    lines = source.read(ORDER_LINES)
    sales = extracts.join_orders(lines, _read_dated_online_orders(source))
    sales = sales.select("sales_order_id", "product_id", "order_day").distinct()
    joined = _join_as_of_and_current_versions(
        *salt_hot_keys(
            sales, versions, ["product_id"], lines, spread_by="sales_order_id"
        )
    )
    return joined.select(
        *sales.columns,
        F.col("valid_from").alias("then_valid_from"),
        "current_valid_from",
        (F.col("valid_from") == F.col("current_valid_from"))
        .eqNullSafe(True)
        .alias("same_version"),
    )


def sales_category_as_was_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate online sales by year, product category at the time of sale (as-was) and current category (as-is)."""
    source = Source(spark, source_dir)
    orders = lookup_period(
        _read_dated_online_orders(source), "order_day", source.snapshot_dates
    )
    product_totals = (
        extracts.join_orders(extracts.measured(source.read(ORDER_LINES)), orders)
        .groupBy(
            "product_id",
            F.col("period_start").alias("snapshot_date"),
            F.year("order_day").alias("order_year"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum("line_total").alias("amount"),
            F.sum("order_qty").alias("units"),
        )
    )
    as_was_df = extracts.products(source, source.read(SNAPSHOTS))
    as_was_df = as_was_df.selectExpr(
        "product_id", "snapshot_date", "product_category AS category_then"
    )
    as_is_df = extracts.products(source, source.latest_snapshot())
    as_is_df = as_is_df.selectExpr("product_id", "product_category AS category_now")
    return (
        product_totals.join(as_was_df, ["product_id", "snapshot_date"], "left")
        .join(as_is_df, "product_id", "left")
        .fillna(ABSENT, ["category_then", "category_now"])
        .groupBy("order_year", "category_then", "category_now")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("units").alias("units"),
        )
    )


def sales_by_city_as_was(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate online sales by year and the buyer's city as of the order date (null if unknown).

    Unlike the star schema, whose customers have a single home address, this includes customers who have moved.
    """
    source = Source(spark, source_dir)
    order_totals = extracts.measured(source.read(ORDER_LINES)).groupBy("sales_order_id")
    order_totals = order_totals.agg(
        F.sum("line_total").alias("amount"), F.sum("order_qty").alias("units")
    )
    orders = lookup_as_of(
        _read_dated_online_orders(source),
        customer_versions(source),
        "customer_id",
        "order_day",
    )
    return (
        orders.join(order_totals, "sales_order_id")
        .groupBy(F.year("order_day").alias("order_year"), "city")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("units").alias("units"),
        )
    )


def late_orders_missed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return online orders that arrived after an incremental load had advanced the watermark past their order date."""
    source = Source(spark, source_dir)
    orders = lookup_period(
        extracts.read_online_orders(source), "order_day", source.snapshot_dates[1:]
    )
    received_day = F.col("received_at").cast("date")
    return orders.filter(received_day >= F.col("next_start")).select(
        "sales_order_id",
        "customer_id",
        "order_day",
        F.col("next_start").alias("cutoff_date"),
        F.datediff(received_day, "order_day").alias("days_late"),
    )


def products_unsold_since_mark(
    spark: SparkSession, source_dir: str, watermark: date = INITIAL_CUTOFF
) -> DataFrame:
    """Return current products with no orders after the watermark, flagging those that were sold earlier."""
    source = Source(spark, source_dir)
    sales = extracts.join_orders(source.read(ORDER_LINES), extracts.orders(source))
    last_sales = sales.groupBy("product_id").agg(F.max("order_day").alias("last_sold"))
    return (
        source.latest_snapshot()
        .join(last_sales, "product_id", "left")
        .filter(F.isnull("last_sold") | (F.col("last_sold") <= F.lit(watermark)))
        .select(
            "product_id",
            "product_name",
            "product_number",
            F.isnotnull("last_sold").alias("sold_before"),
        )
    )
