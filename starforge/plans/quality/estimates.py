"""Approximate profiles that accept a small, specified error to run in a single pass without a large shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import month_label
from starforge.operators import sketches
from starforge.operators.rows import union_all
from starforge.plans import extracts
from starforge.plans.model import MONEY_TOTAL
from starforge.sources import shop
from starforge.sources.shop import Source

DISTINCT_PROFILE_TABLES = (
    shop.ACCOUNTS,
    shop.ADDRESSES,
    shop.ORDERS,
    shop.ORDER_LINES,
    shop.SNAPSHOTS,
)
KEY_COLUMNS = (
    (shop.ORDER_LINES, "product_id"),
    (shop.ORDERS, "customer_id"),
    (shop.ADDRESS_LINKS, "address_id"),
)
PERCENTILES = (1, 25, 50, 75, 99)


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in the large tables to identify candidate keys."""
    source = Source(spark, source_dir)
    return union_all(
        sketches.distinct_estimates(source.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in DISTINCT_PROFILE_TABLES
    )


def approx_frequent_keys(
    spark: SparkSession,
    source_dir: str,
    min_share: float = 1 / 250,
    max_error: float = 1 / 2000,
) -> DataFrame:
    """Find the heavy hitters in each key column, such as a guest account or a best-selling product."""
    source = Source(spark, source_dir)
    return union_all(
        sketches.frequent_values(
            source.read(table).filter(F.isnotnull(column)), column, min_share, max_error
        ).select(F.lit(f"{table.name}.{column}").alias("source_column"), "*")
        for table, column in KEY_COLUMNS
    ).withColumnRenamed("row_count", "filled_count")


def approx_amount_quantiles(
    spark: SparkSession, source_dir: str, rank_error: float = 1 / 4000
) -> DataFrame:
    """Estimate line amount percentiles per month and overall ('all') to reveal outliers and drift."""
    source = Source(spark, source_dir)
    orders = extracts.orders(source).filter(F.isnotnull("order_date"))
    order_months = orders.select(
        "sales_order_id", F.trunc("order_day", "month").alias("month")
    )
    lines = extracts.join_orders(
        extracts.measured(source.read(shop.ORDER_LINES)), order_months
    )
    return sketches.quantile_estimates(
        lines, "month", "line_total", PERCENTILES, rank_error
    ).select(
        F.coalesce(month_label(F.col("month")), F.lit("all")).alias("order_month"),
        "pct",
        F.col("row_count").alias("line_count"),
        F.col("estimate").cast(MONEY_TOTAL).alias("amount_estimate"),
    )
