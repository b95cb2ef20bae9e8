"""Reconciliation of source order lines: each is either loaded or excluded with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import month_label
from starforge.operators.lookups import balanced_join
from starforge.operators.rows import first_matching_reason
from starforge.operators.skew import scale_shuffle_partitions
from starforge.plans import extracts
from starforge.plans.loads.facts import QUARANTINE_SALES
from starforge.plans.loads.star import full_refresh
from starforge.plans.model import MONEY_TOTAL
from starforge.sources.shop import ORDER_LINES, Source
from starforge.sources.warehouse import Warehouse


def classify_line_outcomes(source: Source) -> DataFrame:
    """Label each order line with the first reason a full refresh would exclude it, or 'loaded' if none applies."""
    customers = extracts.customers(source).selectExpr(
        "customer_id", "true AS has_customer"
    )
    products = source.latest_snapshot().selectExpr("product_id", "true AS has_product")
    orders = balanced_join(extracts.orders(source), customers, "customer_id", "left")
    source_lines = source.read(ORDER_LINES)
    lines = balanced_join(source_lines, products, "product_id", "left")
    lines = balanced_join(
        lines,
        orders.withColumn("has_order", F.lit(True)),
        "sales_order_id",
        "left",
        source_lines,
    )
    outcome = first_matching_reason(
        {
            "no_order": F.isnull("has_order"),
            "not_online": ~F.col("online_order_flag").eqNullSafe(True),
            "no_customer": F.isnull("has_customer"),
            "no_product": F.isnull("has_product"),
            "no_date": ~extracts.is_in_calendar("order_day"),
            "null_measure": F.isnull("order_qty") | F.isnull("unit_price"),
            "loaded": F.lit(True),
        }
    )
    return lines.select(*ORDER_LINES.columns, "order_day", outcome.alias("outcome"))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate line count, units and amount by order month and outcome. Line counts sum to the source row count."""
    totals = (
        classify_line_outcomes(Source(spark, source_dir))
        .groupBy(F.trunc("order_day", "month").alias("order_month"), "outcome")
        .agg(
            F.count("*").alias("line_count"),
            F.coalesce(F.sum("order_qty"), F.lit(0)).alias("units"),
            F.coalesce(F.sum(extracts.line_total()), F.lit(0))
            .cast(MONEY_TOTAL)
            .alias("amount"),
        )
    )
    return totals.withColumn(
        "order_month", F.coalesce(month_label(F.col("order_month")), F.lit("unknown"))
    )


def quarantine_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate the line count, order count and amount of quarantined sales by run and reason."""
    quarantined = warehouse.read(QUARANTINE_SALES)
    scale_shuffle_partitions(quarantined)
    return quarantined.groupBy("run_id", "reason").agg(
        F.sum("line_count").alias("line_count"),
        F.count_distinct("sales_order_id").alias("order_count"),
        F.sum("line_total").cast(MONEY_TOTAL).alias("amount"),
    )


def refresh_quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the sales that a full refresh quarantines, by reason, to help prioritize source data fixes."""
    warehouse = Warehouse.scratch(spark)
    full_refresh(Source(spark, source_dir), warehouse)
    return quarantine_summary(warehouse).drop("run_id")
