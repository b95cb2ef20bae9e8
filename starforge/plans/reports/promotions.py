"""Sales attribution for promotions.

Joining every order line to every promotion of its product would cause a large fan-out for heavily promoted
best sellers. Instead, promotion start and end dates split each product's timeline into disjoint intervals.
A line falls into at most one interval, and a promotion's sales are the running totals at its end minus
those at its start.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.operators.lookups import lookup_join
from starforge.operators.skew import salt_hot_keys
from starforge.plans import extracts
from starforge.plans.imports.promotions import (
    PROMOTION_BUSINESS_KEY,
    read_landed_files,
    parse_promotions,
)
from starforge.plans.model import MONEY_TOTAL
from starforge.session import run_in_parallel
from starforge.sources.files import split_lines
from starforge.sources.scratch import materialize
from starforge.sources.shop import ORDER_LINES, Source

_METRICS = ("line_count", "revenue", "units", "weighted_revenue")


def _build_boundary_events(bridge: DataFrame) -> DataFrame:
    """Emit two events per promotion and product: `step` +1 on the start date and -1 the day after the end date."""
    start_date = F.col("start_at").cast("date")
    end_exclusive = F.date_add(F.col("end_at").cast("date"), 1)
    steps = F.create_map(F.lit(1), start_date, F.lit(-1), end_exclusive)
    return bridge.select(
        *PROMOTION_BUSINESS_KEY, "product_id", F.explode(steps).alias("step", "day")
    )


def _build_intervals(boundaries: DataFrame) -> DataFrame:
    """Build [`day`, `next_day`) intervals per product, with the number of active promotions in `running`."""
    deltas = boundaries.groupBy("product_id", "day").agg(F.sum("step").alias("step"))
    window = Window.partitionBy("product_id").orderBy("day")
    return deltas.withColumns(
        {"next_day": F.lead("day").over(window), "running": F.sum("step").over(window)}
    )


def _explode_active_intervals_by_month(
    intervals: DataFrame, min_order_date: date, max_order_date: date
) -> DataFrame:
    """Explode intervals with an active promotion into one row per `month`, clipped to the order date range."""
    start = F.greatest("day", date_literal(min_order_date))
    end = F.least(F.date_sub("next_day", 1), date_literal(max_order_date))
    months = F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH"))
    return intervals.filter(F.col("running") > 0).withColumn(
        "month", F.explode(F.when(start <= end, months))
    )


def _aggregate_sales_by_interval(
    active_intervals: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate sales per interval. Joining on product and month limits each line to 31 candidate intervals."""
    sales = extracts.join_orders(
        lines, orders.withColumn("month", F.trunc("order_day", "month"))
    )
    sales, active_intervals, join_keys = salt_hot_keys(
        sales, active_intervals, ["product_id"], scan=lines
    )
    return (
        lookup_join(sales, active_intervals, [*join_keys, "month"])
        .filter(
            (F.col("day") <= F.col("order_day"))
            & (F.col("order_day") < F.col("next_day"))
        )
        .groupBy("product_id", "day")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("line_total").cast("decimal(26,4)").alias("revenue"),
            F.sum("order_qty").alias("units"),
        )
    )


def _compute_prior_totals(intervals: DataFrame, interval_sales: DataFrame) -> DataFrame:
    """Compute running totals over all preceding intervals for each product and boundary date.

    Weighted revenue is a decimal with scale 16, so subtracting totals loses no precision.
    """
    prior_window = (
        Window.partitionBy("product_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.join(interval_sales, ["product_id", "day"], "left")
        .withColumn("weighted_revenue", F.try_divide("revenue", "running"))
        .select(
            "product_id",
            "day",
            *(F.sum(metric).over(prior_window).alias(metric) for metric in _METRICS)
        )
    )


def measure_promotions(
    bridge: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute line count, revenue and units for each promotion's products over its active period.

    `weighted_revenue` allocates a line equally among its matching promotions, so it is additive across them.
    `bridge` must have one row per promotion and product. `orders` needs an `order_day` column and `lines`
    needs a `line_total` column.
    """
    boundaries = _build_boundary_events(bridge)
    intervals, (min_date, max_date) = run_in_parallel(
        bridge.sparkSession,
        lambda: materialize(_build_intervals(boundaries), "stretches"),
        lambda: orders.agg(F.min("order_day"), F.max("order_day")).collect()[0],
    )
    active_intervals = _explode_active_intervals_by_month(
        intervals, min_date or date.max, max_date or date.min
    )
    totals = _compute_prior_totals(
        intervals, _aggregate_sales_by_interval(active_intervals, orders, lines)
    )
    is_end_event = F.col("step") < 0
    differences = (
        F.coalesce(
            F.sum(F.when(is_end_event, F.col(metric)).otherwise(-F.col(metric))),
            F.lit(0),
        ).alias(metric)
        for metric in _METRICS
    )
    metrics = (
        lookup_join(boundaries, totals, ["product_id", "day"])
        .groupBy(*PROMOTION_BUSINESS_KEY)
        .agg(*differences)
    )
    return metrics.withColumns(
        {
            "revenue": F.col("revenue").cast(MONEY_TOTAL),
            "weighted_revenue": F.col("weighted_revenue").cast("double"),
        }
    )


def promotion_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report total and weighted sales, both online and offline, for every promotion in the landed files."""
    source = Source(spark, source_dir)
    file_lines = split_lines(read_landed_files(source, "products")).filter(
        F.col("line_no") > 1
    )
    bridge = (
        parse_promotions(file_lines)
        .filter(F.isnull("reason"))
        .select(*PROMOTION_BUSINESS_KEY, "product_id")
    )
    orders = extracts.orders(source).filter(F.isnotnull("order_date"))
    order_lines = extracts.measured(source.read(ORDER_LINES))
    return measure_promotions(
        materialize(bridge.distinct(), "bridge"), orders, order_lines
    )
