"""Sales reports. Each takes a `Star`, such as `Star.open(warehouse)`, and reads only stored tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.documents import Field, shred_xml
from starforge.operators.lookups import balanced_join, lookup_join
from starforge.operators.ordering import last_per_group, number_rows, top_per_group
from starforge.operators.profiling import count_members
from starforge.operators.rows import first_matching_reason, union_all
from starforge.operators.skew import scale_shuffle_partitions
from starforge.plans import extracts
from starforge.plans.imports.surveys import SURVEY_LAYOUT
from starforge.plans.loads.star import build_scratch_star
from starforge.plans.model import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, MONEY_TOTAL, Star
from starforge.sources.scratch import materialize
from starforge.sources.shop import ACCOUNTS, PERSONS, Source

# Placeholder for a missing survey answer.
NO_ANSWER = "UNKNOWN"


def _sales_aggregates(
    amount_column: str = "line_total", quantity_column: str = "order_qty"
) -> tuple[Column, Column]:
    return F.sum(amount_column).cast(MONEY_TOTAL).alias("revenue"), F.sum(
        quantity_column
    ).alias("units")


def by_city_category_month(star: Star) -> DataFrame:
    """Aggregate revenue and units by customer city, product category and month name across all years."""
    sales = star.describe(star.facts, DIM_PRODUCT, "product_category")
    sales = star.describe(sales, DIM_CUSTOMER, "city")
    # The date dimension needs no shuffle. Join it last so the other joins sort rows with a date key, not a month name.
    sales = star.describe(sales, DIM_DATE, "month_name")
    return sales.groupBy("city", "product_category", "month_name").agg(
        *_sales_aggregates()
    )


def by_weekday(star: Star) -> DataFrame:
    """Report days with sales, orders, revenue, units and share of annual revenue by year and weekday."""
    scale_shuffle_partitions(star.facts)
    # Each order has a single date, so distinct order counts are additive across days.
    daily = star.facts.groupBy("date_key").agg(
        F.count_distinct("sales_order_id").alias("orders"), *_sales_aggregates()
    )
    daily = star.describe(
        daily,
        DIM_DATE,
        "year(calendar_date) AS order_year",
        "weekday_number",
        "weekday_name",
    )
    totals = daily.groupBy("order_year", "weekday_number", "weekday_name").agg(
        F.count("*").alias("sales_days"),
        F.sum("orders").alias("order_count"),
        *_sales_aggregates("revenue", "units")
    )
    year_revenue = F.sum("revenue").over(Window.partitionBy("order_year"))
    return totals.withColumn(
        "year_share",
        F.try_divide(F.col("revenue").cast("double"), year_revenue.cast("double")),
    )


def _label_hierarchy(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign an integer label to each rollup group and tag products with `labels`: [total, category, subcategory]."""
    level_columns = ["product_category", "product_subcategory"]
    groups = (
        products.select(*level_columns)
        .distinct()
        .rollup(*level_columns)
        .count()
        .drop("count")
    )
    groups = number_rows(groups, level_columns, "label", first=0)
    # Nulls sort first, so the grand total has label 0 and each category immediately precedes its subcategories.
    category_label = F.min("label").over(Window.partitionBy("product_category"))
    paths = groups.select(
        *level_columns, F.array(F.lit(0), category_label, "label").alias("labels")
    )
    labelled_products = lookup_join(products, paths, level_columns).select(
        "product_key", "product_id", "labels"
    )
    return groups, materialize(labelled_products, "labelled-products")


def hierarchy_rollup(star: Star) -> DataFrame:
    """Roll up revenue, units, distinct orders and distinct buyers by product, subcategory, category and grand total.

    Distinct counts under a rollup would shuffle every fact twelve times. Here only the product-level buyer
    count shuffles a row per fact; the few higher-level groups are counted using bitmaps per order and buyer.
    """
    labelled_groups, products = _label_hierarchy(star.version.read(DIM_PRODUCT))
    sales = balanced_join(star.facts, products, "product_key")
    # Product-level aggregates need only the last label, so their customer join can omit the array from its sort.
    buyers = star.describe(
        sales.withColumn("label", F.element_at("labels", -1)),
        DIM_CUSTOMER,
        "customer_id",
    )
    # The fact grain is one row per order and product, so at product level the row count equals the order count.
    product_totals = buyers.groupBy("label", "product_id").agg(
        *_sales_aggregates(),
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("buyer_count")
    )
    rollup_totals = (
        star.facts.groupBy("product_key")
        .agg(*_sales_aggregates())
        .join(products.withColumn("label", F.explode("labels")), "product_key")
        .groupBy("label")
        .agg(*_sales_aggregates("revenue", "units"))
        .join(count_members(sales, "sales_order_id", "labels", "order_count"), "label")
        .join(count_members(buyers, "customer_id", "labels", "buyer_count"), "label")
    )
    groups = labelled_groups.join(
        union_all([product_totals, rollup_totals]), "label"
    ).drop("label")
    # The dimension contains no nulls, so a null always marks a rolled-up column.
    level = first_matching_reason(
        {
            "total": F.isnull("product_category"),
            "category": F.isnull("product_subcategory"),
            "subcategory": F.isnull("product_id"),
            "product": F.lit(True),
        }
    )
    return groups.select(level.alias("summary_level"), "*")


def top_products(star: Star, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue per city with their latest names, breaking ties by lowest ID."""
    sales = star.describe(
        star.describe(star.facts, DIM_PRODUCT, "product_id"), DIM_CUSTOMER, "city"
    )
    totals = sales.groupBy("city", "product_id").agg(*_sales_aggregates())
    ranked = top_per_group(
        totals, ["city"], [F.desc("revenue"), "product_id"], count, "city_rank"
    )
    latest_products = last_per_group(
        star.version.read(DIM_PRODUCT), ["product_id"], ["valid_from"]
    )
    ranked = lookup_join(
        ranked, latest_products.select("product_id", "product_name"), "product_id"
    )
    return ranked.select(
        "city", "city_rank", "product_id", "product_name", "revenue", "units"
    )


def sales_by_city_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a scratch star schema and run its main report: revenue and units by city, category and month."""
    return by_city_category_month(build_scratch_star(Source(spark, source_dir)))


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a scratch star schema and report sales by year and weekday."""
    return by_weekday(build_scratch_star(Source(spark, source_dir)))


def sales_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a scratch star schema and report sales at every level of the product hierarchy."""
    return hierarchy_rollup(build_scratch_star(Source(spark, source_dir)))


def top_products_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a scratch star schema and report the top ten products by revenue in each city."""
    return top_products(build_scratch_star(Source(spark, source_dir)))


def sales_by_survey_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer count, buyer count and revenue by education and income range from the customer surveys.

    The star schema doesn't store the account-to-person mapping, so this report reads the source.
    """
    source = Source(spark, source_dir)
    segment_keys = ["education", "income_range"]
    layout = replace(
        SURVEY_LAYOUT,
        fields=(Field("education", "Education"), Field("income_range", "YearlyIncome")),
    )
    answers = shred_xml(
        source.read_for_parsing(PERSONS), "demographics", layout
    ).select("person_id", *segment_keys)
    spending = (
        extracts.get_loadable_lines(source)
        .groupBy("customer_id")
        .agg(F.sum("line_total").alias("spent"))
    )
    return (
        balanced_join(
            extracts.customers(source),
            answers,
            "person_id",
            "left",
            scan=source.read(ACCOUNTS),
        )
        .join(spending, "customer_id", "left")
        .fillna(NO_ANSWER, segment_keys)
        .groupBy(*segment_keys)
        .agg(
            F.count("*").alias("customer_count"),
            F.count("spent").alias("buyer_count"),
            F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
        )
    )
