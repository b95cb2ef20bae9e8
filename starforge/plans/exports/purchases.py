"""Sorted and nested JSON exports of purchases (fact table line totals) with their customer attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.json_text import json_struct, render_json
from starforge.operators.documents import NestingSpec, nest_adjacent
from starforge.operators.lookups import balanced_join, lookup_join
from starforge.operators.ordering import number_rows, top_per_group
from starforge.operators.skew import scale_shuffle_partitions
from starforge.plans.loads.star import build_scratch_star
from starforge.plans.model import CUSTOMER_COLUMNS, DIM_CUSTOMER, DIM_PRODUCT, Star
from starforge.sources.files import export_json
from starforge.sources.shop import Source

CUSTOMER_PURCHASES = NestingSpec(
    parent={"Name": "customer_name", "City": "city", "CustomerID": "customer_id"},
    array_key="F",
    child={"Purchase": "purchase"},
)
CHEAPEST_SORT_COLUMNS = ("purchase", "customer_id")
CHEAPEST_LIMIT = 10
PAGE_SIZE = 1000


def _get_purchases(star: Star) -> DataFrame:
    return star.facts.withColumnRenamed("line_total", "purchase")


def _with_customer_attributes(star: Star, df: DataFrame) -> DataFrame:
    return star.describe(df, DIM_CUSTOMER, *CUSTOMER_COLUMNS)


def _get_customers(star: Star) -> DataFrame:
    return star.members(DIM_CUSTOMER, *CUSTOMER_COLUMNS)


def cheapest_purchases(
    star: Star, name: str | None = None, count: int = CHEAPEST_LIMIT
) -> DataFrame:
    """Return the `count` cheapest purchases as flat rows, optionally filtered by exact customer name."""
    purchases = _get_purchases(star)
    if name is None:
        # Filter on the highest qualifying amount to prune nearly all facts before the join, unless many are tied.
        scale_shuffle_partitions(star.facts)
        lowest_amounts = purchases.select("purchase").orderBy("purchase").limit(count)
        candidates = purchases.filter(
            F.col("purchase") <= lowest_amounts.agg(F.max("purchase")).scalar()
        )
        df = top_per_group(candidates, ["customer_key"], ["purchase"], count).join(
            _get_customers(star), "customer_key"
        )
    else:
        df = _with_customer_attributes(star, purchases).filter(
            F.col("customer_name") == name
        )
    return (
        df.select(*CUSTOMER_COLUMNS, "purchase")
        .orderBy(*CHEAPEST_SORT_COLUMNS)
        .limit(count)
    )


def cheapest_purchases_document(
    star: Star, name: str | None = None, count: int = CHEAPEST_LIMIT
) -> DataFrame:
    """Return one row with `cheapest_purchases` as a nested JSON array, which is null if there are no purchases."""
    return nest_adjacent(
        cheapest_purchases(star, name, count),
        [],
        CHEAPEST_SORT_COLUMNS,
        CUSTOMER_PURCHASES,
    )


def build_cheapest_documents_by_name(
    star: Star, count: int = CHEAPEST_LIMIT
) -> DataFrame:
    """Build `cheapest_purchases_document` for every customer name. Customers who share a name are ranked together."""
    scale_shuffle_partitions(star.facts)
    candidates = top_per_group(
        _get_purchases(star), ["customer_key"], ["purchase"], count
    )
    candidates = candidates.join(_get_customers(star), "customer_key")
    cheapest = top_per_group(
        candidates, ["customer_name"], CHEAPEST_SORT_COLUMNS, count
    )
    return nest_adjacent(
        cheapest, ["customer_name"], CHEAPEST_SORT_COLUMNS, CUSTOMER_PURCHASES
    )


def register_sql_functions(star: Star) -> None:
    """Register `cheapest_purchases()` and `cheapest_purchases_of(name)` as session-scoped SQL functions."""
    spark = star.version.spark
    cheapest_purchases_document(star).createOrReplaceTempView(
        "cheapest_purchases_overall"
    )
    # Rank after the join so the name predicate is pushed down to the dimension and prunes other customers' facts.
    by_name = top_per_group(
        _with_customer_attributes(star, _get_purchases(star)),
        ["customer_name"],
        CHEAPEST_SORT_COLUMNS,
        CHEAPEST_LIMIT,
    )
    documents = nest_adjacent(
        by_name, ["customer_name"], CHEAPEST_SORT_COLUMNS, CUSTOMER_PURCHASES
    )
    documents.createOrReplaceTempView("cheapest_purchases_by_name")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cheapest_purchases() RETURNS STRING "
        "RETURN SELECT max(json_text) FROM cheapest_purchases_overall"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cheapest_purchases_of(name STRING) RETURNS STRING "
        "RETURN SELECT max(json_text) FROM cheapest_purchases_by_name WHERE customer_name = name"
    )


def build_customer_documents(star: Star) -> DataFrame:
    """Build one nested document of all purchases for each customer dimension row that has any.

    Purchases are pre-aggregated by amount before grouping by customer, so even a hot key with a third of
    all facts collects only one entry per distinct amount. The serialized JSON is still a single value, which
    Spark limits to 2 GB (about 90 million purchases); `build_customer_pages` has no such limit.
    """
    scale_shuffle_partitions(star.facts)
    spec = CUSTOMER_PURCHASES
    amount_counts = _get_purchases(star).groupBy("customer_key", "purchase").count()
    entry = F.struct(
        json_struct(spec.child).alias("child"),
        F.col("count").cast("int").alias("times"),
    )
    per_customer = amount_counts.groupBy("customer_key").agg(
        F.sort_array(F.collect_list(entry)).alias("amounts")
    )
    children = F.flatten(
        F.transform(
            "amounts", lambda amount: F.array_repeat(amount.child, amount.times)
        )
    )
    document = render_json(json_struct(spec.parent).withField(spec.array_key, children))
    return per_customer.join(_get_customers(star), "customer_key").select(
        "customer_id", document.alias("json_text")
    )


def build_customer_pages(star: Star, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build a paginated version of `build_customer_documents`, with at most `page_size` purchases per document.

    `page_no` starts at 1 for each customer. No aggregation group collects more than one page.
    """
    scale_shuffle_partitions(star.facts)
    spec = CUSTOMER_PURCHASES
    sort_keys = ["customer_key", "purchase"]
    ranked = number_rows(
        _get_purchases(star).select(*sort_keys, "sales_order_id"),
        [*sort_keys, "sales_order_id"],
        "place",
    )
    offsets = ranked.groupBy("customer_key").agg(F.min("place").alias("start"))
    pages = (
        balanced_join(ranked, offsets, "customer_key", spread_by="place")
        .groupBy(
            "customer_key",
            F.expr(f"(place - start) div {page_size} + 1").alias("page_no"),
        )
        .agg(F.sort_array(F.collect_list(json_struct(spec.child))).alias("children"))
    )
    document = render_json(
        json_struct(spec.parent).withField(spec.array_key, F.col("children"))
    )
    pages = lookup_join(pages, _get_customers(star), "customer_key")
    return pages.select("customer_id", "page_no", document.alias("json_text"))


def export_sorted_purchases(star: Star, folder: str | None = None) -> DataFrame:
    """Write all purchases to Parquet by ascending amount. Reading the files in name order preserves the sort.

    Returns the rows read back from the files, with `sort_no` as the global row number.
    """
    # Join customers last, so that no join has to sort their names and cities once per purchase.
    df = _with_customer_attributes(
        star, star.describe(_get_purchases(star), DIM_PRODUCT, "product_id")
    )
    df = df.select("sales_order_id", "product_id", *CUSTOMER_COLUMNS, "purchase")
    return number_rows(
        df,
        [*CHEAPEST_SORT_COLUMNS, "sales_order_id", "product_id"],
        "sort_no",
        folder=folder,
    )


def cheapest_purchases_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten cheapest purchases with customer attributes as flat rows."""
    return cheapest_purchases(build_scratch_star(Source(spark, source_dir)))


def cheapest_purchases_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten cheapest purchases with customer attributes as one nested JSON array."""
    return cheapest_purchases_document(build_scratch_star(Source(spark, source_dir)))


def cheapest_purchases_json_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten cheapest purchases for each customer name as a nested JSON array."""
    return build_cheapest_documents_by_name(
        build_scratch_star(Source(spark, source_dir))
    )


def customer_purchases_json_export(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Export one nested JSON document of purchases per buyer to `folder` and return the documents."""
    return export_json(
        build_customer_documents(build_scratch_star(Source(spark, source_dir))), folder
    )


def customer_purchases_paged_export(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each buyer's purchases to `folder` as paginated nested JSON and return the documents."""
    return export_json(
        build_customer_pages(build_scratch_star(Source(spark, source_dir))), folder
    )


def purchases_sorted_export(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Export sorted purchases with customer attributes and a global row number to `folder` and return them."""
    return export_sorted_purchases(
        build_scratch_star(Source(spark, source_dir)), folder
    )
