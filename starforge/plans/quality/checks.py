"""Warehouse constraint checks that run against the source before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import constraints
from starforge.operators.rows import union_all
from starforge.plans import extracts
from starforge.plans.loads.limits import STAR_LIMITS
from starforge.sources import shop
from starforge.sources.shop import Source

# (child table, foreign key column, parent table). The column has the same name in both tables.
SOURCE_FOREIGN_KEYS = (
    (shop.ORDER_LINES, "sales_order_id", shop.ORDERS),
    (shop.ORDER_LINES, "product_id", shop.SNAPSHOTS),
    (shop.ORDERS, "customer_id", shop.ACCOUNTS),
    (shop.ACCOUNTS, "person_id", shop.PERSONS),
    (shop.ADDRESS_LINKS, "person_id", shop.PERSONS),
    (shop.ADDRESS_LINKS, "address_id", shop.ADDRESSES),
    (shop.SNAPSHOTS, "subcategory_id", shop.SUBCATEGORIES),
    (shop.SUBCATEGORIES, "category_id", shop.CATEGORIES),
)

# Declared maximum lengths of the string columns, plus the smallint upper bound for the quantity.
DECLARED_BOUNDS = {
    **STAR_LIMITS.lengths,
    "order_qty": max(STAR_LIMITS.ranges["order_qty"]),
}

STAGED_FACT_KEY = ("customer_id", "product_id", "order_day", "sales_order_id")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count staged sales with a null date, quantity or amount, per order, product and column."""
    staged_sales = extracts.staged_sales(Source(spark, source_dir))
    required_columns = ["order_day", "order_qty", "line_total"]
    return constraints.null_violations(
        staged_sales, required_columns, ["sales_order_id", "product_id"], "copies"
    )


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the staged customers and staged sales."""
    source = Source(spark, source_dir)
    customers = extracts.staged_customers(source)
    sales = extracts.staged_sales(source)
    violations_by_table = {
        "customer": constraints.primary_key_violations(
            customers, ["customer_id"], "home_count"
        ),
        "fact": constraints.primary_key_violations(sales, STAGED_FACT_KEY, "copies"),
    }
    violations = union_all(
        df.withColumn("table_name", F.lit(name))
        for name, df in violations_by_table.items()
    )
    return violations.select("table_name", *STAGED_FACT_KEY, "violation", "row_count")


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the source, whose rows would be dropped by joins during a load."""
    source = Source(spark, source_dir)
    return union_all(
        constraints.foreign_key_violations(
            source.read(child_table), column, source.read(parent_table)
        ).select(F.lit(f"{child_table.name}.{column}").alias("source_column"), "*")
        for child_table, column, parent_table in SOURCE_FOREIGN_KEYS
    )


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values that are longer or larger than the warehouse declares."""
    source = Source(spark, source_dir)
    snapshots = source.read(shop.SNAPSHOTS)
    grouped_lines = source.read(shop.ORDER_LINES).groupBy(
        "sales_order_id", "product_id"
    )
    check_specs = {
        "customer_name": (
            source.read(shop.PERSONS),
            "person_id",
            F.length(extracts.customer_name()),
        ),
        "city": (source.read(shop.ADDRESSES), "address_id", F.length("city")),
        "product_name": (snapshots, "product_id", F.length("product_name")),
        "product_number": (snapshots, "product_id", F.length("product_number")),
        "order_qty": (
            grouped_lines.agg(F.sum("order_qty").alias("total")),
            "sales_order_id",
            F.abs("total"),
        ),
    }
    return union_all(
        constraints.bound_violations(*spec, DECLARED_BOUNDS[name]).select(
            F.lit(name).alias("column_name"), "*"
        )
        for name, spec in check_specs.items()
    )


CHECKS = {
    "not_null": check_not_null,
    "primary_keys": check_primary_keys,
    "foreign_keys": check_foreign_keys,
    "type_bounds": check_type_bounds,
}


def validate_source(
    source: Source, check_names: Sequence[str] = tuple(CHECKS)
) -> constraints.Verdict:
    """Run the named `CHECKS` and return a pass/fail result. Call `.require()` on it to abort a load on invalid data."""
    return constraints.run_checks(
        {name: CHECKS[name](source.spark, source.folder) for name in check_names}
    )


def require_clean_source(source: Source) -> None:
    """Raise an error if the source fails any check."""
    validate_source(source).require()
