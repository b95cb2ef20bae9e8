"""Load the customer, product and date dimensions, and merge subsequent snapshots into them."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_attributes
from starforge.operators.changes import Collation, exactly
from starforge.operators.constraints import (
    ConstraintError,
    Verdict,
    check_primary_key_and_nulls,
    primary_key_violations,
    run_checks,
)
from starforge.operators.history import (
    Dimension,
    apply_changes,
    detect_changes,
    new_versions,
    open_versions,
)
from starforge.operators.ordering import next_key
from starforge.operators.profiling import grain_profile, null_profile
from starforge.operators.rows import any_of, union_all
from starforge.operators.skew import scale_shuffle_partitions
from starforge.plans import extracts
from starforge.plans.loads.limits import NO_LIMITS, Limits
from starforge.plans.model import (
    CALENDAR_DAYS,
    CALENDAR_START,
    CUSTOMER,
    CUSTOMER_COLUMNS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FIRST_INCREMENT_DATE,
    HISTORY_START,
    PRODUCT,
    PRODUCT_COLUMNS,
)
from starforge.session import run_in_parallel
from starforge.sources.shop import LATER, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Draft, Version, Warehouse

STAGE_CUSTOMER = Table("stage_customer", {**CUSTOMER_COLUMNS, "home_count": "bigint"})
STAGE_PRODUCT = Table("stage_product", PRODUCT_COLUMNS)
QUARANTINE_CUSTOMER = Table(
    "quarantine_customer", {**STAGE_CUSTOMER.columns, "reason": "string"}
)
QUARANTINE_PRODUCT = Table(
    "quarantine_product", {**STAGE_PRODUCT.columns, "reason": "string"}
)
STAGING_PROFILE = Table(
    "staging_profile",
    {
        "stage": "string",
        "finding": "string",
        "column_names": "string",
        "row_count": "bigint",
    },
)


def record_profile(
    draft: Draft,
    stages: Mapping[str, DataFrame],
    key_columns: Sequence[str],
    weight_column: str | None = None,
) -> None:
    """Record per-column null counts for each stage of a dataset, and the duplicate key count for the first stage."""
    profiles = [
        null_profile(df, weight_column).select(
            F.lit(stage), F.lit("nulls"), "column_name", "null_count"
        )
        for stage, df in stages.items()
    ]
    stage, df = next(iter(stages.items()))
    duplicate_profile = grain_profile(
        df, {",".join(key_columns): key_columns}, weight_column
    )
    profiles.append(
        duplicate_profile.select(
            F.lit(stage), F.lit("duplicates"), "grain", "surplus_rows"
        )
    )
    draft.append(
        STAGING_PROFILE,
        union_all(profile.toDF(*STAGING_PROFILE.columns) for profile in profiles),
    )


def get_last_applied_snapshot(version: Version, table: Table) -> date | None:
    """Return the date of the last snapshot applied to `table`, if any."""
    iso_date = version.progress.get(f"{table.name}.snapshot")
    return date.fromisoformat(iso_date) if iso_date else None


def record_applied_snapshot(draft: Draft, table: Table, day: date | None) -> None:
    draft.progress[f"{table.name}.snapshot"] = day.isoformat() if day else None


def check_snapshot_order(version: Version, table: Table, day: date) -> None:
    last_applied = get_last_applied_snapshot(version, table)
    if last_applied and day < last_applied:
        raise ConstraintError(
            f"{table.name} already holds the snapshot of {last_applied}, which follows {day}"
        )


def write_dimension(draft: Draft, dimension: Dimension, versions: DataFrame) -> None:
    """Validate the not-null and primary key constraints, then overwrite the dimension.

    Surrogate keys are row numbers and always unique, so uniqueness is checked on the business key and `valid_from`.
    """
    natural_key_table = replace(
        dimension.table, primary_key=(dimension.business_key, "valid_from")
    )
    check_primary_key_and_nulls(versions, natural_key_table).require()
    draft.replace(dimension.table, versions)


def _load_members(
    draft: Draft, dimension: Dimension, members: DataFrame, valid_from: date
) -> None:
    write_dimension(draft, dimension, new_versions(members, dimension, valid_from))


def _stage_customers(
    source: Source, draft: Draft, limits: Limits = NO_LIMITS
) -> DataFrame:
    """Stage the customers and return them with a rejection `reason`, which is null for valid rows."""
    staged = draft.replace(STAGE_CUSTOMER, extracts.staged_customers(source))
    return staged.withColumn(
        "reason",
        F.coalesce(
            extracts.customer_rejection_reason(), limits.first_broken(CUSTOMER_COLUMNS)
        ),
    )


def load_customers(source: Source, draft: Draft, limits: Limits = NO_LIMITS) -> None:
    """Stage, profile and validate the customers, and overwrite the dimension with one version per valid customer."""
    staged = _stage_customers(source, draft, limits)
    run_in_parallel(
        draft.spark,
        lambda: _load_members(
            draft, CUSTOMER, staged.filter(F.isnull("reason")), HISTORY_START
        ),
        lambda: draft.replace(
            QUARANTINE_CUSTOMER, staged.filter(F.isnotnull("reason"))
        ),
        lambda: record_profile(
            draft, {"customers": staged.drop("reason")}, ["customer_id"], "home_count"
        ),
    )
    record_applied_snapshot(draft, DIM_CUSTOMER, HISTORY_START)


def load_products(
    source: Source,
    draft: Draft,
    snapshot_date: date | None = HISTORY_START,
    valid_from: date = HISTORY_START,
    limits: Limits = NO_LIMITS,
) -> None:
    """Stage a product snapshot with its category names, and overwrite the dimension with one version per product."""
    snapshot = source.snapshot(snapshot_date)
    scale_shuffle_partitions(snapshot)
    staged = draft.replace(STAGE_PRODUCT, extracts.with_categories(source, snapshot))
    filled = extracts.fill_missing_categories(staged)
    violation = limits.first_broken(PRODUCT_COLUMNS)
    if limits.columns:
        draft.replace(
            QUARANTINE_PRODUCT,
            filled.withColumn("reason", violation).filter(violation.isNotNull()),
        )
    run_in_parallel(
        draft.spark,
        lambda: _load_members(
            draft, PRODUCT, filled.filter(violation.isNull()), valid_from
        ),
        lambda: record_profile(
            draft,
            {"products": staged, "products with defaults": filled},
            ["product_id"],
        ),
    )
    record_applied_snapshot(draft, DIM_PRODUCT, snapshot_date)


def load_calendar(
    draft: Draft, start_date: date = CALENDAR_START, num_days: int = CALENDAR_DAYS
) -> None:
    """Overwrite the date dimension with `num_days` consecutive dates. Surrogate keys start at 1."""
    calendar_date = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    columns = {
        "date_key": F.col("id") + 1,
        "calendar_date": calendar_date,
        **date_attributes(calendar_date),
    }
    draft.replace(
        DIM_DATE, draft.spark.range(num_days, numPartitions=1).withColumns(columns)
    )


def load_dimensions(
    source: Source,
    draft: Draft,
    snapshot_date: date | None = HISTORY_START,
    valid_from: date = HISTORY_START,
    limits: Limits = NO_LIMITS,
) -> None:
    """Overwrite the customer, product and date dimensions in parallel."""
    run_in_parallel(
        draft.spark,
        lambda: load_customers(source, draft, limits),
        lambda: load_products(source, draft, snapshot_date, valid_from, limits),
        lambda: load_calendar(draft),
    )


def get_changes_table(dimension: Dimension) -> Table:
    """Return the staging table definition for changes between a dimension and its next snapshot."""
    columns = {
        name: dimension.table.columns[name]
        for name in (dimension.business_key, *dimension.attributes)
    }
    return Table(
        f"stage_{dimension.table.name}_changes",
        {**columns, "change_kind": "string", "closed_key": "bigint"},
    )


def _count_valid_changes(changes: DataFrame, dimension: Dimension) -> int:
    """Return the number of staged changes, raising if any has a duplicate business key or a null value."""
    change_count, duplicate_count, null_count = changes.agg(
        F.count("*"),
        F.count_if(F.col("change_kind") == "repeated"),
        F.count_if(
            any_of(map(F.isnull, (dimension.business_key, *dimension.attributes)))
        ),
    ).collect()[0]
    Verdict.of(
        {"business_key": duplicate_count, "not_null": null_count}, dimension.table
    ).require()
    return change_count


def _check_versions(versions: DataFrame, dimension: Dimension) -> None:
    """Validate the existing dimension rows.

    A merge preserves these constraints, so validating its input and changes also validates its result.
    """
    table = dimension.table
    checks = {
        "not_null": versions.filter(any_of(map(F.isnull, table.columns))),
        "primary_key": primary_key_violations(versions, table.primary_key),
        "two_open_versions": primary_key_violations(
            open_versions(versions), [dimension.business_key]
        ),
    }
    run_checks(checks, table).require()


def merge_snapshot(
    draft: Draft,
    dimension: Dimension,
    snapshot: DataFrame,
    effective: date,
    tracked: Sequence[str] | None = None,
    collation: Collation = exactly,
    undecided: DataFrame | None = None,
) -> DataFrame:
    """Merge a full snapshot into an SCD Type 2 dimension and return the staged changes.

    An empty snapshot is treated as a missing extract and is a no-op, as is replaying the last snapshot.
    A snapshot is rejected if it has duplicate keys or nulls. It is also rejected if it predates the last one,
    or has the same date but different rows, since a version would then end before it starts.

    `undecided` holds members that were extracted but can't be loaded. They are not inserted, updated or expired.
    """
    table = dimension.table
    changes_table = get_changes_table(dimension)
    check_snapshot_order(draft, table, effective)
    versions = draft.read(table)
    changes, extracted = (
        detect_changes(versions, snapshot, dimension, tracked, collation),
        snapshot,
    )
    if undecided is not None:
        changes = changes.join(undecided, dimension.business_key, "left_anti")
        extracted = union_all([snapshot, undecided])
    changes, snapshot_is_empty, start_key = run_in_parallel(
        draft.spark,
        partial(draft.replace, changes_table, changes),
        extracted.isEmpty,
        lambda: next_key(versions, dimension.key),
    )
    if snapshot_is_empty:
        draft.create(changes_table)
        return draft.read(changes_table)

    if _count_valid_changes(changes, dimension):
        if effective == get_last_applied_snapshot(draft, table):
            raise ConstraintError(
                f"{table.name} already holds a different snapshot of {effective}"
            )
        merged, _ = run_in_parallel(
            draft.spark,
            lambda: apply_changes(versions, changes, dimension, effective, start_key),
            lambda: _check_versions(versions, dimension),
        )
        draft.replace(table, merged)
    record_applied_snapshot(draft, table, effective)
    return changes


def merge_products(
    source: Source, draft: Draft, day: date, tracked: Sequence[str] | None = None
) -> None:
    """Merge the product snapshot for `day`, using `day` as the effective date."""
    merge_snapshot(
        draft, PRODUCT, extracts.products(source, source.snapshot(day)), day, tracked
    )


def merge_customers(
    source: Source, draft: Draft, effective: date, tracked: Sequence[str] | None = None
) -> None:
    """Merge a customer extract: insert new customers, version changed ones and expire deleted ones.

    Customers with multiple home addresses or no city are quarantined, and their dimension rows are left unchanged.
    """
    staged = _stage_customers(source, draft)
    rejected = draft.replace(QUARANTINE_CUSTOMER, staged.filter(F.isnotnull("reason")))
    merge_snapshot(
        draft,
        CUSTOMER,
        staged.filter(F.isnull("reason")),
        effective,
        tracked,
        undecided=rejected,
    )


def merge_dimensions(
    source: Source, draft: Draft, day: date, customers: Source | None = None
) -> None:
    """Merge the product snapshot for `day` and, if provided, the `customers` extract with the same effective date."""
    run_in_parallel(
        draft.spark,
        lambda: merge_products(source, draft, day),
        lambda: customers and merge_customers(customers, draft, day),
    )


def customer_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension from individual accounts with one home address, assigning keys in ID order."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        load_customers(Source(spark, source_dir), draft)
    return warehouse.read(DIM_CUSTOMER)


def product_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension from the initial snapshot, with the category hierarchy denormalized."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        load_products(Source(spark, source_dir), draft)
    return warehouse.read(DIM_PRODUCT)


def date_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension and return it with daily order counts to show that it covers the order dates."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        load_calendar(draft)
    daily_counts = (
        extracts.orders(Source(spark, source_dir)).groupBy("order_day").count()
    )
    daily_counts = daily_counts.toDF("calendar_date", "order_count")
    calendar = warehouse.read(DIM_DATE).join(daily_counts, "calendar_date", "left")
    return calendar.select(*DIM_DATE.columns, "order_count").fillna(0, "order_count")


def product_scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the initial product dimension, merge the first incremental snapshot and return the result."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        load_products(source, draft)
    with warehouse.load() as draft:
        merge_products(source, draft, FIRST_INCREMENT_DATE)
    return warehouse.read(DIM_PRODUCT)


def customer_scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the initial customer dimension, merge the later customer extract and return the result."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        load_customers(Source(spark, source_dir), draft)
    with warehouse.load() as draft:
        merge_customers(Source(spark, source_dir, LATER), draft, FIRST_INCREMENT_DATE)
    return warehouse.read(DIM_CUSTOMER)
