"""Staging-only jobs: the raw sales extract for profiling and the scheduled catalogue copy."""

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.history import open_versions
from starforge.operators.lookups import balanced_join, lookup_key, update_key
from starforge.operators.ordering import next_key
from starforge.operators.rows import repeat_rows
from starforge.plans import extracts
from starforge.plans.loads.control import Clock, Run, read_sorted_run_log, utc_now
from starforge.plans.loads.dimensions import load_dimensions, merge_dimensions
from starforge.plans.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    FIRST_INCREMENT_DATE,
    MONEY,
    SALES_COMPRESSION,
)
from starforge.session import run_in_parallel
from starforge.sources.scratch import materialize
from starforge.sources.shop import LATER, SNAPSHOTS, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

# Start dates of the dimension versions a raw sale references. Updated together with the surrogate keys.
_VALID_FROM_COLUMNS = ("customer_valid_from", "product_valid_from")
STAGE_RAW_SALES = Table(
    "stage_raw_sales",
    {
        **dict.fromkeys(FACT_SALES.foreign_keys, "bigint"),
        "customer_id": "bigint",
        "product_id": "bigint",
        "sales_order_id": "bigint",
        "order_day": "date",
        "order_qty": "smallint",
        "line_total": MONEY,
        **dict.fromkeys(_VALID_FROM_COLUMNS, "date"),
    },
    compression=SALES_COMPRESSION,
)
# Null count per surrogate key column after each key update of the raw sales.
NULL_KEY_COUNTS = Table(
    "null_key_counts", dict.fromkeys(("update_no", *FACT_SALES.foreign_keys), "bigint")
)
STAGE_CATALOGUE = Table("stage_catalogue", SNAPSHOTS.columns)

# Run log message for the catalogue job.
CATALOGUE_LOG_MESSAGE = "Row inserted at =>"


def stage_raw_sales(
    source: Source,
    warehouse: Warehouse,
    after: date | None = None,
    through: date | None = None,
) -> None:
    """Truncate and reload the raw sales staging table, leaving the surrogate keys null."""
    sales = extracts.staged_sales(source, after, through)
    with warehouse.load() as draft:
        draft.create(STAGE_RAW_SALES)
        draft.append(STAGE_RAW_SALES, repeat_rows(sales, "copies"))


def _find_changed_keys(
    staged: DataFrame,
    entity: str,
    versions: DataFrame,
    lookup_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Return customers or products whose surrogate key changed, with the new key and its start date in `_new`.

    All sales of a dimension member are updated together, so each member is looked up once. Materializing the
    changes lets Spark detect when they are small enough to broadcast, which avoids shuffling the sales.
    """
    id_col = f"{entity}_id"
    key_col = f"{entity}_key"
    start_col = f"{entity}_valid_from"
    old_keys = materialize(
        staged.select(id_col, key_col, start_col).distinct(), "held-keys"
    )
    key_struct = F.struct(key_col, start_col)
    new_keys = lookup_fn(
        old_keys.withColumn("_old", key_struct).drop(start_col),
        open_versions(versions),
        id_col,
        key_col,
    )
    start_dates = versions.selectExpr(key_col, f"valid_from AS {start_col}")
    changed = balanced_join(
        new_keys, start_dates, key_col, "left", scan=old_keys, spread_by=id_col
    ).filter(~key_struct.eqNullSafe(F.col("_old")))
    return materialize(
        changed.groupBy(id_col).agg(F.max(key_struct).alias("_new")), "changed-keys"
    )


def _apply_key_changes(
    sales: DataFrame, entity: str, changes: DataFrame, staged: DataFrame
) -> DataFrame:
    new_values = F.col("_new")
    columns = (f"{entity}_key", f"{entity}_valid_from")
    updates = {
        name: F.when(new_values.isNotNull(), new_values[name]).otherwise(F.col(name))
        for name in columns
    }
    return (
        balanced_join(sales, changes, f"{entity}_id", "left", scan=staged)
        .withColumns(updates)
        .drop("_new")
    )


def update_staged_keys(warehouse: Warehouse) -> None:
    """Update the surrogate keys of the staged raw sales to reference the current dimension versions.

    An unmatched customer keeps its existing key, while an unmatched product or date gets a null key.
    Duplicate matches for a product or date fail the update without committing any changes.
    """
    with warehouse.load() as draft:
        staged = draft.read(STAGE_RAW_SALES)
        dates = draft.read(DIM_DATE).withColumnRenamed("calendar_date", "order_day")
        product_changes, customer_changes = run_in_parallel(
            draft.spark,
            lambda: _find_changed_keys(
                staged, "product", draft.read(DIM_PRODUCT), lookup_key
            ),
            lambda: _find_changed_keys(
                staged, "customer", draft.read(DIM_CUSTOMER), update_key
            ),
        )
        sales = _apply_key_changes(staged, "product", product_changes, staged)
        sales = _apply_key_changes(sales, "customer", customer_changes, staged)
        sales = draft.replace(
            STAGE_RAW_SALES,
            lookup_key(sales, dates, "order_day", "date_key", scan=staged),
        )
        null_counts = sales.agg(
            *(F.count_if(F.isnull(key)).alias(key) for key in FACT_SALES.foreign_keys)
        )
        update_no = next_key(draft.read(NULL_KEY_COUNTS), "update_no")
        draft.append(
            NULL_KEY_COUNTS, null_counts.withColumn("update_no", F.lit(update_no))
        )


def stage_catalogue(
    source: Source, warehouse: Warehouse, snapshot_date: date, clock: Clock = utc_now
) -> None:
    """Overwrite the staged catalogue with one snapshot and log the run. Failed runs are not logged."""
    with warehouse.load() as draft:
        run, rows_staged = run_in_parallel(
            draft.spark,
            lambda: Run.start(draft, CATALOGUE_LOG_MESSAGE, snapshot_date),
            lambda: draft.replace(
                STAGE_CATALOGUE, source.snapshot(snapshot_date)
            ).count(),
        )
        run.log(rows_staged, clock=clock)


def sales_staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw sales for all dates and return the staged rows."""
    warehouse = Warehouse.scratch(spark)
    stage_raw_sales(Source(spark, source_dir), warehouse)
    return warehouse.read(STAGE_RAW_SALES).drop(
        *FACT_SALES.foreign_keys, *_VALID_FROM_COLUMNS
    )


def staging_key_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw sales with keys resolved from the initial dimensions and again after customer and product changes."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    stage_raw_sales(source, warehouse)
    with warehouse.load() as draft:
        load_dimensions(source, draft)
    update_staged_keys(warehouse)
    with warehouse.load() as draft:
        merge_dimensions(
            source,
            draft,
            FIRST_INCREMENT_DATE,
            customers=Source(spark, source_dir, LATER),
        )
    update_staged_keys(warehouse)

    lookup_columns = (*FACT_SALES.foreign_keys, *_VALID_FROM_COLUMNS)
    source_columns = [
        name for name in STAGE_RAW_SALES.columns if name not in lookup_columns
    ]
    return warehouse.read(STAGE_RAW_SALES).select(*source_columns, *lookup_columns)


def load_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a midnight run of the catalogue job on each snapshot date and return the run log."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for snapshot_date in source.snapshot_dates:
        stage_catalogue(
            source,
            warehouse,
            snapshot_date,
            clock=partial(datetime.combine, snapshot_date, time.min),
        )
    return read_sorted_run_log(warehouse.current()).select(
        "run_id", "message", "logged_at", "rows_staged"
    )
