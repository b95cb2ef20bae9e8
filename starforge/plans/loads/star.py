"""Star schema loads: initial load, incremental loads, full refresh and backfill.

Each load commits its facts, high-water mark and run log entry atomically, so an interrupted load can be
retried with the same call without creating duplicates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.operators.constraints import Verdict
from starforge.operators.lookups import (
    join_as_of,
    lookup_period,
    partitioned_join,
    filter_by_key_range,
)
from starforge.operators.rows import union_all
from starforge.operators.skew import estimate_hot_key_shares
from starforge.plans import extracts
from starforge.plans.loads import dimensions, facts
from starforge.plans.loads.control import (
    HIGH_WATER_MARK,
    RUN_LOG,
    Run,
    read_high_water_mark,
    write_high_water_mark,
)
from starforge.plans.loads.dimensions import (
    get_last_applied_snapshot,
    record_applied_snapshot,
)
from starforge.plans.loads.facts import MEASURES
from starforge.plans.loads.limits import NO_LIMITS, STAR_LIMITS, Limits
from starforge.plans.model import (
    CALENDAR_END,
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    FIRST_INCREMENT_DATE,
    HISTORY_START,
    INITIAL_CUTOFF,
    PRODUCT,
    SALES_COMPRESSION,
    Star,
)
from starforge.session import run_in_parallel
from starforge.sources.scratch import materialize
from starforge.sources.shop import LATER, ORDER_LINES, Source
from starforge.sources.warehouse import Draft, Warehouse

BACKFILL_LOG_MESSAGE = "Backfill of late sales"
_CUTOFF_PROGRESS_KEY = "initial_load.cutoff"

_STAGING_TABLES = (
    dimensions.STAGE_CUSTOMER,
    dimensions.STAGE_PRODUCT,
    facts.STAGE_SALES,
)
_STAR_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_SALES)
_CONTROL_TABLES = (HIGH_WATER_MARK, dimensions.STAGING_PROFILE)
_QUARANTINE_TABLES = (
    dimensions.QUARANTINE_CUSTOMER,
    dimensions.QUARANTINE_PRODUCT,
    facts.QUARANTINE_SALES,
)

_ORDER_PRODUCT_KEY = ["sales_order_id", "product_id"]
_SALE_COLUMNS = (*_ORDER_PRODUCT_KEY, "customer_id", "order_day")
_DIMENSION_KEYS = ("customer_key", "product_key", "date_key")


def _reset_and_load_dimensions(
    source: Source,
    draft: Draft,
    snapshot_date: date | None,
    valid_from: date | None = None,
    limits: Limits = NO_LIMITS,
) -> None:
    """Recreate all tables and load the dimensions with keys starting at 1. `valid_from` defaults to `snapshot_date`."""
    draft.progress.pop(facts.STREAMED_PROGRESS_KEY, None)
    draft.create(*_STAGING_TABLES, *_STAR_TABLES, *_CONTROL_TABLES, *_QUARANTINE_TABLES)
    dimensions.load_dimensions(
        source, draft, snapshot_date, valid_from or snapshot_date, limits
    )


def _reset_and_stage_sales(
    source: Source, run: Run, orders: DataFrame, valid_from: date, limits: Limits
) -> facts.StagingResult:
    """Reset the tables and stage the sales for `orders`, detecting hot keys in parallel with the dimension load."""
    draft, lines = run.draft, source.read(ORDER_LINES)
    run_in_parallel(
        draft.spark,
        lambda: _reset_and_load_dimensions(
            source, draft, run.snapshot_date, valid_from, limits
        ),
        lambda: estimate_hot_key_shares(orders, ["customer_id"]),
        lambda: estimate_hot_key_shares(lines, ["sales_order_id"]),
        lambda: estimate_hot_key_shares(lines, ["product_id"]),
    )
    return facts.stage_sales(draft, orders, lines, limits)


def _enforce_strict_limits(draft: Draft, limits: Limits) -> None:
    if limits.strict:
        reasons = union_all(
            draft.read(table).select("reason") for table in _QUARANTINE_TABLES
        )
        violation_counts = (
            reasons.filter(F.col("reason").isin(limits.columns))
            .groupBy("reason")
            .count()
        )
        Verdict.of(
            {f"limits.{column}": count for column, count in violation_counts.collect()}
        ).require()


def _finalize_load(
    run: Run, staged: facts.StagingResult, high_water_mark: date | None
) -> None:
    run_in_parallel(
        run.draft.spark,
        lambda: write_high_water_mark(run.draft, high_water_mark),
        lambda: run.log(staged.rows_staged, staged.rows_loaded),
    )
    record_applied_snapshot(run.draft, FACT_SALES, run.snapshot_date)


def _get_resume_high_water_mark(draft: Draft) -> date | None:
    if draft.progress.get(facts.STREAMED_PROGRESS_KEY):
        raise ValueError(
            "A stream has added facts past the mark, which a load after the mark would repeat"
        )
    return read_high_water_mark(draft)


def _read_lines_in_order_range(source: Source, orders: DataFrame) -> DataFrame:
    """Read lines in the ID range of `orders`. IDs increase over time, so incremental loads can skip most files."""
    return filter_by_key_range(source.read(ORDER_LINES), orders, "sales_order_id")


def initial_load(
    source: Source,
    warehouse: Warehouse,
    cutoff: date = INITIAL_CUTOFF,
    snapshot_date: date = HISTORY_START,
    limits: Limits = NO_LIMITS,
) -> None:
    """Build the star schema with sales through `cutoff`, which becomes the high-water mark.

    Repeating a completed call is a no-op. Raises ValueError if the warehouse was loaded in any other way.
    """
    with warehouse.load() as draft:
        if draft.progress.get(_CUTOFF_PROGRESS_KEY) == cutoff.isoformat():
            return
        if draft.has(FACT_SALES):
            raise ValueError(
                f"{warehouse.location} is loaded already; a full refresh starts it over"
            )
        run = Run.start(draft, "Initial load", snapshot_date)
        staged = _reset_and_stage_sales(
            source,
            run,
            extracts.read_online_orders(source, through=cutoff),
            snapshot_date,
            limits,
        )
        run_in_parallel(
            draft.spark,
            lambda: facts.append_sales(run, staged, profile=True),
            lambda: _finalize_load(run, staged, cutoff),
        )
        _enforce_strict_limits(draft, limits)
        draft.progress[_CUTOFF_PROGRESS_KEY] = cutoff.isoformat()


def incremental_load(
    source: Source,
    warehouse: Warehouse,
    snapshot_date: date,
    customers: Source | None = None,
) -> None:
    """Merge a product snapshot, append sales after the high-water mark using current keys, and advance the mark.

    If given, `customers` is merged with the same effective date. Existing facts keep their dimension versions.
    Without a high-water mark, all sales are loaded. Orders beyond the calendar stay above the mark and are deferred.
    """
    with warehouse.load() as draft:
        if not draft.has(DIM_CUSTOMER):
            dimensions.load_customers(source, draft)
        if not draft.has(DIM_DATE):
            dimensions.load_calendar(draft)
        dimensions.merge_dimensions(source, draft, snapshot_date, customers)

    with warehouse.load() as draft:
        run = Run.start(draft, "Incremental load", snapshot_date)
        high_water_mark = _get_resume_high_water_mark(draft)
        orders = extracts.read_online_orders(
            source, after=high_water_mark, through=CALENDAR_END
        )
        staged = facts.stage_sales(
            draft, orders, _read_lines_in_order_range(source, orders)
        )
        facts.append_sales(run, staged, high_water_mark)
        if (
            staged.rows_loaded
            or get_last_applied_snapshot(draft, FACT_SALES) != snapshot_date
        ):
            _finalize_load(run, staged, staged.last_loaded_day or high_water_mark)


def update_customers(source: Source, warehouse: Warehouse, effective: date) -> None:
    """Merge the current source customers into the dimension so that later loads can resolve new customers."""
    with warehouse.load() as draft:
        dimensions.merge_customers(source, draft, effective)


def full_refresh(
    source: Source, warehouse: Warehouse, limits: Limits = NO_LIMITS
) -> None:
    """Rebuild the star schema from the latest snapshot and all sales, discarding dimension history.

    Customers, products and facts exceeding `limits` are quarantined, as are the sales of those customers and products.
    """
    with warehouse.load() as draft:
        run = Run.start(draft, "Full refresh", source.latest_snapshot_date)
        valid_from = min([HISTORY_START, *source.snapshot_dates])
        staged = _reset_and_stage_sales(
            source, run, extracts.read_online_orders(source), valid_from, limits
        )
        run_in_parallel(
            draft.spark,
            lambda: facts.append_sales(run, staged),
            lambda: _finalize_load(run, staged, staged.last_loaded_day),
        )
        _enforce_strict_limits(draft, limits)
        draft.progress.pop(_CUTOFF_PROGRESS_KEY, None)
        draft.drop(
            *_STAGING_TABLES,
            dimensions.get_changes_table(CUSTOMER),
            dimensions.get_changes_table(PRODUCT),
        )


def recurring_loads(source: Source, warehouse: Warehouse) -> None:
    """Run one load per unprocessed snapshot, in date order.

    All pending loads share a single scan of the order lines.
    """
    last_applied = get_last_applied_snapshot(warehouse.current(), FACT_SALES)
    backlog = None
    pending_dates = [
        day
        for day in source.snapshot_dates
        if last_applied is None or day > last_applied
    ]
    for snapshot_date, next_date in zip(pending_dates, [*pending_dates[1:], None]):
        with warehouse.load() as draft:
            high_water_mark = _get_resume_high_water_mark(draft)
            run = _start_periodic_load(source, draft, snapshot_date)
            if backlog is None:
                backlog = _aggregate_backlog(
                    source, draft, high_water_mark, pending_dates
                )
            _load_period(run, backlog, high_water_mark, next_date)


def _start_periodic_load(source: Source, draft: Draft, snapshot_date: date) -> Run:
    update_dimensions = (
        dimensions.merge_products
        if draft.has(FACT_SALES)
        else _reset_and_load_dimensions
    )
    run, _ = run_in_parallel(
        draft.spark,
        lambda: Run.start(draft, "Periodic load", snapshot_date),
        lambda: update_dimensions(source, draft, snapshot_date),
    )
    return run


def _aggregate_backlog(
    source: Source,
    draft: Draft,
    high_water_mark: date | None,
    pending_dates: list[date],
) -> DataFrame:
    """Materialize aggregated sales after the high-water mark, partitioned by `load_date` (the load's snapshot date).

    Each load covers orders placed and received before the next snapshot. A load with no high-water mark and no
    next snapshot also includes orders with a null date. The customer and date dimensions do not change after the
    first load, so only the product key lookup is deferred until each snapshot is merged.
    """
    orders = lookup_period(
        extracts.read_online_orders(source, after=high_water_mark),
        "order_day",
        pending_dates[1:],
    )
    if len(pending_dates) > 1:
        is_on_time = F.isnull("next_start") | (
            F.col("received_at").cast("date") < F.col("next_start")
        )
        orders = orders.filter(F.isnotnull("order_date") & is_on_time)
    orders = orders.withColumn(
        "load_date", F.coalesce("period_start", date_literal(pending_dates[0]))
    )
    joined_lines = facts.join_keyed_orders(
        _read_lines_in_order_range(source, orders), orders, draft
    )
    sales = facts.aggregate_sales(joined_lines, "load_date")
    return materialize(
        sales, "backlog", partition_by="load_date", compression=SALES_COMPRESSION
    )


def _load_period(
    run: Run, backlog: DataFrame, high_water_mark: date | None, next_date: date | None
) -> None:
    """Load the run's backlog partition using current product keys and advance the high-water mark up to `next_date`."""
    sales = backlog.filter(F.col("load_date") == date_literal(run.snapshot_date))
    staged = facts.write_staging(
        run.draft, facts.with_product_keys(run.draft, sales, scan=sales)
    )
    facts.append_sales(run, staged, high_water_mark)
    period_end = next_date - timedelta(days=1) if next_date else staged.last_loaded_day
    _finalize_load(
        run, staged, max(filter(None, (high_water_mark, period_end)), default=None)
    )


def backfill_late_sales(source: Source, warehouse: Warehouse) -> int:
    """Insert sales missing from the fact table, using the product version valid on each order date.

    Dimensions, existing facts and the high-water mark are unchanged. Sales after the mark are left to the next load.
    Returns the number of lines added.
    """
    with warehouse.load() as draft:
        run = Run.start(draft, BACKFILL_LOG_MESSAGE)
        loaded = Star(draft).describe(draft.read(FACT_SALES), DIM_PRODUCT, "product_id")
        loaded, lines = loaded.select(
            *_ORDER_PRODUCT_KEY, F.lit(True).alias("loaded")
        ), source.read(ORDER_LINES)
        orders = facts.with_customer_key(
            extracts.read_online_orders(source, through=read_high_water_mark(draft)),
            draft,
        )
        # Union the facts with the lines so that one shuffle by order ID covers the join, aggregation and comparison.
        combined = partitioned_join(
            union_all([extracts.measured(lines), loaded]),
            orders,
            "sales_order_id",
            scan=lines,
        )
        totals = combined.groupBy(*_SALE_COLUMNS, "customer_key").agg(
            *facts.line_aggregates(), F.count("loaded").alias("facts")
        )
        missing = facts.with_date_key(totals.filter(F.col("facts") == 0), draft)
        versions = draft.read(DIM_PRODUCT).select(
            "product_id", "product_key", "valid_from", "valid_to"
        )
        missing = join_as_of(missing, versions, "product_id", "order_day")

        staged = facts.write_staging(draft, missing.dropna(subset=facts.FACT_KEYS))
        facts.append_sales(run, staged)
        if staged.rows_loaded:
            run.log(staged.rows_staged, staged.rows_loaded)
    return staged.rows_loaded


def build_scratch_star(source: Source) -> Star:
    """Build a temporary star schema with `full_refresh`, for reports that have no warehouse to read."""
    warehouse = Warehouse.scratch(source.spark)
    full_refresh(source, warehouse)
    return Star.open(warehouse)


def warehouse_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the facts after the initial load, with business keys joined from the dimensions."""
    warehouse = Warehouse.scratch(spark)
    initial_load(Source(spark, source_dir), warehouse)
    return (
        Star(warehouse.current())
        .sales()
        .select(*_SALE_COLUMNS, *_DIMENSION_KEYS, *MEASURES)
    )


def warehouse_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all facts after the initial load and one incremental load, with product version start dates."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    initial_load(source, warehouse)
    incremental_load(source, warehouse, FIRST_INCREMENT_DATE)
    return (
        Star(warehouse.current())
        .sales()
        .select(*_SALE_COLUMNS, "product_valid_from", *_DIMENSION_KEYS, *MEASURES)
    )


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the facts after a full refresh, with business keys joined from the dimensions."""
    warehouse = Warehouse.scratch(spark)
    full_refresh(Source(spark, source_dir), warehouse)
    return (
        Star(warehouse.current())
        .sales()
        .select(*_SALE_COLUMNS, *_DIMENSION_KEYS, *MEASURES)
    )


def warehouse_customer_change_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return facts and their dimension versions after the initial load and an increment with customer changes."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    initial_load(source, warehouse)
    incremental_load(
        source,
        warehouse,
        FIRST_INCREMENT_DATE,
        customers=Source(spark, source_dir, LATER),
    )
    sales = Star(warehouse.current()).sales("city", "valid_from AS customer_valid_from")
    customer_columns = ("customer_id", "customer_key", "city")
    date_columns = ("order_day", "customer_valid_from", "product_valid_from")
    return sales.select(
        *_ORDER_PRODUCT_KEY, *customer_columns, *date_columns, *MEASURES
    )


def warehouse_limits_enforcement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh with `STAR_LIMITS` and label each sale as loaded or with the column that exceeds its limit."""
    warehouse = Warehouse.scratch(spark)
    full_refresh(Source(spark, source_dir), warehouse, STAR_LIMITS)
    loaded = Star(warehouse.current()).sales().withColumn("reason", F.lit("loaded"))
    quarantined = warehouse.read(facts.QUARANTINE_SALES).filter(
        F.col("reason").isin(STAR_LIMITS.columns)
    )
    sales = union_all([loaded, quarantined]).withColumnRenamed("reason", "outcome")
    return sales.select(
        *_ORDER_PRODUCT_KEY,
        "customer_id",
        "outcome",
        "customer_key",
        "product_key",
        *MEASURES,
    )


def warehouse_recurring_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run one load per snapshot and return the facts with their load dates."""
    warehouse = Warehouse.scratch(spark)
    recurring_loads(Source(spark, source_dir), warehouse)
    star = Star(warehouse.current())
    sales = star.describe(star.sales(), RUN_LOG, "snapshot_date AS load_date")
    return sales.select(*_SALE_COLUMNS, "load_date", "product_valid_from", *MEASURES)


def late_fact_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the facts after the periodic loads and a backfill, flagging the backfilled rows."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    recurring_loads(source, warehouse)
    backfill_late_sales(source, warehouse)
    star = Star(warehouse.current())
    sales = star.describe(
        star.sales(), RUN_LOG, f"message = '{BACKFILL_LOG_MESSAGE}' AS backfilled"
    )
    return sales.select(*_SALE_COLUMNS, "product_valid_from", *MEASURES, "backfilled")
