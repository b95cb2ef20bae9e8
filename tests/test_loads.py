"""Tests for load behaviour beyond the fact rows: control tables, quarantine, validation failures and crash recovery."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.operators.constraints import ConstraintError
from starforge.operators.lookups import filter_by_key_range
from starforge.plans import extracts
from starforge.plans.loads import dimensions, facts, staging, star
from starforge.plans.loads.control import RUN_LOG, Run, read_high_water_mark, utc_now
from starforge.plans.loads.limits import STAR_LIMITS
from starforge.plans.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    HISTORY_START,
    Star,
)
from starforge.plans.quality.checks import validate_source
from starforge.sources.shop import ORDER_LINES
from starforge.sources.warehouse import Draft
from tests import small_shop
from tests.builders import collect_sorted_rows

NEW_YEAR = date(2014, 1, 1)


class SimulatedCrash(BaseException):
    """Aborts a job without giving it a chance to clean up."""


@pytest.fixture
def source(make_source):
    return make_source(**small_shop.TABLES)


@pytest.fixture
def stop_before_version(monkeypatch):
    """Return a runner that crashes a job after it writes the given warehouse version but before it publishes it."""

    def run(version_number, job, *args):
        def publish_or_crash(draft, original_publish=Draft.publish):
            if draft.number + 1 == version_number:
                raise SimulatedCrash
            original_publish(draft)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Draft, "publish", publish_or_crash)
            job(*args)

    return run


def collect_sales(warehouse):
    return collect_sorted_rows(
        Star(warehouse.current()).sales(),
        "sales_order_id",
        "product_valid_from",
        "line_total",
    )


def test_initial_and_incremental_loads_recover_from_crashes(
    source, warehouse, stop_before_version
):
    stop_before_version(1, star.initial_load, source, warehouse)
    assert warehouse.current().tables == []
    for _ in range(2):
        star.initial_load(source, warehouse)
    initial_sales = [(1, HISTORY_START, 6), (3, HISTORY_START, 4)]
    assert (collect_sales(warehouse), read_high_water_mark(warehouse.current())) == (
        initial_sales,
        date(2013, 12, 31),
    )
    quarantined = collect_sorted_rows(
        warehouse.read(dimensions.QUARANTINE_CUSTOMER), "customer_id", "reason"
    )
    assert quarantined == [(2, "repeated_business_key"), (3, "null_city")]
    assert {
        ("customers", "duplicates", "customer_id", 1),
        ("customers", "nulls", "city", 1),
        ("products", "nulls", "product_category", 2),
        ("products with defaults", "nulls", "product_category", 0),
        ("sales", "duplicates", "sales_order_id,product_id", 1),
        ("sales", "nulls", "order_qty", 1),
    } <= set(collect_sorted_rows(warehouse.read(dimensions.STAGING_PROFILE)))
    with pytest.raises(ValueError, match="loaded already"):
        star.initial_load(source, warehouse, date(2012, 12, 31))

    stop_before_version(3, star.incremental_load, source, warehouse, NEW_YEAR)
    assert (collect_sales(warehouse), warehouse.read(DIM_PRODUCT).count()) == (
        initial_sales,
        3,
    )
    for _ in range(2):
        star.incremental_load(source, warehouse, NEW_YEAR)
    assert (collect_sales(warehouse), read_high_water_mark(warehouse.current())) == (
        [*initial_sales, (4, NEW_YEAR, 2)],
        date(2014, 1, 5),
    )
    quarantined = collect_sorted_rows(
        warehouse.read(facts.QUARANTINE_SALES), "sales_order_id", "reason"
    )
    assert quarantined == [(1, "null_measure"), (2, "no_customer"), (5, "no_product")]
    assert collect_sorted_rows(
        warehouse.read(RUN_LOG), "run_id", "rows_staged", "rows_loaded"
    ) == [(1, 5, 3), (2, 2, 1)]


def test_incremental_filters_are_pushed_down_to_scans(source, settings):
    orders_df = extracts.read_online_orders(source, after=date(2013, 12, 31))
    lines_df = filter_by_key_range(
        source.read(ORDER_LINES), orders_df, "sales_order_id"
    )
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = (
            extracts.join_orders(lines_df, orders_df)
            .select("order_qty")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "GreaterThanOrEqual(order_date,2014-01-01T00:00)" in plan
        and "GreaterThanOrEqual(sales_order_id,4)" in plan
    )
    assert "unit_price" not in plan


def test_incremental_load_without_high_water_mark_loads_full_history(source, warehouse):
    star.incremental_load(source, warehouse, NEW_YEAR)
    assert collect_sales(warehouse) == [(1, NEW_YEAR, 6), (4, NEW_YEAR, 2)]


def test_recurring_loads_resume_after_crash_and_backfill_adds_late_sales(
    source, warehouse, stop_before_version
):
    stop_before_version(2, star.recurring_loads, source, warehouse)
    initial_fact_files = set(warehouse.read(FACT_SALES).inputFiles())
    for _ in range(2):
        star.recurring_loads(source, warehouse)
    assert collect_sales(warehouse) == [(1, HISTORY_START, 6), (4, NEW_YEAR, 2)]
    assert collect_sorted_rows(warehouse.read(RUN_LOG), "snapshot_date") == [
        (HISTORY_START,),
        (NEW_YEAR,),
    ]

    high_water_mark = read_high_water_mark(warehouse.current())
    product_files = warehouse.read(DIM_PRODUCT).inputFiles()
    assert [star.backfill_late_sales(source, warehouse) for _ in range(2)] == [1, 0]
    assert collect_sales(warehouse) == [
        (1, HISTORY_START, 6),
        (3, HISTORY_START, 4),
        (4, NEW_YEAR, 2),
    ]
    assert (
        read_high_water_mark(warehouse.current()),
        warehouse.read(DIM_PRODUCT).inputFiles(),
    ) == (high_water_mark, product_files)
    assert initial_fact_files and initial_fact_files < set(
        warehouse.read(FACT_SALES).inputFiles()
    )


def test_recurring_loads_start_history_from_earliest_snapshot(make_source, warehouse):
    source = make_source(
        **{**small_shop.TABLES, "product_snapshots": [(1, "2014-01-01", "bolt", "B")]}
    )
    star.recurring_loads(source, warehouse)
    assert collect_sales(warehouse) == [(1, NEW_YEAR, 6), (4, NEW_YEAR, 2)]


def test_full_refresh_replaces_star_schema_atomically(source, make_source, warehouse):
    star.initial_load(source, warehouse)
    sales_before = collect_sales(warehouse)
    out_of_range_source = make_source(
        **{**small_shop.TABLES, "order_details": [(1, 1, 2, "999999999999999")]}
    )
    with pytest.raises(ConstraintError, match="amount_range"):
        star.full_refresh(out_of_range_source, warehouse)
    assert collect_sales(warehouse) == sales_before

    star.full_refresh(source, warehouse)
    assert collect_sorted_rows(
        warehouse.read(DIM_PRODUCT), "product_key", "product_name"
    ) == [(1, "hex bolt")]
    assert not [
        table.name
        for table in warehouse.current().tables
        if table.name.startswith("stage_")
    ]
    scratch_version = star.build_scratch_star(source).version
    for table in (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_SALES):
        assert collect_sorted_rows(
            scratch_version.read(table).drop("run_id")
        ) == collect_sorted_rows(warehouse.read(table).drop("run_id"))
    assert collect_sorted_rows(
        scratch_version.read(FACT_SALES).select("run_id").distinct()
    ) == [(1,)]


def test_load_fails_on_multiple_open_dimension_versions(source, warehouse):
    star.initial_load(source, warehouse)
    with warehouse.load() as draft:
        draft.append(
            DIM_PRODUCT,
            draft.read(DIM_PRODUCT).withColumn(
                "product_key", F.col("product_key") + 10
            ),
        )
    with pytest.raises(Exception, match="More than one product_key"):
        star.incremental_load(source, warehouse, HISTORY_START)
    assert read_high_water_mark(warehouse.current()) == date(2013, 12, 31)


def test_check_facts_reports_all_constraint_violations(spark, warehouse):
    fact_row = {
        "sales_order_id": 1,
        "product_key": 1,
        "customer_key": 1,
        "date_key": 1,
        "line_total": Decimal(10**14),
    }
    invalid_df = facts.STAGE_SALES.literal(spark, [fact_row, fact_row]).withColumn(
        "line_total", F.col("line_total") * 10
    )
    violations_pattern = (
        "amount_range.*customer_key.*date_key.*not_null.*primary_key.*product_key"
    )
    with pytest.raises(
        ConstraintError, match=violations_pattern
    ), warehouse.load() as draft:
        facts.check_facts(draft, facts.write_staging(draft, invalid_df))


def test_address_change_creates_new_customer_version(source, make_source, warehouse):
    star.update_customers(source, warehouse, HISTORY_START)
    new_address_source = make_source(
        **{
            **small_shop.TABLES,
            "person_addresses": [(1, 2, 2, "2014-01-01"), (2, 2, 2, "2011-01-01")],
        }
    )
    star.update_customers(new_address_source, warehouse, NEW_YEAR)
    versions = collect_sorted_rows(
        warehouse.read(DIM_CUSTOMER),
        "customer_key",
        "customer_id",
        "city",
        "valid_from",
    )
    assert versions == [
        (1, 1, "Oslo", HISTORY_START),
        (2, 1, "Bergen", NEW_YEAR),
        (3, 2, "Bergen", NEW_YEAR),
    ]


def test_load_calendar_accepts_custom_date_range(warehouse):
    with warehouse.load() as draft:
        dimensions.load_calendar(draft, date(2020, 2, 29), 2)
    assert collect_sorted_rows(warehouse.read(DIM_DATE)) == [
        (1, date(2020, 2, 29), "Saturday", "February", 7),
        (2, date(2020, 3, 1), "Sunday", "March", 1),
    ]


def test_stage_raw_sales_truncates_table_and_applies_date_bounds(source, warehouse):
    staging.stage_raw_sales(source, warehouse)
    staging.stage_raw_sales(
        source, warehouse, after=date(2013, 6, 1), through=date(2013, 12, 31)
    )
    staged = collect_sorted_rows(
        warehouse.read(staging.STAGE_RAW_SALES),
        "sales_order_id",
        *FACT_SALES.foreign_keys
    )
    assert staged == [(1, None, None, None)] * 2


def test_failed_run_logs_nothing_and_retry_logs_once(
    source, warehouse, stop_before_version
):
    stop_before_version(1, staging.stage_catalogue, source, warehouse, HISTORY_START)
    staging.stage_catalogue(
        source, warehouse, HISTORY_START, clock=lambda: datetime(2020, 1, 1)
    )
    staging.stage_catalogue(source, warehouse, NEW_YEAR)
    first_run, second_run = collect_sorted_rows(
        warehouse.read(RUN_LOG), "run_id", "rows_staged", "logged_at"
    )
    assert (first_run, second_run[:2]) == ((1, 2, datetime(2020, 1, 1)), (2, 1))
    assert abs(utc_now() - second_run[2]) < timedelta(minutes=5)
    with warehouse.load() as draft:
        assert Run.start(draft, "next").run_id == 3


def test_validate_source_reports_failed_checks(source):
    assert validate_source(source).failures == {"primary_keys": 3}
    assert validate_source(source, ["foreign_keys", "type_bounds"]).passed


def test_last_recurring_load_quarantines_orders_beyond_date_dimension(
    make_source, warehouse
):
    future_order_tables = {
        "order_headers": [(1, 1, "2031-01-01", True, "2014-01-01")],
        "order_details": [(1, 1, 1, "2")],
    }
    star.recurring_loads(
        make_source(**{**small_shop.TABLES, **future_order_tables}), warehouse
    )
    assert collect_sorted_rows(
        warehouse.read(facts.QUARANTINE_SALES), "sales_order_id", "reason"
    ) == [(1, "no_date")]
    assert read_high_water_mark(warehouse.current()) == date(2013, 12, 31)


def test_existing_facts_keep_previous_customer_version_after_address_change(
    source, make_source, warehouse, stop_before_version
):
    new_address_source = make_source(
        **{**small_shop.TABLES, "person_addresses": [(1, 2, 2, "2013-12-01")]}
    )
    star.initial_load(source, warehouse)
    stop_before_version(
        3, star.incremental_load, source, warehouse, NEW_YEAR, new_address_source
    )
    for _ in range(2):
        star.incremental_load(source, warehouse, NEW_YEAR, customers=new_address_source)
    sales = collect_sorted_rows(
        Star(warehouse.current()).sales("city"),
        "sales_order_id",
        "customer_key",
        "city",
    )
    assert sales == [(1, 1, "Oslo"), (3, 1, "Oslo"), (4, 2, "Bergen")]
    assert (warehouse.read(DIM_CUSTOMER).count(), warehouse.read(RUN_LOG).count()) == (
        2,
        2,
    )
    with pytest.raises(ConstraintError, match="already holds"):
        star.update_customers(source, warehouse, date(2013, 6, 1))


def test_update_customers_skips_quarantined_rows_and_fails_on_corrupt_dimension(
    source, make_source, warehouse
):
    star.update_customers(source, warehouse, HISTORY_START)
    customers_before = collect_sorted_rows(warehouse.read(DIM_CUSTOMER))
    conflicting_addresses = [(1, 1, 2, "2011-01-01"), (1, 2, 2, "2013-01-01")]
    star.update_customers(
        make_source(**{**small_shop.TABLES, "person_addresses": conflicting_addresses}),
        warehouse,
        NEW_YEAR,
    )
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER)) == customers_before
    assert collect_sorted_rows(
        warehouse.read(dimensions.QUARANTINE_CUSTOMER), "reason"
    ) == [("repeated_business_key",)]

    with warehouse.load() as draft:
        draft.append(DIM_CUSTOMER, draft.read(DIM_CUSTOMER))
    new_address_source = make_source(
        **{**small_shop.TABLES, "person_addresses": conflicting_addresses[1:]}
    )
    with pytest.raises(ConstraintError, match="primary_key.*two_open_versions"):
        star.update_customers(new_address_source, warehouse, date(2014, 2, 1))


def test_column_limit_violations_are_quarantined_or_fail_in_strict_mode(
    make_source, warehouse
):
    # Customer 2's city and the product numbers of products 2 and 3 exceed their length limits. Product 3 has no sales.
    oversized_tables = {
        "addresses": [(1, "1 Row", "x" * 30), (2, "2 Row", "x" * 30 + " ")],
        "person_addresses": [(1, 1, 2, "2011-01-01"), (2, 2, 2, "2011-01-01")],
        "product_snapshots": [
            (product_id, "2011-05-31", "part", "N" * (24 + product_id))
            for product_id in (1, 2, 3)
        ],
        "order_details": [
            (1, 1, 32767, "1"),
            (1, 2, 1, "1"),
            (2, 2, 1, "1"),
            (3, 1, 32767, "1"),
            (3, 1, 1, "1"),
        ],
    }
    oversized_tables["order_details"] += [
        (4, 1, 1, "922337203685477.5807"),
        (5, 1, 1000, "922337203685477.5808"),
    ]
    source = make_source(**{**small_shop.TABLES, **oversized_tables})
    with pytest.raises(
        ConstraintError, match="city.*line_total.*order_qty.*product_number"
    ):
        star.full_refresh(source, warehouse, replace(STAR_LIMITS, strict=True))
    assert warehouse.current().tables == []

    star.full_refresh(source, warehouse, STAR_LIMITS)
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "sales_order_id") == [
        (1,),
        (4,),
    ]
    quarantined = collect_sorted_rows(
        warehouse.read(facts.QUARANTINE_SALES), "sales_order_id", "reason"
    )
    assert quarantined == [
        (1, "product_number"),
        (2, "city"),
        (3, "order_qty"),
        (5, "line_total"),
    ]
    assert collect_sorted_rows(
        warehouse.read(dimensions.QUARANTINE_PRODUCT), "product_id"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        warehouse.read(dimensions.QUARANTINE_CUSTOMER), "customer_id", "reason"
    ) == [(2, "city")]


def test_update_staged_keys_keeps_deleted_customer_key_and_nulls_deleted_product_key(
    make_source, warehouse
):
    snapshots_with_reinstated_product = [
        *small_shop.TABLES["product_snapshots"],
        (1, "2014-02-01", "bolt", "B"),
        (2, "2014-02-01", "nut", "N"),
    ]
    source = make_source(
        **{**small_shop.TABLES, "product_snapshots": snapshots_with_reinstated_product}
    )
    staging.stage_raw_sales(source, warehouse, after=date(2013, 12, 31))
    with warehouse.load() as draft:
        dimensions.load_dimensions(source, draft)
    staging.update_staged_keys(warehouse)
    with warehouse.load() as draft:
        deleted_customer_source = make_source(
            **{**small_shop.TABLES, "customer_accounts": [(2, 2)]}
        )
        dimensions.merge_dimensions(source, draft, NEW_YEAR, deleted_customer_source)
    staging.update_staged_keys(warehouse)
    expected = [(1, None, 1470, 5), (1, 3, 1466, 4)]
    assert (
        collect_sorted_rows(
            warehouse.read(staging.STAGE_RAW_SALES),
            *FACT_SALES.foreign_keys,
            "sales_order_id"
        )
        == expected
    )
    assert collect_sorted_rows(warehouse.read(staging.NULL_KEY_COUNTS)) == [
        (1, 0, 0, 0),
        (2, 0, 1, 0),
    ]

    with warehouse.load() as draft:
        draft.append(DIM_DATE, draft.read(DIM_DATE))
    version_before = warehouse.current().number
    with pytest.raises(Exception, match="More than one date_key"):
        staging.update_staged_keys(warehouse)
    assert warehouse.current().number == version_before
