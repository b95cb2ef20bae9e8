"""Tests for the streaming jobs across multiple micro-batches and restarts. The sensor log lines are synthetic."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starforge.plans.history.versions import load_product_history, product_scd2_history
from starforge.plans.loads.control import RUN_LOG
from starforge.plans.loads.dimensions import (
    load_calendar,
    load_customers,
    load_dimensions,
    merge_dimensions,
)
from starforge.plans.loads.facts import QUARANTINE_SALES
from starforge.plans.loads.star import recurring_loads
from starforge.plans.model import DIM_PRODUCT, FACT_SALES
from starforge.sources import shop
from starforge.sources.warehouse import Draft
from starforge.streaming import products, sales, sensors
from starforge.streaming.inbox import Inbox
from tests import small_shop
from tests.builders import collect_sorted_rows, write_table


@pytest.fixture
def source(make_source):
    return make_source(**small_shop.TABLES)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"))


@pytest.fixture
def deliver(spark, inbox):
    file_ids = count()
    return lambda table, rows: write_table(
        Path(inbox.folder, f"{next(file_ids)}.parquet"), table, rows
    )


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a job and fails its first micro-batch, just before or just after it is published."""

    def run_with_failure(job, *args, published):
        def failing_publish(draft, original_publish=Draft.publish):
            if published:
                original_publish(draft)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Draft, "publish", failing_publish)
            job(*args)

    return run_with_failure


def test_order_lines_aggregate_into_one_fact_row_across_batches(
    source, warehouse, inbox, deliver, crash
):
    with warehouse.load() as draft:
        load_customers(source, draft)
        load_product_history(source, draft)
        load_calendar(draft)
    deliver(shop.ORDER_LINES, [(4, 1, 1, "2"), (1, 1, 2, "1.5"), (1, 2, 1, "1")])
    crash(sales.load_arriving_lines, inbox, source, warehouse, published=True)
    deliver(shop.ORDER_LINES, [(1, 1, 2, "1.5"), (404, 1, 1, "1"), (1, 1, None, "1")])
    for _ in range(2):
        sales.load_arriving_lines(inbox, source, warehouse)

    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "sales_order_id", "order_qty", "line_total"
    ) == [(1, 4, 6), (4, 1, 2)]
    quarantined_rows = collect_sorted_rows(
        warehouse.read(QUARANTINE_SALES), "run_id", "reason"
    )
    assert quarantined_rows == [(1, "no_product"), (2, "no_order"), (2, "null_measure")]
    assert collect_sorted_rows(
        warehouse.read(RUN_LOG), "run_id", "rows_staged", "rows_loaded"
    ) == [(1, 3, 2), (2, 3, 1)]
    with pytest.raises(ValueError, match="past the mark"):
        recurring_loads(source, warehouse)


def test_late_arriving_order_updates_daily_sales(
    source, warehouse, inbox, deliver, crash
):
    deliver(
        shop.ORDERS,
        [
            (1, 1, "2013-12-31", True, "2013-12-31 23:00"),
            (9, 1, "2031-01-01", True, "2014-01-01"),
        ],
    )
    crash(sales.update_daily_sales, inbox, source, warehouse, published=False)
    deliver(
        shop.ORDERS,
        [
            (3, None, "2013-12-31", True, "2019-01-01"),
            (4, 1, "2013-12-31", False, "2019-01-01"),
        ],
    )
    sales.update_daily_sales(inbox, source, warehouse)
    daily_sales = collect_sorted_rows(warehouse.read(sales.DAILY_SALES))
    assert daily_sales == [
        (date(2013, 12, 31), 2, 1, 10, 5),
        (date(2031, 1, 1), 1, 0, 0, 0),
    ]


def test_scd2_history_is_independent_of_snapshot_arrival_order(
    spark, make_source, warehouse, inbox, deliver, crash
):
    jan_snapshot = [(1, "2020-01-01", "bolt", "B"), (2, "2020-01-01", "nut", "N")]
    feb_snapshot = [(1, "2020-02-01", "Bolt", "B")]
    mar_snapshot = [(1, "2020-03-01", "Bolt", "B"), (2, "2020-03-01", "nut", "N")]
    source = make_source(product_snapshots=jan_snapshot + feb_snapshot + mar_snapshot)
    deliver(shop.SNAPSHOTS, jan_snapshot)
    crash(products.merge_arriving_snapshots, inbox, source, warehouse, published=True)
    for rows in (mar_snapshot[:1], jan_snapshot, feb_snapshot, mar_snapshot[1:]):
        deliver(shop.SNAPSHOTS, rows)
    products.merge_arriving_snapshots(inbox, source, warehouse)

    changes = collect_sorted_rows(
        warehouse.read(products.PRODUCT_CHANGE_FEED),
        "product_id",
        "snapshot_date",
        "change_kind",
    )
    assert [kind for _, _, kind in changes] == [
        "added",
        "changed",
        "added",
        "deleted",
        "returned",
    ]
    assert collect_sorted_rows(warehouse.read(DIM_PRODUCT)) == collect_sorted_rows(
        product_scd2_history(spark, source.folder)
    )
    assert warehouse.read(products.QUARANTINE_SNAPSHOTS).count() == len(jan_snapshot)


def test_sensor_jobs_handle_duplicate_and_late_readings(
    warehouse, inbox, deliver, crash
):
    def deliver_log(file_id, *lines):
        deliver(
            shop.SENSOR_LINES,
            [
                (file_id, line_no, "2020-02-01", line)
                for line_no, line in enumerate(lines, 1)
            ],
        )

    deliver_log(
        5, "7;2020-01-09;10:00:00;60;;500;", "7;2020-01-09;10:59:59;62;;;", "junk"
    )
    crash(sensors.update_hourly_figures, inbox, warehouse, published=True)
    crash(sensors.update_latest_readings, inbox, warehouse, published=False)
    deliver_log(
        2, "7 ;2020-01-09 ;10:00:00 ;60,00 ;ERR ;500 ;", "7;2020-01-09;10:59:59;70;;;"
    )
    deliver_log(9, "7;2020-01-01;00:30:00;;;;")
    rate_limited_inbox = Inbox(inbox.folder, files_per_batch=1)
    sensors.update_hourly_figures(rate_limited_inbox, warehouse)
    sensors.update_latest_readings(rate_limited_inbox, warehouse)

    hourly_metrics = collect_sorted_rows(sensors.get_hourly_metrics(warehouse))
    assert hourly_metrics == [
        (7, datetime(2020, 1, 1), 1, None, None),
        (7, datetime(2020, 1, 9, 10), 3, 64.0, 500.0),
    ]
    assert collect_sorted_rows(warehouse.read(sensors.QUARANTINE_READINGS)) == [
        (5, 3, "junk", "line")
    ]
    assert collect_sorted_rows(
        warehouse.read(sensors.SENSOR_LATEST), "device_number", "file_id", "temperature"
    ) == [(7, 5, 62)]


def test_dimension_change_between_batches_does_not_duplicate_facts(
    source, make_source, warehouse, inbox, deliver
):
    with warehouse.load() as draft:
        load_dimensions(source, draft)
    deliver(shop.ORDER_LINES, [(1, 1, 2, "1.5")])
    sales.load_arriving_lines(inbox, source, warehouse)
    affected_files = set(warehouse.read(FACT_SALES).inputFiles())
    deliver(shop.ORDER_LINES, [(3, 1, 1, "7")])
    sales.load_arriving_lines(inbox, source, warehouse)
    unaffected_files = set(warehouse.read(FACT_SALES).inputFiles()) - affected_files

    updated_source = make_source(
        **{**small_shop.TABLES, "person_addresses": [(1, 2, 2, "2013-12-01")]}
    )
    with warehouse.load() as draft:
        merge_dimensions(source, draft, date(2014, 1, 1), updated_source)
    deliver(shop.ORDER_LINES, [(1, 1, 3, "1"), (4, 1, 1, "2")])
    sales.load_arriving_lines(inbox, source, warehouse)
    fact_df = warehouse.read(FACT_SALES)
    expected = [(1, 1, 1, 6), (3, 1, 1, 7), (4, 3, 2, 2)]
    assert (
        collect_sorted_rows(
            fact_df, "sales_order_id", "product_key", "customer_key", "line_total"
        )
        == expected
    )
    assert unaffected_files and unaffected_files < set(fact_df.inputFiles())
    assert fact_df.select("_metadata.file_path").distinct().count() == 3


def test_batch_rewrites_only_files_for_affected_days(
    warehouse, inbox, deliver, many_partitions
):
    def get_files_by_day(table):
        return dict(
            warehouse.read(table)
            .selectExpr(f"day({table.day})", "_metadata.file_path")
            .collect()
        )

    lines = [
        f"{device};2020-01-0{day};10:00:00;60;;;"
        for device in range(9)
        for day in (1, 2, 3)
    ]
    deliver(
        shop.SENSOR_LINES,
        [(1, line_no, "2020-02-01", line) for line_no, line in enumerate(lines, 1)],
    )
    sensors.update_hourly_figures(inbox, warehouse)
    hourly_files = get_files_by_day(sensors.SENSOR_HOURS)
    reading_files = get_files_by_day(sensors.DISTINCT_READINGS)
    deliver(shop.SENSOR_LINES, [(2, 1, "2020-02-02", "4;2020-01-02;10:30:00;62;;;")])
    sensors.update_hourly_figures(inbox, warehouse)

    assert [
        day
        for day, file in get_files_by_day(sensors.SENSOR_HOURS).items()
        if file != hourly_files[day]
    ] == [2]
    assert len(set(reading_files.values())) == 3
    assert (
        len(
            warehouse.current()
            .read(sensors.DISTINCT_READINGS, ["2020-01-03"])
            .inputFiles()
        )
        == 1
    )
    assert collect_sorted_rows(
        sensors.get_hourly_metrics(warehouse).groupBy("mean_temperature").count()
    ) == [(60.0, 26), (61.0, 1)]
