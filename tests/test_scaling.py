"""Tests that order line jobs use small tasks and few shuffles, limiting memory and disk usage as data grows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.operators import skew
from starforge.operators.lookups import balanced_join, partitioned_join
from starforge.plans.catalog import standalone_jobs
from starforge.plans.loads import staging, star
from starforge.plans.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, Star
from starforge.plans.reports.sales import top_products
from starforge.sources import statements
from starforge.sources.shop import ORDER_LINES, Source
from starforge.sources.table import Table
from tests import small_shop
from tests.builders import collect_sorted_rows
from tests.test_plans import get_physical_plan, count_table_scans

pytestmark = pytest.mark.usefixtures("own_shuffle_partitions")

FULL_LINE_SCAN_JOBS = [
    "fact_version_lookup",
    "repeat_purchase_groups",
    "check_primary_keys",
    "warehouse_limits_enforcement",
    "cheapest_purchases_json",
    "cheapest_purchases_json_by_name",
    "cheapest_purchases_list",
    "customer_purchases_json_export",
    "customer_purchases_paged_export",
    "purchases_sorted_export",
    "refresh_quarantine_summary",
    "sales_by_city_category_month",
    "sales_by_weekday",
    "sales_hierarchy_rollup",
    "top_products_per_city",
    "warehouse_full_refresh",
]


@pytest.fixture
def source(make_source):
    return make_source(**small_shop.TABLES)


@pytest.fixture
def written(spark, monkeypatch, settings):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        yield plans


@pytest.mark.parametrize("row_count", [10_000, 40_000])
def test_partitioned_join_bounds_partition_size_as_row_count_grows(
    spark, monkeypatch, row_count
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    lines_df = spark.range(row_count).selectExpr(
        "array(0, NULL, id, id - 1)[int(id % 4)] AS key"
    )
    orders_df = spark.range(row_count - 100).selectExpr("id AS key", "-id AS name")
    joined_df = partitioned_join(lines_df, orders_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lines_df.join(orders_df, "key")
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 1000
    )


@pytest.mark.parametrize("join", [balanced_join, partitioned_join])
def test_low_frequency_key_is_salted_when_it_exceeds_rows_per_task(
    spark, monkeypatch, settings, many_partitions, join
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    key_expr = (
        "CASE WHEN id % 10 = 0 THEN 0 WHEN id % 200 = 1 THEN 1 ELSE id END AS key"
    )
    lines_df = spark.range(100_000, numPartitions=2).selectExpr(key_expr)
    products_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id AS key", "-id AS name"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_rows = (
            join(lines_df, products_df, "key")
            .select("key", "name", F.spark_partition_id())
            .collect()
        )
    assert Counter(row[:2] for row in joined_rows) == Counter(
        (key, -key) for (key,) in lines_df.collect()
    )
    assert max(Counter(partition_id for *_, partition_id in joined_rows).values()) < 400


def test_top_products_salts_skewed_customer_key(spark, warehouse, monkeypatch):
    # Synthetic single-unit sales. Customer 0, the only one in Oslo, has 1 in 200 rows, which exceeds ROWS_PER_TASK.
    facts_df = spark.range(50_000).selectExpr(
        "id AS sales_order_id",
        "if(id % 200 = 0, 0, id) AS customer_key",
        "if(id < 10000, 0, 1) AS product_key",
        "1 AS order_qty",
        "2 AS line_total",
    )
    customers_df = spark.range(50_000).selectExpr(
        "id AS customer_key", "if(id = 0, 'Oslo', 'Bergen') AS city"
    )
    products_df = spark.range(2).selectExpr(
        "id AS product_key", "id + 7 AS product_id", "'bolt' AS product_name"
    )
    with warehouse.load() as draft:
        for table, df in [
            (FACT_SALES, facts_df),
            (DIM_CUSTOMER, customers_df),
            (DIM_PRODUCT, products_df),
        ]:
            draft.replace(table, df)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    top_products_df = top_products(Star.open(warehouse))
    assert re.search(
        rf"Join \[customer_key#\w+, {skew.SALT}#", get_physical_plan(top_products_df)
    )
    assert collect_sorted_rows(top_products_df) == [
        ("Bergen", 1, 8, "bolt", 79_600, 39_800),
        ("Bergen", 2, 7, "bolt", 19_900, 9_950),
        ("Oslo", 1, 8, "bolt", 400, 200),
        ("Oslo", 2, 7, "bolt", 100, 50),
    ]


@pytest.mark.parametrize("name", FULL_LINE_SCAN_JOBS)
def test_order_join_partition_count_scales_with_line_count(
    spark, make_source, written, monkeypatch, name
):
    lines = (
        small_shop.TABLES["order_details"] * spark.sparkContext.defaultParallelism * 2
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 7)
    result_df = standalone_jobs()[name](
        spark, make_source(**{**small_shop.TABLES, "order_details": lines}).folder
    )
    repartition_pattern = (
        r"hashpartitioning\(sales_order_id#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    )
    assert set(
        re.findall(
            repartition_pattern, "".join([*written, get_physical_plan(result_df)])
        )
    ) == {str(len(lines) // 7)}


def test_pending_recurring_loads_share_one_order_line_scan(
    make_source, warehouse, written
):
    snapshots = [
        (1, snapshot_date, "bolt", "B")
        for snapshot_date in ("2011-05-31", "2014-01-01", "2014-02-01", "2014-03-01")
    ]
    order_timestamps = [
        ("2014-03-01", "2015-01-01"),
        ("2014-01-31 23:00", "2014-01-31 23:59"),
        ("2013-12-31", "2013-12-31"),
        ("2014-02-01", "2014-02-01"),
        ("2014-01-31", "2014-02-01"),
        (None, "2014-02-01"),
    ]
    orders = [
        (order_id, 1, placed_at, True, received_at)
        for order_id, (placed_at, received_at) in enumerate(order_timestamps)
    ]
    lines = [(order_id, 1, 1, "2") for order_id in range(len(orders))] * 2
    table_overrides = {
        "product_snapshots": snapshots,
        "order_headers": orders,
        "order_details": lines,
    }
    source = make_source(**{**small_shop.TABLES, **table_overrides})
    star.recurring_loads(source, warehouse)
    assert count_table_scans("".join(written))[ORDER_LINES.name] == 1
    assert star.backfill_late_sales(source, warehouse) == 2
    facts = collect_sorted_rows(
        warehouse.read(FACT_SALES), "run_id", "sales_order_id", "line_total"
    )
    assert facts == [(1, 2, 4), (2, 1, 4), (3, 3, 4), (4, 0, 4), (5, 4, 4)]
    assert all(
        file.endswith(".zstd.parquet")
        for file in warehouse.read(FACT_SALES).inputFiles()
    )


@pytest.mark.parametrize("known, few", [(False, 9), (True, 9), (True, 1)])
def test_merge_shuffles_written_rows_at_most_once(
    spark, warehouse, written, monkeypatch, known, few
):
    monkeypatch.setattr(statements, "FEW_MATCHES", few)
    match_keys_df = (
        spark.createDataFrame([(1, 1), (2, 1)], "id bigint, part bigint")
        if known
        else None
    )
    table = Table(
        "totals", dict.fromkeys(("id", "part", "amount"), "bigint"), ("id", "part")
    )

    def sum_amounts(df):
        return df.groupBy("id", "part").agg(F.sum("amount").alias("amount"))

    first_batch = [(1, 1, 10), (2, None, 10), (3, 1, 10)]
    second_batch = [(None, 1, 1), (1, 1, 2), (2, None, 3), (2, 1, 4), (4, 1, 5)]
    for batch in (first_batch, second_batch):
        with warehouse.load() as draft:
            statements.merge(
                draft,
                table,
                spark.createDataFrame(batch, table.ddl),
                sum_amounts,
                match_keys_df,
            )
    expected = [
        (None, 1, 1),
        (1, 1, 12),
        (2, None, 3),
        (2, None, 10),
        (2, 1, 4),
        (3, 1, 10),
        (4, 1, 5),
    ]
    assert collect_sorted_rows(warehouse.read(table)) == expected
    assert [len(re.findall(r"\bExchange", plan)) for plan in written] == [1, 1, 1]


def test_dimension_joins_are_salted_without_sort(spark, source):
    plan = get_physical_plan(star.warehouse_recurring_loads(spark, source.folder))
    assert skew.SALT in plan and "Sort [xxhash64" not in plan


@pytest.mark.parametrize(
    "size", ["adaptive.advisoryPartitionSizeInBytes", "files.maxPartitionBytes"]
)
def test_partition_size_defaults_to_16m_unless_set_on_session(spark, source, size):
    conf_key = f"spark.sql.{size}"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(conf_key, "1g")
    assert [
        Source(session, source.folder).spark.conf.get(conf_key)
        for session in (default_session, tuned_session)
    ] == ["16m", "1g"]


def test_raw_sales_are_joined_only_to_changed_keys(spark, awkward_dir, written):
    result_df = staging.staging_key_update(spark, awkward_dir)
    assert "Join" not in get_physical_plan(result_df)
    update_scan_counts = [
        count_table_scans(plan)
        for plan in written
        if {"stage_raw_sales", "dim_date"} <= set(count_table_scans(plan))
    ]
    assert update_scan_counts == [{"stage_raw_sales": 1, "dim_date": 1}] * 2
