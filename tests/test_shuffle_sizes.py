"""Tests that checks, loads, reports and exports use more shuffle partitions, not larger ones, as sales data grows."""

import re

import pytest

from starforge import Source, Warehouse
from starforge.operators import skew
from starforge.plans.exports import purchases
from starforge.plans.loads.star import full_refresh
from starforge.plans.model import DIM_PRODUCT, Star
from starforge.plans.quality.checks import check_primary_keys
from starforge.plans.quality.reconciliation import quarantine_summary
from starforge.plans.reports import sales
from tests import small_shop
from tests.builders import collect_sorted_rows, write_source
from tests.test_plans import get_physical_plan, count_table_scans

pytestmark = pytest.mark.usefixtures("own_shuffle_partitions")

ORDERS = range(1, 49)
# Expected task counts at two rows per task. Both exceed the session's eight shuffle partitions.
TASKS_FOR_LINES, TASKS_FOR_FACTS = 48, 12


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    """Write synthetic orders with two identical lines each. The 24 even IDs load; the 24 odd IDs match no customer."""
    orders = [
        (order_id, 1 + order_id % 2, "2014-01-06", True, "2014-01-06")
        for order_id in ORDERS
    ]
    lines = [(order_id, 1, 1, "2") for order_id in ORDERS] * 2
    tables = {**small_shop.TABLES, "order_headers": orders, "order_details": lines}
    return write_source(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture(scope="module")
def stored(spark, shop_dir, tmp_path_factory) -> Warehouse:
    """Return a preloaded warehouse, so each report has to set its own shuffle partition count."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    full_refresh(Source(spark, shop_dir), warehouse)
    return warehouse


@pytest.fixture
def plans(spark, monkeypatch, settings):
    """Capture the physical plan of every collect and write, with two rows per task and auto-broadcast disabled."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(
        dataframe_cls, "collect", with_plan_capture(dataframe_cls.collect)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    ):
        yield plans


def get_plans_scanning_table(plans: list[str], table_name: str) -> str:
    return "".join(plan for plan in plans if table_name in count_table_scans(plan))


def get_shuffle_partition_counts(
    plans: list[str], table_name: str = "fact_sales"
) -> set[int]:
    """Return the distinct shuffle partition counts in the plans that scan the given table."""
    return set(
        map(
            int,
            re.findall(
                r"Exchange (?:hash|range)partitioning\(.*, (\d+)\), ",
                get_plans_scanning_table(plans, table_name),
            ),
        )
    )


@pytest.mark.parametrize(
    "row_count, partitions", [(0, 8), (1_000_000, 8), (10_000_001, 21)]
)
def test_shuffle_partitions_are_raised_but_never_lowered(spark, row_count, partitions):
    assert skew.scale_shuffle_partitions(spark.range(row_count)) == partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(partitions)


def test_primary_key_check_scales_all_joins_by_line_count(spark, shop_dir, plans):
    violations = collect_sorted_rows(
        check_primary_keys(spark, shop_dir).filter("table_name = 'fact'"),
        "sales_order_id",
        "row_count",
    )
    assert sorted(violations) == [
        (order_id, 4 if order_id % 2 else 2) for order_id in ORDERS
    ]
    assert get_shuffle_partition_counts(plans, "order_details") == {TASKS_FOR_LINES}


def test_export_refresh_scales_shuffle_partitions_for_key_lookups_and_checks(
    spark, shop_dir, plans
):
    ((json_text,),) = collect_sorted_rows(
        purchases.cheapest_purchases_json(spark, shop_dir)
    )
    assert json_text.count('"Purchase"') == purchases.CHEAPEST_LIMIT
    assert (
        get_shuffle_partition_counts(plans, "order_details")
        == get_shuffle_partition_counts(plans, "stage_sales")
        == {TASKS_FOR_LINES}
    )
    assert f"{TASKS_FOR_LINES}), REPARTITION_BY_NUM" in get_plans_scanning_table(
        plans, "stage_sales"
    )


def test_cheapest_documents_by_name_scale_shuffle_partitions(stored, plans):
    ((customer_name, json_text),) = collect_sorted_rows(
        purchases.build_cheapest_documents_by_name(Star.open(stored))
    )
    assert (customer_name, json_text.count('"Purchase"')) == (
        "Ada  Lund",
        purchases.CHEAPEST_LIMIT,
    )
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}


def test_cheapest_purchases_scales_shuffle_partitions_when_all_rows_tie(stored, plans):
    cheapest = collect_sorted_rows(
        purchases.cheapest_purchases(Star.open(stored)), "customer_id", "purchase"
    )
    assert cheapest == [(1, 4)] * purchases.CHEAPEST_LIMIT
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}


def test_customer_documents_scale_shuffle_partitions(stored, plans):
    ((customer_id, json_text),) = collect_sorted_rows(
        purchases.build_customer_documents(Star.open(stored))
    )
    assert (customer_id, json_text.count('"Purchase"')) == (1, 24)
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}


def test_customer_pages_scale_shuffle_partitions_and_salt_without_sort(stored, plans):
    pages = collect_sorted_rows(
        purchases.build_customer_pages(Star.open(stored), page_size=10),
        "page_no",
        "json_text",
    )
    assert [
        (page_no, json_text.count('"Purchase"')) for page_no, json_text in pages
    ] == [(1, 10), (2, 10), (3, 4)]
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}
    assert skew.SALT in plans[-1] and "Sort [xxhash64" not in plans[-1]


def test_sorted_export_scales_shuffle_partitions_for_joins_and_sort(stored, plans):
    exported = collect_sorted_rows(
        purchases.export_sorted_purchases(Star.open(stored)),
        "sort_no",
        "sales_order_id",
    )
    assert sorted(exported) == [(sort_no, 2 * sort_no) for sort_no in range(1, 25)]
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}
    join_keys_outermost_first = re.findall(
        r"Join \[(\w+)#", get_plans_scanning_table(plans, "fact_sales")
    )
    assert join_keys_outermost_first == ["customer_key", "product_key"]


def test_quarantine_summary_scales_shuffle_partitions(stored, plans):
    assert collect_sorted_rows(quarantine_summary(stored).drop("run_id")) == [
        ("no_customer", 48, 24, 96)
    ]
    assert get_shuffle_partition_counts(plans, "quarantine_sales") == {TASKS_FOR_FACTS}


def test_city_category_month_report_scales_shuffle_partitions_and_joins_dates_last(
    stored, plans
):
    assert collect_sorted_rows(sales.by_city_category_month(Star.open(stored))) == [
        ("Oslo", "NONE", "January", 96, 48)
    ]
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}
    join_keys_outermost_first = re.findall(r"Join \[(\w+)#", plans[-1])
    assert join_keys_outermost_first == ["date_key", "customer_key", "product_key"]


def test_weekday_report_scales_shuffle_partitions(stored, plans):
    assert collect_sorted_rows(
        sales.by_weekday(Star.open(stored)), "weekday_name", "order_count"
    ) == [("Monday", 24)]
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}


def test_hierarchy_rollup_scales_shuffle_partitions_at_all_levels(stored, plans):
    levels = collect_sorted_rows(
        sales.hierarchy_rollup(Star.open(stored)),
        "summary_level",
        "order_count",
        "buyer_count",
    )
    assert levels == [
        (level, 24, 1) for level in ("category", "product", "subcategory", "total")
    ]
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}


def test_top_products_scales_shuffle_partitions(stored, plans):
    assert collect_sorted_rows(sales.top_products(Star.open(stored))) == [
        ("Oslo", 1, 1, "hex bolt", 96, 48)
    ]
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}


def test_full_refresh_scales_shuffle_partitions_for_large_product_catalogue(
    make_source, warehouse, plans
):
    product_ids = range(1, 41)
    snapshots = [(product_id, "2011-05-31", "bolt", "B") for product_id in product_ids]
    full_refresh(
        make_source(**{**small_shop.TABLES, "product_snapshots": snapshots}), warehouse
    )
    assert get_shuffle_partition_counts(plans, "stage_product") == {
        len(product_ids) // 2
    }
    assert sorted(
        collect_sorted_rows(warehouse.read(DIM_PRODUCT), "product_key", "product_id")
    ) == list(zip(product_ids, product_ids))


def test_reading_refreshed_facts_scales_shuffle_partitions(stored, plans):
    facts = collect_sorted_rows(
        Star.open(stored).sales(),
        "sales_order_id",
        "customer_id",
        "product_id",
        "line_total",
    )
    assert sorted(facts) == [
        (order_id, 1, 1, 4) for order_id in ORDERS if order_id % 2 == 0
    ]
    assert get_shuffle_partition_counts(plans) == {TASKS_FOR_FACTS}
