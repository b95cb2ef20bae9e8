"""Tests for the cost of large joins and loads: scans per table and hot key distribution across partitions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge import Source
from starforge.operators import skew
from starforge.operators.lookups import balanced_join
from starforge.plans.loads import star
from starforge.plans.quality.profiles import unresolved_key_counts
from starforge.plans.quality.reconciliation import load_reconciliation
from starforge.sources.shop import ORDER_LINES, ORDERS


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    ):
        yield


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_table_scans(plan: str) -> Counter:
    """Count the scans of each source or warehouse table in a physical plan."""
    locations = re.findall(r"InMemoryFileIndex\(\d+ paths\)\[([^\]]*)", plan)
    return Counter(
        re.findall(r"(?<=/tables/)\w+|\w+(?=\.parquet)", " ".join(locations))
    )


@pytest.mark.parametrize("job", [load_reconciliation, unresolved_key_counts])
def test_salted_joins_scan_lines_and_orders_once(spark, lopsided_dir, job):
    plan = get_physical_plan(job(spark, lopsided_dir))
    assert skew.SALT in plan and "Broadcast" not in plan
    assert (
        count_table_scans(plan)[ORDER_LINES.name],
        count_table_scans(plan)[ORDERS.name],
    ) == (1, 1)


def test_initial_load_stages_in_one_scan_and_reads_staged_sales_four_times(
    spark, lopsided_dir, warehouse, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    monkeypatch.setattr(
        dataframe_cls, "collect", with_plan_capture(dataframe_cls.collect)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    star.initial_load(Source(spark, lopsided_dir), warehouse)
    sketch_plans = [plan for plan in plans if "approx_top_k" in plan]
    (staging_plan,) = [
        plan
        for plan in plans
        if ORDER_LINES.name in count_table_scans(plan) and plan not in sketch_plans
    ]
    assert (
        skew.SALT in staging_plan
        and count_table_scans(staging_plan)[ORDER_LINES.name] == 1
    )
    assert count_table_scans("".join(sketch_plans))[ORDER_LINES.name] == 2
    assert count_table_scans("".join(plans))["stage_sales"] == 4


def test_balanced_join_distributes_duplicate_rows_from_one_file(
    spark, lopsided_dir, many_partitions
):
    source = Source(spark, lopsided_dir)
    lines_df = source.read(ORDER_LINES)
    joined_df = balanced_join(
        lines_df, source.latest_snapshot().select("product_id"), "product_id"
    )
    joined_df = balanced_join(
        joined_df, source.read(ORDERS), "sales_order_id", scan=lines_df
    )
    order_partitions = joined_df.select(
        "sales_order_id", F.spark_partition_id()
    ).collect()
    assert (
        len(
            {
                partition_id
                for order_id, partition_id in order_partitions
                if order_id == 3
            }
        )
        > 2
    )
