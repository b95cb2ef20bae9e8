"""Tests that compare operators with brute-force results on random data with nulls, duplicates and one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from starforge.operators import (
    constraints,
    lookups,
    ordering,
    profiling,
    rows,
    series,
    sketches,
)
from starforge.operators.components import connected_groups
from starforge.operators.history import OPEN_END_DATE
from tests.builders import collect_sorted_rows


def generate_skewed_keys(count: int, num_keys: int, seed: int = 0) -> list[int]:
    """Generate random keys, with key 0 making up about a third of them."""
    rng = random.Random(seed)
    return [
        0 if rng.random() < 1 / 3 else rng.randrange(num_keys) for _ in range(count)
    ]


@pytest.mark.parametrize("first, step", [(1, 1), (100, -5)])
def test_row_numbers_are_dense_and_ordered_across_files(
    spark, many_partitions, first, step
):
    pairs = list(
        zip(
            generate_skewed_keys(500, 20),
            random.Random(1).sample(range(-(10**12), 10**12), 500),
        )
    )
    df = spark.createDataFrame(pairs, "a int, b long")
    numbered_df = ordering.number_rows(df, ["a", "b"], "n", first=first, step=step)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df, "a", "b", "n") == [
        (*pair, first + step * i) for i, pair in enumerate(sorted(pairs))
    ]


def test_lower_median_of_groups_that_span_files(spark, many_partitions):
    rng = random.Random(2)
    values = [*range(1000), *[None, 7] * 500]
    pairs = [(key, rng.choice(values)) for key in generate_skewed_keys(900, 150)]
    values_by_key = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            values_by_key[key].append(value)
    medians_df = ordering.lower_median(
        spark.createDataFrame(pairs, "key int, value int"), "key", "value", "median"
    )
    assert collect_sorted_rows(medians_df) == sorted(
        (key, statistics.median_low(values)) for key, values in values_by_key.items()
    )


def test_update_and_delete_skip_rows_where_condition_is_null(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 2), (3, 1), (NULL, 5) AS t(a, b)")
    is_ascending = F.col("a") < F.col("b")
    swapped_df = rows.update_where(df, is_ascending, {"a": F.col("b"), "b": F.col("a")})
    assert collect_sorted_rows(swapped_df) == [(None, 5), (2, 1), (3, 1)]
    assert collect_sorted_rows(rows.delete_where(df, is_ascending)) == [
        (None, 5),
        (3, 1),
    ]


def test_enrich_lookup_overwrites_matched_rows_even_with_null(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'old'), (2, 'old'), (3, 'old'), (NULL, 'old') AS t(id, name)"
    )
    lookup_df = spark.sql("SELECT * FROM VALUES (1, 'new'), (2, NULL) AS t(id, name)")
    assert collect_sorted_rows(lookups.enrich_lookup(df, lookup_df, "id")) == [
        (None, "old"),
        (1, "new"),
        (2, None),
        (3, "old"),
    ]


def test_lookup_key_fails_only_when_row_has_multiple_matches(spark):
    dimension_df = spark.sql(
        "SELECT * FROM VALUES (1, 10), (2, 20), (2, 21) AS t(id, key)"
    )
    assert collect_sorted_rows(
        lookups.lookup_key(spark.range(2), dimension_df, "id", "key")
    ) == [(0, None), (1, 10)]
    keyed_df = spark.range(3).withColumn("key", F.lit(7))
    assert collect_sorted_rows(
        lookups.update_key(keyed_df, dimension_df, "id", "key")
    ) == [(0, 7), (1, 10), (2, 21)]
    with pytest.raises(Exception, match="More than one key for id 2"):
        lookups.lookup_key(spark.range(3), dimension_df, "id", "key").collect()


@pytest.mark.parametrize(
    "values", ["array(1, 1)", "array(1, NULL)", "array_remove(array(1), 1)"]
)
def test_not_in_matches_sql_semantics(spark, values):
    df = spark.sql("SELECT explode(array(1, 2, 2, NULL)) AS id")
    keys_df = spark.sql(f"SELECT explode({values}) AS id")
    expected_df = spark.sql(
        "SELECT * FROM {table} WHERE id NOT IN (SELECT id FROM {keys})",
        table=df,
        keys=keys_df,
    )
    assert collect_sorted_rows(
        lookups.not_in(df, keys_df, "id")
    ) == collect_sorted_rows(expected_df)


def test_lookup_period_returns_enclosing_period_for_each_date(spark):
    period_starts = [date(2020, 1, 3), date(2020, 1, 4), date(2020, 1, 8)]
    days = [date(2020, 1, day) for day in range(1, 11)]
    periods_df = lookups.lookup_period(
        spark.createDataFrame([(day,) for day in [None, *days]], "day date"),
        "day",
        period_starts,
    )
    expected = [
        (
            day,
            max((s for s in period_starts if s <= day), default=None),
            min((s for s in period_starts if s > day), default=None),
        )
        for day in days
    ]
    assert collect_sorted_rows(periods_df) == [(None, None, None), *expected]


def test_aqe_skew_join_applies_when_lookup_is_grouped_by_join_key(spark, settings):
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id)"
    )
    lookup_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    with settings(low_skew_threshold_conf):
        joined_df = lookups.lookup_join(facts_df, lookup_df, "key", "left")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_distributes_hot_key_across_partitions(
    spark, settings, many_partitions, how
):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "array(0, NULL, id % 999)[int(id % 3)] AS key"
    )
    dimension_df = spark.range(900).selectExpr("id AS key", "-id AS name")
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = lookups.balanced_join(facts_df, dimension_df, "key", how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(dimension_df, "key", how)
        )
        assert (
            max(
                count
                for _, count in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 10_000
        )


def test_validity_check_reports_each_violation_type(spark):
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    versions = [
        (1, january, date(2020, 1, 31)),
        (1, february, OPEN_END_DATE),
        (2, january, february),
        (2, february, OPEN_END_DATE),
        (3, january, OPEN_END_DATE),
        (3, february, OPEN_END_DATE),
        (4, february, january),
    ]
    df = spark.createDataFrame(versions, "id int, valid_from date, valid_to date")
    violations_df = constraints.validity_violations(df, "id")
    assert collect_sorted_rows(violations_df, "id", "violation") == [
        (2, "overlap"),
        (3, "two_open_versions"),
        (4, "ends_before_start"),
    ]


def test_run_checks_fails_only_on_violations(spark):
    assert constraints.run_checks({"clean": spark.range(0)}).passed
    with pytest.raises(
        constraints.ConstraintError, match=r"^Violations of dirty \(3\)$"
    ):
        constraints.run_checks(
            {"clean": spark.range(0), "dirty": spark.range(3)}
        ).require()


def test_grain_profile_counts_weighted_rows_and_treats_nulls_as_equal(spark):
    rng = random.Random(3)
    records = [
        (key, rng.choice([None, 1, 2]), rng.choice([None, "x"]), rng.randint(1, 3))
        for key in generate_skewed_keys(200, 90)
    ]
    grains = {
        "a": ["a"],
        "ab": ["a", "b"],
        "ca": ["c", "a"],
        "abc": ["a", "b", "c"],
        "ba": ["b", "a"],
    }
    total_count = sum(row[3] for row in records)
    expected = []
    for name, columns in grains.items():
        distinct_count = len(
            {tuple(row["abc".index(column)] for column in columns) for row in records}
        )
        expected.append(
            (name, total_count, distinct_count, total_count - distinct_count)
        )
    df = spark.createDataFrame(records, "a int, b int, c string, copies long")
    assert collect_sorted_rows(profiling.grain_profile(df, grains, "copies")) == sorted(
        expected
    )
    assert collect_sorted_rows(
        profiling.nested_grain_profile(df, grains, "copies")
    ) == sorted(expected)


def test_count_members_counts_distinct_per_label_across_bitmap_words(spark):
    rng = random.Random(7)
    records = [
        (member, rng.sample([0, 1, 62, 63, 64, 127, 200], 3))
        for member in generate_skewed_keys(120, 80)
    ]
    expected = Counter(
        label
        for _, label in {
            (member, label) for member, labels in records for label in labels
        }
    )
    df = spark.createDataFrame(records, "member long, labels array<long>")
    assert collect_sorted_rows(
        profiling.count_members(df, "member", "labels", "members")
    ) == sorted(expected.items())


def test_repeat_rows_handles_block_boundaries(spark):
    df = spark.sql("SELECT explode(array(1L, 4096L, 4097L, 10000L)) AS copies")
    counts_df = rows.repeat_rows(df, "copies").groupBy("copies").count()
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(df, "copies", "copies")


def test_distinct_estimates_stay_within_five_percent(spark):
    df = spark.range(300_000).selectExpr(
        "id", "string(id % 5000) AS text", "'' AS blank", "int(NULL) AS none"
    )
    column_stats = {
        name: (non_null_count, estimate)
        for name, non_null_count, estimate in sketches.distinct_estimates(df).collect()
    }
    assert 285_000 <= column_stats["id"][1] <= column_stats["id"][0] == 300_000
    assert column_stats["text"][1] == pytest.approx(5000, rel=0.05)
    assert (column_stats["blank"], column_stats["none"]) == ((300_000, 1), (0, 0))


def test_frequent_values_finds_heavy_hitters_after_many_rare_values(spark):
    values = [*range(10, 94_000), *[1] * 400, *[2] * 199, *[3] * 411, *[None] * 5000]
    df = spark.createDataFrame([(value,) for value in values], "key long").coalesce(2)
    heavy_hitters = collect_sorted_rows(
        sketches.frequent_values(df, "key", share=1 / 250, error=1 / 1000)
    )
    assert [(key, total_count) for key, total_count, _ in heavy_hitters] == [
        (None, 100_000),
        (1, 100_000),
        (3, 100_000),
    ]
    assert all(
        abs(estimate - values.count(key)) <= 100 for key, _, estimate in heavy_hitters
    )


@pytest.fixture(scope="module")
def points():
    """Return (device, timestamp, value) readings spanning many days, with intervals near the thresholds used below."""
    rng = random.Random(4)
    timestamp_by_device = defaultdict(lambda: datetime(2020, 3, 7, 23))
    readings = []
    for device in generate_skewed_keys(1500, 4):
        timestamp_by_device[device] += timedelta(
            seconds=rng.choice([1, 7199, 7200, 7200, 7200, 7200, 7201, 200_000])
        )
        readings.append((device, timestamp_by_device[device], rng.randrange(100)))
    regular_readings = [
        (9, datetime(2020, 1, 1) + timedelta(hours=2 * step), 50) for step in range(60)
    ]
    return sorted(readings + regular_readings)


def test_find_gaps_detects_gaps_within_and_across_days(spark, points):
    intervals = [
        (a[0], a[1], b[1], (b[1] - a[1]).total_seconds())
        for a, b in pairwise(points)
        if a[0] == b[0]
    ]
    df = spark.createDataFrame(
        points + points[::7], "device int, moment timestamp_ntz, value int"
    )
    assert collect_sorted_rows(series.find_gaps(df, "device", "moment", 7201)) == [
        interval for interval in intervals if interval[3] >= 7201
    ]


def test_find_runs_merges_runs_across_multiple_days(spark, points):
    expected_runs = []
    for previous, (device, timestamp, value) in zip([(None, None, 0), *points], points):
        if (
            value >= 10
            and previous[2] >= 10
            and previous[0] == device
            and timestamp - previous[1] <= timedelta(hours=2)
        ):
            _, start, _, count, peak = expected_runs[-1]
            expected_runs[-1] = (device, start, timestamp, count + 1, max(peak, value))
        elif value >= 10:
            expected_runs.append((device, timestamp, timestamp, 1, value))
    df = spark.createDataFrame(points, "device int, moment timestamp_ntz, level int")
    assert (
        collect_sorted_rows(
            series.find_runs(
                df, "device", "moment", "level", F.col("level") >= 10, 7200
            )
        )
        == expected_runs
    )


def test_hot_key_forms_single_connected_component(spark, settings):
    edges_df = spark.range(45_000).selectExpr(
        "id AS member", "if(id % 3 = 1, -1, id) AS key"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        components_df = connected_groups(edges_df, "member", ["key"])
        assert collect_sorted_rows(
            components_df.groupBy("group_id", "group_size").count()
        ) == [(1, 15_000, 15_000)]


def test_connected_components_span_long_chains_and_hot_keys(spark):
    member_ids = random.Random(5).sample(range(-(10**15), 10**15), 400)
    chain_edges = [
        (member, f"chain {index + offset}")
        for index, member in enumerate(member_ids[:40])
        for offset in (0, 1)
    ]
    hot_key_edges = [(member, "crowd") for member in member_ids[39:170]]
    rng = random.Random(6)
    edges = (
        chain_edges
        + hot_key_edges * 2
        + [(rng.choice(member_ids[170:]), str(rng.randrange(200))) for _ in range(260)]
    )

    component_by_member = {member: {member} for member, _ in edges}
    first_member_by_key = {}
    for member, key in edges:
        merged = (
            component_by_member[member]
            | component_by_member[first_member_by_key.setdefault(key, member)]
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (member, min(component), len(component))
        for member, component in component_by_member.items()
        if len(component) > 1
    )

    edges_df = spark.createDataFrame(edges, "member long, key string")
    assert (
        collect_sorted_rows(connected_groups(edges_df, "member", ["key"])) == expected
    )
    assert Counter(size for _, _, size in expected)[170] == 170
