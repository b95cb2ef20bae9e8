"""Test approximate and model-based jobs against error bounds or a plain Python baseline."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, product
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators.matching import typo_keys
from starforge.plans import sql
from starforge.plans.cleansing import consolidation
from starforge.plans.models import categories, segments
from starforge.plans.quality import estimates
from tests.builders import collect_sorted_rows
from tests.comparison import run_duckdb_query


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sql_rows(statement: str, folder: str) -> list[tuple]:
    return list(
        zip(
            *(
                column.to_pylist()
                for column in run_duckdb_query(
                    sql.build_query(statement), folder
                ).columns
            )
        )
    )


def test_distinct_profile_is_close_to_exact_counts(spark, folder):
    profile = collect_sorted_rows(estimates.approx_distinct_profile(spark, folder))
    exact_sql = " UNION ALL ".join(
        f"SELECT '{table.name}', '{column}', count({column}), count(DISTINCT {column}) FROM {table.name}"
        for table in estimates.DISTINCT_PROFILE_TABLES
        for column in table.columns
    )
    for (*actual, estimate), (*expected, exact_count) in zip(
        profile, sorted(fetch_sql_rows(exact_sql, folder)), strict=True
    ):
        assert actual == expected and abs(estimate - exact_count) <= 0.05 * exact_count


def test_frequent_keys_respect_both_thresholds(spark, folder):
    frequent_keys = collect_sorted_rows(estimates.approx_frequent_keys(spark, folder))
    for table, column in estimates.KEY_COLUMNS:
        exact_sql = f"SELECT {column}, count(*) FROM {table.name} WHERE {column} NOTNULL GROUP BY 1"
        counts, qualified_name = (
            dict(fetch_sql_rows(exact_sql, folder)),
            f"{table.name}.{column}",
        )
        total = sum(counts.values())
        actual = {
            key: (non_null_count, estimate)
            for name, key, non_null_count, estimate in frequent_keys
            if name == qualified_name
        }
        assert {
            key for key, count in counts.items() if count >= total / 250
        } <= actual.keys()
        for key, (non_null_count, estimate) in actual.items():
            assert (
                non_null_count == total
                and counts[key] >= total / 500
                and abs(estimate - counts[key]) <= total / 1000
            )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    amounts = defaultdict(list)
    amounts_sql = """SELECT strftime(order_day, '%Y-%m'), amount FROM order_lines
               WHERE amount NOTNULL AND order_day NOTNULL ORDER BY amount"""
    for month, amount in fetch_sql_rows(amounts_sql, folder):
        amounts[month].append(amount)
        amounts["all"].append(amount)
    quantiles = collect_sorted_rows(estimates.approx_amount_quantiles(spark, folder))
    assert [row[:2] for row in quantiles] == [
        (month, pct) for month in sorted(amounts) for pct in estimates.PERCENTILES
    ]
    for month, pct, count, estimate in quantiles:
        min_rank = bisect_left(amounts[month], estimate) + 1
        max_rank = bisect_right(amounts[month], estimate)
        tolerance = count / 1000 + 1
        assert (
            count == len(amounts[month])
            and min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )


def reference_naive_bayes(examples: list[tuple[str, str]]):
    class_counts = Counter(label for _, label in examples)
    word_counts = defaultdict(Counter)
    for name, label in examples:
        word_counts[label].update(name.lower().split())
    vocabulary = set().union(*word_counts.values())

    def score(name, label):
        known_words = [word for word in name.lower().split() if word in vocabulary]
        total = word_counts[label].total() + len(vocabulary)
        return round(
            log(class_counts[label])
            + sum(log((word_counts[label][word] + 1) / total) for word in known_words),
            6,
        )

    return lambda name: max(
        sorted(class_counts), key=lambda label: score(name, label), default=None
    )


def test_category_predictions_match_reference_naive_bayes(spark, folder):
    labels_sql = "SELECT product_id, product_name, nullif(product_category, 'NONE') FROM {}_products ORDER BY 1"
    training = {
        product: (name, label)
        for product, name, label in fetch_sql_rows(labels_sql.format("first"), folder)
        if label
    }
    predict = reference_naive_bayes(list(training.values()))
    latest = fetch_sql_rows(labels_sql.format("latest"), folder)
    expected = [
        (product, label, product not in training, predict(name))
        for product, name, label in latest
    ]
    assert (
        collect_sorted_rows(categories.product_category_prediction(spark, folder))
        == expected
    )

    is_correct = [
        label == predicted
        for _, label, held_out, predicted in expected
        if held_out and label
    ]
    accuracy = sum(is_correct) / len(is_correct) if is_correct else None
    assert collect_sorted_rows(categories.product_category_accuracy(spark, folder)) == [
        (len(is_correct), accuracy)
    ]


def test_segments_are_stable_and_outperform_revenue_quintiles(
    spark, sample_dir, settings
):
    buyers = collect_sorted_rows(segments.customer_segments(spark, sample_dir))
    with settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    ):
        assert (
            collect_sorted_rows(segments.customer_segments(spark, sample_dir)) == buyers
        )

    buyers.sort(key=lambda buyer: (buyer[3], buyer[0]))
    features = np.log1p(np.array([buyer[1:4] for buyer in buyers], float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([buyer[4] for buyer in buyers]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    quintile_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(features, 5)
    )
    assert ((features - centroids[labels]) ** 2).sum() <= quintile_inertia


def test_segments_include_rfm_metrics_for_every_buyer(spark, folder):
    rfm_sql = """SELECT customer_id, max(max(order_day)) OVER () - max(order_day), count(DISTINCT sales_order_id),
                   sum(amount) FROM sales GROUP BY 1 ORDER BY 1"""
    assert collect_sorted_rows(
        segments.customer_segments(spark, folder).drop("segment")
    ) == fetch_sql_rows(rfm_sql, folder)


def test_consolidation_merges_misspelt_and_moved_customers_but_not_relatives(
    make_source, warehouse
):
    employment = {"birth_date": 1000}
    # Synthetic people: id, first, middle and last name, employment, and home address ids (oldest first).
    people = [
        (1, "Maria", None, "Lindqvist", None, [1]),
        (2, "MARÍA ", "K", "Lindqvits", None, [2, 3]),
        (3, "Maira", "Karin", "Lindqvits", None, [3]),
        (4, "Mario", None, "Lindqvist", None, [1]),
        (5, "Maria", None, "Lindqvist", None, [4]),
        (6, "Jon", "A", "Berg", None, [5]),
        (7, "Jon", "B", "Berg", None, [5]),
        (8, "Jon", None, "Berg", None, [5]),
        (9, "Eva", None, "Holm", employment, [4]),
        (10, "Eva", None, "Holmm", employment, [5]),
        (11, None, None, None, None, [1]),
        (12, None, None, None, None, [1]),
        (13, "No", None, "Home", None, []),
    ]
    home_addresses = [
        (person[0], address_id, 2, f"201{year}-01-01")
        for person in people
        for year, address_id in enumerate(person[5])
    ]
    source = make_source(
        persons=[(*person[:4], None, person[4]) for person in people],
        customer_accounts=[
            *((100 + person[0], person[0]) for person in people),
            (200, 1),
            (201, 1, 5),
        ],
        addresses=[
            (1, "1 Mill Row", "Oslo"),
            (2, "1 MILL ROW.", "OSLO "),
            (3, "9 Quay", "Bergen"),
            (4, "4 Hill", "Oslo"),
            (5, "5 Hill", "oslo"),
            (6, "Pickup point", "Oslo"),
        ],
        person_addresses=[
            *home_addresses,
            (1, 6, 5, "2012-01-01"),
            (5, 6, 5, "2012-01-01"),
        ],
    )
    consolidation.consolidate_customers(source, warehouse)

    survivor_ids = dict(
        collect_sorted_rows(
            warehouse.read(consolidation.ACCOUNT_CROSSWALK),
            "customer_id",
            "survivor_id",
        )
    )
    expected_merges = {102: 101, 103: 101, 200: 101, 110: 109}
    assert survivor_ids == {
        **{account: account for account in range(101, 114)},
        **expected_merges,
    }
    records = collect_sorted_rows(warehouse.read(consolidation.CONSOLIDATED_CUSTOMERS))
    assert [record[:2] for record in records] == list(
        enumerate(sorted(set(survivor_ids.values())), start=1)
    )
    assert records[0] == (1, 101, "Maria Lindqvist", "Bergen", 4, 3)
    assert (records[6][2:4], records[-1][2:4]) == (
        ("Eva Holm", "Oslo"),
        ("No Home", "UNKNOWN"),
    )


@pytest.mark.parametrize("different", [3, 5, 2_000])
def test_no_segment_is_empty_given_enough_distinct_buyers(spark, different):
    rng = random.Random(8)
    base_profiles = [(date(2014, 1, 1), 1, 10), (date(2012, 1, 1), 51, 100_000)] * 1_000
    profiles = [
        (day - timedelta(rng.randrange(10)), orders, revenue)
        for day, orders, revenue in base_profiles[:different]
    ]
    profiles = [
        (day, orders, Decimal(revenue + i % 97))
        for i, (day, orders, revenue) in enumerate(profiles)
    ]
    profiles += profiles[:1] * (2_000 - different)
    rows = [(i, *profile) for i, profile in enumerate(profiles)]
    buyers_df = spark.createDataFrame(
        rows, "customer_id long, last_order_day date, order_count long, revenue decimal"
    )
    assert segments.segment_buyers(buyers_df).select(
        "segment"
    ).distinct().count() == min(different, 5)


def test_words_share_a_typo_key_iff_within_one_edit(spark):
    def generate_typos(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            left + letter + right[skip:]
            for left, right in splits
            for letter in ("", *"abc")
            for skip in (0, 1)
        }
        return edits | {left + right[1::-1] + right[2:] for left, right in splits}

    words = [
        "".join(letters)
        for length in (4, 5)
        for letters in product("abc", repeat=length)
    ]
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    keys = {
        word: set(word_keys)
        for word, word_keys in words_df.select(
            "word", typo_keys(F.col("word"))
        ).collect()
    }
    for word in words:
        assert {other for other in words if keys[word] & keys[other]} == generate_typos(
            word
        ) & keys.keys()


def test_consolidation_precision_and_recall_on_synthetic_duplicates(spark, make_source):
    # Synthetic people with a skewed name distribution. Each record holds a name, street, city and ground-truth entity id.
    rng = random.Random(9)
    name_pool = [
        "".join(rng.choices("bcdfgklmnprstvaeiou", k=7)).title() for _ in range(500)
    ]

    def sample_name():
        return (
            name_pool[int(100 ** rng.random())],
            name_pool[100 + int(400 ** rng.random())],
        )

    people = [
        (*sample_name(), f"{i} Mill Street", rng.choice(name_pool[:25]), i)
        for i in range(1_500)
    ]
    for first, last, street, city, entity_id in people[:240]:
        people += [
            [(first, last[:3] + last[4:], street, city, entity_id)],
            [(first[:2] + first[3:1:-1] + first[4:], last, street, city, entity_id)],
            [(first.upper(), last, street.replace("Street", "St."), city, entity_id)],
            [(first, last, f"{entity_id} Quay Lane", city, entity_id)],
            [
                (name_pool[0], last, street, city, -entity_id),
                (first, last, street, name_pool[30], -entity_id - 1),
            ],
            [(first, last[1:] + "x", street, city, -entity_id - 1_000)],
        ][entity_id % 6]
    source = make_source(
        persons=[(i, first, None, last) for i, (first, last, *_) in enumerate(people)],
        customer_accounts=[(i, i) for i in range(len(people))],
        addresses=[(i, *person[2:4]) for i, person in enumerate(people)],
        person_addresses=[(i, i, 2, "2012-01-01") for i in range(len(people))],
    )
    crosswalk_df = consolidation.customer_account_crosswalk(spark, source.folder)
    survivor_ids = [
        survivor_id
        for _, survivor_id in collect_sorted_rows(
            crosswalk_df, "customer_id", "survivor_id"
        )
    ]
    pairs = list(combinations(range(len(people)), 2))
    true_pairs = {(a, b) for a, b in pairs if people[a][4] == people[b][4]}
    predicted_pairs = {(a, b) for a, b in pairs if survivor_ids[a] == survivor_ids[b]}
    # Allow some false positives: different people who share a rare name and a city are indistinguishable from an address change.
    assert len(true_pairs & predicted_pairs) >= 0.95 * len(predicted_pairs) and len(
        true_pairs & predicted_pairs
    ) >= 0.85 * len(true_pairs)
    assert all(
        survivor_ids[i] == i for i, person in enumerate(people) if person[4] <= -1_000
    )
    assert consolidation.customer_fuzzy_consolidation(
        spark, source.folder
    ).count() == len(set(survivor_ids))
