"""Tests for type 2 and type 1 updates to a stored slowly changing dimension (SCD)."""

from datetime import date, timedelta

import hypothesis
import pytest
from hypothesis import strategies

from starforge import Table, Warehouse
from starforge.functions.text import ignoring_case
from starforge.operators.constraints import ConstraintError
from starforge.operators.history import OPEN_END_DATE, Dimension, history_from_snapshots
from starforge.plans.loads.dimensions import merge_snapshot
from starforge.plans.loads.maintenance import CURRENT_PRODUCTS, upsert_products
from tests.builders import collect_sorted_rows

PARTS_TABLE = Table(
    "parts",
    {
        "key": "bigint",
        "id": "bigint",
        "name": "string",
        "size": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    primary_key=("key",),
)
PART_DIMENSION = Dimension(PARTS_TABLE, "id", ("name", "size"))
SNAPSHOTS_TABLE = Table(
    "series",
    {"id": "bigint", "name": "string", "size": "string", "snapshot_date": "date"},
)

JANUARY, FEBRUARY, MARCH, APRIL = MONTHS = [
    date(2020, month, 1) for month in range(1, 5)
]


def merge(warehouse, snapshot_date, members, **options):
    snapshot_df = SNAPSHOTS_TABLE.literal(
        warehouse.spark,
        [dict(zip(SNAPSHOTS_TABLE.columns, member)) for member in members],
    )
    with warehouse.load() as transaction:
        return collect_sorted_rows(
            merge_snapshot(
                transaction, PART_DIMENSION, snapshot_df, snapshot_date, **options
            ),
            "id",
            "change_kind",
        )


@pytest.fixture
def loaded(warehouse):
    merge(warehouse, JANUARY, [(1, "bolt", "S"), (2, "nut", "S"), (3, "gear", "S")])
    return warehouse


def test_merge_applies_updates_deletes_and_inserts(loaded):
    snapshot = [(1, "bolt", "S"), (2, "lock nut", "S"), (4, "ring", "S")]
    expected = [
        (1, 1, "bolt", "S", JANUARY, OPEN_END_DATE),
        (2, 2, "nut", "S", JANUARY, date(2020, 1, 31)),
        (3, 3, "gear", "S", JANUARY, date(2020, 1, 31)),
        (4, 2, "lock nut", "S", FEBRUARY, OPEN_END_DATE),
        (5, 4, "ring", "S", FEBRUARY, OPEN_END_DATE),
    ]
    assert merge(loaded, FEBRUARY, snapshot) == [
        (2, "changed"),
        (3, "deleted"),
        (4, "added"),
    ]
    assert collect_sorted_rows(loaded.read(PARTS_TABLE)) == expected
    assert merge(loaded, FEBRUARY, snapshot) == merge(loaded, MARCH, []) == []
    assert collect_sorted_rows(loaded.read(PARTS_TABLE)) == expected


def test_untracked_and_cosmetic_changes_do_not_create_versions(loaded):
    snapshot = [(1, "BOLT  ", "S"), (2, "nut", "XL"), (3, " gear", "S")]
    assert merge(
        loaded, FEBRUARY, snapshot, tracked=["name"], collation=ignoring_case
    ) == [(3, "changed")]


def test_invalid_snapshots_are_rejected(loaded):
    for snapshot_date, snapshot, expected_error in [
        (FEBRUARY, [(1, "bolt", "S"), (1, "bolt", "S")], "business_key"),
        (FEBRUARY, [(1, None, "S")], "not_null"),
        (date(2019, 12, 31), [(1, "bolt", "S")], "already holds the snapshot"),
        (JANUARY, [(1, "screw", "S")], "different snapshot"),
    ]:
        with pytest.raises(ConstraintError, match=expected_error):
            merge(loaded, snapshot_date, snapshot)
    assert loaded.current().number == 1


def reference_scd2_versions(snapshots: list[dict[int, str]]) -> list[tuple]:
    versions, current = [], {}
    for snapshot_date, snapshot in zip(MONTHS, snapshots):
        for member_id in [
            member_id
            for member_id, version in current.items()
            if snapshot.get(member_id) != version[2]
        ]:
            current.pop(member_id)[5] = snapshot_date - timedelta(days=1)
        for member_id in sorted(snapshot.keys() - current.keys()):
            current[member_id] = [
                len(versions) + 1,
                member_id,
                snapshot[member_id],
                "S",
                snapshot_date,
                OPEN_END_DATE,
            ]
            versions.append(current[member_id])
    return [tuple(version) for version in versions]


MEMBER_HISTORY_STRATEGY = strategies.tuples(
    *[strategies.sampled_from([None, "a", "A", "a "])] * len(MONTHS)
)


@hypothesis.settings(max_examples=2, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    histories=strategies.lists(
        MEMBER_HISTORY_STRATEGY, min_size=60, max_size=90, unique=True
    )
)
def test_incremental_merge_and_full_rebuild_produce_the_same_history(spark, histories):
    histories = [("always",) * len(MONTHS), *histories]
    snapshots = [
        {member_id: name for member_id, name in enumerate(names) if name}
        for names in zip(*histories)
    ]
    expected = reference_scd2_versions(snapshots)
    warehouse = Warehouse.scratch(spark)
    snapshot_rows = []
    for snapshot_date, snapshot in zip(MONTHS, snapshots):
        members = [
            (member_id, name, "S", snapshot_date)
            for member_id, name in snapshot.items()
        ]
        merge(warehouse, snapshot_date, members)
        snapshot_rows += members
    assert collect_sorted_rows(warehouse.read(PARTS_TABLE)) == expected
    rebuilt_df = history_from_snapshots(
        spark.createDataFrame(snapshot_rows, SNAPSHOTS_TABLE.ddl),
        PART_DIMENSION,
        MONTHS,
    )
    assert collect_sorted_rows(rebuilt_df) == sorted(
        version[1:] for version in expected
    )


def test_upsert_is_idempotent_and_rejects_older_snapshots(make_source, warehouse):
    snapshots = [(2, "2020-01-01", "nut", "N"), (3, "2020-01-01", "gear", "G")]
    source = make_source(
        product_snapshots=[
            *snapshots,
            (2, "2020-02-01", "NUT", "N"),
            (1, "2020-02-01", "bolt", "B"),
        ]
    )
    for snapshot_date in (JANUARY, FEBRUARY, FEBRUARY):
        upsert_products(source, warehouse, snapshot_date)
    assert collect_sorted_rows(
        warehouse.read(CURRENT_PRODUCTS),
        "product_key",
        "product_name",
        "first_seen",
        "last_seen",
    ) == [
        (1, "NUT", JANUARY, FEBRUARY),
        (2, "gear", JANUARY, JANUARY),
        (3, "bolt", FEBRUARY, FEBRUARY),
    ]
    with pytest.raises(ConstraintError):
        upsert_products(source, warehouse, JANUARY)
