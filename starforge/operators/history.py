"""Slowly changing dimensions (SCD): type 2, which keeps every version, and type 1, which overwrites.

A version is valid from `valid_from` through `valid_to`, both inclusive. The current one is *open*.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.operators.changes import (
    Collation,
    any_column_changed,
    exactly,
    with_adjacent_snapshots,
)
from starforge.operators.lookups import enrich_lookup
from starforge.operators.ordering import last_per_group, next_key, number_rows
from starforge.operators.rows import first_matching_reason
from starforge.sources.table import Table

# Sentinel `valid_to` date for open versions.
OPEN_END_DATE = date(2099, 12, 31)


@dataclass(frozen=True)
class Dimension:
    """A dimension's table, business key and attribute columns. The table's primary key is the surrogate key."""

    table: Table
    business_key: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.table.primary_key[0]


def open_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(F.col("valid_to") == F.lit(OPEN_END_DATE))


def new_versions(
    members_df: DataFrame, dimension: Dimension, valid_from: date, first_key: int = 1
) -> DataFrame:
    """Create an open version per member, assigning surrogate keys from `first_key` in business key order."""
    members_df = members_df.select(dimension.business_key, *dimension.attributes)
    keyed_df = number_rows(
        members_df, [dimension.business_key], dimension.key, first=first_key
    )
    return keyed_df.withColumns(
        {"valid_from": date_literal(valid_from), "valid_to": F.lit(OPEN_END_DATE)}
    )


def detect_changes(
    versions_df: DataFrame,
    snapshot_df: DataFrame,
    dimension: Dimension,
    tracked_cols: Sequence[str] | None = None,
    collation: Collation = exactly,
) -> DataFrame:
    """Compare a snapshot with a dimension in one join.

    Returns one row per member whose `change_kind` is 'added', 'returned', 'deleted' or 'changed' in one of
    `tracked_cols` (all attributes by default). The row holds the new attributes, or the last ones if deleted, and
    `closed_key`, the surrogate key of the version to close. Duplicate business keys are marked 'repeated'.
    """
    business_key = dimension.business_key
    attributes = dimension.attributes
    latest_df = last_per_group(versions_df, [business_key], ["valid_from"])
    latest_df = latest_df.select(
        business_key, F.struct(dimension.key, "valid_to", *attributes).alias("old")
    )
    incoming_df = snapshot_df.groupBy(business_key).agg(
        F.count("*").alias("copies"), *(F.max(a).alias(a) for a in attributes)
    )
    joined_df = incoming_df.join(latest_df, business_key, "full")
    old = F.col("old")
    in_snapshot = F.isnotnull("copies")
    is_open = old["valid_to"] == F.lit(OPEN_END_DATE)
    change_kind = first_matching_reason(
        {
            "repeated": F.col("copies") > 1,
            "added": old.isNull(),
            "returned": in_snapshot & ~is_open,
            "deleted": ~in_snapshot & is_open,
            "changed": in_snapshot
            & any_column_changed(tracked_cols or attributes, old, collation),
        }
    )
    return joined_df.select(
        business_key,
        change_kind.alias("change_kind"),
        *(
            F.when(in_snapshot, F.col(name)).otherwise(old[name]).alias(name)
            for name in attributes
        ),
        F.when(is_open, old[dimension.key]).alias("closed_key"),
    ).dropna(subset="change_kind")


def close_versions(
    versions_df: DataFrame, changes_df: DataFrame, dimension: Dimension, end_date: date
) -> DataFrame:
    """Expire the versions that `changes_df` deletes or replaces, retaining their rows, keys and attributes."""
    closed_keys_df = changes_df.select("closed_key").dropna()
    valid_to = F.when(F.col("closed_key").isNull(), F.col("valid_to")).otherwise(
        date_literal(end_date)
    )
    joined_df = versions_df.join(
        closed_keys_df, F.col(dimension.key) == F.col("closed_key"), "left"
    )
    return joined_df.withColumn("valid_to", valid_to).drop("closed_key")


def apply_changes(
    versions_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    effective_date: date,
    first_key: int,
) -> DataFrame:
    """Apply the output of `detect_changes` to the dimension; new surrogate keys start at `first_key`."""
    upserts_df = changes_df.filter(F.col("change_kind") != "deleted")
    new_versions_df = new_versions(upserts_df, dimension, effective_date, first_key)
    return close_versions(
        versions_df, changes_df, dimension, effective_date - timedelta(days=1)
    ).unionByName(new_versions_df)


def history_from_snapshots(
    snapshots_df: DataFrame, dimension: Dimension, dates: Sequence[date]
) -> DataFrame:
    """Build type 2 history, without surrogate keys, in one shuffle. Equivalent to merging the snapshots in order."""
    business_key = dimension.business_key
    attributes = dimension.attributes
    adjacent_df = with_adjacent_snapshots(
        snapshots_df.select(business_key, "snapshot_date", *attributes),
        business_key,
        attributes,
        dates,
    )
    starts_version = F.col("old").isNull() | any_column_changed(
        attributes, F.col("old")
    )
    running_window = Window.partitionBy(business_key).orderBy("snapshot_date")
    return (
        adjacent_df.withColumn(
            "valid_from",
            F.max(F.when(starts_version, F.col("snapshot_date"))).over(running_window),
        )
        .groupBy(business_key, *attributes, "valid_from")
        .agg(
            F.max(F.coalesce(F.date_sub("next_date", 1), F.lit(OPEN_END_DATE))).alias(
                "valid_to"
            )
        )
    )


def history_from_events(
    events_df: DataFrame, business_key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build contiguous versions from events (at most one per key and date), skipping events that change nothing."""
    key_window = Window.partitionBy(business_key).orderBy(date_col)
    old = F.col("old")
    valid_to = F.coalesce(
        F.date_sub(F.lead(date_col).over(key_window), 1), F.lit(OPEN_END_DATE)
    )
    return (
        events_df.withColumn("old", F.lag(F.struct(*attributes)).over(key_window))
        .filter(old.isNull() | any_column_changed(attributes, old))
        .select(
            business_key,
            *attributes,
            F.col(date_col).alias("valid_from"),
            valid_to.alias("valid_to"),
        )
    )


def upsert_scd_type1(
    members_df: DataFrame,
    snapshot_df: DataFrame,
    dimension: Dimension,
    snapshot_date: date,
) -> DataFrame:
    """Apply a type 1 upsert: update matched members, insert new ones with surrogate keys and keep the rest.

    `first_seen` and `last_seen` record the dates of the first and last snapshots that contained a member.
    """
    business_key = dimension.business_key
    surrogate_key = dimension.key
    incoming_df = snapshot_df.select(
        business_key,
        *dimension.attributes,
        date_literal(snapshot_date).alias("last_seen"),
    )
    new_members_df = incoming_df.join(members_df, business_key, "left_anti").withColumn(
        "first_seen", date_literal(snapshot_date)
    )
    inserts_df = number_rows(
        new_members_df,
        [business_key],
        surrogate_key,
        first=next_key(members_df, surrogate_key),
    )
    return enrich_lookup(members_df, incoming_df, business_key).unionByName(inserts_df)
