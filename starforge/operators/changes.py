"""Change data capture by comparing full snapshots of a table.

`snapshots_df` holds several snapshots identified by `snapshot_date`, with one row per key and date. The
window partitions below therefore hold at most one row per snapshot.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.operators.ordering import top_per_group
from starforge.operators.rows import any_of, first_matching_reason
from starforge.sources.table import Table

Collation = Callable[[Column], Column]

_SNAPSHOT_SEQUENCE = Table(
    "sequence", {"previous_date": "date", "snapshot_date": "date", "next_date": "date"}
)


def exactly(value: Column) -> Column:
    """Return the value unchanged, as a case-, accent- and whitespace-sensitive collation."""
    return value


def any_column_changed(
    columns: Sequence[str], old: Column, collation: Collation = exactly
) -> Column:
    """Return whether any column differs from its field in the struct `old`, using null-safe equality."""
    return any_of(
        ~collation(F.col(name)).eqNullSafe(collation(old[name])) for name in columns
    )


def with_adjacent_snapshots(
    snapshots_df: DataFrame, key: str, columns: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Annotate each row with its previous and next snapshot state; `dates` lists all snapshots in order.

    Adds `known` (the key was in any earlier snapshot), `old` (a struct of its `columns` in the previous
    snapshot, null if it was absent), `next_date` and `stays` (the key is also in the next snapshot).
    """
    date_triples = zip([None, *dates], dates, [*dates[1:], None])
    sequence_df = _SNAPSHOT_SEQUENCE.literal(
        snapshots_df.sparkSession,
        [dict(zip(_SNAPSHOT_SEQUENCE.columns, triple)) for triple in date_triples],
    )
    key_window = Window.partitionBy(key).orderBy("snapshot_date")
    last_seen = F.lag("snapshot_date").over(key_window)
    return snapshots_df.join(F.broadcast(sequence_df), "snapshot_date").withColumns(
        {
            "known": last_seen.isNotNull(),
            "old": F.when(
                last_seen == F.col("previous_date"),
                F.lag(F.struct(*columns)).over(key_window),
            ),
            "stays": F.lead("snapshot_date")
            .over(key_window)
            .eqNullSafe(F.col("next_date")),
        }
    )


def added_rows(snapshots_df: DataFrame, key: str, dates: Sequence[date]) -> DataFrame:
    """Return the first row of each key absent from the earliest snapshot. Reappearances don't count as inserts."""
    first_seen_df = top_per_group(snapshots_df, [key], ["snapshot_date"], 1)
    return first_seen_df.filter(
        F.col("snapshot_date") > date_literal(min(dates, default=None))
    )


def deleted_rows(
    snapshots_df: DataFrame, key: str, columns: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Return a key's last values for each deletion, dated to the snapshot in which it went missing."""
    deleted_df = with_adjacent_snapshots(snapshots_df, key, columns, dates).filter(
        ~F.col("stays")
    )
    return deleted_df.select(key, F.col("next_date").alias("snapshot_date"), *columns)


def changed_rows(
    snapshots_df: DataFrame,
    key: str,
    columns: Sequence[str],
    dates: Sequence[date],
    collation: Collation = exactly,
) -> DataFrame:
    """Return rows of existing keys that differ from the previous snapshot, with the previous values in `old`.

    A key that reappears after a deletion has no current values, so it counts as changed and `old` is null.
    """
    old = F.col("old")
    is_changed = F.col("known") & (
        old.isNull() | any_column_changed(columns, old, collation)
    )
    adjacent_df = with_adjacent_snapshots(snapshots_df, key, columns, dates)
    return adjacent_df.filter(is_changed).select(key, "snapshot_date", *columns, "old")


def row_differences(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Diff two states of a table across all columns.

    Returns one row per differing key, with its `difference` ('added', 'deleted' or 'changed')
    and, if changed, the names of the differing columns in `changed_columns`.
    """
    columns = [name for name in before_df.columns if name != key]
    old, new = F.col("old"), F.col("new")
    joined_df = before_df.select(key, F.struct(*columns).alias("old")).join(
        after_df.select(key, F.struct(*columns).alias("new")), key, "full"
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in columns)
    )
    difference = first_matching_reason(
        {"added": old.isNull(), "deleted": new.isNull(), "changed": old != new}
    )
    return joined_df.select(
        key,
        difference.alias("difference"),
        F.when(old != new, changed_columns).alias("changed_columns"),
    ).dropna(subset="difference")
