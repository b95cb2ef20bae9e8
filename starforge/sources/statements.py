"""INSERT, UPDATE, DELETE and MERGE on a warehouse table.

Each statement runs against a draft, so it is atomic, and rewrites only the affected files.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.lookups import key_range_predicate, lookup_join
from starforge.operators.ordering import next_key, number_rows
from starforge.operators.rows import any_of, delete_where, union_all, update_where
from starforge.sources.table import Table
from starforge.sources.warehouse import PartitionDays, Draft, Transform, Warehouse

# Maximum number of keys a merge broadcasts to avoid shuffling the unmatched rows in the affected files.
FEW_MATCHES = 500_000


def insert_values(draft: Draft, table: Table, rows: Sequence[Mapping[str, Any]]) -> int:
    """Insert literal rows, filling omitted columns with null. Returns the number of rows inserted."""
    draft.append(table, table.literal(draft.spark, rows))
    return len(rows)


def insert_with_identity(
    draft: Draft,
    table: Table,
    df: DataFrame,
    order: Sequence[str],
    first: int = 1,
    step: int = 1,
) -> None:
    """Insert rows, assigning primary keys in the given order and continuing the table's existing key sequence."""
    (key_column,) = table.primary_key
    start_key = next_key(draft.read(table), key_column, first=first, step=step)
    draft.append(table, number_rows(df, order, key_column, first=start_key, step=step))


def update(
    draft: Draft, table: Table, condition: Column, values: Mapping[str, Column]
) -> int:
    """Update the rows that match the condition. Returns the number of rows updated."""
    apply_update = partial(update_where, condition=condition, values=values)
    return draft.rewrite(
        table, lambda target_df: target_df.filter(condition), apply_update
    )


def delete(draft: Draft, table: Table, condition: Column) -> int:
    """Delete the rows that match the condition. Returns the number of rows deleted."""
    return draft.rewrite(
        table,
        lambda target_df: target_df.filter(condition),
        partial(delete_where, condition=condition),
    )


def delete_by_keys(draft: Draft, table: Table, keys: DataFrame) -> int:
    """Delete the rows that match a row of `keys` on all of its columns. Returns the number of rows deleted."""
    return draft.rewrite(
        table,
        find=lambda target_df: lookup_join(target_df, keys, keys.columns, "left_semi"),
        edit=lambda target_df: lookup_join(target_df, keys, keys.columns, "left_anti"),
    )


def get_partition_days(table: Table, df: DataFrame) -> PartitionDays:
    """Return the distinct partition days in `df`, or None if the table is not partitioned by day."""
    return table.day and [
        day for (day,) in df.selectExpr(f"string({table.day})").distinct().collect()
    ]


def merge(
    draft: Draft,
    table: Table,
    source_df: DataFrame,
    combine: Transform,
    matches: DataFrame | None = None,
) -> None:
    """Upsert `source_df`, which has one row per primary key. `combine` reduces target and source rows to one per key.

    Rows are partitioned by day or by key range. Keys outside the range of the rewritten files go to new files, so
    later merges still touch few files. If the caller knows every key that may already exist, it can pass them as
    `matches`; when these are few enough to broadcast, unmatched target rows are copied without a shuffle.
    `source_df` and `matches` are scanned several times, so they should come directly from materialized tables.
    """
    key_columns, partition_days, inserts_df = (
        list(table.primary_key),
        get_partition_days(table, source_df),
        source_df,
    )

    def cluster_by_key(
        input_df: DataFrame, reduce: Transform = lambda df: df
    ) -> DataFrame:
        # Range partitioning also co-locates rows with the same key, so reducing them needs no second shuffle.
        return (
            reduce(input_df)
            if table.day
            else reduce(input_df.repartitionByRange(*key_columns)).sortWithinPartitions(
                key_columns
            )
        )

    def merge_with_shuffle(target_df: DataFrame) -> DataFrame:
        nonlocal inserts_df
        in_target_range = (
            key_range_predicate(target_df, key_columns[0])
            & ~any_of(map(F.isnull, key_columns))
        ).eqNullSafe(True)
        inserts_df = source_df.filter(~in_target_range)
        return cluster_by_key(
            union_all([target_df, source_df.filter(in_target_range)]), combine
        )

    def merge_with_broadcast(target_df: DataFrame) -> DataFrame:
        nonlocal inserts_df
        keys_df = F.broadcast(matches.select(*key_columns))
        inserts_df, matched_df = source_df.join(
            keys_df, key_columns, "left_anti"
        ), union_all([target_df, source_df]).join(keys_df, key_columns, "left_semi")
        return union_all(
            [
                target_df.join(keys_df, key_columns, "left_anti"),
                cluster_by_key(matched_df, combine),
            ]
        )

    if draft.has_files(table, partition_days):
        lookup_df = source_df if matches is None else matches
        in_key_range = key_range_predicate(lookup_df, key_columns[0])
        apply_merge = (
            merge_with_broadcast
            if matches is not None and matches.count() <= FEW_MATCHES
            else merge_with_shuffle
        )
        draft.rewrite(
            table,
            lambda target_df: target_df.filter(in_key_range).join(
                lookup_df, key_columns, "left_semi"
            ),
            apply_merge,
            partition_days,
        )
    draft.append(table, cluster_by_key(inserts_df))


def merge_via_staging(
    draft: Draft, table: Table, source_df: DataFrame, combine: Transform
) -> None:
    """Run `merge` through a staging table to avoid recomputing an expensive `source_df`."""
    staging_table = Table(f"stage_{table.name}", table.columns)
    merge(draft, table, draft.replace(staging_table, source_df), combine)
    draft.drop(staging_table)


def compact(warehouse: Warehouse, table_name: str) -> None:
    """Compact the small files that repeated small loads have left in a table."""
    with warehouse.load() as draft:
        tables = {table.name: table for table in draft.tables}
        if table_name not in tables:
            raise ValueError(f"{warehouse.location} has no table {table_name}")
        draft.replace(
            tables[table_name], draft.read(tables[table_name]).hint("rebalance")
        )
