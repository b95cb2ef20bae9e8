"""Joins of large DataFrames to lookup tables that hold one row, or a few versions, per key.

Nothing here forces a broadcast of a table that grows with the data. Use `balanced_join` for the largest
tables, where an extra pass to detect hot keys pays off, and `lookup_join` for intermediate results.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.operators.skew import SALT, salt_hot_keys, task_count_for_table
from starforge.sources.table import Table

_PERIODS = Table("periods", {"period_start": "date", "next_start": "date"})


def _names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions.

    AQE does that only if both sides come directly from a shuffle. A lookup that was just grouped or joined
    by the join key would skip its shuffle and pin the hot key to one task; wrapping the key in a no-op
    expression forces Spark to shuffle it again.
    """
    join_keys = _names(on)
    return rows.join(
        lookup.withColumn(join_keys[0], F.least(join_keys[0], join_keys[0])),
        join_keys,
        how,
    )


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    scan: DataFrame | None = None,
    spread_by: str | Column | None = None,
) -> DataFrame:
    """Run a `lookup_join`, salting hot keys to spread their rows over several tasks; see `salt_hot_keys`."""
    return lookup_join(
        *salt_hot_keys(rows, lookup, _names(on), scan, spread_by), how
    ).drop(SALT)


def partitioned_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    scan: DataFrame | None = None,
) -> DataFrame:
    """Run an inner `balanced_join` with a lookup nearly as large as `rows`, keeping partitions small as both grow.

    AQE sizes partitions by compressed bytes, so a single task can get millions of narrow rows to sort and
    aggregate. Here the partition count scales with the row count of `scan`, which defaults to `rows`.
    """
    join_keys = _names(on)
    num_partitions = task_count_for_table(rows if scan is None else scan, join_keys)
    rows, lookup, salted_keys = salt_hot_keys(
        rows, lookup, join_keys, scan, tasks=num_partitions
    )
    # Renaming after the shuffle stops Spark from scaling a small join up to the session's shuffle partition count.
    key_aliases = {name: f"_lookup_{name}" for name in salted_keys}
    lookup = (
        lookup.repartition(num_partitions, *salted_keys)
        .withColumnsRenamed(key_aliases)
        .hint("merge")
    )
    joined_df = rows.repartition(num_partitions, *salted_keys).join(
        lookup, [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    )
    return joined_df.drop(SALT, *key_aliases.values())


def key_range_predicate(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that tests whether `key` lies between its minimum and maximum in `keys_df`.

    The bounds are collected eagerly and applied as literals, which lets Parquet skip row groups outside them.
    """
    min_key, max_key = keys_df.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).collect()[0]
    key_type = keys_df.schema[key].dataType
    return F.col(key).between(
        F.lit(min_key).cast(key_type), F.lit(max_key).cast(key_type)
    )


def filter_by_key_range(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` to the key range of `keys_df` before a join; see `key_range_predicate`."""
    return rows.filter(key_range_predicate(keys_df, key))


def enrich_lookup(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Update matching rows with the columns of a lookup that has one row per key, like UPDATE ... FROM.

    Unmatched rows keep their existing values and get null in new columns.
    """
    update_cols = [
        name for name in lookup.columns if name != on and name in rows.columns
    ]
    if not update_cols:
        return lookup_join(rows, lookup, on, "left")
    updates_df = lookup.withColumn("_new", F.struct(*update_cols)).drop(*update_cols)
    new = F.col("_new")
    update_exprs = {
        name: F.when(new.isNotNull(), new[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return (
        lookup_join(rows, updates_df, on, "left").withColumns(update_exprs).drop("_new")
    )


def flatten_hierarchy(
    rows: DataFrame, levels: Sequence[tuple[str, DataFrame]]
) -> DataFrame:
    """Denormalise a hierarchy by joining each level's columns onto `rows`, from the bottom up.

    Each level is a (join key, table) pair, and its table also holds the key of the next level.
    """
    for key, level_df in levels:
        rows = enrich_lookup(rows, level_df, key)
    return rows


def lookup_key(
    rows: DataFrame,
    members: DataFrame,
    on: str,
    key: str,
    scan: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Look up the surrogate `key` by the business key `on`; unmatched rows get null.

    No row is dropped or duplicated: a row that matches multiple members fails the job.
    """
    keys_df = members.groupBy(on).agg(
        F.max(key).alias(key), F.count("*").alias("_matches")
    )
    joined_df = balanced_join(
        rows.drop(key), keys_df, on, "left", rows if scan is None else scan, spread_by
    )
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"More than one {key} for {on} "), F.col(on).cast("string"))
    )
    return joined_df.withColumn(
        key, F.when(F.col("_matches") > 1, duplicate_error).otherwise(F.col(key))
    ).drop("_matches")


def update_key(rows: DataFrame, members: DataFrame, on: str, key: str) -> DataFrame:
    """Like `lookup_key`, but unmatched rows keep their `key` and multiple matches resolve to the highest (newest) key."""
    joined_df = balanced_join(
        rows, members.groupBy(on).agg(F.max(key).alias("_found")), on, "left"
    )
    return joined_df.withColumn(key, F.coalesce("_found", key)).drop("_found")


def join_as_of(
    rows: DataFrame, versions_df: DataFrame, on: str | Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the version whose `valid_from` to `valid_to` range contains `date_col`; null if none does.

    Versions of a key must not overlap. A row is compared only with the versions of its own key.
    """
    alias_to_key = {f"_version_{name}": name for name in _names(on)}
    versions_df = versions_df.withColumns(
        {alias: F.least(name, name) for alias, name in alias_to_key.items()}
    ).drop(*alias_to_key.values())
    in_valid_range = F.col(date_col).between(F.col("valid_from"), F.col("valid_to"))
    key_conditions = [
        F.col(name) == F.col(alias) for alias, name in alias_to_key.items()
    ]
    return rows.join(versions_df, [*key_conditions, in_valid_range], "left").drop(
        *alias_to_key
    )


def lookup_as_of(
    rows: DataFrame, versions_df: DataFrame, on: str, date_col: str
) -> DataFrame:
    """Run a `join_as_of`, salting hot keys to spread their rows over several tasks; see `salt_hot_keys`."""
    return join_as_of(*salt_hot_keys(rows, versions_df, [on]), date_col).drop(SALT)


def lookup_period(
    rows: DataFrame, date_col: str, start_dates: Sequence[date]
) -> DataFrame:
    """Assign each row's `date_col` to one of the periods defined by the ascending `start_dates`.

    Adds `period_start`, the last start on or before the date, and `next_start`, the first one after it; each
    is null if there is none. The broadcast side has one row per calendar day between the first and last starts.
    """
    if not start_dates:
        return rows.withColumns(
            {name: F.lit(None).cast("date") for name in _PERIODS.columns}
        )
    bounds = [
        dict(zip(_PERIODS.columns, pair))
        for pair in zip([None, *start_dates], [*start_dates, None])
    ]
    min_date = F.date_sub(date_literal(start_dates[0]), 1)
    max_date = date_literal(start_dates[-1])
    period_days = F.sequence(
        F.coalesce("period_start", min_date),
        F.coalesce(F.date_sub("next_start", 1), max_date),
    )
    periods_df = _PERIODS.literal(rows.sparkSession, bounds).withColumn(
        "_day", F.explode(period_days)
    )
    clamped_date = F.when(
        F.col(date_col).isNotNull(),
        F.least(F.greatest(F.col(date_col), min_date), max_date),
    )
    return (
        rows.withColumn("_day", clamped_date)
        .join(F.broadcast(periods_df), "_day", "left")
        .drop("_day")
    )


def not_in(rows: DataFrame, values: DataFrame, on: str) -> DataFrame:
    """Filter with SQL NOT IN semantics: any null in `values` yields no rows; null keys pass only if `values` is empty.

    Spark's built-in NOT IN broadcasts all the values regardless of size.
    """
    distinct_df = values.select(on).distinct()
    has_null = distinct_df.agg(F.bool_or(F.col(on).isNull())).scalar()
    passes_null_check = has_null.isNull() | (~has_null & F.col(on).isNotNull())
    return lookup_join(
        rows.filter(passes_null_check), distinct_df, on, "left_anti"
    ).select(*rows.columns)
