"""Skew mitigation: scale the partition count to the table size and salt hot keys to keep tasks small.

Adaptive query execution (AQE) splits partitions by compressed size, so it underestimates skew when a key's rows
are duplicates. Joins on the largest tables therefore salt hot keys explicitly.
"""

from collections.abc import Collection, Sequence
from math import ceil
from threading import Lock
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.sketches import frequency_sketch

# A key is hot once it reaches this fraction of all rows or half of ROWS_PER_TASK, whichever is fewer rows.
HOT_SHARE = 0.01
SALT = "_salt"
# Salt buckets are hash-partitioned, so many small buckets are needed to balance the tasks.
_SALTS_PER_TASK = 32
# Sorting and aggregating this many narrow rows uses a few hundred megabytes per task.
ROWS_PER_TASK = 500_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_partitions_lock = Lock()


class _Sketch(NamedTuple):
    row_count: int
    shares: dict[int, float]


# Sources and warehouses reuse one DataFrame per table within a run, so each key is sketched only once per run.
_sketch_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], _Sketch]] = (
    WeakKeyDictionary()
)


def _find_secondary_hot_keys(
    key_hashes: DataFrame, row_count: int, known_hot_keys: Collection[int]
) -> dict[int, int]:
    """Return estimated counts for keys that reach half of `ROWS_PER_TASK` but fall below the global `HOT_SHARE`.

    Rows outside `known_hot_keys` are bucketed by key and sketched per bucket. The buckets are small enough
    for such a key to reach `HOT_SHARE` within its bucket.
    """
    num_buckets = ceil(row_count * HOT_SHARE / (ROWS_PER_TASK / 2))
    if num_buckets <= 1:
        return {}
    remaining_df = key_hashes.filter(~F.col("key").isin(list(known_hot_keys)))
    sketches = frequency_sketch(
        remaining_df, "key", HOT_SHARE, HOT_SHARE / 4, F.pmod("key", F.lit(num_buckets))
    )
    return dict(sketches.select(F.inline("top")).collect())


def _get_or_compute_sketch(scan: DataFrame, keys: Sequence[str]) -> _Sketch:
    table_cache = _sketch_cache.setdefault(scan, {})
    if tuple(keys) not in table_cache:
        key_hashes = scan.select(F.xxhash64(*keys).alias("key"))
        row_count, top_keys = frequency_sketch(
            key_hashes, "key", HOT_SHARE, HOT_SHARE / 4
        ).collect()[0]
        counts = dict(top_keys or [])
        counts |= _find_secondary_hot_keys(key_hashes, row_count, counts)
        table_cache[tuple(keys)] = _Sketch(
            row_count, {key: count / row_count for key, count in counts.items()}
        )
    return table_cache[tuple(keys)]


def estimate_hot_key_shares(scan: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each hot key, including null keys, to its estimated fraction of all rows.

    Requires one pass, or two for very large tables. Only sketches are shuffled.
    """
    return _get_or_compute_sketch(scan, keys).shares


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to use every core with at most `ROWS_PER_TASK` rows per task."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK))


def task_count_for_table(scan: DataFrame, keys: Sequence[str]) -> int:
    """Return `task_count_for_rows` for a table, sharing the cached sketch with `estimate_hot_key_shares`."""
    return task_count_for_rows(
        scan.sparkSession, _get_or_compute_sketch(scan, keys).row_count
    )


def scale_shuffle_partitions(scan: DataFrame, row_count: int | None = None) -> int:
    """Raise the session's shuffle partitions to one per `ROWS_PER_TASK` rows and return the resulting setting.

    AQE coalesces small partitions but splits only skewed ones, so with a fixed partition count, join, aggregation
    and sort tasks grow with the table. Unlike a repartition, this preserves broadcast joins and the partial
    aggregation that shrinks hot keys. The setting is never lowered, because DataFrames are planned lazily.
    Triggers a count of `scan` unless `row_count` is provided.
    """
    conf = scan.sparkSession.conf
    required = ceil((scan.count() if row_count is None else row_count) / ROWS_PER_TASK)
    with _partitions_lock:
        current = int(conf.get(_SHUFFLE_PARTITIONS))
        if required > current:
            conf.set(_SHUFFLE_PARTITIONS, required)
    return max(required, current)


def _with_row_hash(df: DataFrame, spread_by: str | Column | None) -> DataFrame:
    """Add a `SALT` hash column that is deterministic across task retries.

    Hashes `spread_by` if provided. Otherwise hashes the row's position in its file or, for derived DataFrames,
    in its sorted partition, which distinguishes even duplicate rows.
    """
    if spread_by is not None:
        return df.withColumn(SALT, F.xxhash64(spread_by))
    try:
        return df.withColumn(
            SALT, F.xxhash64(df.metadataColumn("_metadata")["row_index"])
        )
    except AnalysisException:
        sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns))
        return sorted_df.withColumn(SALT, F.xxhash64(F.monotonically_increasing_id()))


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    scan: DataFrame | None = None,
    spread_by: str | Column | None = None,
    tasks: int = 0,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, adding `SALT` if any key is hot. Each side is still read once.

    Keys that exceed half a task's rows are split across salt buckets, and only their rows in `lookup_df` are
    replicated. Hot keys are detected in `df`; if it is expensive to compute, pass its source table as `scan`.
    `spread_by` can name a column known to vary within a key, which avoids sorting derived DataFrames.
    Set `tasks` to the join's task count if it may exceed the session's shuffle partitions, which are first
    scaled to the scanned table; see `scale_shuffle_partitions`.
    """
    scan = df if scan is None else scan
    row_count, shares = _get_or_compute_sketch(scan, keys)
    tasks = max(tasks, scale_shuffle_partitions(scan, row_count))
    salt_counts = {
        key: ceil(share * tasks * _SALTS_PER_TASK)
        for key, share in shares.items()
        if share * tasks > 0.5
    }
    if not salt_counts:
        return df, lookup_df, list(keys)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    salt_count_map = F.expr(
        f"map({', '.join(f'{hot_key}L, {count}' for hot_key, count in salt_counts.items())})"
    )
    num_salts = F.coalesce(F.try_element_at(salt_count_map, key_hash), F.lit(1))
    return (
        _with_row_hash(df, spread_by).withColumn(
            SALT, F.pmod(SALT, num_salts).cast("int")
        ),
        lookup_df.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, SALT],
    )
