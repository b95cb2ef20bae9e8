"""Exact data profiling. Each profile scans the table once and pre-aggregates before the shuffle.

The optional `weight` argument names a column holding the number of identical rows that each row represents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.rows import row_count


def aggregate_named_metrics(
    df: DataFrame, label_col: str, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates in one pass, returning one row per set even for an empty table."""
    metric_structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *(expr.alias(metric) for metric, expr in agg_exprs.items()),
        )
        for name, agg_exprs in metrics.items()
    ]
    return df.agg(F.array(*metric_structs).alias("entries")).select(F.inline("entries"))


def null_profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return `row_count`, `null_count` and `blank_count` (empty or space-only strings) for each column."""

    def count_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(if({condition}, {weight or 1}, 0)), 0)")

    total_count = count_where("true")
    zero_count = count_where("false")
    metrics = {
        name: {
            "row_count": total_count,
            "null_count": count_where(f"`{name}` IS NULL"),
            "blank_count": (
                count_where(f"ltrim(`{name}`) = ''")
                if sql_type == "string"
                else zero_count
            ),
        }
        for name, sql_type in df.dtypes
        if name != weight
    }
    return aggregate_named_metrics(df, "column_name", metrics)


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `value_text`, `row_count` and `row_share` (fraction of all rows) per column and value, including null."""
    column_name = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in columns)
    )
    counts = df.groupingSets([[column] for column in columns], *columns).agg(
        column_name.alias("column_name"), F.count("*").alias("row_count")
    )
    return counts.select(
        "column_name",
        F.coalesce(*(F.col(column).cast("string") for column in columns)).alias(
            "value_text"
        ),
        "row_count",
        (F.col("row_count") / df.agg(F.count("*")).scalar()).alias("row_share"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns and add the occurrence count as `copies`. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def count_members(
    df: DataFrame, member_col: str, labels_col: str, output_col: str
) -> DataFrame:
    """Compute the exact distinct member count for each `label` in the `labels_col` array.

    Labels are small non-negative integers. Each member's labels are packed into a bitmap of 64-bit words
    before the shuffle, so one row is shuffled per word instead of one per label.
    """
    bitmask = F.expr("shiftleft(1L, int(label % 64))")
    grouped = df.select(member_col, F.explode(labels_col).alias("label")).groupBy(
        member_col, F.expr("label div 64 AS word")
    )
    return (
        grouped.agg(F.bit_or(bitmask).alias("bits"))
        .select(
            "word", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place")
        )
        .filter(F.getbit("bits", "place") == 1)
        .groupBy((F.col("word") * 64 + F.col("place")).alias("label"))
        .agg(F.count("*").alias(output_col))
    )


def duplicate_groups(
    df: DataFrame, columns: Sequence[str], *agg_exprs: Column, weight: str | None = None
) -> DataFrame:
    """Return duplicate combinations of `columns` with their `occurrences` and any additional aggregates."""
    counts = df.groupBy(*columns).agg(
        row_count(weight).alias("occurrences"), *agg_exprs
    )
    return counts.filter(F.col("occurrences") > 1)


def nested_grain_profile(
    df: DataFrame, grains: Mapping[str, Sequence[str]], weight: str | None = None
) -> DataFrame:
    """Compute a `grain_profile` for grains that are all supersets of the first.

    Exact duplicates are pre-aggregated, then a single repartition on the first grain is reused for the others.
    The first grain must have high enough cardinality to distribute the rows across partitions.
    """
    columns = list(dict.fromkeys(name for grain in grains.values() for name in grain))
    counts = (
        df.groupBy(*columns)
        .agg(row_count(weight).alias("_rows"))
        .repartition(*next(iter(grains.values())))
    )
    total = F.coalesce(F.sum("_rows"), F.lit(0))
    metrics = {}
    for index, (name, grain) in enumerate(grains.items()):
        other_cols = [column for column in columns if column not in grain]
        is_first = (
            F.row_number().over(Window.partitionBy(*grain).orderBy(*other_cols)) == 1
            if other_cols
            else F.lit(True)
        )
        counts = counts.withColumn(f"_first_{index}", is_first)
        distinct = F.count_if(f"_first_{index}")
        metrics[name] = {
            "total_rows": total,
            "distinct_rows": distinct,
            "surplus_rows": total - distinct,
        }
    return aggregate_named_metrics(counts, "grain", metrics)


def grain_profile(
    df: DataFrame, grains: Mapping[str, Sequence[str]], weight: str | None = None
) -> DataFrame:
    """Profile the uniqueness of each candidate `grain`: `total_rows`, `distinct_rows` and duplicate `surplus_rows`."""
    columns = list(dict.fromkeys(name for grain in grains.values() for name in grain))
    grouping_sets = [
        list(grain)
        for grain in {frozenset(grain): grain for grain in grains.values()}.values()
    ]
    counts = df.groupingSets(grouping_sets, *columns).agg(
        F.grouping_id().alias("_left_out"), row_count(weight).alias("_rows")
    )
    metrics = {}
    for name, grain in grains.items():
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grain
        )
        in_grain = F.col("_left_out") == grouping_id
        total = F.coalesce(F.sum(F.when(in_grain, F.col("_rows"))), F.lit(0))
        distinct = F.count_if(in_grain)
        metrics[name] = {
            "total_rows": total,
            "distinct_rows": distinct,
            "surplus_rows": total - distinct,
        }
    return aggregate_named_metrics(counts, "grain", metrics)


def unresolved_keys(
    df: DataFrame, lookups: Mapping[str, tuple[str, str]], weight: str | None = None
) -> DataFrame:
    """Count failed dimension lookups. `lookups` maps each dimension to its (business key, surrogate key) columns.

    Returns one row per `dimension_name` with the total `staged_rows`, the `unresolved_rows` whose surrogate key
    is null, and their number of distinct business keys as `missing_values`.
    """
    unmatched_keys = [
        F.when(F.isnull(sk), F.struct(bk)).alias(name)
        for name, (bk, sk) in lookups.items()
    ]
    counts = df.groupBy(*unmatched_keys).agg(row_count(weight).alias("_rows"))
    metrics = {
        name: {
            "staged_rows": F.coalesce(F.sum("_rows"), F.lit(0)),
            "unresolved_rows": F.coalesce(
                F.sum(F.when(F.isnotnull(name), F.col("_rows"))), F.lit(0)
            ),
            "missing_values": F.count_distinct(F.col(name)[bk]),
        }
        for name, (bk, _) in lookups.items()
    }
    return aggregate_named_metrics(counts, "dimension_name", metrics)
