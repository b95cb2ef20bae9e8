"""Approximate profiling with mergeable sketches. All rows are scanned, but only the sketches are shuffled."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.profiling import aggregate_named_metrics
from starforge.sources.scratch import materialize

# 2**15 registers give HyperLogLog a standard error of about 0.6%.
REGISTER_BITS = 15
# The count error of the frequent-items sketch is at most 3.5 * row count / sketch size.
COUNT_ERROR_FACTOR = 3.5
# Maximum number of significant digits that round-trip through a double without precision loss.
DOUBLE_DIGITS = 15


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return the exact count (`filled_count`) and a `distinct_estimate` of the non-null values in each column."""
    metrics = {}
    for name in df.columns:
        non_null_count = F.count(name)
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), REGISTER_BITS
        )
        estimate = F.least(F.hll_sketch_estimate(sketch), non_null_count)
        metrics[name] = {"filled_count": non_null_count, "distinct_estimate": estimate}
    return aggregate_named_metrics(df, "column_name", metrics)


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find every `key_value`, including null, that makes up at least `share` of the rows, regardless of row order.

    `count_estimate` is accurate to within `error * row_count`, so values with a share as low as
    `share - 2 * error` may also be returned.
    """
    frequent_df = frequency_sketch(df, column, share, error)
    frequent_df = frequent_df.select(
        "row_count", F.inline("top").alias("key_value", "count_estimate")
    )
    return frequent_df.select("key_value", "row_count", "count_estimate")


def frequency_sketch(
    df: DataFrame, column: str, share: float, error: float, *group_by: Column
) -> DataFrame:
    """Return one row with the exact `row_count` and a `top` array of the `frequent_values` and their counts.

    With `group_by`, returns one row per group, and `share` and `error` are relative to the group's row count.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    k = ceil(1 / max(share - 2 * error, error))
    max_items_tracked = ceil(2 * COUNT_ERROR_FACTOR / error)
    top_k = F.call_function(
        "approx_top_k", F.col(column), F.lit(k), F.lit(max_items_tracked)
    )
    frequent = F.filter(
        "top", lambda entry: entry["count"] >= F.col("row_count") * (share - error)
    )
    return (
        df.groupBy(*group_by)
        .agg(F.count("*").alias("row_count"), top_k.alias("top"))
        .withColumn("top", frequent)
    )


def quantile_estimates(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return the exact `row_count` and a quantile `estimate` per group and `pct`, accurate to within `rank_error`.

    Group keys must not be null, because a null group identifies the rollup over all rows.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(value_col, fractions, ceil(1 / rank_error))
    estimates_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)), F.col("estimates")
    )
    quantiles = (
        df.rollup(group_col)
        .agg(F.count(value_col).alias("row_count"), estimates.alias("estimates"))
        .select(
            group_col,
            "row_count",
            F.explode(estimates_by_percentile).alias("pct", "estimate"),
        )
    )
    return _restore_precision(
        materialize(quantiles, "quantiles"), df, group_col, value_col
    )


def _restore_precision(
    quantiles: DataFrame, df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Look up the original values for estimates that may have lost precision in the sketch, which stores doubles.

    The input is rescanned only if an estimate exceeds double precision.
    """
    scale = getattr(df.schema[value_col].dataType, "scale", 0)
    imprecise_df = quantiles.filter(
        F.abs("estimate") >= 10.0 ** (DOUBLE_DIGITS - scale)
    )
    if imprecise_df.isEmpty():
        return quantiles
    imprecise_df = imprecise_df.select(
        F.col(group_col).alias("_group"), "row_count", "pct", "estimate"
    )
    in_group = F.isnull("_group") | (F.col("_group") == F.col(group_col))
    candidates_df = df.select(group_col, value_col).join(
        imprecise_df,
        (F.col(value_col).cast("double") == F.col("estimate").cast("double"))
        & in_group,
    )
    restored_df = candidates_df.groupBy("_group", "row_count", "pct").agg(
        F.min(value_col)
    )
    return quantiles.subtract(imprecise_df).union(restored_df)
