"""Ranking and order statistics that avoid moving an entire table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.scratch import scratch_path
from starforge.sources.table import Table

_FILE_OFFSETS = Table("file_offsets", {"_file": "string", "_rows_before": "bigint"})


def write_sorted(
    df: DataFrame, order_by: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Write globally sorted Parquet files and read them back. File name order matches the sort order.

    Adds `_file` (file name) and `_row` (row index within the file). Writes to scratch space if `folder` is not set.
    """
    spark = df.sparkSession
    folder = folder or scratch_path(spark, "sorted")
    df.orderBy(*order_by).write.option("maxRecordsPerFile", 0).parquet(folder)
    sorted_df = spark.read.schema(df.schema).parquet(folder)
    return sorted_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    first: int = 1,
    step: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Assign gapless row numbers `first`, `first + step`, and so on. Deterministic if `order_by` is unique.

    Rows are written to sorted files (see `write_sorted`) and numbered from their index within the file plus
    the row counts of all preceding files. Only one count per file is collected to the driver. Because the
    numbers derive from persisted files, task retries cannot change them.
    """
    if step == 0:
        raise ValueError("step must not be 0")
    sorted_df = write_sorted(df, order_by, folder)
    row_index = F.col("_row")
    if len(sorted_df.inputFiles()) > 1:
        rows_per_file = dict(sorted_df.groupBy("_file").count().collect())
        files = sorted(rows_per_file, key=lambda name: (len(name), name))
        start_offsets = accumulate((rows_per_file[name] for name in files), initial=0)
        file_offsets = [
            {"_file": name, "_rows_before": offset}
            for name, offset in zip(files, start_offsets)
        ]
        sorted_df = sorted_df.join(
            F.broadcast(_FILE_OFFSETS.literal(df.sparkSession, file_offsets)), "_file"
        )
        row_index += F.col("_rows_before")
    return sorted_df.select((row_index * step + first).alias(output_col), *df.columns)


def next_key(
    existing_df: DataFrame, key_col: str, *, first: int = 1, step: int = 1
) -> int:
    """Return the next value of the identity sequence in `key_col`, or `first` if the table is empty."""
    last_key = existing_df.agg(
        F.max(key_col) if step > 0 else F.min(key_col)
    ).collect()[0][0]
    return first if last_key is None else last_key + step


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based rank in `rank_col` if specified.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn("_rank", row_number).filter(F.col("_rank") <= k)
    return (
        top_df.withColumnRenamed("_rank", rank_col)
        if rank_col
        else top_df.drop("_rank")
    )


def last_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values in each group."""
    return top_per_group(df, group_cols, [F.desc(name) for name in order_by], 1)


def lower_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median of the non-null values in each group.

    Values are pre-aggregated into counts and written to sorted files, which spreads a skewed group across files.
    The cumulative count is then computed within each file and offset by the group's preceding files.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    counts = write_sorted(counts, [group_col, value_col])
    group_window = Window.partitionBy(group_col)
    file_offset = F.sum("in_file").over(group_window.orderBy("lowest")) - F.col(
        "in_file"
    )
    median_rank = F.shiftright(F.sum("in_file").over(group_window) + 1, 1)
    median_files = (
        counts.groupBy(group_col, "_file")
        .agg(F.sum("count").alias("in_file"), F.min(value_col).alias("lowest"))
        .withColumn("place", median_rank - file_offset)
        .filter(F.col("place").between(1, F.col("in_file")))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col, "_file").orderBy(value_col)
    )
    return (
        counts.join(
            median_files.select(group_col, "_file", "place"), [group_col, "_file"]
        )
        .withColumn("running", cumulative_count)
        .filter(
            F.col("place").between(
                F.col("running") - F.col("count") + 1, F.col("running")
            )
        )
        .select(group_col, F.col(value_col).alias(output_col))
    )
