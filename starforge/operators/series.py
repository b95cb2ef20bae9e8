"""Gap and run detection (gaps and islands) for time series with one-second resolution.

Both use two stages so that a long series cannot overload a single task: first within each day of a series
(at most 86,400 distinct timestamps), then across days using one or two summary rows per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import seconds_between


def find_gaps(
    df: DataFrame, series_col: str, timestamp_col: str, min_seconds: int
) -> DataFrame:
    """Find gaps of at least `min_seconds` between consecutive timestamps in each series.

    Returns `gap_start`, `gap_end` and `gap_seconds`. The input may be unsorted and contain duplicate timestamps.
    """
    daily_df = df.groupBy(series_col, F.col(timestamp_col).cast("date")).agg(
        F.sort_array(F.collect_set(timestamp_col)).alias("moments")
    )
    intervals = F.transform(
        "moments",
        lambda end, index: F.struct(
            F.get("moments", index - 1).alias("start"), end.alias("gap_end")
        ),
    )
    candidate_gaps = F.filter(
        intervals,
        lambda gap: gap.start.isNull()
        | (seconds_between(gap.start, gap.gap_end) >= min_seconds),
    )
    candidates_df = daily_df.select(
        series_col,
        F.element_at("moments", -1).alias("day_end"),
        F.inline(candidate_gaps),
    )

    # The first timestamp of each day has a null `start`. Only those rows share a window partition;
    # every other row gets its own.
    prev_day_end = F.lag("day_end").over(
        Window.partitionBy(series_col, "start").orderBy("gap_end")
    )
    return (
        candidates_df.select(
            series_col, F.coalesce("start", prev_day_end).alias("gap_start"), "gap_end"
        )
        .withColumn(
            "gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end"))
        )
        .filter(F.col("gap_seconds") >= min_seconds)
    )


def find_runs(
    df: DataFrame,
    series_col: str,
    timestamp_col: str,
    value_col: str,
    condition: Column,
    max_step_seconds: int,
) -> DataFrame:
    """Find maximal runs of consecutive points that satisfy `condition` and are at most `max_step_seconds` apart.

    Expects one row per series and timestamp. Returns `started_at`, `ended_at`, `point_count` and the `peak` value.
    """
    timestamp, is_match = F.col("at"), F.col("hit")
    flagged_df = df.select(
        series_col,
        F.col(timestamp_col).cast("date").alias("day"),
        F.col(timestamp_col).alias("at"),
        F.col(value_col).alias("value"),
        condition.eqNullSafe(True).alias("hit"),
    )
    window = Window.partitionBy(series_col, "day").orderBy(timestamp)
    prev_ts = F.lag(timestamp).over(window)
    continues = F.lag(is_match).over(window) & (
        seconds_between(prev_ts, timestamp) <= max_step_seconds
    )
    daily_runs = (
        flagged_df.withColumns(
            {
                "continues": continues,
                "opens_day": prev_ts.isNull(),
                "ends_day": F.lead(timestamp).over(window).isNull(),
            }
        )
        .filter(is_match)
        .withColumn(
            "piece_start", _run_start(F.col("continues"), timestamp).over(window)
        )
        .groupBy(series_col, "day", "piece_start")
        .agg(
            F.max(timestamp).alias("ended_at"),
            F.count("*").alias("point_count"),
            F.max("value").alias("peak"),
            F.bool_or("opens_day").alias("opens_day"),
            F.bool_or("ends_day").alias("ends_day"),
        )
    )
    return _merge_runs_across_days(daily_runs, series_col, max_step_seconds)


def _run_start(continues: Column, start: Column) -> Column:
    """Forward-fill `start` from the latest row that began a new run. Must be applied over a cumulative window."""
    return F.max(F.when(~continues.eqNullSafe(True), start))


def _merge_runs_across_days(
    daily_runs: DataFrame, series_col: str, max_step_seconds: int
) -> DataFrame:
    """Merge runs that continue across a day boundary. Runs within the same day remain separate."""
    if max_step_seconds >= 86_400:
        raise ValueError("max_step_seconds must be less than a day")
    start = F.col("piece_start")
    boundary_window = Window.partitionBy(series_col, "inside").orderBy(start)
    within_max_step = (
        seconds_between(F.lag("ended_at").over(boundary_window), start)
        <= max_step_seconds
    )
    return (
        daily_runs.withColumn(
            "inside", F.when(~F.col("opens_day") & ~F.col("ends_day"), start)
        )
        .withColumn(
            "continues",
            F.col("opens_day")
            & F.lag("ends_day").over(boundary_window)
            & within_max_step,
        )
        .withColumn(
            "started_at", _run_start(F.col("continues"), start).over(boundary_window)
        )
        .groupBy(series_col, "inside", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("point_count").alias("point_count"),
            F.max("peak").alias("peak"),
        )
        .drop("inside")
    )
