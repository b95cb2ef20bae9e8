"""Row-level transformations and helpers that do not require a shuffle."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_matching_reason(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def row_count(weight_col: str | None) -> Column:
    """Return a row count aggregate, weighted by `weight_col` if specified."""
    return F.sum(weight_col) if weight_col else F.count("*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like `withColumns`, ensuring that expensive expressions are evaluated only once.

    Catalyst inlines a column's expression into every filter on that column, but a generator blocks this pushdown.
    """
    computed_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(computed_struct)))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, exploding in chunks to bound array size. Counts must be positive."""
    chunk_size, offset = 4096, F.col("_copies_before")
    chunks = rows.withColumn(
        "_copies_before",
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk_size))),
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(F.col(count_col) - offset, F.lit(chunk_size))
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop(
        "_copies_before", "_copy"
    )


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update matching rows with SQL UPDATE semantics.

    The condition and new values are evaluated against the original row. A null condition leaves the row unchanged.
    """
    return rows.withColumns(
        {
            name: F.when(condition, expr).otherwise(F.col(name))
            for name, expr in values.items()
        }
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Remove matching rows with SQL DELETE semantics: rows where the condition is null are retained."""
    return rows.filter(~condition.eqNullSafe(True))
