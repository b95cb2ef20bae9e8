"""Constraint checks as Spark jobs. Parquet enforces none, so each check returns its violations and any fails the load.

Every check aggregates by value before it shuffles or joins, which reduces a hot key to a single row.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.history import OPEN_END_DATE
from starforge.operators.rows import any_of, first_matching_reason, row_count, union_all
from starforge.sources.table import Table


class ConstraintError(Exception):
    """Raised when data violates a declared constraint; the failing load publishes nothing."""


@dataclass(frozen=True)
class Verdict:
    """Validation result holding the violation count of each failed check."""

    failures: Mapping[str, int]

    @classmethod
    def of(cls, counts: Mapping[str, int], table: Table | None = None) -> "Verdict":
        """Build a result from the counts of all checks, optionally prefixing check names with the table name."""
        prefix = f"{table.name}." if table else ""
        return cls({prefix + check: count for check, count in counts.items() if count})

    @property
    def passed(self) -> bool:
        return not self.failures

    def require(self) -> None:
        """Raise `ConstraintError` if any check failed."""
        if self.failures:
            summary = ", ".join(
                f"{check} ({count})" for check, count in sorted(self.failures.items())
            )
            raise ConstraintError(f"Violations of {summary}")


def _count_violations(
    violations_df: DataFrame, check_names: Iterable[str], table: Table | None = None
) -> Verdict:
    """Count violations by the name in their `check` column."""
    counts = violations_df.agg(
        *(F.count_if(F.col("check") == name).alias(name) for name in check_names)
    ).collect()[0]
    return Verdict.of(counts.asDict(), table)


def _label_violations(violations_df: DataFrame, check_name: str) -> DataFrame:
    return violations_df.select(F.lit(check_name).alias("check"))


def run_checks(checks: Mapping[str, DataFrame], table: Table | None = None) -> Verdict:
    """Count the violations of several named checks in one Spark query."""
    return _count_violations(
        union_all(
            _label_violations(violations_df, name)
            for name, violations_df in checks.items()
        ),
        checks,
        table,
    )


def check_primary_key_and_nulls(df: DataFrame, table: Table) -> Verdict:
    """Check that rows for a table contain no nulls or duplicate primary keys."""
    null_violations_df = _label_violations(
        df.filter(any_of(map(F.isnull, table.columns))), "not_null"
    )
    key_violations_df = _label_violations(
        primary_key_violations(df, table.primary_key), "primary_key"
    )
    return _count_violations(
        null_violations_df.union(key_violations_df), ["not_null", "primary_key"], table
    )


def count_missing_references(
    df: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> dict[str, int]:
    """Count the distinct orphaned values of each of a table's foreign keys in a single scan.

    `read_table` loads the referenced tables.
    """
    fk_columns = list(table.foreign_keys)
    child_keys_df = (
        df.select(F.posexplode(F.array(*fk_columns)).alias("place", "id"))
        .distinct()
        .dropna()
    )
    parent_keys_df = union_all(
        read_table(parent).selectExpr(f"{index} AS place", f"{column} AS id")
        for index, (column, parent) in enumerate(table.foreign_keys.items())
    )
    counts = (
        F.count_if(F.col("place") == index).alias(column)
        for index, column in enumerate(fk_columns)
    )
    return (
        child_keys_df.join(parent_keys_df, ["place", "id"], "left_anti")
        .agg(*counts)
        .first()
        .asDict()
    )


def null_violations(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return NOT NULL violations as a `null_rows` count grouped by `id_cols` and `column_name`."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return (
        df.filter(any_of(map(F.isnull, columns)))
        .withColumn("column_name", F.explode(null_columns))
        .groupBy(*id_cols, "column_name")
        .agg(row_count(weight_col).alias("null_rows"))
    )


def primary_key_violations(
    df: DataFrame, key_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return each invalid PRIMARY KEY value with its `violation` ('null' or 'duplicate') and `row_count`."""
    has_null = any_of(map(F.isnull, key_cols))
    violation = first_matching_reason(
        {"null": has_null, "duplicate": F.col("row_count") > 1}
    )
    counts_df = df.groupBy(*key_cols).agg(row_count(weight_col).alias("row_count"))
    return counts_df.select(
        *key_cols, violation.alias("violation"), "row_count"
    ).dropna(subset="violation")


def foreign_key_violations(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return each non-null FOREIGN KEY value absent from `parent_df` as `missing_id`, with its `row_count`."""
    counts_df = df.dropna(subset=column).groupBy(column).count()
    return counts_df.join(parent_df.select(column), column, "left_anti").toDF(
        "missing_id", "row_count"
    )


def bound_violations(
    df: DataFrame, id_col: str, size: Column, max_size: int
) -> DataFrame:
    """Return length or range violations: each `source_id` whose largest size, `measured`, exceeds `max_size`."""
    return (
        df.filter(size > max_size)
        .groupBy(F.col(id_col).alias("source_id"))
        .agg(F.max(size).cast("bigint").alias("measured"))
        .withColumn("allowed", F.lit(max_size).cast("bigint"))
    )


def validity_violations(versions_df: DataFrame, business_key: str) -> DataFrame:
    """Return versions that end before they start, are an extra open version, or overlap an earlier one."""
    key_window = Window.partitionBy(business_key).orderBy("valid_from", "valid_to")
    max_prior_end = F.max("valid_to").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    violation = first_matching_reason(
        {
            "ends_before_start": F.col("valid_to") < F.col("valid_from"),
            "two_open_versions": (max_prior_end == F.lit(OPEN_END_DATE))
            & (F.col("valid_to") == F.lit(OPEN_END_DATE)),
            "overlap": max_prior_end >= F.col("valid_from"),
        }
    )
    checked_df = versions_df.select(
        business_key, "valid_from", "valid_to", violation.alias("violation")
    )
    return checked_df.dropna(subset="violation")
