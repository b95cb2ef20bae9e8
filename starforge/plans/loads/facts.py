"""Steps shared by all fact loads: look up surrogate keys, stage, validate, append and quarantine.

The staging table is scanned four times: for the primary key check, the foreign key checks, the fact append and
the quarantine append. All counts and row-level checks are collected as observed metrics while it is written.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.operators.constraints import Verdict, count_missing_references
from starforge.operators.history import open_versions
from starforge.operators.lookups import lookup_join, lookup_key, partitioned_join
from starforge.operators.rows import any_of, first_matching_reason
from starforge.operators.skew import task_count_for_rows
from starforge.plans import extracts
from starforge.plans.loads.control import Run
from starforge.plans.loads.dimensions import (
    QUARANTINE_CUSTOMER,
    QUARANTINE_PRODUCT,
    STAGING_PROFILE,
)
from starforge.plans.loads.limits import NO_LIMITS, Limits
from starforge.plans.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    MONEY_LIMIT,
    MONEY_TOTAL,
    SALES_COMPRESSION,
)
from starforge.session import run_in_parallel
from starforge.sources.table import Table
from starforge.sources.warehouse import Draft, Version

# Set once a stream has appended facts, meaning the fact table no longer ends at the high-water mark.
STREAMED_PROGRESS_KEY = "fact_sales.streamed"

FACT_KEYS = ("sales_order_id", *FACT_SALES.foreign_keys)
MEASURES = ("order_qty", "line_total")

_SALE_COLUMNS = {
    "sales_order_id": "bigint",
    "product_id": "bigint",
    "customer_id": "bigint",
    "order_day": "date",
}
# Each row aggregates `line_count` lines of one order and product. Lines with a null measure are grouped separately.
_AGGREGATE_COLUMNS = {
    "order_qty": "bigint",
    "line_total": MONEY_TOTAL,
    "line_count": "bigint",
}
STAGE_SALES = Table(
    "stage_sales",
    {
        **_SALE_COLUMNS,
        **dict.fromkeys(FACT_SALES.foreign_keys, "bigint"),
        **_AGGREGATE_COLUMNS,
        "reason": "string",
    },
    compression=SALES_COMPRESSION,
)
QUARANTINE_SALES = Table(
    "quarantine_sales",
    {**_SALE_COLUMNS, **_AGGREGATE_COLUMNS, "reason": "string", "run_id": "bigint"},
)


@dataclass(frozen=True)
class StagingResult:
    """The staged rows and the metrics collected while writing them.

    `rows_staged`, `rows_loaded` and the per-column `nulls` count order lines. `faults` counts fact rows per
    violated constraint.
    """

    rows: DataFrame
    rows_staged: int
    rows_loaded: int
    last_loaded_day: date | None
    nulls: Mapping[str, int]
    faults: Mapping[str, int]

    def facts(self, run: Run) -> DataFrame:
        return self.rows.filter(F.isnull("reason")).select(
            *FACT_KEYS, *MEASURES, F.lit(run.run_id).alias("run_id")
        )

    def rejected(self, run: Run) -> DataFrame:
        # Rebalance to avoid small files: rejected rows are few but spread across all tasks.
        return (
            self.rows.filter(F.isnotnull("reason"))
            .withColumn("run_id", F.lit(run.run_id))
            .hint("rebalance")
        )


def with_customer_key(orders: DataFrame, version: Version) -> DataFrame:
    """Add `customer_key`. Looking it up per order is much cheaper than per order line."""
    return lookup_key(
        orders, open_versions(version.read(DIM_CUSTOMER)), "customer_id", "customer_key"
    )


def with_date_key(df: DataFrame, version: Version) -> DataFrame:
    """Add `date_key` with a broadcast join. Best applied after shuffles, to avoid shuffling the extra column."""
    date_keys = version.read(DIM_DATE).selectExpr(
        "calendar_date AS order_day", "date_key"
    )
    return df.join(F.broadcast(date_keys), "order_day", "left")


def join_keyed_orders(
    lines: DataFrame, orders: DataFrame, version: Version
) -> DataFrame:
    """Join `lines` to `orders`, adding the customer and date keys and a null rejection `reason`."""
    joined_lines = partitioned_join(
        lines, with_customer_key(orders, version), "sales_order_id"
    )
    return with_date_key(joined_lines, version).withColumn(
        "reason", F.lit(None).cast("string")
    )


def line_aggregates() -> list[Column]:
    return [
        F.sum("order_qty").alias("order_qty"),
        F.sum(extracts.line_total()).alias("line_total"),
        F.count("*").alias("line_count"),
    ]


def aggregate_sales(joined_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate lines already joined to their keyed orders by order and product, also keeping `extra_columns`."""
    grain = (*_SALE_COLUMNS, "customer_key", "date_key", "reason", *extra_columns)
    sales = joined_lines.groupBy(
        *grain, F.isnull("order_qty") | F.isnull("unit_price")
    ).agg(*line_aggregates())
    return sales.select(*grain, *_AGGREGATE_COLUMNS)


def build_keyed_sales(
    version: Version,
    joined_lines: DataFrame,
    lines: DataFrame,
    limits: Limits = NO_LIMITS,
) -> DataFrame:
    """Aggregate `joined_lines` (`lines` joined to their keyed orders), then add the product key and rejection `reason`.

    That join already co-locates each order's lines, so only the aggregates are shuffled again to look up the
    current product version. A non-null `reason` in `joined_lines` takes precedence over all others.
    """
    return with_product_keys(version, aggregate_sales(joined_lines), lines, limits)


def with_product_keys(
    version: Version, sales: DataFrame, scan: DataFrame, limits: Limits = NO_LIMITS
) -> DataFrame:
    """Add the product key and rejection `reason` to aggregated sales. `scan` is used to detect skewed product IDs."""
    products = open_versions(version.read(DIM_PRODUCT))
    sales = lookup_key(
        sales,
        products,
        "product_id",
        "product_key",
        scan=scan,
        spread_by="sales_order_id",
    )
    sales = _with_limit_violation(
        sales, version.read(QUARANTINE_CUSTOMER), "customer", limits
    )
    sales = _with_limit_violation(
        sales, version.read(QUARANTINE_PRODUCT), "product", limits
    )
    missing_value_reason = first_matching_reason(
        {
            "no_customer": F.isnull("customer_key") & F.isnull("customer_limit"),
            "no_product": F.isnull("product_key") & F.isnull("product_limit"),
            "no_date": F.isnull("date_key"),
            "null_measure": F.isnull("line_total"),
        }
    )
    limit_reason = F.coalesce(
        "customer_limit", "product_limit", limits.first_broken(MEASURES)
    )
    return sales.withColumn(
        "reason", F.coalesce("reason", missing_value_reason, limit_reason)
    )


def _with_limit_violation(
    sales: DataFrame, quarantined: DataFrame, entity: str, limits: Limits
) -> DataFrame:
    """Add `<entity>_limit`: the column whose limit violation quarantined the sale's customer or product, if any."""
    if not limits.lengths:
        return sales.withColumn(f"{entity}_limit", F.lit(None))
    violations = quarantined.filter(F.col("reason").isin(limits.columns))
    return lookup_join(
        sales,
        violations.selectExpr(f"{entity}_id", f"reason AS {entity}_limit"),
        f"{entity}_id",
        "left",
    )


def write_staging(draft: Draft, sales: DataFrame) -> StagingResult:
    """Overwrite the staging table with aggregated sales, collecting metrics during the write."""
    is_valid = F.isnull("reason")

    def count_lines_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("line_count"))), F.lit(0))

    nulls = {
        name: count_lines_if(F.isnull(name))
        for name in (*_SALE_COLUMNS, *FACT_SALES.foreign_keys, *MEASURES)
    }
    violations = {
        "not_null": F.count_if(
            is_valid & any_of(map(F.isnull, (*FACT_KEYS, *MEASURES)))
        ),
        "amount_range": F.count_if(is_valid & (F.abs("line_total") >= MONEY_LIMIT)),
    }
    totals = {
        "rows_staged": count_lines_if(F.lit(True)),
        "rows_loaded": count_lines_if(is_valid),
        "last_loaded_day": F.max(F.when(is_valid, F.col("order_day"))).cast("string"),
    }
    observation = Observation()
    metrics = nulls | violations | totals
    observed = STAGE_SALES.conform(sales).observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    staged = draft.replace(STAGE_SALES, observed)
    metric_values = observation.get
    last_loaded_day = metric_values["last_loaded_day"] and date.fromisoformat(
        metric_values["last_loaded_day"]
    )
    counts = (
        {name: metric_values[name] for name in group} for group in (nulls, violations)
    )
    return StagingResult(
        staged,
        metric_values["rows_staged"],
        metric_values["rows_loaded"],
        last_loaded_day,
        *counts,
    )


def stage_sales(
    draft: Draft, orders: DataFrame, lines: DataFrame, limits: Limits = NO_LIMITS
) -> StagingResult:
    """Stage the lines of `orders` with their surrogate keys and a rejection `reason`, which is null for valid rows."""
    return write_staging(
        draft,
        build_keyed_sales(
            draft, join_keyed_orders(lines, orders, draft), lines, limits
        ),
    )


def check_facts(version: Version, staged: StagingResult) -> int:
    """Raise if the staged facts violate a not-null, primary key, range or foreign key constraint.

    Return the number of distinct (order, product) pairs in all staged lines, a by-product of the primary key check.
    """
    is_valid = F.isnull("reason")
    key_columns = (*FACT_SALES.primary_key, "unknown_product")
    sales = staged.rows.withColumn(
        "unknown_product", F.when(F.isnull("product_key"), F.col("product_id"))
    )
    # Repartition first: keys are nearly unique, so map-side aggregation would only buffer each file's keys in memory.
    sales = sales.repartition(
        task_count_for_rows(version.spark, staged.rows_staged), *key_columns
    )
    key_counts = sales.groupBy(*key_columns).agg(F.count_if(is_valid).alias("facts"))
    (distinct_count, duplicate_count), missing_references = run_in_parallel(
        version.spark,
        lambda: key_counts.agg(F.count("*"), F.count_if(F.col("facts") > 1)).first(),
        lambda: count_missing_references(
            staged.rows.filter(is_valid), FACT_SALES, version.read
        ),
    )
    Verdict.of(
        {**staged.faults, "primary_key": duplicate_count, **missing_references},
        FACT_SALES,
    ).require()
    return distinct_count


def _quarantine_new_rejects(
    run: Run, staged: StagingResult, high_water_mark: date | None
) -> None:
    """Quarantine rejected lines, skipping those already quarantined.

    Every load re-extracts the lines after the high-water mark until it advances past them.
    """
    rejected = staged.rejected(run)
    if run.draft.has_files(QUARANTINE_SALES):
        join_keys = ["sales_order_id", "product_id", "reason"]
        existing = run.draft.read(QUARANTINE_SALES)
        if high_water_mark is not None:
            existing = existing.filter(
                F.col("order_day") > date_literal(high_water_mark)
            )
        rejected = lookup_join(
            rejected, existing.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    run.draft.append(QUARANTINE_SALES, rejected)


def _record_profile(draft: Draft, staged: StagingResult, distinct_count: int) -> None:
    findings = [("nulls", name, count) for name, count in staged.nulls.items()]
    findings.append(
        ("duplicates", "sales_order_id,product_id", staged.rows_staged - distinct_count)
    )
    rows = [
        dict(zip(STAGING_PROFILE.columns, ("sales", *finding))) for finding in findings
    ]
    draft.append(
        STAGING_PROFILE, STAGING_PROFILE.literal(draft.spark, rows).coalesce(1)
    )


def append_sales(
    run: Run,
    staged: StagingResult,
    high_water_mark: date | None = None,
    *,
    profile: bool = False,
) -> None:
    """Validate and append the staged facts, and quarantine the rejected lines.

    All staged lines must be dated after `high_water_mark`. Each order has a single date, so new facts can't
    duplicate the key of a fact at or before the high-water mark, and existing facts are neither read nor rewritten.
    If `profile` is set, also record null and duplicate counts for the staged lines.
    """
    draft = run.draft

    def check_and_append() -> None:
        distinct_count = check_facts(draft, staged)
        draft.append(FACT_SALES, staged.facts(run))
        if profile:
            _record_profile(draft, staged, distinct_count)

    run_in_parallel(
        draft.spark,
        check_and_append,
        lambda: _quarantine_new_rejects(run, staged, high_water_mark),
    )
