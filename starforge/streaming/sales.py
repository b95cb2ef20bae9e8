"""Incremental updates to the fact table and daily sales from incoming order lines and orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.lookups import (
    balanced_join,
    key_range_predicate,
    lookup_join,
    filter_by_key_range,
)
from starforge.plans import extracts
from starforge.plans.loads import facts
from starforge.plans.loads.control import Run
from starforge.plans.model import DIM_PRODUCT, FACT_SALES, MONEY_TOTAL
from starforge.session import run_in_parallel
from starforge.sources import statements
from starforge.sources.shop import ORDER_LINES, ORDERS, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Draft, Warehouse
from starforge.streaming.inbox import Inbox, apply_batches

DAILY_SALES = Table(
    "daily_sales",
    {
        "order_day": "date",
        "order_count": "bigint",
        "late_order_count": "bigint",
        "revenue": MONEY_TOTAL,
        "units": "bigint",
    },
    primary_key=("order_day",),
)
# Staging for existing facts that a batch updates: first their candidate primary keys, then all keys of the matches.
STAGE_MATCHES = Table(
    "stage_fact_matches",
    dict.fromkeys(("product_id", *FACT_SALES.primary_key), "bigint"),
)
STAGE_EXISTING_FACTS = Table(
    "stage_continued_facts", dict.fromkeys(("product_id", *facts.FACT_KEYS), "bigint")
)

_ORDER_PRODUCT_KEYS = ["sales_order_id", "product_id"]


def _aggregate_facts(rows: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("order_qty", "line_total"))
    return rows.groupBy(*facts.FACT_KEYS).agg(*totals, F.max("run_id").alias("run_id"))


def _stage_existing_facts(
    draft: Draft, lines_df: DataFrame, in_batch_range: Column
) -> DataFrame:
    """Stage existing facts that match the lines. Matches are usually few, so other facts shuffle only their keys."""
    if not draft.has_files(FACT_SALES):
        return STAGE_EXISTING_FACTS.empty(draft.spark)
    facts_df = draft.read(FACT_SALES).filter(in_batch_range)
    products_df = draft.read(DIM_PRODUCT)
    joined_df = balanced_join(
        facts_df, products_df.select("product_key", "product_id"), "product_key"
    )
    incoming_keys_df = lines_df.select(*_ORDER_PRODUCT_KEYS).distinct()
    matched_keys_df = joined_df.select(*_ORDER_PRODUCT_KEYS).join(
        incoming_keys_df, _ORDER_PRODUCT_KEYS, "left_semi"
    )
    candidate_keys_df = draft.replace(
        STAGE_MATCHES, lookup_join(matched_keys_df, products_df, "product_id")
    )
    return draft.replace(
        STAGE_EXISTING_FACTS,
        facts_df.join(candidate_keys_df, list(FACT_SALES.primary_key)),
    )


def _reuse_existing_fact_keys(sales_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Reuse an existing fact's foreign keys for its new lines, even if newer dimension versions exist."""
    foreign_keys = list(FACT_SALES.foreign_keys)
    existing_keys_df = existing_df.select(
        *_ORDER_PRODUCT_KEYS, F.struct(*foreign_keys).alias("stored")
    )
    joined_df = sales_df.join(existing_keys_df, _ORDER_PRODUCT_KEYS, "left")
    return joined_df.withColumns(
        {key: F.coalesce(f"stored.{key}", key) for key in foreign_keys}
    )


def _merge_facts(run: Run, staged: facts.StagingResult, existing_df: DataFrame) -> None:
    facts.check_facts(run.draft, staged)
    statements.merge(
        run.draft, FACT_SALES, staged.facts(run), _aggregate_facts, matches=existing_df
    )


def load_arriving_lines(inbox: Inbox, source: Source, warehouse: Warehouse) -> None:
    """Merge incoming order lines into the fact table using the current dimension versions.

    No high-water mark is applied, so late lines are loaded too. Lines with the same order and product aggregate
    into one fact, even across batches, and the fact retains its original keys. Lines from orders that aren't
    online are filtered out; other lines that can't be loaded, including those without an order, are quarantined.
    """

    def merge_batch(draft: Draft, lines_df: DataFrame) -> None:
        run = Run.start(draft, "Streamed order lines")
        in_batch_range = key_range_predicate(lines_df, "sales_order_id")
        orders_df = facts.with_customer_key(
            extracts.orders(source).filter(in_batch_range), draft
        )
        enriched_df = balanced_join(
            lines_df,
            orders_df.withColumn("has_order", F.lit(True)),
            "sales_order_id",
            "left",
        )
        enriched_df = facts.with_date_key(
            enriched_df.filter(F.isnull("has_order") | F.col("online_order_flag")),
            draft,
        )
        enriched_df = enriched_df.withColumn(
            "reason", F.when(F.isnull("has_order"), "no_order")
        )
        existing_df = _stage_existing_facts(draft, lines_df, in_batch_range)
        staged = facts.write_staging(
            draft,
            _reuse_existing_fact_keys(
                facts.build_keyed_sales(draft, enriched_df, lines_df), existing_df
            ),
        )
        run_in_parallel(
            draft.spark,
            lambda: _merge_facts(run, staged, existing_df),
            lambda: draft.append(facts.QUARANTINE_SALES, staged.rejected(run)),
            lambda: run.log(staged.rows_staged, staged.rows_loaded),
        )
        draft.drop(facts.STAGE_SALES, STAGE_MATCHES, STAGE_EXISTING_FACTS)
        draft.progress[facts.STREAMED_PROGRESS_KEY] = True

    apply_batches(
        inbox.stream(warehouse.spark, ORDER_LINES), warehouse, "fact_load", merge_batch
    )


def _aggregate_daily_sales(rows: DataFrame) -> DataFrame:
    metric_columns = [name for name in DAILY_SALES.columns if name != "order_day"]
    return rows.groupBy("order_day").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def update_daily_sales(inbox: Inbox, source: Source, warehouse: Warehouse) -> None:
    """Merge incoming online orders into the daily totals by order date, reading their lines from `source`."""

    def merge_batch(draft: Draft, orders_df: DataFrame) -> None:
        is_late = F.col("received_at").cast("date") > F.col("order_day")
        counts_df = orders_df.groupBy("order_day").agg(
            F.count("*").alias("order_count"),
            F.count_if(is_late).alias("late_order_count"),
        )
        lines_df = extracts.measured(
            filter_by_key_range(source.read(ORDER_LINES), orders_df, "sales_order_id")
        )
        totals = extracts.join_orders(lines_df, orders_df).groupBy("order_day")
        totals = totals.agg(
            F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("units")
        )
        daily_df = counts_df.join(totals, "order_day", "left").fillna(
            0, ["revenue", "units"]
        )
        statements.merge_via_staging(
            draft, DAILY_SALES, daily_df, _aggregate_daily_sales
        )

    orders_df = inbox.stream(warehouse.spark, ORDERS).filter(
        F.col("online_order_flag") & F.isnotnull("order_date")
    )
    apply_batches(
        orders_df.withColumn("order_day", F.col("order_date").cast("date")),
        warehouse,
        "daily_sales",
        merge_batch,
    )
