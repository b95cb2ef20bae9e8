"""Incremental updates to the product dimension's history from catalogue snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.plans import extracts
from starforge.plans.loads.dimensions import get_last_applied_snapshot, merge_snapshot
from starforge.plans.model import DIM_PRODUCT, PRODUCT
from starforge.sources.shop import SNAPSHOTS, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Draft, Warehouse
from starforge.streaming.inbox import Inbox, apply_batches

PRODUCT_CHANGE_FEED = Table(
    "product_change_feed",
    {
        "product_id": "bigint",
        "snapshot_date": "date",
        "change_kind": "string",
        **dict.fromkeys(PRODUCT.attributes, "string"),
    },
    primary_key=("product_id", "snapshot_date"),
)
STAGE_SNAPSHOTS = Table("stage_snapshots", SNAPSHOTS.columns)
QUARANTINE_SNAPSHOTS = Table(
    "quarantine_snapshots", {**SNAPSHOTS.columns, "reason": "string"}
)


def merge_arriving_snapshots(
    inbox: Inbox, source: Source, warehouse: Warehouse
) -> None:
    """Merge incoming snapshots into the product dimension in date order and append to the change feed.

    A product missing from a snapshot is treated as deleted, so a snapshot's files must arrive atomically
    (e.g. via a directory move), and all available files are processed as one batch. Rows dated on or before
    the last applied snapshot are quarantined. The category tables are read from `source`.
    """
    if inbox.files_per_batch:
        raise ValueError("A limit on the files per batch could split a snapshot")

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        # A micro-batch can only be scanned in full; staging it lets each snapshot be read separately.
        staged_df = draft.replace(STAGE_SNAPSHOTS, batch_df)
        last_applied_date = get_last_applied_snapshot(draft, DIM_PRODUCT)
        for (snapshot_date,) in sorted(
            staged_df.select("snapshot_date").distinct().collect()
        ):
            snapshot_df = staged_df.filter(
                F.col("snapshot_date") == date_literal(snapshot_date)
            )
            if last_applied_date and snapshot_date <= last_applied_date:
                draft.append(
                    QUARANTINE_SNAPSHOTS,
                    snapshot_df.withColumn("reason", F.lit("not_after_last_applied")),
                )
            else:
                changes_df = merge_snapshot(
                    draft,
                    PRODUCT,
                    extracts.products(source, snapshot_df),
                    snapshot_date,
                )
                draft.append(
                    PRODUCT_CHANGE_FEED,
                    changes_df.withColumn("snapshot_date", date_literal(snapshot_date)),
                )
        draft.drop(STAGE_SNAPSHOTS)

    apply_batches(
        inbox.stream(warehouse.spark, SNAPSHOTS),
        warehouse,
        "product_changes",
        merge_batch,
    )
