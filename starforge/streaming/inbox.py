"""Exactly-once ingestion of file micro-batches into a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.table import Table
from starforge.sources.warehouse import Draft, Warehouse


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files. `files_per_batch` limits the batch size; no file is skipped."""

    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        # By default Spark ignores a file that is a week older than the newest it has seen.
        reader = spark.readStream.schema(table.ddl).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def apply_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
) -> None:
    """Call `process_batch` for every currently available micro-batch.

    Spark replays a batch if the query stopped before checkpointing it. The batch ID is committed
    atomically with the batch's writes, so replayed batches can be detected and skipped.
    """
    progress_key = f"{job_name}.batch"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.load() as draft:
            last_batch_id = draft.progress.get(progress_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {job_name} is older than the warehouse, or was lost"
                )
            if batch_id > last_batch_id:
                process_batch(draft, batch_df)
                draft.progress[progress_key] = batch_id

    writer = stream_df.writeStream.foreachBatch(process_batch_once).trigger(
        availableNow=True
    )
    writer.option(
        "checkpointLocation", f"{warehouse.location}/streams/{job_name}"
    ).start().awaitTermination()
