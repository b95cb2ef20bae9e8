"""Document table helpers for column selection, fold assignment and size-bounded sampling."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns from rows with a non-null `doc_id`."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), text_or_empty(), *extra_cols
    )


def in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in `fold` out of `of` folds, using the CRC-32 of its id cast to a string."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def bounded_sample(
    texts: DataFrame, eligible: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a deterministic random sample of untruncated texts, joined with `eligible` on `doc_id`.

    The sample is limited to `max_rows` rows and `max_bytes` of text. Texts larger than a tenth of
    `max_bytes` are skipped so that no single document dominates the sample.
    """
    doc_hash = F.xxhash64("doc_id")
    sort_keys = [doc_hash, *eligible.columns]
    # Without this prefilter, every task would shuffle its own `max_rows` lowest-hash rows.
    candidates = eligible.filter(
        doc_hash / 2.0**64 + 0.5 <= 4 * max_rows / max(eligible.count(), 1)
    )
    sampled = texts.join(
        F.broadcast(candidates.distinct().orderBy(*sort_keys).limit(max_rows)), "doc_id"
    )
    sampled = (
        sampled.filter(F.octet_length("text") <= max_bytes // 10)
        .orderBy(*sort_keys, "text")
        .limit(max_rows)
    )
    running_window = Window.orderBy(*sort_keys, "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    capped = sampled.withColumn(
        "_bytes", F.sum(F.octet_length("text")).over(running_window)
    ).filter(F.col("_bytes") <= max_bytes)
    return capped.drop("_bytes").toArrow()
