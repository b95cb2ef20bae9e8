"""Read raw files using the same schemas as the landed file tables, and write JSON exports.

`file_id` is a 64-bit hash of the file path, so it is stable across runs.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.text import decode_text
from starforge.operators.documents import json_array
from starforge.operators.rows import with_computed
from starforge.shipping import ship_package
from starforge.sources.folder import Folder
from starforge.sources.scratch import materialize, scratch_path
from starforge.sources.table import Table

_LISTING = Table("listing", {"path": "string"})


def _with_file_identifiers(files_df: DataFrame) -> DataFrame:
    """Replace `path` with `file_id` and `file_name`. Spark may report the same URI as `a:/b` or `a:///b`."""
    normalized_path = F.replace("path", F.lit(":///"), F.lit(":/"))
    file_name = F.url_decode(
        F.replace(F.substring_index(normalized_path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return files_df.withColumns(
        {"file_id": F.xxhash64(normalized_path), "file_name": file_name}
    ).drop("path")


def read_whole_files(
    spark: SparkSession, folder: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read one row per file: `file_id`, `file_name` and `file_text`, preserving line endings and any BOM."""
    files_df = spark.read.format("binaryFile").load(folder)
    decoded_df = _with_file_identifiers(
        files_df.select(
            F.col("_metadata.file_path").alias("path"),
            decode_text(F.col("content"), encoding).alias("file_text"),
        )
    )
    # Spark lists zero-byte files but returns no rows for them.
    empty_files_df = _LISTING.literal(
        spark, [{"path": path} for path in Folder(spark, folder).empty_files()]
    )
    return (
        _with_file_identifiers(empty_files_df)
        .withColumn("file_text", F.lit(""))
        .unionByName(decoded_df)
    )


def _number_lines_within_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `place`, the 1-based line number within each file split, in read order."""
    current_split, line_count = None, 0
    for batch in filter(len, batches):
        split_keys = np.column_stack([batch["file_id"], batch["split"]])
        is_split_start = np.append(
            tuple(split_keys[0]) != current_split,
            (split_keys[1:] != split_keys[:-1]).any(axis=1),
        )
        row_indices = np.arange(len(batch))
        line_numbers = (
            row_indices
            - np.maximum.accumulate(np.where(is_split_start, row_indices, -line_count))
            + 1
        )
        current_split = tuple(split_keys[-1])
        line_count = line_numbers[-1]
        yield batch.append_column("place", pa.array(line_numbers))


def read_lines(spark: SparkSession, folder: str, encoding: str = "cp1252") -> DataFrame:
    """Read one row per line of each file: `file_id`, 1-based `line_no`, and `line_text` without CRLF or LF.

    Large files are read in splits. Lines are numbered within each split and offset by the line counts of earlier
    splits, so no task has to process a whole file and no lines are shuffled. The offsets are safe to broadcast: every
    split but a file's last fills a task, so there are fewer offsets than scan tasks.
    """
    ship_package(spark)
    text = decode_text(F.col("value").cast("binary"), encoding)
    lines_df = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace(text, r"\r\z", "").alias("line_text"),
    )
    line_offset = F.sum("count").over(
        Window.partitionBy("path").orderBy("split")
    ) - F.col("count")
    offsets_df = (
        lines_df.groupBy("path", "split")
        .count()
        .withColumn("lines_before", line_offset)
        .filter("lines_before > 0")
    )
    lines_df = _with_file_identifiers(lines_df).select("file_id", "split", "line_text")
    lines_df = lines_df.mapInArrow(
        _number_lines_within_splits,
        "file_id bigint, split bigint, line_text string, place bigint",
    )
    line_no = (
        (F.coalesce("lines_before", F.lit(0)) + F.col("place"))
        .cast("int")
        .alias("line_no")
    )
    lines_df = lines_df.join(
        F.broadcast(_with_file_identifiers(offsets_df).drop("file_name")),
        ["file_id", "split"],
        "left",
    )
    return lines_df.select("file_id", line_no, "line_text")


def split_lines(files_df: DataFrame, encoding: str = "cp1252") -> DataFrame:
    """Split whole files stored as `file_id` and `file_bytes` into lines, with the same output as `read_lines`."""
    text = F.regexp_replace(decode_text(F.col("file_bytes"), encoding), r"\r?\n\z", "")
    exploded_lines = F.posexplode(F.split(text, r"\r?\n")).alias(
        "position", "line_text"
    )
    return (
        files_df.filter(F.length("file_bytes") > 0)
        .select("file_id", exploded_lines)
        .select("file_id", (F.col("position") + 1).alias("line_no"), "line_text")
    )


def split_delimited(
    lines_df: DataFrame, columns: Sequence[str], separator: str
) -> DataFrame:
    """Add the unquoted fields of `line_text` as string columns; all are null if the field count doesn't match."""
    fields = F.col("_fields")
    valid_fields = F.when(F.array_size(fields) == len(columns), fields)
    split_df = with_computed(
        lines_df, {"_fields": F.split("line_text", re.escape(separator))}
    )
    return split_df.withColumns(
        {name: valid_fields[index] for index, name in enumerate(columns)}
    ).drop("_fields")


def export_json(
    documents_df: DataFrame, folder: str | None = None, preview: int = 0
) -> DataFrame:
    """Write the `json_text` column as UTF-8 and return the documents. Existing files are never overwritten.

    All documents are written to `<folder>/lines` as JSON Lines. Up to `preview` arbitrary documents are also written
    to `<folder>/preview` as a single JSON array, a format that doesn't scale to the full dataset. `folder` defaults
    to a path in scratch space.
    """
    folder = folder or scratch_path(documents_df.sparkSession, "export")
    documents_df = materialize(documents_df, "documents")
    documents_df.select("json_text").write.text(f"{folder}/lines")
    if preview:
        json_array(documents_df, preview).write.text(f"{folder}/preview")
    return documents_df
