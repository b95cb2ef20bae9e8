"""Store token IDs in Arrow files for training jobs that need random access to fixed-length sequences.

A dataset is a folder with `shards/*.arrow` and a Parquet `manifest` that lists them in order. Each shard is an
Arrow IPC file: a stream of equal-sized record batches followed by a footer that indexes them. Each row is a sequence:

- `input_ids` and `attention_mask` are fixed-size lists. The mask is false for the padding at the end of a shard.
- `doc_ids` and `doc_ends` list the documents that end in the sequence and their exclusive end positions.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.arrays import (
    binary_array,
    flat_values,
    list_array,
    offsets_to_row_indices,
)
from starforge.llm.corpus import select_texts
from starforge.llm.tasks import Columns, map_partitions, iter_text_chunks
from starforge.llm.tokenizing import DocumentEncoder
from starforge.sources.folder import Folder

_SHARD_SCHEMA = "shard int, file string, n_sequences bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


class TokenShard:
    """Random-access reader for the sequences in a shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(path))
        self._batch_rows = self._reader.get_batch(0).num_rows
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and bit-packed attention mask as views of the file."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    *,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents into a new dataset in `doc_id` order, appending `end_id` to each, and return the manifest.

    Documents are range-partitioned by `doc_id`, and each task streams one shard to the shared `folder`. Every task
    attempt writes its own file and only committed attempts appear in the manifest, so a lost executor leaves at
    most an orphan file. Token IDs are stored as uint16 if the vocabulary fits, otherwise as uint32.

    An empty text is encoded as a single `end_id`. Rows with duplicate `doc_id`s are all written, ordered by text.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder(tokenizer_file, end_id)
    id_dtype = (
        np.uint16
        if max(encoder.tokenizer.vocabulary_size - 1, end_id, pad_id) < 1 << 16
        else np.uint32
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    root = Folder(spark, folder).uri

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = broadcast_encoder.value.encode
        chunks = (
            (chunk["doc_id"].to_numpy(), *encode(chunk["text"]))
            for chunk in iter_text_chunks(batches)
        )
        sequence_batches = _iter_sequence_batches(
            chunks, sequence_length, batch_sequences, id_dtype(pad_id)
        )
        if (first := next(sequence_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        filesystem, path = _resolve_filesystem(root)
        filesystem.create_dir(f"{path}/shards")
        n_sequences = n_tokens = 0
        with filesystem.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
            sink, first.schema
        ) as writer:
            for batch in chain([first], sequence_batches):
                writer.write_batch(batch)
                n_sequences += batch.num_rows
                n_tokens += batch["attention_mask"].values.true_count
        yield {
            "shard": [shard_id],
            "file": [name],
            "n_sequences": [n_sequences],
            "n_tokens": [n_tokens],
        }

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = map_partitions(sorted_docs, write_shard, _SHARD_SCHEMA).withColumn(
        "first_token", first_token
    )
    manifest.write.parquet(f"{root}/manifest")
    return read_manifest(spark, root)


def _iter_sequence_batches(
    chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    seq_len: int,
    batch_size: int,
    pad_id: np.integer,
) -> Iterator[pa.RecordBatch]:
    """Pack (doc IDs, token IDs, offsets) chunks into batches of `batch_size` sequences. The last may be smaller."""
    tokens_per_batch = seq_len * batch_size
    tokens = np.zeros(0, pad_id.dtype)
    doc_ids = np.zeros(0, np.int64)
    ends = np.zeros(0, np.int64)
    for new_doc_ids, new_tokens, offsets in chunks:
        doc_ids = np.append(doc_ids, new_doc_ids)
        ends = np.append(ends, len(tokens) + offsets[1:])
        tokens = np.append(tokens, new_tokens.astype(pad_id.dtype))
        while len(tokens) >= tokens_per_batch:
            n_docs = np.searchsorted(ends, tokens_per_batch, side="right")
            yield _build_sequence_batch(
                tokens[:tokens_per_batch],
                doc_ids[:n_docs],
                ends[:n_docs],
                seq_len,
                pad_id,
            )
            tokens = tokens[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
            ends = ends[n_docs:] - tokens_per_batch
    if len(tokens):
        yield _build_sequence_batch(tokens, doc_ids, ends, seq_len, pad_id)


def _build_sequence_batch(
    tokens: np.ndarray,
    doc_ids: np.ndarray,
    ends: np.ndarray,
    seq_len: int,
    pad_id: np.integer,
) -> pa.RecordBatch:
    padding = (0, -len(tokens) % seq_len)
    input_ids = np.pad(tokens, padding, constant_values=pad_id)
    mask = np.pad(np.ones(len(tokens), bool), padding)
    row_indices, last_positions = np.divmod(ends - 1, seq_len)
    row_offsets = np.searchsorted(row_indices, np.arange(len(input_ids) // seq_len + 1))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(input_ids), seq_len
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), seq_len
            ),
            "doc_ids": list_array(doc_ids, row_offsets),
            "doc_ends": list_array((last_positions + 1).astype(np.int32), row_offsets),
        }
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its relative `file` path, size and global token offset (`first_token`)."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, first_token bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its global token offset (`start`), `n_tokens` and token `ids`.

    `ids` is packed as little-endian uint32. Shards are read in parallel, one batch at a time.
    """
    root = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_shard_documents(
                TokenShard(f"{root}/{shard['file']}"), shard["first_token"]
            )

    manifest = read_manifest(spark, root)
    return map_partitions(
        manifest.repartition(max(1, manifest.count())), read_shards, _DOCUMENT_SCHEMA
    )


def _iter_shard_documents(shard: TokenShard, start: int) -> Iterator[Columns]:
    remainder = np.zeros(0, "<u4")
    for batch in shard.batches():
        ends, row_offsets = flat_values(batch["doc_ends"])
        offsets = np.append(
            0,
            len(remainder)
            + offsets_to_row_indices(row_offsets) * shard.sequence_length
            + ends,
        )
        input_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        tokens = np.append(remainder, input_ids.to_numpy())
        yield {
            "doc_id": batch["doc_ids"].flatten(),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": binary_array(tokens, offsets),
        }
        start = start + offsets[-1]
        remainder = tokens[offsets[-1] :]
