"""A corpus stored as compressed blocks of texts, to which findings about single words can be sent back.

Addressing a block instead of a document lets tasks count their keys before a shuffle, so that a key costs five
bytes there, and a passage that every document holds is sent only once per block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import (
    binary_array,
    binary_values,
    pack_values_by_key,
    distinct,
    row_sums,
    run_offsets,
)
from starforge.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    materialize_step,
    iter_text_chunks,
)

BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = "block bigint, size bigint, payload binary"
MESSAGE_SCHEMA = "block bigint, message binary"

# A key is shuffled as its bucket, which is named once for many keys, and a tag of 32 bits.
_LOCAL_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "u1")])
_CORPUS_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u2")])
_TAG_BITS = np.uint64(32)
_TAG_MASK = np.uint64(0xFFFFFFFF)
# Keys that are more frequent than this all rank alike.
MAX_COUNT = 0xFFFF
_NO_BLOCK = -1


def serialize_block(block: int, size: int, rows: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return {"block": [block], "size": [size], "payload": [sink.getvalue().to_pybytes()]}


def _deserialize_blocks(
    stored: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for block, payload in zip(stored["block"], stored["payload"]):
        yield block.as_py(), pa.ipc.open_stream(
            payload.as_py(), options=options
        ).read_next_batch()


def _short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> _TAG_BITS) * np.uint64(buckets) & ~_TAG_MASK | hashes & _TAG_MASK


@dataclass(frozen=True)
class KeyCounts:
    """How often the keys of one block come in the whole corpus.

    Equal keys have the same count in all blocks, and it is 1 only for a key that comes once. Beyond that
    it serves only to rank keys: a block adds at most 255, sums stop at `MAX_COUNT`, and about one key in three thousand
    shares its count with another.
    """

    repeated: np.ndarray
    buckets: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        known = pa.array(np.ascontiguousarray(self.repeated["key"]))
        found = (
            pc.index_in(_short_keys(hashes, self.buckets), known)
            .fill_null(len(known))
            .to_numpy()
        )
        return np.append(self.repeated["count"], np.uint32(1))[found]


@dataclass(frozen=True)
class Blocks:
    """A stored table of `BLOCKS`. Being stored, its ids and contents are the same for every retried task."""

    stored: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int) -> "Blocks":
        def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block, rows in enumerate(
                iter_text_chunks(batches, block_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield serialize_block(block, rows["text"].nbytes, rows)

        return cls(
            materialize_step(map_partitions(texts, cut_blocks, BLOCK_SCHEMA), "blocks")
        )

    @cached_property
    def size(self) -> int:
        return self.stored.agg(F.sum("size")).first()[0] or 0

    def map(
        self, function: Callable[[int, pa.RecordBatch], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply a function to each block's id and rows."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for block, rows in _deserialize_blocks(batch):
                    yield from function(block, rows)

        run.__name__ = function.__name__
        return map_partitions(self.stored.select("block", "payload"), run, schema)

    def map_with_messages(
        self,
        messages: DataFrame,
        dtype: np.dtype | type,
        function: Callable[[int, pa.RecordBatch, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply a function to each block's id and rows, and to the values of `dtype` in all its `MESSAGES`."""

        def run(stored: pa.Table, received: pa.Table) -> Iterator[Columns]:
            for block, rows in _deserialize_blocks(stored):
                yield function(
                    block, rows, binary_values(received["message"], dtype)[0]
                )

        run.__name__ = function.__name__
        return map_cogroups(
            self.stored.select("block", "payload"), messages, ["block"], run, schema
        )

    def map_with_counts(
        self,
        keys_of: Callable[[pa.RecordBatch], np.ndarray],
        function: Callable[[int, pa.RecordBatch, KeyCounts], Columns],
        schema: str,
        bucket_bytes: int,
    ) -> DataFrame:
        """Count the 64-bit hashes `keys_of` all blocks, then apply a function to each block and its counts.

        The keys are counted in one bucket per `bucket_bytes` of text.
        """
        buckets = max(1, math.ceil(self.size / bucket_bytes))

        def count_in_block(block: int, rows: pa.RecordBatch) -> Iterator[Columns]:
            keys = np.sort(_short_keys(keys_of(rows), buckets))
            runs = run_offsets(keys)
            keys = keys[runs[:-1]]
            counts = np.empty(len(runs) - 1, _LOCAL_COUNT_DTYPE)
            counts["tag"], counts["count"] = keys & _TAG_MASK, np.minimum(
                np.diff(runs), 255
            )
            runs = run_offsets(keys >> _TAG_BITS)
            bucket = keys[runs[:-1]] >> _TAG_BITS
            yield {
                "bucket": bucket,
                "block": np.full(len(bucket), block),
                "counts": binary_array(counts, runs),
            }

        def run(block: int, rows: pa.RecordBatch, repeated: np.ndarray) -> Columns:
            return function(block, rows, KeyCounts(repeated, buckets))

        run.__name__ = function.__name__
        local = self.map(count_in_block, "bucket bigint, block bigint, counts binary")
        repeated = materialize_step(
            map_groups(local, "bucket", count_in_corpus, MESSAGE_SCHEMA),
            "repeated-keys",
        )
        return self.map_with_messages(repeated, _CORPUS_COUNT_DTYPE, run, schema)


def count_in_corpus(
    bucket: int, batches: Iterable[pa.RecordBatch], capacity: int = 1 << 21
) -> Iterator[Columns]:
    """Sum the blocks' counts of a bucket, and tell every block the sums above 1 of the keys that it sent.

    Whenever more than `capacity` counts are waiting, the keys that have reached `MAX_COUNT` are answered and only
    a marker is kept of each, so a key that every block holds takes bounded memory.
    """
    waiting = []
    for batch in batches:
        local, offsets = binary_values(batch["counts"], _LOCAL_COUNT_DTYPE)
        waiting.append(
            (
                local["tag"],
                local["count"],
                np.repeat(batch["block"].to_numpy(), np.diff(offsets)),
            )
        )
        if sum(len(tags) for tags, _, _ in waiting) > capacity:
            tags, counts, blocks = map(np.concatenate, zip(*waiting))
            totals = _sum_counts_by_tag(tags, counts)
            full = totals == MAX_COUNT
            yield _build_count_messages(bucket, tags[full], totals[full], blocks[full])
            markers = distinct(tags[full])
            waiting = [
                (tags[~full], counts[~full], blocks[~full]),
                (
                    markers,
                    np.full(len(markers), MAX_COUNT, np.uint16),
                    np.full(len(markers), _NO_BLOCK),
                ),
            ]
            capacity = max(capacity, 2 * np.count_nonzero(~full))
    tags, counts, blocks = map(np.concatenate, zip(*waiting))
    yield _build_count_messages(bucket, tags, _sum_counts_by_tag(tags, counts), blocks)


def _sum_counts_by_tag(tags: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the counts of its tag. Sorting tags and positions as one number beats an argsort."""
    ordered = np.sort(
        tags.astype(np.uint64) << _TAG_BITS | np.arange(len(tags), dtype=np.uint64)
    )
    origin = (ordered & _TAG_MASK).view(np.int64)
    runs = run_offsets(ordered >> _TAG_BITS)
    totals = np.empty(len(tags), np.uint16)
    totals[origin] = np.repeat(
        np.minimum(row_sums(counts[origin].astype(np.int64), runs), MAX_COUNT),
        np.diff(runs),
    )
    return totals


def _build_count_messages(
    bucket: int, tags: np.ndarray, totals: np.ndarray, blocks: np.ndarray
) -> Columns:
    repeated = np.flatnonzero((totals > 1) & (blocks != _NO_BLOCK))
    answers = np.empty(len(repeated), _CORPUS_COUNT_DTYPE)
    answers["key"], answers["count"] = (
        tags[repeated] | np.uint64(bucket) << _TAG_BITS,
        totals[repeated],
    )
    block, message = pack_values_by_key(blocks[repeated], answers)
    return {"block": block, "message": message}
