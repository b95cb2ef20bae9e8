"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starforge.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
)
from starforge.llm.corpus import select_texts
from starforge.llm.tasks import Columns, map_partitions, iter_text_chunks
from starforge.llm.tokenizing import DocumentEncoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>>"
)
_IDS_PER_BATCH = 1 << 19


class OpenWindows:
    """Partially filled windows indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` and return it with its remaining capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        self._refresh(remaining)
        return window, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._windows[remaining] else 0
        while node and self._greatest[node] != max_remaining:
            self._greatest[node] = max_remaining
            node, max_remaining = node // 2, max(
                max_remaining, self._greatest[node ^ 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a window and an offset to each length in 1..`capacity`. Equal lengths are placed in input order."""
    windows = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    open_windows, n_windows = OpenWindows(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows += window == n_windows
        windows[piece_idx], offsets[piece_idx] = window, capacity - remaining
        if remaining > length:
            open_windows.add(window, remaining - length)
    return windows, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    window: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences of at most `window` tokens.

    Only documents longer than `window` are split, into full windows plus a remainder. Each task packs its own
    partition in pools of about `pool_tokens` tokens, which avoids a shuffle. Pools are large enough that few
    windows are left underfilled.

    `ids` holds a sequence's `n_tokens` token ids as little-endian uint32. Sequences are padded to `window` with
    `pad_id`, unless their length is a power of two and they can be batched as is. `pieces` maps each document's
    token range to its offset in the sequence. `sequence_id` is unique but not consecutive.

    An empty text encodes to a single `end_id`. Pieces of equal length are placed in `doc_id` order. Input rows
    are not deduplicated.
    """
    if window < 1:
        raise ValueError("window must be positive")
    encoder = docs.sparkSession.sparkContext.broadcast(
        DocumentEncoder(tokenizer_file, end_id)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_encoded_pools(batches, encoder.value, pool_tokens):
            for sequences in _pack_pool(*pool, window, pad_id):
                count = len(sequences["n_tokens"])
                yield {"sequence_id": np.arange(next_id, next_id + count), **sequences}
                next_id += count

    return map_partitions(select_texts(docs), pack_partition, SEQUENCE_SCHEMA)


def _iter_encoded_pools(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, pool_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (document ids, token counts, tokens) per pool. The token buffer is only valid until the next iteration."""
    tokens = np.empty(pool_tokens, "<u4")
    n_buffered = 0
    doc_ids = []
    counts = []
    for chunk in iter_text_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"])
        if n_buffered and n_buffered + len(ids) > pool_tokens:
            yield np.concatenate(doc_ids), np.concatenate(counts), tokens
            n_buffered, doc_ids, counts = 0, [], []
        if len(ids) > len(tokens):
            tokens = np.empty_like(ids)
        tokens[n_buffered : n_buffered + len(ids)] = ids
        n_buffered += len(ids)
        doc_ids.append(chunk["doc_id"].to_numpy().copy())
        counts.append(np.diff(offsets))
    if n_buffered:
        yield np.concatenate(doc_ids), np.concatenate(counts), tokens


def _pack_pool(
    doc_ids: np.ndarray,
    counts: np.ndarray,
    tokens: np.ndarray,
    window: int,
    pad_id: int,
) -> Iterator[Columns]:
    doc_order = np.argsort(doc_ids, kind="stable")
    n_pieces = -(-counts[doc_order] // window)
    doc = np.repeat(doc_order, n_pieces)
    start = window * ranges(np.zeros_like(n_pieces), n_pieces)
    length = np.minimum(counts[doc] - start, window)
    sequence, offset = best_fit_decreasing(length, window)
    pieces = {
        "doc_id": doc_ids[doc],
        "start": start,
        "length": length,
        "offset": offset,
        "doc_tokens": counts[doc],
    }
    src_offsets = lengths_to_offsets(counts)[doc] + start

    piece_order = np.lexsort((offset, sequence))
    sequence_bounds = run_offsets(sequence[piece_order])
    batch_size = max(1, _IDS_PER_BATCH // window)
    for batch_start in range(0, len(sequence_bounds) - 1, batch_size):
        bounds = sequence_bounds[batch_start : batch_start + batch_size + 1]
        piece_idx, bounds = piece_order[bounds[0] : bounds[-1]], bounds - bounds[0]
        n_tokens = np.add.reduceat(length[piece_idx], bounds[:-1])
        padded_offsets = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), window, n_tokens)
        )
        ids = np.full(padded_offsets[-1], pad_id, "<u4")
        dst_offsets = padded_offsets[offsets_to_row_indices(bounds)] + offset[piece_idx]
        for dst, src, size in zip(
            dst_offsets.tolist(),
            src_offsets[piece_idx].tolist(),
            length[piece_idx].tolist(),
        ):
            ids[dst : dst + size] = tokens[src : src + size]
        piece_structs = pa.StructArray.from_arrays(
            [column[piece_idx] for column in pieces.values()], list(pieces)
        )
        yield {
            "n_tokens": n_tokens,
            "ids": binary_array(ids, padded_offsets),
            "pieces": list_array(piece_structs, bounds),
        }
