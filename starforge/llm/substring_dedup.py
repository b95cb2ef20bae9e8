"""Substring deduplication using a prefix-partitioned suffix tree (Mansour et al., 2011).

A suffix starts at every word, and the tree depth is limited to one window of words.

1. Filter out suffixes whose minimizer occurs only once, since they are guaranteed to be leaves.
2. Deduplicate within each block using a local tree, so that a block emits each window only once.
3. Extend prefixes until the suffixes sharing each prefix fit in memory.
4. Build each group's subtree from the actual words. Under a full-depth node, all suffixes but the first are duplicates.
5. Merge overlapping duplicates into maximal spans and remove them from each block.

Hashes only determine which suffixes are compared, so collisions affect performance but never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import (
    binary_array,
    binary_values,
    pack_values_by_key,
    span_coverage_mask,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    substrings,
)
from starforge.llm.blocks import (
    BLOCK_SCHEMA,
    MESSAGE_SCHEMA,
    Blocks,
    KeyCounts,
    serialize_block,
)
from starforge.llm.corpus import select_texts
from starforge.llm.suffix_tree import flag_later_occurrences
from starforge.llm.tasks import Columns, map_groups, materialize_step
from starforge.llm.words import Words, phrase_fingerprints
from starforge.operators.rows import union_all

# `position` is the suffix's word offset within its block; `length` is the byte length of its first window.
_SUFFIX_DTYPE = np.dtype([("doc_id", "<i8"), ("position", "<i4"), ("length", "<i4")])
# Approximate memory per suffix during tree construction, excluding its text.
_NODE_BYTES = 100
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string, removed array<struct<start: int, length: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    group_bytes: int = 32 << 20,
    waves: int = 3,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position in the text. Words are split on ASCII whitespace
    and compared exactly. Each output row has `n_words`, `n_removed`, the remaining words joined by single spaces
    in `text`, and the maximal removed word spans in `removed`.

    `group_bytes` is the approximate memory limit per subtree. Subtrees are built in `waves` passes, so only
    1/`waves` of the suffixes are on disk at a time. Neither setting affects the result.

    No words are removed from texts shorter than `window`. Rows that share a `doc_id` are ordered as they are read.
    """
    if window < 1:
        raise ValueError("window must be positive")
    blocks = Blocks.of(select_texts(docs), block_bytes)

    def extract_minimizers(batch: pa.RecordBatch) -> np.ndarray:
        return _compute_minimizers(Words.of(batch["text"]), window)[1]

    def find_candidates(
        block_id: int, batch: pa.RecordBatch, counts: KeyCounts
    ) -> Columns:
        return _find_duplicate_candidates(block_id, batch, counts, window)

    def remove_duplicates(
        _: int, batch: pa.RecordBatch, duplicate_starts: np.ndarray
    ) -> Columns:
        return _remove_repeated_windows(batch, duplicate_starts, window)

    candidates = blocks.map_with_counts(
        extract_minimizers,
        find_candidates,
        f"{BLOCK_SCHEMA}, message binary",
        8 * block_bytes,
    )
    passages = Blocks(materialize_step(candidates, "passages"))
    groups = docs.sparkSession.sparkContext.broadcast(
        PrefixGroups.fit(passages, window, group_bytes)
    )
    duplicates = [
        materialize_step(_search_subtrees(passages, groups, wave, waves), "repeats")
        for wave in range(waves)
    ]
    duplicates.append(passages.stored.select("block", "message"))
    return blocks.map_with_messages(
        union_all(duplicates), np.int32, remove_duplicates, _RESULT_SCHEMA
    )


def _compute_minimizers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizers (minimum n-gram hashes), once per window and once per distinct n-gram position.

    Two identical windows have the same minimizer at different positions, so a window whose minimizer occurs
    only once is unique.
    """
    ngrams_per_window = max(1, window * 9 // 20)
    ngram_hashes = phrase_fingerprints(
        words.fingerprints(), window - ngrams_per_window + 1
    )
    minimizers = ngram_hashes.copy()
    starts = words.window_starts(window)
    for shift in range(1, ngrams_per_window):
        np.minimum(minimizers[:-shift], ngram_hashes[shift:], out=minimizers[:-shift])
    is_start = np.zeros(len(words), bool)
    is_start[starts] = True
    is_minimizer = is_start & (ngram_hashes == minimizers)
    for shift in range(1, ngrams_per_window):
        is_minimizer[shift:] |= is_start[:-shift] & (
            ngram_hashes[shift:] == minimizers[:-shift]
        )
    return minimizers[starts], ngram_hashes[is_minimizer]


def _find_duplicate_candidates(
    block_id: int, batch: pa.RecordBatch, counts: KeyCounts, window: int
) -> Columns:
    """Return the duplicate windows within a block and the candidate passages for cross-block deduplication."""
    words = Words.of(batch["text"])
    words = Words.of(words.joined(slice(None), words.offsets))
    minimizers, _ = _compute_minimizers(words, window)
    runs = run_offsets(minimizers)
    starts = words.window_starts(window)[
        np.repeat(counts.of(minimizers[runs[:-1]]) > 1, np.diff(runs))
    ]
    text_idx = words.text_of(starts)
    lengths = _window_bytes(words, starts, window)
    doc_ids = batch["doc_id"].to_numpy()[text_idx]
    is_duplicate = flag_later_occurrences(
        words.data, words.starts[starts], lengths, doc_ids, starts
    )

    candidate_starts = starts[~is_duplicate]
    runs = run_offsets(
        candidate_starts - np.arange(len(candidate_starts)), text_idx[~is_duplicate]
    )
    passage_starts = candidate_starts[runs[:-1]]
    word_counts = np.diff(runs) + window - 1
    texts = _extract_phrases(words, passage_starts, word_counts, window)
    passages = pa.record_batch(
        {
            "doc_id": doc_ids[~is_duplicate][runs[:-1]],
            "position": passage_starts,
            "text": texts,
        }
    )
    tree_bytes = int((lengths[~is_duplicate] + _NODE_BYTES).sum())
    return {
        **serialize_block(block_id, tree_bytes, passages),
        "message": [starts[is_duplicate].astype(np.int32).tobytes()],
    }


def _window_bytes(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    return words.ends[starts + window - 1] - words.starts[starts]


def _extract_phrases(
    words: Words, starts: np.ndarray, word_counts: np.ndarray | int, window: int
) -> pa.LargeStringArray:
    """Return the text of each word span. Spans must be sorted, and those `window` entries apart must not overlap."""
    byte_starts = words.starts[starts]
    byte_ends = words.ends[starts + word_counts - 1]
    strided_indices = [
        np.arange(offset, len(starts), window) for offset in range(window)
    ]
    texts = pa.concat_arrays(
        [
            substrings(words.data, byte_starts[idx], byte_ends[idx])
            for idx in strided_indices
        ]
    )
    return texts.take(np.argsort(np.concatenate(strided_indices))).view(
        pa.large_string()
    )


@dataclass(frozen=True)
class PrefixGroups:
    """Partitions suffixes by their shortest prefix (1, 2, 4, ... words) whose group is not `overfull`.

    Prefixes of each length are hashed into `per_length` groups. The broadcast bitmap therefore takes one bit
    per group, and at most 8 MB per prefix length.
    """

    window: int
    group_bytes: int
    per_length: int
    overfull: np.ndarray

    @classmethod
    def fit(cls, passages: Blocks, window: int, group_bytes: int) -> "PrefixGroups":
        """Estimate group sizes across prefix lengths in a single pass, and flag groups larger than `group_bytes`."""
        n_groups = min(max(1, math.ceil(2 * passages.size / group_bytes)), 1 << 26)
        lengths = _prefix_lengths(window)

        def estimate_group_sizes(_: int, batch: pa.RecordBatch) -> Iterator[Columns]:
            words = Words.of(batch["text"])
            starts = words.window_starts(window)
            fingerprints = words.fingerprints()
            suffix_bytes = _window_bytes(words, starts, window) + _NODE_BYTES
            for level, length in enumerate(lengths[:-1]):
                groups = pa.array(
                    _assign_prefix_groups(fingerprints, starts, length, level, n_groups)
                ).dictionary_encode()
                yield {
                    "group": groups.dictionary,
                    "weight": np.bincount(groups.indices.to_numpy(), suffix_bytes),
                }

        group_sizes = (
            passages.map(estimate_group_sizes, "group bigint, weight double")
            .groupBy("group")
            .sum("weight")
        )
        overfull_ids = (
            group_sizes.filter(F.col("sum(weight)") > group_bytes)
            .select("group")
            .toArrow()["group"]
            .to_numpy()
        )
        overfull = np.zeros(len(lengths) * n_groups // 8 + 1, np.uint8)
        np.bitwise_or.at(
            overfull, overfull_ids >> 3, (1 << (overfull_ids & 7)).astype(np.uint8)
        )
        return cls(window, group_bytes, n_groups, overfull)

    def of(self, words: Words, starts: np.ndarray) -> np.ndarray:
        fingerprints = words.fingerprints()
        groups = np.zeros_like(starts)
        pending = np.arange(len(starts))
        for level, length in enumerate(_prefix_lengths(self.window)):
            groups[pending] = group_ids = _assign_prefix_groups(
                fingerprints, starts[pending], length, level, self.per_length
            )
            pending = pending[self.overfull[group_ids >> 3] >> (group_ids & 7) & 1 == 1]
        return groups


def _prefix_lengths(window: int) -> list[int]:
    return [*(1 << power for power in range((window - 1).bit_length())), window]


def _assign_prefix_groups(
    fingerprints: np.ndarray, starts: np.ndarray, length: int, level: int, n_groups: int
) -> np.ndarray:
    prefix_hashes = phrase_fingerprints(fingerprints, length)[starts]
    return level * n_groups + (prefix_hashes % np.uint64(n_groups)).view(np.int64)


def _search_subtrees(
    passages: Blocks, groups: Broadcast, wave: int, waves: int
) -> DataFrame:
    """Search one wave's groups and return per-block messages with the start positions of duplicate windows."""

    def partition_suffixes(block_id: int, batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.of(batch["text"])
        window = groups.value.window
        starts = words.window_starts(window)
        group_ids = groups.value.of(words, starts)
        starts = starts[group_ids % waves == wave]
        group_ids = group_ids[group_ids % waves == wave]
        passage_idx = words.text_of(starts)
        suffixes = np.empty(len(starts), _SUFFIX_DTYPE)
        suffixes["doc_id"] = batch["doc_id"].to_numpy()[passage_idx]
        suffixes["position"] = (
            batch["position"].to_numpy()[passage_idx]
            + starts
            - words.offsets[passage_idx]
        )
        suffixes["length"] = _window_bytes(words, starts, window)

        order = np.argsort(group_ids, kind="stable")
        runs = run_offsets(group_ids[order])
        data, offsets = flat_bytes(
            _extract_phrases(words, starts, window, window).take(order)
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        yield {
            "group": group_ids[order[runs[:-1]]],
            "block": np.full(len(runs) - 1, block_id),
            "suffixes": binary_array(suffixes[order], runs),
            "texts": [
                compress(data[start:end])
                for start, end in zip(offsets[runs], offsets[runs[1:]])
            ],
        }

    def search_subtree(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        subtree = _Subtree(groups.value.group_bytes)
        for batch in batches:
            subtree.add(batch)
            if subtree.is_full:
                yield subtree.take_repeats()
        yield subtree.take_repeats()

    keyed_suffixes = passages.map(
        partition_suffixes, "group bigint, block bigint, suffixes binary, texts binary"
    )
    return map_groups(keyed_suffixes, "group", search_subtree, MESSAGE_SCHEMA)


class _Subtree:
    """Buffers a group's suffixes incrementally, since no prefix can split a hot key (a window in very many blocks)."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._text = bytearray()
        self._suffixes = np.zeros(0, _SUFFIX_DTYPE)
        self._blocks = np.zeros(0, np.int64)

    @property
    def _size(self) -> int:
        return len(self._text) + _NODE_BYTES * len(self._suffixes)

    @property
    def is_full(self) -> bool:
        return self._size > self._capacity

    def add(self, batch: pa.RecordBatch) -> None:
        suffixes, offsets = binary_values(batch["suffixes"], _SUFFIX_DTYPE)
        self._suffixes = np.concatenate([self._suffixes, suffixes])
        self._blocks = np.append(
            self._blocks, batch["block"].to_numpy()[offsets_to_row_indices(offsets)]
        )
        for text in map(
            zstandard.ZstdDecompressor().decompress, batch["texts"].to_pylist()
        ):
            self._text += text

    def take_repeats(self) -> Columns:
        """Return the positions of duplicate suffixes by block, keeping only first occurrences in the buffer."""
        self._text += bytes(8)
        data = np.frombuffer(self._text, np.uint8)
        offsets = lengths_to_offsets(self._suffixes["length"])
        sort_keys = self._suffixes["doc_id"], self._blocks, self._suffixes["position"]
        is_duplicate = flag_later_occurrences(
            data, offsets[:-1], np.diff(offsets), *sort_keys
        )
        block_ids, messages = pack_values_by_key(
            self._blocks[is_duplicate], self._suffixes["position"][is_duplicate]
        )
        self._text = bytearray(
            flat_bytes(
                substrings(
                    data, offsets[:-1][~is_duplicate], offsets[1:][~is_duplicate]
                )
            )[0]
        )
        self._suffixes, self._blocks = (
            self._suffixes[~is_duplicate],
            self._blocks[~is_duplicate],
        )
        self._capacity = max(self._capacity, 2 * self._size)
        return {"block": block_ids, "message": messages}


def _remove_repeated_windows(
    batch: pa.RecordBatch, duplicate_starts: np.ndarray, window: int
) -> Columns:
    words = Words.of(batch["text"])
    is_removed = span_coverage_mask(
        duplicate_starts, duplicate_starts + window, len(words)
    )
    removed_idx = np.flatnonzero(is_removed)
    removed_offsets = np.searchsorted(removed_idx, words.offsets)
    text_idx = words.text_of(removed_idx)
    runs = run_offsets(removed_idx - np.arange(len(removed_idx)), text_idx)
    span_starts = removed_idx[runs[:-1]]
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[text_idx[runs[:-1]]], np.diff(runs)],
        ["start", "length"],
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(removed_offsets),
        "text": words.joined(~is_removed, words.offsets - removed_offsets),
        "removed": list_array(spans, np.searchsorted(span_starts, words.offsets)),
    }
