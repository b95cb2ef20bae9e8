"""Vectorized word splitting for batches of texts, with words stored as spans of a single byte array."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starforge.llm.arrays import (
    GOLDEN_RATIO_64,
    flat_bytes,
    read_prefix_uint64,
    mix64,
    lengths_to_offsets,
    ranges,
    row_sums,
    substrings,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Bytes allowed in words. Both exclude ASCII whitespace; the second also excludes ASCII punctuation and controls.
NOT_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
NOT_PUNCTUATION = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` to `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_BLANK, *, lower: bool = False
    ) -> "Words":
        """Split non-null texts into words. If `lower` is set, lowercase them first (ASCII A-Z only)."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = flat_bytes(
            pc.binary_join_element_wise(empty, texts, space)
        )
        content = data.tobytes() + b" " * 8
        if lower:
            content = content.lower()
        in_word = np.frombuffer(content.translate(word_bytes), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            np.frombuffer(content, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def spelled(
        self, selection: np.ndarray | slice = slice(None)
    ) -> pa.LargeBinaryArray:
        """Return the bytes of all words, or of those selected by a mask or by distinct ascending positions."""
        return substrings(self.data, self.starts[selection], self.ends[selection])

    def joined(
        self, selection: np.ndarray | slice, offsets: np.ndarray
    ) -> pa.StringArray:
        """Group the selected words into rows at `offsets` and join each row with single spaces."""
        rows = pa.LargeListArray.from_arrays(offsets, self.spelled(selection))
        return (
            pc.binary_join(rows, pa.scalar(b" ", pa.large_binary()))
            .cast(pa.binary())
            .view(pa.string())
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every sliding window of `width` words that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def fingerprints(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each selected word (all words by default)."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        hashes = (
            read_prefix_uint64(self.data, starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_indices] - 1) // 8
        indices = np.repeat(long_indices, n_tail_blocks)
        offsets = 8 * ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_hashes = mix64(
            read_prefix_uint64(
                self.data, starts[indices] + offsets, lengths[indices] - offsets
            )
            + offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_indices] += row_sums(tail_hashes, lengths_to_offsets(n_tail_blocks))
        return mix64(hashes)


def phrase_fingerprints(word_fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each position, truncating n-grams at the end of the array."""
    hashes = word_fingerprints.copy()
    for offset in range(1, min(width, len(word_fingerprints))):
        hashes[:-offset] *= GOLDEN_RATIO_64
        hashes[:-offset] += word_fingerprints[offset:]
    return mix64(hashes)
