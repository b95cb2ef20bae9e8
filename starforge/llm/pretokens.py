"""Pre-tokens: short text spans that a tokenizer encodes identically regardless of context.

A small set of pre-tokens covers most of a corpus, so looking them up is much cheaper than re-encoding them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starforge.llm.arrays import (
    GOLDEN_RATIO_64,
    flat_bytes,
    read_prefix_uint64,
    mix64,
    substrings,
)

# Keys store the pre-token's raw bytes and length, so hash collisions cannot cause false hits.
KEY_BYTES = 15
_PADDING = np.zeros(16, np.uint8)


@dataclass(frozen=True)
class PreTokens:
    """Pre-tokenized texts. Pre-token `i` is `data[edges[i]:edges[i + 1]]`.

    Text `t` consists of the pre-tokens from `offsets[t]` up to, but excluding, `offsets[t + 1]`.
    """

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, cut: bool = True) -> "PreTokens":
        """Split non-null texts into pre-tokens. If `cut` is False, each non-empty text is a single pre-token."""
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if cut:
            is_boundary[1:-1] = _find_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            np.concatenate([data, _PADDING]),
            boundaries,
            np.searchsorted(boundaries, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.edges) - 1

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's low and high halves. Pre-tokens over `KEY_BYTES` get a key that is never stored."""
        starts = self.edges[:-1]
        lengths = np.diff(self.edges)
        high = np.minimum(lengths, KEY_BYTES + 1).view(np.uint64) << np.uint64(56)
        long_idx = np.flatnonzero(lengths > 8)
        high[long_idx] |= read_prefix_uint64(
            self.data,
            starts[long_idx] + 8,
            np.minimum(lengths[long_idx], KEY_BYTES) - 8,
        )
        return read_prefix_uint64(self.data, starts, lengths), high

    def distinct(self, positions: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Dictionary-encode the pre-tokens at ascending `positions`, returning (distinct values, indices)."""
        encoded = substrings(
            self.data, self.edges[positions], self.edges[positions + 1]
        ).dictionary_encode()
        return encoded.dictionary.view(pa.large_string()), encoded.indices.to_numpy()


def _find_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all bytes but the last, marking those that end a pre-token.

    A boundary occurs where a space or newline follows a character known not to be whitespace, or where a period
    or comma follows an ASCII letter. In UTF-8, non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    """
    before, after = data[:-1], data[1:]
    non_space = (before > 0x20) & (before < 0x7F)
    non_space[1:] |= before[:-1] > 0xC2
    non_space[2:] |= (before[:-2] == 0xE0) | (before[:-2] > 0xE3)
    is_letter = (before | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    return non_space & ((after == ord(" ")) | (after == ord("\n"))) | is_letter & (
        (after == ord(".")) | (after == ord(","))
    )


class PreTokenTable:
    """An open-addressing hash table mapping pre-tokens to integers below 2**31, using 20 bytes per slot."""

    MISSING = -1

    def __init__(self, slot_bits: int):
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, 2), np.uint64)
        self._values = np.full(1 << slot_bits, self.MISSING, np.int32)
        self.capacity = (1 << slot_bits) * 2 // 3
        self.size = 0

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (mix64(high * GOLDEN_RATIO_64 + low) >> self._shift).view(np.int64)

    def get(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `MISSING` if it is absent."""
        slots = self._first_slots(low, high)
        values, is_collision = self._probe(slots, low, high)
        pending = np.flatnonzero(is_collision)
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) % len(self._values)
            values[pending], is_collision = self._probe(
                slots, low[pending], high[pending]
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def _probe(
        self, slots: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at `slots` and a mask of the slots occupied by a different key."""
        keys = self._keys.take(slots, axis=0)
        values = self._values.take(slots)
        return values, ((keys[:, 0] != low) | (keys[:, 1] != high)) & (
            values != self.MISSING
        )

    def put(self, pretokens: pa.Array, values: np.ndarray) -> None:
        """Insert pre-tokens up to capacity, skipping any over `KEY_BYTES`. They must be distinct and not yet stored."""
        low, high = PreTokens.of(pretokens, cut=False).keys()
        pending = np.flatnonzero(high >> np.uint64(56) <= KEY_BYTES)[
            : self.capacity - self.size
        ]
        self.size += len(pending)
        slots = self._first_slots(low[pending], high[pending])
        while len(pending):
            free_idx = np.flatnonzero(self._values[slots] == self.MISSING)
            insert_idx = free_idx[np.unique(slots[free_idx], return_index=True)[1]]
            self._keys[slots[insert_idx]] = np.column_stack(
                [low[pending[insert_idx]], high[pending[insert_idx]]]
            )
            self._values[slots[insert_idx]] = values[pending[insert_idx]]
            pending = np.delete(pending, insert_idx)
            slots = (np.delete(slots, insert_idx) + 1) % len(self._values)

    def clear(self) -> None:
        self._values.fill(self.MISSING)
        self.size = 0
