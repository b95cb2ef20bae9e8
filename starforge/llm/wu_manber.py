"""Multi-pattern search based on Wu and Manber (1994), operating on words instead of characters."""

import numpy as np

from starforge.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, ranges, row_sums
from starforge.llm.words import Words

# The text is scanned in lanes of this many words. All lanes advance together, one vectorized operation per step.
_LANE_WORDS = 96
_MAX_TABLE_BITS = 24
_HALF_BITS = np.uint64(32)


class WuManber:
    """Matcher for patterns of `width` words, each specified by its start position in `words`.

    The shift table maps the two-word block at the end of the scan window to how far the window can advance
    without missing a match. When the shift is 0, the block's hash selects the bucket of patterns with that suffix.
    Candidates are then filtered by prefix hash and verified byte for byte.
    """

    def __init__(self, words: Words, starts: np.ndarray, width: int):
        self.width = width
        self._words = words
        self._block = min(2, width)
        table_bits = min(_MAX_TABLE_BITS, (32 * len(starts) * width).bit_length())
        self._drop = np.uint64(64 - table_bits)

        fingerprints = words.fingerprints()
        max_shift = width - self._block + 1
        self._shifts = np.full(
            1 << table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(fingerprints, starts + max_shift - 1 - shift)] = (
                shift
            )
        keys = self._bucket_keys(fingerprints, starts)
        self._patterns = np.argsort(keys)
        self._keys, self._starts = keys[self._patterns], starts[self._patterns]

    def _block_hashes(self, fingerprints: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            fingerprints[starts] * GOLDEN_RATIO_64
            + fingerprints[starts + self._block - 1]
        )

    def _slots(self, fingerprints: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(fingerprints, starts) >> self._drop

    def _bucket_keys(self, fingerprints: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_slots = self._slots(fingerprints, starts + self.width - self._block)
        return (
            suffix_slots << _HALF_BITS
            | self._block_hashes(fingerprints, starts) >> _HALF_BITS
        )

    def search(
        self, text: Words, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match that lies within a single text."""
        starts = self._scan(fingerprints)
        starts = starts[starts + self.width <= text.offsets[text.text_of(starts) + 1]]
        keys = self._bucket_keys(fingerprints, starts)
        cursors = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, side="right")
        match_starts = [starts[:0]]
        pattern_indices = [self._patterns[:0]]
        while (is_active := cursors < bucket_ends).any():
            starts = starts[is_active]
            cursors = cursors[is_active]
            bucket_ends = bucket_ends[is_active]
            matches = self._compare(text, starts, self._starts[cursors])
            match_starts.append(starts[matches])
            pattern_indices.append(self._patterns[cursors[matches]])
            cursors += 1
        return np.concatenate(match_starts), np.concatenate(pattern_indices)

    def _scan(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table can't rule out."""
        limit = len(fingerprints) - self.width + 1
        starts = np.arange(0, limit, _LANE_WORDS)
        stops = np.minimum(starts + _LANE_WORDS, limit)
        candidates = [starts[:0]]
        while len(starts):
            shifts = self._shifts[
                self._slots(fingerprints, starts + self.width - self._block)
            ]
            candidates.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            is_active = starts < stops
            starts = starts[is_active]
            stops = stops[is_active]
        return np.concatenate(candidates)

    def _compare(
        self, text: Words, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the windows whose words all match their pattern byte for byte."""
        matches = np.arange(len(starts))
        for offset in range(self.width):
            text_pos = starts[matches] + offset
            pattern_pos = pattern_starts[matches] + offset
            lengths = text.ends[text_pos] - text.starts[text_pos]
            same_len = (
                lengths
                == self._words.ends[pattern_pos] - self._words.starts[pattern_pos]
            )
            matches = matches[same_len]
            text_pos = text_pos[same_len]
            pattern_pos = pattern_pos[same_len]
            lengths = lengths[same_len]
            text_bytes = text.data[ranges(text.starts[text_pos], lengths)]
            pattern_bytes = self._words.data[
                ranges(self._words.starts[pattern_pos], lengths)
            ]
            matches = matches[
                row_sums(
                    (text_bytes != pattern_bytes).astype(np.int32),
                    lengths_to_offsets(lengths),
                )
                == 0
            ]
        return matches
