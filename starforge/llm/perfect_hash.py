"""A minimal perfect hash function using cascaded bit arrays (Limasset et al., 2017), at about three bits per key."""

from dataclasses import dataclass

import numpy as np

from starforge.llm.arrays import mix64

_BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for column in keys.T:
        hashes = mix64(mix64(hashes) ^ column)
    return (hashes % np.uint64(width)).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps `size` distinct keys, each a row of uint64 values, to unique slots from 0 to `size - 1`.

    At each level, a bit is set if exactly one remaining key hashes to it; colliding keys move to the next
    level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    size: int
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, remaining = [], keys
        while len(remaining):
            if len(levels) == 128:
                raise ValueError("The keys are not distinct")
            width = _BITS_PER_KEY * len(remaining)
            positions = _hash_positions(remaining, len(levels), width)
            levels.append(np.bincount(positions, minlength=width) == 1)
            remaining = remaining[~levels[-1][positions]]
        return cls(
            len(keys),
            np.packbits(np.concatenate([np.zeros(0, bool), *levels])).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. Keys not seen at build time map to -1 or to another key's slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits)
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level = level_offset = n_assigned = 0
        while n_assigned < self.size:
            width = _BITS_PER_KEY * (self.size - n_assigned)
            positions = level_offset + _hash_positions(keys[pending], level, width)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]] - 1
            pending = pending[~found]
            level = level + 1
            level_offset = level_offset + width
            n_assigned = int(ranks[level_offset - 1])
        return slots
