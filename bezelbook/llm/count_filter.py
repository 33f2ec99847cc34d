"""Log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up
to that one. A lookup probes the levels in ascending order until the first miss. The error is
one-sided: a level is never underestimated, and the probability of an overestimate decays
geometrically with its size.

The filter is partitioned by key range into blocks that are built independently. All bits of an
entry fall in a single 64-bit word, so each probe costs one memory access.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np

from bezelbook.llm.words import HASH_MULTIPLIER, assign_buckets, mix64

_BITS_SET_PER_ENTRY = 5


@dataclass(frozen=True)
class CountFilterConfig:
    """`base` is the ratio between levels. 12 bits per entry gives a 1% false positive rate."""

    base: float = 1.5
    bits_per_entry: int = 12

    def __post_init__(self):
        if self.base <= 1 or self.bits_per_entry < 8:
            raise ValueError("base must exceed 1, and an entry needs at least 8 bits")

    @cached_property
    def floors(self) -> np.ndarray:
        """Minimum count for each level, starting at level 0."""
        floors = [0, 1]
        while floors[-1] < 2**53:
            floors.append(max(ceil(floors[-1] * self.base), floors[-1] + 1))
        return np.array(floors)

    def build_block(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a block of 64-bit words sized to fit the given distinct keys."""
        levels = self.floors.searchsorted(counts, side="right") - 1
        words = np.zeros(int(levels.sum()) * self.bits_per_entry // 64 + 1, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            word_indices, masks = _hash_to_bit_masks(keys, level, np.uint64(len(words)))
            np.bitwise_or.at(words, word_indices, masks)
        return words

    def read_counts(
        self, words: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Estimate each count as its level's midpoint. Block `i` is `offsets[i]:offsets[i + 1]`."""
        block_ids = assign_buckets(keys, len(offsets) - 1)
        starts = offsets[block_ids]
        sizes = np.diff(offsets).astype(np.uint64)[block_ids]
        levels = np.zeros(len(keys), np.int64)
        active = np.arange(len(keys))
        for level in range(1, len(self.floors) - 1):
            word_indices, masks = _hash_to_bit_masks(keys[active], level, sizes[active])
            active = active[words[starts[active] + word_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return (self.floors[levels] + self.floors[levels + 1] - 1) / 2


def _hash_to_bit_masks(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its block and its bit mask for the given level."""
    hashes = mix64(keys * HASH_MULTIPLIER + np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    shift = np.uint64(32)
    return ((hashes >> shift) * sizes >> shift).view(np.int64), masks
