"""A static approximate membership filter for 64-bit keys, based on Graf and Lemire, "Binary Fuse Filters" (2022).

Each key hashes to three slots in consecutive segments of a byte table, which is filled so that they XOR to the key's
fingerprint. The filter uses about nine bits per key, with no false negatives and a false positive rate of 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from moodmill.llm.arrays import salt, mix64

_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    table: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `keys`, which may contain duplicates. Retry with the next seed if peeling fails."""
        keys = np.unique(keys)
        # Segment length and table capacity follow the paper's formulas for three slots per key.
        size = max(len(keys), 2)
        segment_length = 1 << min(_MAX_SEGMENT_BITS, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
        for seed in count():
            table_length = segment_length * (
                max(3, math.ceil(capacity / segment_length)) + seed // 4
            )
            slots, fingerprints = _locate(keys, seed, segment_length, table_length)
            layers = _peel(slots, table_length)
            if sum(len(layer) for layer, _ in layers) == len(keys):
                table = np.zeros(table_length, np.uint8)
                for layer, assigned_slots in reversed(layers):
                    table[assigned_slots] = fingerprints[layer] ^ np.bitwise_xor.reduce(
                        table[slots[:, layer]]
                    )
                return cls(seed, segment_length, table.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask: True if a key may be present, False if it is definitely absent."""
        table = np.frombuffer(self.table, np.uint8)
        slots, fingerprints = _locate(keys, self.seed, self.segment_length, len(table))
        return np.bitwise_xor.reduce(table[slots]) == fingerprints


def _locate(
    keys: np.ndarray, seed: int, segment_length: int, table_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash `keys` to their slot indices, with shape (3, len(keys)), and their fingerprints."""
    first_hash = mix64(keys.astype(np.uint64) + salt(seed))
    second_hash = mix64(first_hash)
    segment = (first_hash >> 8) % (table_length // segment_length - 2)
    slots = [
        (segment + n) * segment_length
        + (second_hash >> n * _MAX_SEGMENT_BITS) % segment_length
        for n in range(3)
    ]
    return np.array(slots, np.int64), first_hash.astype(np.uint8)


def _peel(slots: np.ndarray, table_length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that occupy a singleton slot. Return each layer's key indices and singleton slots."""
    key_counts = np.bincount(slots.ravel(), minlength=table_length)
    key_index_sums = np.zeros(table_length, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        layer, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((layer, singleton_slots[first_indices]))
        affected_slots = slots[:, layer].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(layer, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
