"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger)."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import hash_strings, lengths_to_offsets, mix64

_KEYS_PER_BUCKET = 2
_SEEDS_PER_ATTEMPT = 64


class PerfectHash:
    """Looks up byte strings among ``n`` distinct keys with a single probe into a table of exactly ``n`` slots.

    Keys are hashed into small buckets. In descending order of size, each bucket is assigned a seed that maps its
    keys to free slots. A single-key bucket stores its slot directly, encoded as a negative seed.
    """

    def __init__(self, keys: pa.LargeBinaryArray):
        hashes = hash_strings(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs keys, and no key twice")
        self._keys = keys
        self._seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        self._choose_seeds(hashes)
        self._key_in_slot = np.argsort(self.slots(hashes))

    def find(self, strings: pa.LargeBinaryArray) -> np.ndarray:
        """Return the index of each string in the keys, or -1 if it is not found."""
        positions = self._key_in_slot[self.slots(hash_strings(strings))]
        return np.where(pc.equal(self._keys.take(positions), strings), positions, -1)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each hash. The mapping is collision-free for the keys' hashes."""
        seeds = self._seeds[hashes % len(self._seeds)]
        return np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64)) % len(self._keys)).astype(
            np.int64
        )

    def _choose_seeds(self, hashes: np.ndarray) -> None:
        buckets = (hashes % len(self._seeds)).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=len(self._seeds))
        hashes_by_bucket = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(bucket_sizes)
        is_free = np.ones(len(hashes), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            bucket_hashes = hashes_by_bucket[offsets[bucket] : offsets[bucket + 1]]
            for first_seed in itertools.count(0, _SEEDS_PER_ATTEMPT):
                slots = np.sort(
                    self._displaced(
                        bucket_hashes,
                        first_seed + np.arange(_SEEDS_PER_ATTEMPT)[:, None],
                    )
                )
                is_collision_free = is_free[slots].all(axis=1) & (
                    slots[:, 1:] != slots[:, :-1]
                ).all(axis=1)
                if is_collision_free.any():
                    self._seeds[bucket] = first_seed + is_collision_free.argmax()
                    is_free[slots[is_collision_free.argmax()]] = False
                    break
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(is_free)
