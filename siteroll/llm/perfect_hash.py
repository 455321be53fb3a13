"""Minimal perfect hashing using the hash-and-displace algorithm.

Keys are hashed into buckets of two keys on average. Each bucket has a *pilot*: a hash seed that
maps its keys to free slots or, if negative, the bitwise complement of its only key's slot. ``n``
keys fill exactly ``n`` slots, and a lookup reads one pilot regardless of ``n``.
"""

from itertools import count

import numpy as np

from siteroll.llm.words import mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // 2 + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (mix64(keys) % np.uint64(bucket_count(key_count))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys collide with known keys."""
    hashed = mix64(keys ^ mix64(pilots.astype(np.uint64))) % np.uint64(key_count)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct 64-bit keys.

    The largest buckets are placed first, while most slots are still free.
    """
    if len(np.unique(keys)) < len(keys):
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = compute_buckets(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        candidate_pilots = count()
        while len(pending):
            pilots[pending] = next(candidate_pilots)
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], len(keys))
            is_first_in_slot = np.zeros(slots.shape, bool)
            is_first_in_slot.flat[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_in_slot & ~occupied[slots]).all(axis=1)
            occupied[slots[placed]] = True
            pending = pending[~placed]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
