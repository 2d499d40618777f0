"""MinHash signatures for every subsequence of a given length, computed without enumerating the subsequences.

In the Cartesian tree of a text's hashes, each node is the minimum of its subtree's range. That range is a compact
window: all of its subsequences that contain the node share this MinHash. Only windows long enough to hold a passage
are needed, about two per passage length (Peng, Wang and Deng, "Near-duplicate sequence search at scale for large
language model memorization evaluation", 2023).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain

import numpy as np
import xxhash

from shelfline.llm.arrays import lengths_to_offsets, splitmix64

# An odd multiplier that permutes 32-bit positions, and the modular inverse that restores them.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)


def hash_shingles(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``width`` words after ASCII lowercasing. Return the hashes and each text's offset."""
    words = [text.lower().split() for text in texts]
    word_counts = np.array([*map(len, words)], np.int64)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain(*words, [b""] * width)), np.uint64
    )
    shingles = reduce(
        lambda acc, i: splitmix64(acc) + hashes[i : i - width],
        range(1, width),
        hashes[:-width],
    )
    words_remaining = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        word_counts.sum()
    )
    return shingles[words_remaining >= width], lengths_to_offsets(
        np.maximum(word_counts - width + 1, 0)
    )


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (start, argmin, end) for the Cartesian tree nodes that span at least ``length``, in text order.

    Each text has its own tree, and all trees are built together, level by level. Hashes are compared by their upper
    32 bits. Ties are broken by permuted position, which keeps the tree shallow for repetitive text.
    """
    text_starts = np.repeat(offsets[:-1], np.diff(offsets))
    positions = (np.arange(len(hashes)) - text_starts).astype(np.uint32)
    keys = np.append(
        hashes >> 32 << 32 | positions * np.uint32(_PERMUTATION_MULTIPLIER),
        np.uint64(0),
    )
    ranges = np.column_stack([offsets[:-1], offsets[1:]])
    nodes = [np.empty((0, 3), np.int64)]
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= length]):
        starts, ends = ranges.T
        min_keys = np.minimum.reduceat(keys[: ends[-1] + 1], ranges.ravel())[::2]
        min_positions = text_starts[starts] + min_keys.astype(np.uint32) * np.uint32(
            _INVERSE_MULTIPLIER
        )
        nodes.append(np.column_stack([starts, min_positions, ends]))
        ranges = np.column_stack(
            [starts, min_positions, min_positions + 1, ends]
        ).reshape(-1, 2)
    windows = np.concatenate(nodes)
    return tuple(windows[np.argsort(windows[:, 1])].T)


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, length: int, seeds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (signature, start, count) for each run of subsequences with the same MinHash values for all ``seeds``.

    The start positions of a compact window's subsequences form an interval. Intersecting these intervals across
    hash functions gives the runs in which no MinHash changes.
    """
    salts = splitmix64(np.array(seeds, np.uint64) + 1)
    windows = [
        compact_windows(splitmix64(shingles ^ salt), offsets, length) for salt in salts
    ]
    starts_per_seed = [
        np.maximum(starts, min_positions - length + 1)
        for starts, min_positions, _ in windows
    ]
    run_starts = np.sort(np.concatenate(starts_per_seed))
    run_starts = run_starts[np.diff(run_starts, prepend=-1) > 0]
    signature = np.full(len(run_starts), salts[0])
    run_ends = run_starts + length
    for interval_starts, (_, min_positions, ends) in zip(starts_per_seed, windows):
        window_indices = np.searchsorted(interval_starts, run_starts, side="right") - 1
        signature = splitmix64(signature + shingles[min_positions[window_indices]])
        run_ends = np.minimum(
            run_ends, np.minimum(min_positions, ends - length)[window_indices]
        )
    return signature.view(np.int64), run_starts, run_ends - run_starts + 1


def hash_subsequences(
    shingles: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the subsequence of ``length`` shingles at each position in ``starts``."""
    hashes = (
        xxhash.xxh3_64_intdigest(shingles[start : start + length])
        for start in starts.tolist()
    )
    return np.fromiter(hashes, np.uint64).view(np.int64)
