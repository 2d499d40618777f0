"""Assign source blocks to the slots of a training mix. Each shard's assignments can be computed independently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from shelfline.llm.arrays import concat_ranges, splitmix64

# Source proportions are exact for each group of this many shards. Assignment within a group is random.
SHARDS_PER_GROUP = 64
FEISTEL_ROUNDS = 6


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    if min(weights, default=0) < 0 or total < 0:
        raise ValueError("weights and total must not be negative")
    targets = [0.0] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / Fraction(weights[i]),
    ):
        target = min(
            budget * Fraction(weights[i]) / remaining_weight,
            Fraction(max_epochs) * sizes[i],
        )
        targets[i], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - Fraction(weights[i]),
        )
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, reapplied until the result is in range (cycle walking).
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - 1
        left = values[pending] >> shift
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ splitmix64(keys[pending] ^ (right * FEISTEL_ROUNDS + round_index))
                & mask,
            )
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class MixSchedule:
    """Schedule for sampling ``wanted`` words, in blocks, from sources of ``sizes`` words over one or more epochs."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """Number of blocks to sample from each source."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the source, epoch, block and number of words used for each slot in a shard."""
        offsets, counts = self._source_counts(shard)
        order = np.random.default_rng([self.seed, 1, shard]).permutation(counts.sum())
        source = np.repeat(np.arange(len(counts)), counts)[order]
        sample_index = concat_ranges(offsets, counts)[order]
        size = self.sizes[source]
        epoch, index = np.divmod(sample_index, self._blocks(size))
        remaining_words = (
            np.minimum(size, self.wanted[source] - epoch * size)
            - index * self.block_words
        )
        # Only full blocks are permuted; a source's trailing partial block stays last in each epoch.
        block = index.copy()
        n_full_blocks = size // self.block_words
        is_full = index < n_full_blocks
        keys = splitmix64(
            splitmix64(source.astype(np.uint64) << 32 | epoch.astype(np.uint64))
            + self.seed
        )
        block[is_full] = permute(index[is_full], n_full_blocks[is_full], keys[is_full])
        return {
            "shard": np.full(len(source), shard),
            "slot": np.arange(len(source)),
            "source_number": source,
            "epoch": epoch,
            "block": block,
            "n_words": np.minimum(remaining_words, self.block_words),
        }

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all earlier shards combined and for this shard."""
        group_start = shard - shard % SHARDS_PER_GROUP
        group_end = min(group_start + SHARDS_PER_GROUP, self.shards)
        offsets, limits = (
            self.quotas * boundary // self.shards
            for boundary in (group_start, group_end)
        )
        rng = np.random.default_rng([self.seed, 0, group_start])
        counts = 0
        for current_shard in range(group_start, shard + 1):
            offsets += counts
            counts = _capped_multinomial(
                rng,
                (limits - offsets).sum() // (group_end - current_shard),
                limits - offsets,
            )
        return offsets, counts

    def _blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)


def _capped_multinomial(
    rng: np.random.Generator, n_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to and capped at ``available``, resampling any excess."""
    counts = np.zeros_like(available)
    while unfilled_slots := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(unfilled_slots, remaining / remaining.sum()), remaining
        )
    return counts
