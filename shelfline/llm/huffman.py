"""Length-limited canonical Huffman coding, vectorised with NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from shelfline.llm.arrays import lengths_to_offsets

# A code must fit in a 32-bit window starting at the byte that contains its first bit.
MAX_SUPPORTED_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_length`` bits. Unused symbols get length 0.

    Uses package-merge (Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes", 1990).
    """
    used_symbols = np.flatnonzero(counts)
    if (
        not 0 < max_length <= MAX_SUPPORTED_CODE_BITS
        or len(used_symbols) > 1 << max_length
    ):
        raise ValueError(
            f"{len(used_symbols)} symbols cannot have codes of at most {max_length} bits"
        )
    sorted_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights, levels = counts[:0], []
    for _ in range(max_length):
        weights = np.concatenate(
            [counts[sorted_symbols], weights[:-1:2] + weights[1::2]]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_symbols))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[sorted_symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalCode:
    """Canonical Huffman code. Codes are assigned in (length, symbol) order, so the lengths fully define them."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths = np.asarray(lengths, np.uint8)
        self._width = int(self.lengths.max(initial=1))
        used_symbols = np.flatnonzero(self.lengths)
        self._symbols = used_symbols[
            np.argsort(self.lengths[used_symbols], kind="stable")
        ]
        self._table_entries = 1 << (
            self._width - self.lengths[self._symbols].astype(np.int64)
        )
        self._left_aligned = np.zeros(len(self.lengths), np.uint64)
        self._left_aligned[self._symbols] = lengths_to_offsets(self._table_entries)[
            :-1
        ].astype(np.uint64) << (64 - self._width)

    def encode(
        self, symbols: np.ndarray, block_length: int
    ) -> tuple[bytes, np.ndarray]:
        """Return the packed bitstream (MSB first) and the bit offset of every ``block_length``-th symbol."""
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        offsets = lengths_to_offsets(lengths)
        starts, total_bits = offsets[:-1], offsets[-1]
        # Codes starting in the same 32-bit word are summed in 64 bits; the low half carries over to the next word.
        shifted = self._left_aligned[symbols] >> (starts & 31).view(np.uint64)
        sums = np.add.reduceat(
            shifted, np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        )
        words = np.append(sums >> 32, np.uint64(0))
        words[1:] |= sums & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (total_bits + 7) // 8],
            starts[::block_length],
        )

    def decode(
        self, bitstream: bytes, bit_offsets: Sequence[int], block_length: int
    ) -> np.ndarray:
        """Decode a row of ``block_length`` symbols per bit offset. Symbols past the end of ``bitstream`` are undefined.

        Blocks are independent, so decoding is vectorised across them, with one table lookup per symbol.
        """
        padded = bitstream + bytes(4 * block_length + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = np.array(bit_offsets, np.int64)
        blocks = np.empty((block_length, len(positions)), np.uint32)
        for symbols in blocks:
            lookahead = windows[positions >> 3] << (positions & 7).astype(np.uint32)
            symbols[:] = self._table[lookahead >> (32 - self._width)]
            positions += self.lengths[symbols]
        return blocks.T

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each ``_width``-bit pattern to the symbol whose code is its prefix."""
        return np.repeat(self._symbols.astype(np.uint32), self._table_entries)
