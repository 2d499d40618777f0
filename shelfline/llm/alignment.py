"""Candidate verification: find the passages of one text that are near-duplicates of a passage in another."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import xxhash

from shelfline.llm.arrays import lengths_to_offsets, concat_ranges

Span = tuple[int, int]
# Tests spans by their first and last positions. Must be monotonic: if true for a span, true for any enclosing span.
SpanPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Caps the memory usage of a ``CandidateBatch``. Overlaps that are not cached are screened again.
_MAX_CACHED_OVERLAPS = 100_000


class ShingleIndex:
    """The shingle hashes of a text, indexed for lookup by value."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.whole = hashes, (0, len(hashes))
        self._order = hashes.argsort()
        self._sorted = hashes[self._order]
        self._recurs, duplicates = (
            np.zeros(len(hashes), bool),
            (self._sorted[1:] == self._sorted[:-1]).nonzero()[0],
        )
        if len(duplicates):
            self._recurs[self._order[duplicates]] = self._recurs[
                self._order[duplicates + 1]
            ] = True

    def distinct(self, span: Span) -> np.ndarray:
        values = np.sort(self.hashes[slice(*span)])
        return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

    def lacks(self, values: np.ndarray) -> np.ndarray:
        return (
            self._sorted.take(self._sorted.searchsorted(values), mode="clip") != values
        )

    def in_step_with(
        self, source: ShingleIndex, span: Span
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return shared shingle positions in both texts, or None if reordered or any shingle in range repeats."""
        values = self.hashes[slice(*span)]
        ranks = source._sorted.searchsorted(values)
        text_pos = (source._sorted.take(ranks, mode="clip") == values).nonzero()[0]
        source_pos = source._order[ranks[text_pos]]
        has_repeats = (
            self._recurs[slice(*span)].any()
            or source._recurs[source_pos[0] : source_pos[-1] + 1].any()
        )
        return (
            None
            if has_repeats or (source_pos[1:] < source_pos[:-1]).any()
            else (span[0] + text_pos, source_pos)
        )

    def places_of(self, values: np.ndarray) -> np.ndarray:
        left = self._sorted.searchsorted(values)
        right = self._sorted.searchsorted(values, "right")
        return np.sort(self._order[concat_ranges(left, right - left)])

    def nearest(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the occurrence of each value closest to its entry in ``positions``. All ``values`` must be present."""
        left = self._sorted.searchsorted(values)
        right = self._sorted.searchsorted(values, "right")
        if (right - left == 1).all():
            return self._order[left]
        matches = self._order[concat_ranges(left, right - left)]
        size = len(self.hashes)
        distances = np.abs(matches - np.repeat(positions, right - left))
        return (
            np.minimum.reduceat(
                distances * size + matches, lengths_to_offsets(right - left)[:-1]
            )
            % size
        )

    def spans_rich_in(
        self, values: np.ndarray, span: Span, length: int, min_density: float
    ) -> list[Span]:
        """Apply ``find_dense_spans`` to the positions in ``span`` that match one of the sorted ``values``."""
        span_hashes = self.hashes[slice(*span)]
        hits = (
            values.take(values.searchsorted(span_hashes), mode="clip") == span_hashes
        ).nonzero()[0]
        return find_dense_spans(span[0] + hits, length, min_density)

    def fewest_distinct(self, mask: np.ndarray, length: int) -> int:
        """Return the minimum count of distinct shingles selected by ``mask`` in any window of ``length`` shingles."""
        positions = mask.nonzero()[0]
        positions = positions[self.hashes[positions].argsort(kind="stable")]
        values = self.hashes[positions]
        previous = np.full(len(positions), -1)
        previous[1:] = np.where(values[1:] == values[:-1], positions[:-1], -1)
        # A shingle is counted in the windows that contain it but not its previous occurrence.
        bounds = np.maximum(positions - length, previous) + 1, positions + 1
        added, removed = (
            np.bincount(bound, minlength=len(mask) + 1) for bound in bounds
        )
        return int((added - removed).cumsum()[: len(mask) - length + 1].min())


class CandidateBatch:
    """A batch of texts screened against a source in one pass. Each text starts at its entry in ``offsets``.

    The offsets must leave more than ``length`` positions between texts, so that no span crosses a text boundary.
    """

    def __init__(
        self,
        texts: Sequence[ShingleIndex],
        offsets: np.ndarray,
        length: int,
        threshold: float,
    ):
        sizes = [len(text.hashes) for text in texts]
        self._length, self._threshold = length, threshold
        self._values, self._codes = np.unique(
            np.concatenate([text.hashes for text in texts]), return_inverse=True
        )
        self._starts = lengths_to_offsets(sizes)
        self._places = concat_ranges(offsets, sizes)
        self._owners = np.arange(len(texts)).repeat(sizes)
        self._recurring_before = lengths_to_offsets(
            np.concatenate([text._recurs for text in texts])
        )
        self._fruitless: set[bytes] = set()

    def worth_aligning(
        self, source: np.ndarray, first_text: int, predicate: SpanPredicate
    ) -> list[int]:
        """Return the indices of the texts to align with ``source``, starting at ``first_text``.

        A text is pruned only if no span from ``find_similar_spans`` could satisfy ``predicate``; false positives may
        remain. Across calls, ``first_text`` must not decrease and ``predicate`` must not accept a span it once rejected.
        """
        codes = self._values.searchsorted(source)
        matched = (self._values.take(codes, mode="clip") == source).nonzero()[0]
        # Cache rejected overlaps: many sources share only the same boilerplate line with these texts.
        if (
            overlap_digest := xxhash.xxh3_128_digest(codes[matched])
        ) in self._fruitless:
            return []
        pos_by_code = np.full(len(self._values), -1)
        pos_by_code[codes[matched]] = matched
        hits = (
            self._starts[first_text]
            + (pos_by_code >= 0)[self._codes[self._starts[first_text] :]].nonzero()[0]
        )
        text_pos = self._places[hits]
        firsts, lasts = longest_dense_spans(
            text_pos, text_pos, self._length, self._threshold
        )
        has_dense_span = self._has_one_of(
            hits[firsts[predicate(text_pos[firsts], text_pos[lasts])]]
        )
        if not has_dense_span.any() and len(self._fruitless) < _MAX_CACHED_OVERLAPS:
            self._fruitless.add(overlap_digest)
        if has_dense_span.sum() <= 1:
            return has_dense_span.nonzero()[0].tolist()

        span_ends = np.full(len(hits), -1)
        span_ends[firsts] = lasts
        hits = hits[
            (np.maximum.accumulate(span_ends) >= np.arange(len(hits)))
            & has_dense_span[self._owners[hits]]
        ]
        text_pos = self._places[hits]
        source_pos = pos_by_code[self._codes[hits]]
        is_irregular = self._out_of_step(hits, source_pos, ShingleIndex(source))
        # For the remaining texts, positions alone determine similarity. Offset the source per text to keep them apart.
        mask = ~is_irregular[self._owners[hits]]
        hits, text_pos, source_pos = (
            hits[mask],
            text_pos[mask],
            (source_pos + self._owners[hits] * len(source))[mask],
        )
        firsts, lasts = longest_dense_spans(
            text_pos, source_pos, self._length, _jaccard_to_dice(self._threshold)
        )
        is_similar = self._has_one_of(
            hits[firsts[predicate(text_pos[firsts], text_pos[lasts])]]
        )
        return (is_irregular | is_similar).nonzero()[0].tolist()

    def _has_one_of(self, hits: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self._starts) - 1, bool)
        mask[self._owners[hits]] = True
        return mask

    def _out_of_step(
        self, hits: np.ndarray, source_pos: np.ndarray, source: ShingleIndex
    ) -> np.ndarray:
        """Flag the texts whose ``hits`` are out of order in the source or span a repeated shingle."""
        text_repeats = self._recurring_before
        source_repeats = lengths_to_offsets(source._recurs)
        text_ids = self._owners[hits]
        breaks = (source_pos[1:] < source_pos[:-1]) | (
            text_repeats[hits[1:] + 1] > text_repeats[hits[:-1]]
        )
        breaks |= source_repeats[source_pos[1:] + 1] > source_repeats[source_pos[:-1]]
        return self._has_one_of(hits[1:][breaks & (text_ids[1:] == text_ids[:-1])])


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return (start, end) for each run of true values in ``mask``."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)


def find_dense_spans(hits: np.ndarray, length: int, min_density: float) -> list[Span]:
    """Return a few long spans covering every span of at least ``length`` whose hit density reaches ``min_density``.

    ``hits`` must be sorted. A span starts and ends with a hit, and never crosses a gap of ``length`` or more.
    """
    return [
        (int(hits[first]), int(hits[last]) + 1)
        for first, last in _covering_dense_spans(hits, hits, length, min_density)
    ]


def longest_dense_spans(
    text_pos: np.ndarray, source_pos: np.ndarray, length: int, min_density: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hits that start a dense span and, for each, the last hit of its longest span.

    Each hit has a position in both texts, and ``min_density`` is relative to the mean of the two span lengths.
    """
    # The span from hit i to hit j is dense enough if the score drops by at most the contribution of one hit.
    gaps = (
        np.maximum(text_pos[1:] - text_pos[:-1], source_pos[1:] - source_pos[:-1])
        > length
    )
    scores = (
        np.arange(len(text_pos))
        - min_density / 2 * (text_pos + source_pos)
        - len(text_pos) * lengths_to_offsets(gaps)
    )
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    lasts = (-suffix_max).searchsorted(
        1 - min_density - scores + 1e-6, side="right"
    ) - 1
    firsts = (
        np.minimum(text_pos[lasts] - text_pos, source_pos[lasts] - source_pos)
        >= length - 1
    ).nonzero()[0]
    return firsts, lasts[firsts]


def _covering_dense_spans(
    text_pos: np.ndarray, source_pos: np.ndarray, length: int, min_density: float
) -> Iterator[tuple[int, int]]:
    """Yield the first and last hit indices of a small subset of ``longest_dense_spans`` that covers them all."""
    if len(text_pos) < min_density * length:
        return
    sizes = int(text_pos[-1] - text_pos[0]) + 1, int(source_pos[-1] - source_pos[0]) + 1
    if min(sizes) < length:
        return
    if max(sizes) - len(text_pos) < length and len(text_pos) >= min_density / 2 * sum(
        sizes
    ):
        yield 0, len(text_pos) - 1
        return
    firsts, lasts = longest_dense_spans(text_pos, source_pos, length, min_density)
    starts = text_pos[firsts]
    max_ends = np.maximum.accumulate(text_pos[lasts] + 1)
    covered_end = -1
    while (first_uncovered := max_ends.searchsorted(covered_end, side="right")) < len(
        max_ends
    ):
        last_candidate = max(
            starts.searchsorted(covered_end, side="right") - 1, first_uncovered
        )
        covered_end = max_ends[last_candidate]
        selected = max_ends.searchsorted(covered_end)
        yield int(firsts[selected]), int(lasts[selected])


def spans_to_mask(spans: Iterable[Span], size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at the positions covered by ``spans``."""
    mask = np.zeros(size, bool)
    for start, end in spans:
        mask[start:end] = True
    return mask


def find_similar_spans(
    text: ShingleIndex,
    source: ShingleIndex,
    length: int,
    threshold: float,
    target_mask: np.ndarray | bool = True,
) -> Iterator[tuple[Span, Span, float]]:
    """Yield span pairs of at least ``length`` shingles each whose Jaccard similarity reaches ``threshold``.

    The spans cover every run of that length that ``text`` copies exactly from ``source``. The search stops
    once they cover the shingles of ``text`` selected by ``target_mask``.
    """
    if len(source.hashes) < length:
        return
    is_missing = source.lacks(text.hashes)
    candidate_spans = find_dense_spans((~is_missing).nonzero()[0], length, threshold)
    if not candidate_spans:
        return
    is_candidate = spans_to_mask(candidate_spans, len(text.hashes))
    if not (is_pending := is_candidate & target_mask).any():
        return
    dice_threshold = _jaccard_to_dice(threshold)
    for start, end in find_true_runs(is_candidate).tolist():
        if is_pending[start:end].any() and (
            positions := text.in_step_with(source, (start, end))
        ):
            for first, last in _covering_dense_spans(
                *positions, length, dice_threshold
            ):
                (a, b), (c, d) = (
                    (int(side[first]), int(side[last]) + 1) for side in positions
                )
                num_shared = last - first + 1
                yield (a, b), (c, d), num_shared / (b - a + d - c - num_shared)
            is_pending[start:end] = False
    if not is_pending.any() or _cannot_reach_threshold(
        text, source, is_missing, length, threshold
    ):
        return
    matches = chain(
        _refine_spans(text, source, is_pending, length, threshold, dice_threshold),
        _refine_spans(text, source, is_pending, length, threshold, threshold),
        _spans_between_edits(text, source, is_pending, length, threshold),
        _refine_spans(text, source, is_pending, length, threshold, 1),
    )
    for text_span, source_span, similarity in matches:
        yield text_span, source_span, similarity
        is_pending[slice(*text_span)] = False
        if not is_pending.any():
            return


def _jaccard_to_dice(threshold: float) -> float:
    """Convert a Jaccard threshold to the equivalent Dice coefficient (intersection over mean set size)."""
    return 2 * threshold / (1 + threshold)


def _cannot_reach_threshold(
    text: ShingleIndex,
    source: ShingleIndex,
    is_missing: np.ndarray,
    length: int,
    threshold: float,
) -> bool:
    """Check whether an upper bound on the Jaccard similarity of any span pair is below ``threshold``.

    This avoids an all-pairs comparison of the repeats when both texts repeat a line.
    """
    num_shared = len(np.unique(text.hashes[~is_missing]))
    min_differing = text.fewest_distinct(is_missing, length) + source.fewest_distinct(
        text.lacks(source.hashes), length
    )
    return num_shared / (num_shared + min_differing) < threshold


def _refine_spans(
    text: ShingleIndex,
    source: ShingleIndex,
    is_pending: np.ndarray,
    length: int,
    threshold: float,
    min_density: float,
) -> Iterator[tuple[Span, Span, float]]:
    """Alternately narrow each side to spans with ``min_density`` of shared shingles until they reach ``threshold``."""
    stack, seen = [(text.whole, source.whole)], set()
    while stack:
        text_bounds, source_bounds = stack.pop()
        for text_span in text.spans_rich_in(
            source.distinct(source_bounds), text_bounds, length, min_density
        ):
            if not is_pending[slice(*text_span)].any():
                continue
            shingles = text.distinct(text_span)
            candidates = source.spans_rich_in(
                shingles, source_bounds, length, min_density
            )
            scored = (
                (candidate, _jaccard(shingles, source.distinct(candidate)))
                for candidate in candidates
            )
            if match := next(
                (match for match in scored if match[1] >= threshold), None
            ):
                yield text_span, *match
            else:
                stack += [
                    (text_span, candidate)
                    for candidate in candidates
                    if (text_span, candidate) not in seen
                ]
                seen.update((text_span, candidate) for candidate in candidates)


def _spans_between_edits(
    text: ShingleIndex,
    source: ShingleIndex,
    is_pending: np.ndarray,
    length: int,
    threshold: float,
) -> Iterator[tuple[Span, Span, float]]:
    """From the start of each run of shared shingles, yield the longest similar span that ends with such a run.

    This finds the lightly edited parts of a copy that is too heavily edited to match as a whole.
    """
    is_shared = ~source.lacks(text.hashes)
    source_is_shared = ~text.lacks(source.hashes)
    text_cumsum = lengths_to_offsets(is_shared)
    source_cumsum = lengths_to_offsets(source_is_shared)
    run_starts, run_ends = find_true_runs(is_shared).T
    for start in run_starts.tolist():
        if not is_pending[start:].any():
            return
        ends = run_ends[
            run_ends >= start + max(length, is_pending[start:].argmax() + 1)
        ]
        ends = ends[
            text_cumsum[ends] - text_cumsum[start] >= threshold * (ends - start) - 1e-6
        ]
        if not len(ends):
            continue
        source_starts = source.places_of(text.hashes[start : start + 1])
        # Keep only the first occurrence of the shingle in each source run.
        source_starts = source_starts[
            np.diff(source_starts - source_cumsum[source_starts], prepend=-1) > 0
        ]
        for source_start in source_starts.tolist():
            source_ends = (
                source.nearest(text.hashes[ends - 1], ends - 1 - start + source_start)
                + 1
            )
            num_shared = np.minimum(
                text_cumsum[ends] - text_cumsum[start],
                source_cumsum[source_ends] - source_cumsum[source_start],
            )
            union_size = ends - start + source_ends - source_start - num_shared
            is_candidate = (source_ends - source_start >= length) & (
                num_shared >= threshold * union_size - 1e-6
            )
            for end, source_end in zip(
                ends[is_candidate][::-1].tolist(),
                source_ends[is_candidate][::-1].tolist(),
            ):
                if not is_pending[start:end].any():
                    break
                text_span = (start, end)
                source_span = (source_start, source_end)
                if (
                    similarity := _jaccard(
                        text.distinct(text_span), source.distinct(source_span)
                    )
                ) >= threshold:
                    yield text_span, source_span, similarity


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two sorted arrays of distinct values."""
    num_shared = int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
    return num_shared / (len(left) + len(right) - num_shared)
