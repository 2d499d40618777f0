"""Detect unlabelled comment threads and teaser lists from their repeated sibling structure."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from shelfline.llm.html_blocks import HEADING_TAGS, Block, MarkupLabel

MIN_ENTRIES = 3
MAX_BYLINE_LENGTH = 60


def mark_threads_as_boilerplate(blocks: Sequence[Block]) -> list[Block]:
    """Return all blocks, relabelling those in a thread as boilerplate.

    A thread is a run of sibling elements that each contain a byline followed by more text. How-to steps and FAQs can
    look the same, so a run is skipped if it is in a marked article, is next to a paragraph, or contains a title.
    """
    shared_depths = [*(block.shared_ancestors for block in blocks), 0, 0]
    titles_before = [*accumulate((block.tag == "h1" for block in blocks), initial=0)]
    # Stack of open runs, outermost first: (entry depth, start index of each entry).
    runs: list[tuple[int, list[int]]] = []
    thread_deltas = [0] * len(shared_depths)
    for i in range(len(blocks) + 1):
        entry_depth = (
            shared_depths[i + 1]
            if shared_depths[i + 1] > shared_depths[i] and _is_byline(blocks[i])
            else 0
        )
        while (
            runs
            and shared_depths[i] < runs[-1][0]
            and not runs[-1][0] == entry_depth == shared_depths[i] + 1
        ):
            depth, (start, *other_starts) = runs.pop()
            is_candidate = (
                len(other_starts) + 1 >= MIN_ENTRIES
                and titles_before[start] == titles_before[i]
            )
            if is_candidate and _is_separate_section(blocks, start, i, depth):
                thread_deltas[start] += 1
                thread_deltas[i] -= 1
        if runs and runs[-1][0] == entry_depth:
            runs[-1][1].append(i)
        elif entry_depth:
            runs.append((entry_depth, [i]))
    return [
        block._replace(markup=MarkupLabel.BOILERPLATE) if thread_count else block
        for block, thread_count in zip(blocks, accumulate(thread_deltas))
    ]


def _is_byline(block: Block) -> bool:
    """Return whether the block looks like an author name, a date or a linked teaser heading."""
    if block.tag in HEADING_TAGS:
        return block.link_chars == len(block.text)
    is_label = len(block.text) <= MAX_BYLINE_LENGTH and not block.text.endswith(
        (".", "!", "?")
    )
    return is_label and block.tag not in ("dt", "td", "th")


def _is_separate_section(
    blocks: Sequence[Block], start: int, end: int, depth: int
) -> bool:
    """Check that text precedes the run and no adjacent <p> or <h1> is a sibling of its entries or their parent."""
    section_start = start - (
        start > 0 and blocks[start - 1].tag in HEADING_TAGS - {"h1"}
    )
    if not section_start or blocks[start].article:
        return False
    neighbours = [
        (blocks[section_start - 1], blocks[section_start]),
        *((block, block) for block in blocks[end : end + 1]),
    ]
    return not any(
        block.tag in ("p", "h1")
        and block.depth - 1 == boundary_block.shared_ancestors >= depth - 2
        for block, boundary_block in neighbours
    )
