"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier gives each block log-odds of being content, which become its capacity from the source or to the sink.
Blocks that are adjacent or close in the DOM are connected by smoothness edges that penalise different labels.
Max-flow then labels all blocks on a page jointly, so a one-word paragraph inside an article is kept and an
isolated sentence among menus is dropped. Pages are processed independently, so extraction needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import compress, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline, lit, pmod, xxhash64

from shelfline.llm.flow import FlowNetwork
from shelfline.llm.html_blocks import HEADING_TAGS, Block, MarkupLabel, extract_blocks
from shelfline.llm.html_threads import mark_threads_as_boilerplate

# Prior weights for ``features``: intercept, length, link density, sentence end, paragraph, heading, notice.
PRIOR_WEIGHTS = (-4.5, 0.7, -5.0, 0.5, 1.5, 1.5, -4.0)
# Legal and promotional phrases, matched only in blocks of at most MAX_NOTICE_LENGTH characters.
NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|advertisement|sponsored|uses? cookies|our newsletter|privacy policy"
)
MAX_NOTICE_LENGTH = 300
# Cap on the effective sample size in blocks, so that a single page template cannot outweigh the prior.
SAMPLE_WEIGHT = 10.0
SAMPLE_PAGES = 2000

# All in log-odds: the cap on a block's text score, positional adjustments, and edge cut costs.
MAX_TEXT_LOG_ODDS = 3.0
BOILERPLATE_LOG_ODDS = -12.0
# (outside, inside) adjustments for each method of locating the likely article.
BY_MARKUP = (-5.0, 3.5)
BY_TITLE = (-4.0, 2.5)
BY_AMOUNT = (-2.0, 1.0)
LINK_LIST_LOG_ODDS = -2.0
ADJACENT_EDGE_WEIGHT = 0.25
SIBLING_EDGE_WEIGHT = 1.0
COUSIN_EDGE_WEIGHT = 0.25


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return (page_id, url, text) per page, where text is the content blocks of the full ``html`` joined by spaces.

    ``weights`` come from ``fit_block_classifier``. Null, empty or all-boilerplate HTML yields empty text. Malformed
    markup is parsed leniently. Rows are processed independently of id and url. Empty input yields empty output.
    """

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "", weights) for html in html_batch], pa.string()
        )

    return pages.select("page_id", "url", extract_text("html").alias("text"))


def fit_block_classifier(
    pages: DataFrame, sample_size: int = SAMPLE_PAGES
) -> list[float]:
    """Fit a logistic regression on blocks from about ``sample_size`` random pages, using their markup as labels.

    Patterns learned from pages with semantic markup generalise to pages without it. Features are discretised, so
    Spark counts the blocks per combination and at most a few thousand rows are collected to the driver.
    Returns ``PRIOR_WEIGHTS`` if there are no labelled blocks.
    """

    @arrow_udf("array<struct<features: array<double>, is_content: boolean>>")
    def extract_examples(html_batch: pa.Array) -> pa.Array:
        blocks_by_page = (extract_blocks(html.as_py() or "") for html in html_batch)
        rows = [
            [(features(block), block.markup > 0) for block in page if block.markup]
            for page in blocks_by_page
        ]
        return pa.array(
            rows,
            pa.list_(
                pa.struct(
                    {"features": pa.list_(pa.float64()), "is_content": pa.bool_()}
                )
            ),
        )

    # Sample by content hash so the model does not depend on partitioning.
    is_sampled = (
        pmod(xxhash64("page_id", "html"), lit(max(pages.count(), 1))) < sample_size
    )
    counts = (
        pages.filter(is_sampled)
        .select(inline(extract_examples("html")))
        .groupBy("features", "is_content")
        .count()
    )
    count_rows = sorted(counts.collect())
    return (
        _fit_logistic_regression(*map(np.array, zip(*count_rows)))
        if count_rows
        else list(PRIOR_WEIGHTS)
    )


def features(block: Block) -> list[float]:
    """Return the block's feature vector in ``PRIOR_WEIGHTS`` order, ignoring the surrounding markup."""
    return [
        1.0,
        float(min(len(block.text).bit_length(), 10)),
        round(4 * _link_density(block)) / 4,
        float(block.text.endswith((".", "!", "?", "。"))),
        float(block.tag in ("p", "blockquote", "pre", "li", "dd")),
        float(block.tag in HEADING_TAGS),
        float(
            len(block.text) <= MAX_NOTICE_LENGTH
            and NOTICE_PATTERN.search(block.text.lower()) is not None
        ),
    ]


def main_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    blocks = extract_blocks(html)
    content = _content_blocks(
        relabelled := mark_threads_as_boilerplate(blocks), weights
    )
    # If no body text remains, the detected threads are the main content rather than comments on it.
    if all(block.tag in HEADING_TAGS for block in content) and relabelled != blocks:
        content = _content_blocks(blocks, weights)
    return " ".join(block.text for block in content)


def min_cost_labels(
    log_odds: Sequence[float], edges: Sequence[tuple[int, int, float]]
) -> list[bool]:
    """Return the labels that minimise total unary (log-odds) and edge cut cost. Ties resolve to boilerplate."""
    source, sink = len(log_odds), len(log_odds) + 1
    network = FlowNetwork(len(log_odds) + 2)
    for node, score in enumerate(log_odds):
        tail, head = (source, node) if score > 0 else (node, sink)
        network.add_arc(tail, head, round(100 * abs(score)))
    for u, v, weight in edges:
        network.add_arc(u, v, round(100 * weight), reverse_capacity=round(100 * weight))
    content_nodes = network.minimum_cut(source, sink)
    return [node in content_nodes for node in range(len(log_odds))]


def _content_blocks(blocks: Sequence[Block], weights: Sequence[float]) -> list[Block]:
    return list(
        compress(
            blocks,
            min_cost_labels(_log_odds(blocks, weights), _smoothness_edges(blocks)),
        )
    )


def _log_odds(blocks: Sequence[Block], weights: Sequence[float]) -> list[float]:
    return [
        max(
            -MAX_TEXT_LOG_ODDS,
            min(
                math.fsum(map(float.__mul__, features(block), weights)),
                MAX_TEXT_LOG_ODDS,
            ),
        )
        + (
            BOILERPLATE_LOG_ODDS
            if block.markup == MarkupLabel.BOILERPLATE
            else position_score
        )
        + LINK_LIST_LOG_ODDS
        * (_link_density(block) > 0.8 and block.tag not in HEADING_TAGS)
        for block, position_score in zip(blocks, _positional_log_odds(blocks))
    ]


def _positional_log_odds(blocks: Sequence[Block]) -> list[float]:
    """Score blocks by position, locating the article by markup, then by title, then by amount of non-link text."""
    text_chars = [
        (
            0
            if block.markup == MarkupLabel.BOILERPLATE
            else len(block.text) - block.link_chars
        )
        for block in blocks
    ]
    titles = [
        i
        for i, block in enumerate(blocks)
        if block.tag == "h1" and block.markup != MarkupLabel.BOILERPLATE
    ]
    article_chars = Counter()
    for block, n_chars in zip(blocks, text_chars):
        article_chars[block.article] += n_chars if block.article else 0
    section_chars = {
        start: sum(text_chars[start:end])
        for start, end in pairwise([*titles, len(blocks)])
    }
    title = max(
        titles,
        key=lambda i: (
            blocks[i].markup,
            article_chars[blocks[i].article],
            section_chars[i],
        ),
        default=None,
    )
    if marked := _marked_article(blocks, text_chars, article_chars, title):
        return [BY_MARKUP[i in marked] for i in range(len(blocks))]
    total = sum(text_chars)
    if title is not None and len(
        span := _enclosing_block_range(blocks, text_chars, title, total / 5)
    ) < len(blocks):
        return [BY_TITLE[i in span] for i in range(len(blocks))]
    parent_chars = Counter()
    for block, n_chars in zip(blocks, text_chars):
        parent_chars[block.lineage[1:2]] += n_chars
    anchor = max(
        range(len(blocks)),
        key=lambda i: parent_chars[blocks[i].lineage[1:2]],
        default=None,
    )
    if anchor is not None and len(
        span := _enclosing_block_range(blocks, text_chars, anchor, total / 2)
    ) < len(blocks):
        return [BY_AMOUNT[i in span] for i in range(len(blocks))]
    return [BY_TITLE[True] * (i == title) for i in range(len(blocks))]


def _marked_article(
    blocks: Sequence[Block],
    text_chars: Sequence[int],
    article_chars: Counter,
    title: int | None,
) -> set[int]:
    """Return the block indexes of the main article according to the markup, falling back to blocks marked as content.

    With multiple articles, prefer the one containing the title, then the longest; the rest are teasers or comments.
    All are treated that way if the text between the title and the first article is at least as long as any of them.
    """
    main_id = max(article_chars, key=article_chars.__getitem__, default=0)
    if title is not None and article_chars[blocks[title].article] > text_chars[title]:
        main_id = blocks[title].article
    elif title is not None:
        before_articles = takewhile(
            lambda i: blocks[i].markup != MarkupLabel.ARTICLE,
            range(title + 1, len(blocks)),
        )
        main_id = (
            main_id
            if sum(text_chars[i] for i in before_articles) < article_chars[main_id]
            else 0
        )
    eligible = [
        i
        for i, block in enumerate(blocks)
        if block.markup != MarkupLabel.BOILERPLATE and block.article in (0, main_id)
    ]
    for label in (MarkupLabel.ARTICLE, MarkupLabel.CONTENT):
        marked = [i for i in eligible if blocks[i].markup >= label]
        if (title in marked and len(marked) > 1) or 5 * sum(
            text_chars[i] for i in marked if i != title
        ) > sum(text_chars):
            is_leading_title = (
                title == marked[0] - 1 and blocks[marked[0]].tag not in HEADING_TAGS
            )
            return (
                {*marked, title}
                if title is not None and (blocks[title].markup or is_leading_title)
                else {*marked}
            )
    return {title} if title is not None and blocks[title].article else set()


def _enclosing_block_range(
    blocks: Sequence[Block], text_chars: Sequence[int], anchor: int, min_chars: float
) -> range:
    """Return the block range of the smallest element containing ``anchor``, another block and ``min_chars`` of text."""
    shared_depths = [*(block.shared_ancestors for block in blocks), 0]
    start = anchor
    end = anchor + 1
    n_chars = text_chars[anchor]
    while (depth := max(shared_depths[start], shared_depths[end])) and (
        n_chars < min_chars or end - start == 1
    ):
        while shared_depths[start] >= depth:
            start, n_chars = start - 1, n_chars + text_chars[start - 1]
        while shared_depths[end] >= depth:
            end, n_chars = end + 1, n_chars + text_chars[end]
    return range(start, end)


def _smoothness_edges(blocks: Sequence[Block]) -> list[tuple[int, int, float]]:
    """Build weighted edges from each block to the previous block and to its nearest preceding sibling, else cousin."""
    edges, last_seen = [], {}
    for i, block in enumerate(blocks):
        edge_weights = {i - 1: ADJACENT_EDGE_WEIGHT} if i else {}
        ancestor_keys = list(
            zip(block.lineage[1:], (SIBLING_EDGE_WEIGHT, COUSIN_EDGE_WEIGHT))
        )
        if nearest := next((key for key in ancestor_keys if key in last_seen), None):
            edge_weights[last_seen[nearest]] = (
                edge_weights.get(last_seen[nearest], 0.0) + nearest[1]
            )
        last_seen |= dict.fromkeys(ancestor_keys, i)
        edges += [(neighbour, i, weight) for neighbour, weight in edge_weights.items()]
    # Marked boilerplate, such as an ad between two paragraphs, should not affect its neighbours' labels.
    return [
        edge
        for edge in edges
        if (blocks[edge[0]].markup < 0) == (blocks[edge[1]].markup < 0)
    ]


def _link_density(block: Block) -> float:
    return block.link_chars / len(block.text)


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit MAP weights under a unit-variance Gaussian prior. A fixed Hessian bound guarantees ascent at every step."""
    prior = np.array(PRIOR_WEIGHTS)
    sample_weights = counts * min(1.0, SAMPLE_WEIGHT / counts.sum())
    inv_hessian_bound = np.linalg.inv(
        inputs.T * sample_weights @ inputs / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(200):
        residuals = labels - 1 / (1 + np.exp(-inputs @ weights))
        weights = weights + inv_hessian_bound @ (
            inputs.T @ (sample_weights * residuals) + prior - weights
        )
    return weights.round(3).tolist()
