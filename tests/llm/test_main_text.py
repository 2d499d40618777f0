"""Tests for min-cut labelling against brute force, and for main text extraction from synthetic pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.html_blocks import extract_blocks
from shelfline.llm.jobs import page_main_texts
from shelfline.llm.main_text import (
    PRIOR_WEIGHTS,
    min_cost_labels,
    extract_main_text,
    features,
    fit_block_classifier,
    main_text,
)
from tests.llm.corpus import table_rows, with_clashing_columns

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower meadows lay under a foot of water."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, and the old bridge stayed closed until late on Tuesday."
NOISE = "This long and well-formed sentence is not part of the article, however much it looks like one."
ARTICLE = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><ul><li>Sand</li><li>Bags</li></ul><p>{SECOND_PARAGRAPH}</p>"
EXPECTED = f"High water {FIRST_PARAGRAPH} Yes. Sand Bags {SECOND_PARAGRAPH}"
LINKS = "<ul>" + '<li><a href="/a">Home page</a>' * 4 + "</ul>"
MARKUP_PIECES = "<p> </p> <b> </b> <li> <td> </div> <div> <nav> <script> <![ <!-- < > & &# x </ <h1/>".split()

LAYOUTS = {
    "semantic": f"<header><h2>Site</h2><p>{NOISE}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{NOISE}</aside><form><p>{NOISE}<button>Go</button></form></main><footer><p>{NOISE}</footer>",
    "classes": f'<body class="sidebar"><div id=cookieNotice>{NOISE}</div><div class="page has-sidebar">'
    f'<div class="post-body">{ARTICLE}</div><div class=sidebar><p>{NOISE}</div></div><div>{NOISE}</div>',
    "comments within": f"<article>{ARTICLE}<section id=comments><h2>Replies</h2>"
    + f'<article><div class="content"><p>{NOISE}</div></article>' * 9
    + "</section></article>",
    "advert within": "<article>"
    + ARTICLE.replace("<p>Yes.</p>", f"<p class=ad>{NOISE}<p>Yes.<aside>x</aside>"),
    "title in a header": "<article>"
    + ARTICLE.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>"),
    "unmarked": f"<div>{LINKS}</div><div><div>{ARTICLE}</div></div><div>{LINKS}<div>© 2024 Site</div></div>",
    "unmarked prose around": f"<div><p>{NOISE}</div><table><tr><td>{LINKS}<p>{NOISE}<td><div>{ARTICLE}</div><div>"
    + f"<div><b>A reader</b><p>{NOISE}</div>" * 4
    + "</div></table>",
    "title before the article": "<main>"
    + ARTICLE.replace("</h1>", "</h1><article>")
    + f"</article><p>{NOISE}</main>",
    "flat": f"<p>This site uses cookies, as most do.{LINKS}{ARTICLE}<p>© 2024 The Site. All rights reserved.",
    "all in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div></form>",
    "unseen": f"<title>{NOISE}</title><script>x='</p>{NOISE}'</script><style>p{{}}</style><!-- <p>{NOISE} -->"
    f'<main>{ARTICLE}<p hidden>{NOISE}<p style="display: none">{NOISE}</p><noscript><p>{NOISE}</p></noscript></main>',
}
TITLE = "<h1>High water</h1>"
BODY = ARTICLE.partition("</h1>")[2]
READER_COMMENTS = f"<div><b>A reader</b><p>{NOISE}</div>" * 3
TEASERS = f"<article><h3><a href=/>Other news</a></h3><p>{NOISE}</article>" * 3
# Page content inserted between the navigation menu and the footer.
BODY_LAYOUTS = {
    "layout wrapper": f'<div class="content-sidebar-wrap"><main>{ARTICLE}</main><aside><p>{NOISE}</aside></div>',
    "form around the article": f"<form><div>{ARTICLE}</div><div class=sidebar><p>{NOISE}</div></form>",
    "state in a class": f'<article class="post comments-open">{ARTICLE}<div class=comments>{READER_COMMENTS}</div></article>',
    "title in a long sidebar": f"<main>{ARTICLE}</main><div class=sidebar-content><h1>About</h1>{READER_COMMENTS}</div>",
    "teasers around": f"<main>{TEASERS}<article>{ARTICLE}</article>{TEASERS}</main>",
    "only teasers are articles": f"<main>{ARTICLE}<section>{TEASERS}</section></main>",
    "articles within": f"<article>{ARTICLE}<section>{TEASERS}</section></article>",
    "comments under a heading": f"<main>{ARTICLE}<section><h3>3 Comments</h3>{READER_COMMENTS}</section></main>",
    "comments under a label": f'<main>{ARTICLE}<section aria-label="Comments">{READER_COMMENTS}</section></main>',
    "comments beside a post": f"<div id=main><div class=post>{ARTICLE}</div><div>{READER_COMMENTS}</div></div>",
    "inline advert": "<main>"
    + ARTICLE.replace("Yes.</p>", f"Yes.</p><span class=ad>{NOISE}</span>")
    + "</main>",
    "header beside the body": f"<div><div class=entry-header>{TITLE}</div><div class=entry-content>{BODY}</div></div>",
    "title in a post of its own": f"<div class=post>{TITLE}</div><div class=entry>{BODY}</div>",
    "article in a post": f"<div class=post><article>{ARTICLE}</article><div>{READER_COMMENTS}</div></div>",
    "long unmarked thread": f"<div><div>{ARTICLE}</div><div><p>{NOISE}{LINKS}</div><div>{READER_COMMENTS * 12}</div></div>",
    "thread in the content": f"<div id=content><div>{ARTICLE}</div><div>{READER_COMMENTS}</div></div>",
    "content in the thread": f"<div>{ARTICLE}</div><div>{READER_COMMENTS.replace('<p>', '<p class=content>')}</div>",
    "second title": f"<div>{ARTICLE}</div><div><h1>About</h1><p>{NOISE}</div>",
    "unclosed header": f"<div>{NOISE}</div><header>{LINKS}<article>{ARTICLE}</article>",
    "hosted comments": f"<main>{ARTICLE}<div id=disqus_thread><p>{NOISE}</div><p class=responses>{NOISE}</main>",
    "roles and states": f"<main>{ARTICLE}<div aria-hidden=true><p>{NOISE}</div><p role=search>{NOISE}</main>",
    "site name as title": f"<div><h1>Site</h1>{LINKS}</div><div><div>{ARTICLE.replace('h1', 'h2')}</div>"
    f"<div>{LINKS}<p>{NOISE}</div></div>",
    "only divisions": f"<div>{re.sub('(p|li)>', 'div>', ARTICLE)}</div><div>{READER_COMMENTS}</div>",
    "unmarked title": f"<div>{TITLE}<div class=article-body>{BODY}</div></div>",
    "lines in a cell": f"<table><td>{LINKS}<td>High water<br>{FIRST_PARAGRAPH}<br/>Yes.<br>Sand<br>Bags<br>{SECOND_PARAGRAPH}</table>",
    "anchor of a heading": "<main>"
    + ARTICLE.replace(TITLE, "<h2 id=side-effects>High water</h2>")
    + "</main>",
}
LAYOUTS |= {
    name: f"<header><h1>Site</h1></header><nav>{LINKS}</nav>{body}<footer><p>{NOISE}</footer>"
    for name, body in BODY_LAYOUTS.items()
}


@pytest.fixture(scope="module")
def fitted(spark, extract) -> list[float]:
    return fit_block_classifier(spark.read.parquet(f"{extract}/pages.parquet"))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 4)), max_size=14
    ),
)
def test_min_cut_cost_matches_brute_force(odds, edges):
    def cost(labels):
        unary_cost = sum(
            abs(value) for value, label in zip(odds, labels) if (value > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        )

    assert cost(min_cost_labels(odds, edges)) == min(
        map(cost, product((False, True), repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, fitted):
    assert main_text(LAYOUTS[layout]) == main_text(LAYOUTS[layout], fitted) == EXPECTED


def test_extraction_resumes_after_teaser_section():
    page = f"<main>{TITLE}<p>{FIRST_PARAGRAPH}<h2>Related stories</h2><p>{NOISE}<h2>Later</h2><p>{SECOND_PARAGRAPH}</main>"
    assert main_text(page) == f"High water {FIRST_PARAGRAPH} Later {SECOND_PARAGRAPH}"


def test_handles_title_only_or_missing_article():
    assert main_text(f"<div><p>{NOISE}</div><article>{TITLE}</article>") == "High water"
    assert (
        main_text(
            f"<div class=header><h1>Site</h1><p>{NOISE}</div><div id=comments>{TEASERS}</div>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "page",
    [
        "<main>{title}<p>{first}</p><h2>Steps</h2><ol>{steps}</ol></main>",
        "<article><div>{title}<p>{first}</div><div><h2>Steps</h2><ol>{steps}</ol></div></article>",
        "<main><div>{title}<h2>{first}</h2></div><div><h2>Steps</h2><ol>{steps}</ol></div></main>",
    ],
    ids=["after a paragraph", "in an article", "the only text"],
)
def test_guide_steps_are_not_classified_as_comment_thread(page):
    page = page.format(
        title=TITLE,
        first=FIRST_PARAGRAPH,
        steps=f"<li><b>Next</b><p>{SECOND_PARAGRAPH}" * 3,
    )
    assert (
        main_text(page)
        == f"High water {FIRST_PARAGRAPH} Steps" + f" Next {SECOND_PARAGRAPH}" * 3
    )


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    assert (
        main_text(f"<div><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div>")
        == f"{FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
    )
    assert (
        main_text('<div><p><a href="/">Home</a><p>Yes.<p><a href="/">Back</a></div>')
        == ""
    )


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = "<article><p><b>a&amp;lt;b &#233;&eacute;\n\t<i>c</i>d<br>e&nbsp;f"
    page += "<p>1 < 2</b></span><![x]> g <a href=/>h</a>."
    assert main_text(page) == "a&lt;b éé cd e f 1 < 2 g h."


@pytest.mark.parametrize(
    ("ending", "shown"),
    [
        ('<a href="x', ""),
        ("<a " * 50_000, ""),
        ("<!-- note" * 50_000, ""),
        (" R&D", " R&D"),
        (" <", " <"),
    ],
    ids=["tag", "many tags", "comments", "ampersand", "less than"],
)
def test_truncated_page_does_not_leak_markup(ending, shown):
    assert (
        main_text(f"<article><p>{FIRST_PARAGRAPH}{ending}") == FIRST_PARAGRAPH + shown
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_PIECES)))
def test_arbitrary_markup_does_not_raise(pieces):
    assert "  " not in main_text("".join(pieces))


def test_long_and_deeply_nested_pages_are_fully_parsed():
    assert main_text("<article>" + f"<p>{FIRST_PARAGRAPH}<li>x" * 20_000) == " ".join(
        [FIRST_PARAGRAPH, "x"] * 20_000
    )
    assert (
        main_text("<div><b>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" + "</i>" * 20_000)
        == FIRST_PARAGRAPH
    )
    assert (
        main_text(f"<main><p>{FIRST_PARAGRAPH} &#{'9' * 5_000};")
        == f"{FIRST_PARAGRAPH} \N{REPLACEMENT CHARACTER}"
    )


def test_fitted_weights_outperform_prior_on_held_out_pages(fitted, large_extract):
    blocks = [
        block
        for (page,) in table_rows(large_extract, "pages", "html")
        for block in extract_blocks(page)
    ]

    def accuracy(weights) -> float:
        predictions = [
            sum(map(float.__mul__, features(block), weights)) > 0 for block in blocks
        ]
        return sum(
            prediction == (block.markup > 0)
            for prediction, block in zip(predictions, blocks)
        ) / len(blocks)

    assert accuracy(fitted) > max(accuracy(PRIOR_WEIGHTS), 0.85)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<p>{FIRST_PARAGRAPH}"),
        (None, "u", f"<p>{FIRST_PARAGRAPH}"),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string"), "text"
    )
    for df, expected_texts in (
        (pages, ["", "", FIRST_PARAGRAPH, FIRST_PARAGRAPH]),
        (pages.limit(0), []),
    ):
        assert fit_block_classifier(df) == list(PRIOR_WEIGHTS)
        assert extract_main_text(df).collect() == [
            (*row[:2], text) for row, text in zip(rows, expected_texts)
        ]


def test_main_text_matches_article_element_on_extract(spark, extract):
    expected = []
    for page_id, url, page in table_rows(extract, "pages", "page_id", "url", "html"):
        text = " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_main_texts(spark, extract).collect()) == sorted(expected)
