"""Parse HTML into text blocks, each with its DOM position and a label derived from the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML element categories: void, not rendered as text, and inline. Any non-inline tag is a block boundary.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
    "samp script small span strike strong style sub sup time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# List items are treated as siblings of the paragraphs around the list.
LIST_TAGS = frozenset("dl ol ul".split())

# Tags and class/id/role keywords that commonly indicate article content or boilerplate.
ARTICLE_NAMES = frozenset("article entry hentry post story".split())
CONTENT_WORDS = ARTICLE_NAMES | {"content", "main"}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup rail recommended related replies reply respond responses search share sharing side "
    "sidebar signup social subscribe toolbar topbar trending widget".split()
)
# Headings and labels of the sections that follow an article.
APPENDIX_TITLE = re.compile(
    r"(?:(?:\d+|readers?'?|user) )?(?:comments?|replies)(?: \(\d+\))?|\d+ responses?|(?:add|leave) a (?:comment|reply)"
    r"|(?:more|popular|recent|related) (?:articles|posts|stories)|share this|you (?:may|might) also like",
    re.IGNORECASE,
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S*")
# Truncate numeric references to avoid Python's int parsing limit. Eight digits already exceed the Unicode range.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class MarkupLabel(IntEnum):
    """Block label inferred from its enclosing elements."""

    BOILERPLATE = -1
    NOTHING = 0
    CONTENT = 1
    ARTICLE = 2


class Element(NamedTuple):
    tag: str
    number: int
    content: MarkupLabel  # strongest content label on this element or an ancestor
    article: int  # element number of the enclosing article, or 0 if none
    marks: tuple[
        int, ...
    ]  # element numbers of the nearest boilerplate ancestors, including itself
    in_link: bool
    unseen: bool


class Block(NamedTuple):
    text: str
    link_chars: int
    tag: str
    lineage: tuple[
        int, ...
    ]  # element numbers of the block's element, parent and grandparent
    depth: int  # number of enclosing elements
    shared_ancestors: int  # number of enclosing elements shared with the previous block
    markup: MarkupLabel
    article: int


def extract_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser = _BlockParser()
    parser.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
    # Browsers drop an unterminated tag or comment. close() would emit it as text and take quadratic time.
    if not parser.rawdata[:-1].startswith("<"):
        parser.close()
    parser.end_block()
    wrappers = parser.around_main | _find_layout_wrappers(parser)
    return [
        (
            block
            if wrappers.issuperset(marks)
            else block._replace(markup=MarkupLabel.BOILERPLATE)
        )
        for block, marks in parser.found
    ]


def _find_layout_wrappers(parser: _BlockParser) -> set[int]:
    """Find elements marked as boilerplate that only wrap the article, such as a form or ``sidebar-wrap``.

    A wrapper either encloses the whole page, or contains a title and more text than all unmarked blocks combined.
    The second case applies only if the page has no article title outside boilerplate.
    """
    chars_by_marks = Counter()
    for block, marks in parser.found:
        chars_by_marks[marks] += len(block.text) - block.link_chars
    title_marks = [
        marks
        for block, marks in parser.found
        if block.tag == "h1"
        and (
            block.markup > 0
            or any(parser.marked_tags[mark] == "form" for mark in marks[-1:])
        )
        and (
            block.article
            or not any(
                parser.marked_tags[mark] in BOILERPLATE_TAGS - {"form"}
                for mark in marks
            )
        )
    ]
    title_wrappers = (
        ()
        if () in title_marks
        else max([(), *title_marks], key=chars_by_marks.__getitem__)
    )
    return parser.around_articles.intersection(*chars_by_marks).union(title_wrappers)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.found: list[tuple[Block, tuple[int, ...]]] = []
        self.around_articles: set[int] = set()
        self.around_main: set[int] = set()
        self.marked_tags: dict[int, str] = {}
        self._open = [Element("", 0, MarkupLabel.NOTHING, 0, (), False, False)]
        self._open_blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._elements = self._shared_ancestors = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._appendix: tuple[str, int] | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        element = self._new_element(tag, dict(attrs))
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in INLINE_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        # An inline end tag does not close block elements opened inside it.
        while self._open_tags[tag] and (
            tag not in INLINE_TAGS or self._open[-1].tag in INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag not in INLINE_TAGS:
                self._open_blocks.pop()
                self._shared_ancestors = min(
                    self._shared_ancestors, len(self._open_blocks)
                )
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            lineage = tuple(
                element.number
                for element in self._open_blocks[:-7:-1]
                if element.tag not in LIST_TAGS
            )[:3]
            node = self._open_blocks[-1]
            depth = len(self._open_blocks)
            link_chars = min(self._link_chars, len(text))
            markup = (
                MarkupLabel.BOILERPLATE
                if self._is_in_appendix(node.tag, text)
                else node.content
            )
            block = Block(
                text,
                link_chars,
                node.tag,
                lineage,
                depth,
                self._shared_ancestors,
                markup,
                node.article,
            )
            self.found.append((block, node.marks))
            self._shared_ancestors = depth
        self._pieces, self._link_chars = [], 0

    def _is_in_appendix(self, tag: str, text: str) -> bool:
        """Update the appendix state and return whether the current block is in an appendix.

        An appendix starts at its heading and ends with the heading's parent or at a heading of equal or higher rank.
        """
        if self._appendix:
            heading_tag, depth = self._appendix
            if self._shared_ancestors < depth or (
                tag in HEADING_TAGS and tag <= heading_tag
            ):
                self._appendix = None
        if (
            not self._appendix
            and tag in HEADING_TAGS
            and tag != "h1"
            and APPENDIX_TITLE.fullmatch(text.rstrip(":"))
        ):
            self._appendix = tag, len(self._open_blocks) - 1
        return self._appendix is not None

    def _new_element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        self._elements += 1
        parent = self._open[-1]
        names = {tag}
        words = set()
        is_hidden = tag in HIDDEN_TAGS
        # Treat a nested <article> as a comment or a teaser for another article.
        is_aside = tag == "article" and self._open_tags[tag] > 0
        if attrs and tag not in ("html", "body"):
            # Ignore heading ids, which are anchors that repeat the heading text.
            attr_names = (
                ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
            )
            attr_text = _LAYOUT_CLASS.sub(
                "", " ".join(attrs.get(name) or "" for name in attr_names)
            )
            names = {tag, *attr_text.lower().split()}
            words = {word.lower() for word in _NAME_WORD.findall(attr_text)}
            is_hidden |= "hidden" in attrs or "display:none" in (
                attrs.get("style") or ""
            ).replace(" ", "")
            is_hidden |= tag in INLINE_TAGS and not words.isdisjoint(ADVERT_WORDS)
            is_aside |= attrs.get("aria-hidden") == "true"
            is_aside |= (
                APPENDIX_TITLE.fullmatch(attrs.get("aria-label") or "") is not None
            )
        marks = parent.marks
        content = parent.content
        article = parent.article
        if names & ARTICLE_NAMES:
            in_parent_article = article and (tag != "article" or self._open_tags[tag])
            content = MarkupLabel.ARTICLE
            article = article if in_parent_article else self._elements
        elif tag == "main" or words & CONTENT_WORDS:
            content = max(content, MarkupLabel.CONTENT)
        boilerplate_hits = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
        # An article's header contains its title, so it is not boilerplate.
        if is_aside or (
            boilerplate_hits - {"header"}
            if parent.content or words & ARTICLE_NAMES
            else boilerplate_hits
        ):
            marks, self.marked_tags[self._elements] = (*marks[-3:], self._elements), tag
        elif content > parent.content or tag == "h1":
            self.around_articles.update(marks)
        if tag == "main" or attrs.get("role") == "main":
            self.around_main.update(marks)
        in_link = parent.in_link or (tag == "a" and "href" in attrs)
        return Element(
            tag,
            self._elements,
            content,
            article,
            marks,
            in_link,
            parent.unseen or is_hidden,
        )
