"""Parse HTML into one text line per block element and classify each line from its markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line roles inferred from markup: boilerplate, unclassified, or article prose.
FURNITURE, UNMARKED, PROSE = range(3)

# HTML tag names, grouped by how they affect text extraction.
_CONTAINERS = frozenset("html body main article section div".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = (
    _CONTAINERS
    | _HEADINGS
    | set(
        """address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure
    footer form header hgroup hr legend li menu nav ol p pre summary table td th tr ul""".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dd dt td th tr".split())
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button canvas dialog footer form menu nav object select svg template".split()
)
# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pager pagination sidebar complementary widget related
    masthead footer contentinfo cookie cookies consent notice newsletter subscribe popup modal
    share sharing social comment comments replies""".split()
)
# Keywords that only describe a boilerplate element's container type or position.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container content icons inline item left
    link links list media posts right section slot stories tools top unit wrap wrapper""".split()
)
# Content inside these is a teaser or a user comment, even if it is marked up as an article.
_NON_ARTICLE_ELEMENTS = frozenset("aside dialog footer nav template".split())
_NON_ARTICLE_WORDS = frozenset("comment comments replies related".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*>? (.*?) (?:</\1[^>]*>?|\Z)
        | (/?) ([a-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?
        | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OUTSIDE, _IN_MAIN, _IN_ARTICLE = range(3)


class Line(NamedTuple):
    """The text and role of a block element."""

    text: str
    role: int


class _Element(NamedTuple):
    name: str = ""
    block_depth: int = 0
    # Source offset of the nearest container; 0 if that container is the article itself.
    container: int = 0
    region: int = _OUTSIDE
    is_furniture: bool = False
    in_header: bool = False
    in_link: bool = False
    # Has a class or a boilerplate keyword, so prose classification is deferred to page diffing.
    is_doubtful: bool = False
    position: int = 0
    may_hold_article: bool = True
    # Source offsets of the outermost enclosing article and its boilerplate ancestors.
    article: tuple[int, ...] = ()


def parse_page(html: str) -> tuple[str, list[Line]]:
    """Extract the title and text lines of a page, tolerating malformed HTML.

    If every article is classified as boilerplate and the longest has more text than the page's
    non-boilerplate content, it is treated as the main article. The page is then parsed again with
    that article and its ancestors exempt from the boilerplate rules, regardless of their names.
    """
    title, lines = _parse_html(html, ())
    content_lines = [
        (text, block) for text, block, _ in lines if not block.is_furniture
    ]
    if not any(block.article for _, block in content_lines):
        text_lengths = Counter({(): sum(len(text) for text, _ in content_lines)})
        for text, block, _ in lines:
            if block.article and block.may_hold_article:
                text_lengths[block.article] += len(text)
        if exempt_positions := max(text_lengths, key=text_lengths.get):
            title, lines = _parse_html(html, exempt_positions)
    return title, _assign_roles(lines)


def _parse_html(
    html: str, exempt_positions: tuple[int, ...]
) -> tuple[str, list[tuple[str, _Element, bool]]]:
    parser = _ParserState(frozenset(exempt_positions))
    position = 0
    title = ""
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        raw_name, raw_text, closing, name, attributes = match.groups()
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes, position)
        elif raw_name and raw_name.lower() == "title":
            title = title or raw_text
    parser.add_text(html[position:])
    parser.end_line()
    return title, parser.lines


class _ParserState:
    """Tracks the open element stack and the parsed lines as (text, block, only_links) tuples."""

    def __init__(self, exempt_positions: frozenset[int]):
        self.stack = [_Element()]
        self.open_names = Counter()
        self.spared = exempt_positions
        self.lines: list[tuple[str, _Element, bool]] = []
        self.pieces = []
        self.only_links = True
        self.after_break = False

    def add_text(self, text: str) -> None:
        current = self.stack[-1]
        if not current.is_furniture or self.stack[current.block_depth].is_furniture:
            self.pieces.append(_decode_entities(text))
            if text.strip():
                self.only_links, self.after_break = (
                    self.only_links and current.in_link,
                    False,
                )

    def end_line(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.lines.append(
                    (text, self.stack[self.stack[-1].block_depth], self.only_links)
                )
            self.pieces, self.only_links, self.after_break = [], True, False

    def open(self, name: str, attributes: str, position: int) -> None:
        if name in _BLOCKS:
            self.end_line()
            block_name = self.stack[self.stack[-1].block_depth].name
            if block_name == "p" or block_name == name and name in _CLOSED_BY_SIBLING:
                self.close(block_name)
        if name == "br":
            if self.after_break:
                self.end_line()
            self.pieces.append(" ")
            self.after_break = True
        elif name not in _VOID and not (name == "svg" and attributes.endswith("/")):
            child = _create_child_element(
                self.stack[-1], name, attributes, len(self.stack), position
            )
            if position in self.spared:
                child = child._replace(is_furniture=False, in_header=False)
            if child.region == _IN_ARTICLE and not child.article:
                ancestors = [
                    element.position for element in self.stack if element.is_furniture
                ]
                child = child._replace(article=(position, *ancestors))
            self.stack.append(child)
            self.open_names[name] += 1

    def close(self, name: str) -> None:
        block_depth = self.stack[-1].block_depth
        if name in _BLOCKS:
            self.end_line()
        while self.open_names[name] and (
            name in _BLOCKS or len(self.stack) > block_depth + 1
        ):
            closed_name = self.stack.pop().name
            self.open_names[closed_name] -= 1
            if closed_name == name:
                break


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Entities with thousands of digits exceed Python's int parsing limit. They are not valid
        # code points anyway, so replace them.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))


def _create_child_element(
    parent: _Element, name: str, attributes: str, depth: int, position: int
) -> _Element:
    attrs, identifiers, words = {}, "", frozenset()
    if attributes and name not in ("html", "body"):
        attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
        identifiers = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        words = frozenset(_NAME_WORD.findall(identifiers))
    region = _OUTSIDE
    if name == "article" or "articlebody" in words:
        region = _IN_ARTICLE
    elif name == "main" or attrs.get("role", "").strip("\"'") == "main":
        region = _IN_MAIN
    is_header = name == "header" or "header" in words
    has_boilerplate_name = has_boilerplate_word = not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    if has_boilerplate_word and parent.region == _IN_ARTICLE:
        has_boilerplate_name = name not in _HEADINGS and any(
            map(_is_boilerplate_name, identifiers.split())
        )
    is_hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(_HIDDEN_STYLE.search(attrs["style"]))
    )
    is_boilerplate = region != _IN_MAIN and (
        parent.is_furniture
        or name in _BOILERPLATE_ELEMENTS
        or has_boilerplate_name
        or (is_header and parent.region == _OUTSIDE)
        # Treat a nested article as a user comment.
        or (name == "article" and parent.region == _IN_ARTICLE)
        or is_hidden
    )
    is_non_article = is_boilerplate and bool(
        is_hidden or name in _NON_ARTICLE_ELEMENTS or words & _NON_ARTICLE_WORDS
    )
    return _Element(
        name,
        depth if name in _BLOCKS else parent.block_depth,
        0 if region else position if name in _CONTAINERS else parent.container,
        max(region, parent.region),
        is_boilerplate,
        parent.in_header or is_header,
        parent.in_link or name == "a" and "href" in attrs,
        "class" in attrs or has_boilerplate_word,
        position,
        parent.may_hold_article and not is_non_article,
        parent.article,
    )


def _is_boilerplate_name(name: str) -> bool:
    """Check whether a class or id denotes boilerplate (`related-posts`, but not `related-work`)."""
    keywords = set(_NAME_WORD.findall(name)) - _LAYOUT_WORDS
    return bool(keywords) and keywords <= _BOILERPLATE_WORDS


def _assign_roles(lines: list[tuple[str, _Element, bool]]) -> list[Line]:
    """Assign a role to each line.

    If the page marks up an article, its body is prose and everything outside it is boilerplate.
    """
    region = max(
        (block.region for _, block, _ in lines if not block.is_furniture), default=0
    )
    lengths = Counter({0: 0})
    for text, block, _ in lines:
        lengths[block.container] += len(text) * (
            block.region == region and not block.is_furniture
        )
    body_containers = 0, max(lengths, key=lengths.get)

    def classify_block(block: _Element, only_links: bool) -> int:
        is_byline = block.in_header and block.name not in _HEADINGS
        if block.is_furniture or block.region != region or is_byline:
            return FURNITURE
        if (
            region != _OUTSIDE
            and block.container in body_containers
            and not block.is_doubtful
        ):
            return PROSE
        return FURNITURE if only_links and block.name not in _HEADINGS else UNMARKED

    return [
        Line(text, classify_block(block, only_links))
        for text, block, only_links in lines
    ]
