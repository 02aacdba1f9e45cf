"""Parse possibly malformed HTML into text blocks and their enclosing elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

MIN_PROSE_CHARS = 80
"""Minimum length for a text block to count as prose."""

# Tag names grouped by their role in HTML.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr main menu nav ol section table tbody td tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination paywall popup promo recommended related replies reply respond "
    "responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_LAYOUT_WORDS = frozenset("layout page site wrap wrapper".split())
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^(?:tag|category)|(?:^|[-_])(?:has|no|with|without))[-_]|[-_](?:open|enabled|disabled)$"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
      | !-- (?: -?> | .*? (?:-->|\Z) )
      | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|["'\s])/$""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning ``blocks[first:end]``. ``parent`` is its enclosing block element."""

    tag: str
    parent: Element | None
    first: int = 0
    end: int = 0
    is_furniture: bool = False
    is_link: bool = False
    named_as_article: bool = False

    @property
    def nearest_block(self) -> Element:
        return self if self.tag in _BLOCK_TAGS or self.parent is None else self.parent


@dataclass(slots=True)
class Block:
    """A run of text between two block boundaries."""

    text: str
    link_chars: int
    n_links: int
    owner: Element


@dataclass
class Outline:
    """A page's non-boilerplate text blocks in order, and the block elements containing them.

    ``marks_article`` is true if the tag or attributes of any non-boilerplate element identify it
    as article content, even if that element is empty.
    """

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    marks_article: bool = False


def parse_outline(page: str, open_wrappers: bool = False) -> Outline:
    """Parse a page in a single linear-time, non-recursive pass.

    If ``open_wrappers`` is set, also extract text from boilerplate elements that may wrap the whole
    page: forms, layout containers with "sidebar" in their name, and a ``nav`` or ``header`` left
    unclosed before the article.
    """
    parser = _OutlineParser(open_wrappers)
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        tag = tag and tag.lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if closing_slash:
            parser.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.open(tag, attributes)
        elif not _SELF_CLOSING_PATTERN.search(attributes):
            end_tag = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            position = end_tag.end() if end_tag else len(page)
    parser.add_text(page[position:])
    return parser.finish()


class _OutlineParser:
    """Maintains the stack of open elements, inferring omitted end tags as a browser would."""

    def __init__(self, open_wrappers: bool):
        self._open_wrappers = open_wrappers
        self._outline = Outline()
        self._stack = [Element("body", None)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._links: list[int] = []
        self._article_has_prose = False

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if current.is_furniture:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if current.is_link and not text.isspace():
            self._links.append(len(" ".join(text.split())))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "article" and self._open_wrappers:
            self.close("nav")
            self.close("header")
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.close("p")
            while self._stack[-1].nearest_block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif tag == "br":
            self._end_block()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self._stack[-1]
        element = Element(tag, parent.nearest_block, len(self._outline.blocks))
        element.is_link = parent.is_link or (
            tag == "a" and "href" in attributes.lower()
        )
        # <main> is content even inside a boilerplate wrapper, e.g. one with "sidebar" in its name.
        inherits_boilerplate = parent.is_furniture and tag != "main"
        element.is_furniture = inherits_boilerplate or self._classify(
            element, attributes
        )
        if not element.is_furniture and (
            tag in ("article", "main") or element.named_as_article
        ):
            self._outline.marks_article = True
        self._stack.append(element)
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        while self._pop().tag != tag:
            pass

    def finish(self) -> Outline:
        self._end_block()
        while self._stack:
            self._pop()
        return self._outline

    def _classify(self, element: Element, attributes: str) -> bool:
        """Set ``element.named_as_article`` and return whether the element is boilerplate."""
        parsed_attrs = {
            k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        tag = element.tag
        # Inside code blocks, class names such as 'comment' are only for syntax highlighting.
        use_keywords = parsed_attrs and not (
            self._n_open["pre"] or self._n_open["code"]
        )
        keywords = (
            _extract_name_words(tag, parsed_attrs) if use_keywords else frozenset()
        )
        element.named_as_article = not keywords.isdisjoint(_ARTICLE_WORDS)
        boilerplate_keywords = keywords & _BOILERPLATE_WORDS
        if _is_hidden(parsed_attrs):
            return True
        if tag == "main":
            return False
        if (
            self._open_wrappers
            and boilerplate_keywords == {"sidebar"}
            and keywords & _LAYOUT_WORDS
        ):
            return False
        if boilerplate_keywords:
            return True
        if tag == "header" or "header" in keywords:
            return not (
                self._n_open["article"]
                or self._n_open["main"]
                or element.named_as_article
            )
        if tag == "article":
            return self._follows_own_article()
        return tag in _BOILERPLATE_TAGS and not (self._open_wrappers and tag == "form")

    def _follows_own_article(self) -> bool:
        """Return whether a new ``article`` is nested in one that already contains prose.

        Such articles are treated as user comments or teasers. A top-level article resets the flag.
        """
        if not self._n_open["article"]:
            self._article_has_prose = False
        return self._article_has_prose

    def _pop(self) -> Element:
        element = self._stack[-1]
        if element.nearest_block is element:
            self._end_block()
            element.end = len(self._outline.blocks)
            if element.end > element.first:
                self._outline.elements.append(element)
        self._n_open[element.tag] -= 1
        return self._stack.pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].nearest_block
            self._outline.blocks.append(
                Block(text, sum(self._links), len(self._links), element)
            )
            self._article_has_prose |= (
                len(text) >= MIN_PROSE_CHARS and element.tag not in HEADING_TAGS
            )
        self._pieces, self._links = [], []


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
        )
    )


def _extract_name_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract lowercase keywords from an element's class, role and id attributes.

    Skips modifiers such as 'has-sidebar', and heading ids, which often repeat the heading text.
    """
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    return frozenset(
        word.lower()
        for attribute in name_attributes
        for name in attributes.get(attribute, "").split()
        if not _MODIFIER_CLASS_PATTERN.search(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    )
