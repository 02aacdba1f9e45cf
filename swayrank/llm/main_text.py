"""Extract the main content of a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors
with weights that decay with distance. Each element's score is then discounted by its link density.
The highest-scoring container is kept, along with siblings that appear to be part of the same
article.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame

from swayrank.llm.html_outline import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    MIN_PROSE_CHARS,
    Block,
    Element,
    Outline,
    parse_outline,
)
from swayrank.llm.kernels import annotate, sanitize_utf8

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16)
_TAG_SCORES = {"article": 25, "main": 15}
_NAME_SCORE = 15
_HEADLINE_FACTOR = 4
_SIBLING_SCORE_RATIO = 0.2
_EMBEDDED_CONTENT_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table ul".split()
)
_MAX_PROSE_LINK_DENSITY = 0.25
_MIN_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, one block per line in document order.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments
    are removed. HTML entities are decoded, and whitespace within a block is collapsed to a single
    space. A ``<br>`` ends a block.

    Null, empty and boilerplate-only pages produce an empty string. Each row is parsed independently
    and in full, regardless of length or nesting depth. Other columns are preserved, and an existing
    ``text`` column is overwritten.
    """

    def extract_chunk(chunk):
        return ([extract_article(page) for page in chunk.to_pylist()],)

    return annotate(pages, extract_chunk, "text string", sanitize_utf8(column))


def extract_article(page: str) -> str:
    """Extract the article text from a single HTML page."""
    outline = parse_outline(page)
    if not outline.marks_article and all(map(_is_mostly_links, outline.blocks)):
        # Some frameworks wrap the whole page in a form, so look for prose inside such wrappers.
        fallback_outline = parse_outline(page, open_wrappers=True)
        if any(len(block.text) >= MIN_PROSE_CHARS for block in fallback_outline.blocks):
            outline = fallback_outline
    if not outline.blocks:
        return ""
    return "\n".join(block.text for block in _ScoredTree(outline).article())


class _ScoredTree:
    def __init__(self, outline: Outline):
        self._blocks = outline.blocks
        self._elements = outline.elements
        self._chars = [0, *accumulate(len(block.text) for block in self._blocks)]
        self._link_chars = [0, *accumulate(block.link_chars for block in self._blocks)]
        self._links = [0, *accumulate(block.n_links for block in self._blocks)]
        self._headlines = [
            0,
            *accumulate(block.owner.tag == "h1" for block in self._blocks),
        ]

        raw_scores: dict[Element, float] = defaultdict(float)
        for block in self._blocks:
            block_score = _score_block(block)
            owner = block.owner
            container = owner.parent if owner.tag in PARAGRAPH_TAGS else owner
            for weight, ancestor in zip(
                _ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container)
            ):
                raw_scores[ancestor] += weight * block_score
        self._scores = {
            element: self._score(element, score)
            for element, score in raw_scores.items()
        }

    def article(self) -> list[Block]:
        """Return the blocks of the best container and related siblings, excluding nested menus."""
        best = self._best_container()
        best_and_ancestors = set(_iter_self_and_ancestors(best))
        selected = self._parts(best)
        depth_deltas = [0] * (len(self._blocks) + 1)
        for element in self._elements:
            if element in selected:
                delta = 1
            elif self._is_menu(element) and element not in best_and_ancestors:
                delta = -1
            else:
                continue
            depth_deltas[element.first] += delta
            depth_deltas[element.end] -= delta
        sibling_text_parent = None if best.tag in _TAG_SCORES else best.parent
        return [
            block
            for block, depth in zip(self._blocks, accumulate(depth_deltas))
            if depth > 0 or (block.owner is sibling_text_parent and _is_prose(block))
        ]

    def _score(self, element: Element, score: float) -> float:
        """Apply tag and keyword bonuses and the link density penalty to a raw score.

        An ``article`` containing an ``h1`` is boosted so it outscores even a long comment thread.
        """
        score += (
            _TAG_SCORES.get(element.tag, 0) + _NAME_SCORE * element.named_as_article
        )
        if element.tag == "article" and _sum_within_element(self._headlines, element):
            score *= _HEADLINE_FACTOR
        return score * (1 - self._link_density(element))

    def _parts(self, best: Element) -> set[Element]:
        """Select the best container, related siblings, and headings, lists etc. between them."""
        siblings = [
            element for element in self._elements if element.parent is best.parent
        ]
        selected = {
            best,
            *(sibling for sibling in siblings if self._belongs(sibling, best)),
        }
        start = min(part.first for part in selected)
        end = max(part.end for part in selected)
        return selected | {
            sibling
            for sibling in siblings
            if sibling.tag in _EMBEDDED_CONTENT_TAGS
            and start < sibling.end < end
            and not self._is_menu(sibling)
        }

    def _best_container(self) -> Element:
        """Return the top-scoring element, expanded to its article or wrappers that add no text."""
        best = max(self._scores, key=self._scores.get)
        for ancestor in _iter_self_and_ancestors(best):
            if ancestor.tag == "article":
                return ancestor
        while best.parent and (best.parent.first, best.parent.end) == (
            best.first,
            best.end,
        ):
            self._scores[best.parent] = self._scores[best]
            best = best.parent
        if best.tag == "section" and (
            best.parent.tag == "main" or best.parent.named_as_article
        ):
            return best.parent
        return best

    def _belongs(self, sibling: Element, best: Element) -> bool:
        if best.tag in _TAG_SCORES and sibling.tag != best.tag:
            return False
        if sibling.tag not in PARAGRAPH_TAGS:
            return (
                self._scores.get(sibling, 0)
                >= _SIBLING_SCORE_RATIO * self._scores.get(best, 0)
                > 0
            )
        if self._link_density(sibling) > _MAX_PROSE_LINK_DENSITY:
            return False
        if sibling.tag in HEADING_TAGS:
            return sibling.first < best.first
        is_long = _sum_within_element(self._chars, sibling) >= MIN_PROSE_CHARS
        return is_long or self._blocks[sibling.end - 1].text.endswith((".", "!", "?"))

    def _is_menu(self, element: Element) -> bool:
        return (
            element.tag not in PARAGRAPH_TAGS
            and _sum_within_element(self._links, element) >= _MIN_MENU_LINKS
            and self._link_density(element) > _MENU_LINK_DENSITY
        )

    def _link_density(self, element: Element) -> float:
        return _sum_within_element(self._link_chars, element) / _sum_within_element(
            self._chars, element
        )


def _score_block(block: Block) -> float:
    length = len(block.text)
    n_commas = block.text.count(",") + block.text.count("，")
    return min(length / 25, 1) + min(length / 100, 3) + n_commas


def _is_mostly_links(block: Block) -> bool:
    return block.link_chars > _MENU_LINK_DENSITY * len(block.text)


def _is_prose(block: Block) -> bool:
    length = len(block.text)
    return (
        length >= MIN_PROSE_CHARS
        and block.link_chars <= _MAX_PROSE_LINK_DENSITY * length
    )


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
