"""Extract the main text of web pages by scoring their element trees.

Paragraphs are scored by length and comma count. Scores propagate to ancestor blocks, which are penalised in
proportion to their link density. The top-scoring block is selected, along with siblings that continue its content.
"""

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.corpus import text_bytes
from starmart.llm.html_tree import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
    normalise_whitespace,
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form label menu nav noscript object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment "
    "comments consent cookie cookies copyright discussion disqus foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class or id keywords that indicate main content.
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

# Divisors applied to a paragraph's score for each ancestor block, nearest first.
ANCESTOR_SCORE_DIVISORS = (1, 2, 6, 9, 12)
FULL_PARAGRAPH_CHARS = 25
ARTICLE_FACTOR = 4
CONTENT_FACTOR = 1.5
TITLE_FACTOR = 3
# Minimum score a block in a sibling needs from its own paragraphs: relative to the best block, and absolute.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.35, 0.75

_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)|related( \w+)?|advertisement",
    re.I,
)
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*|[-_]with[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _Paragraph(NamedTuple):
    block: Element
    text: str
    link_length: int

    @property
    def announces_clutter(self) -> bool:
        return bool(_BOILERPLATE_HEADING.fullmatch(self.text))

    @property
    def points(self) -> float:
        comma_count = sum(map(self.text.count, ",，、،"))
        return min(len(self.text) / FULL_PARAGRAPH_CHARS, 1) * (
            1 + comma_count + min(len(self.text) // 100, 3)
        )


def _extract_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = _LAYOUT_NAME.sub(
        "", f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    )
    return {token.lower() for token in _NAME_WORD.findall(names)}


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_content(element: Element) -> bool:
    return (
        _is_main(element)
        or _is_article(element)
        or not CONTENT_KEYWORDS.isdisjoint(_extract_name_tokens(element))
    )


def _is_boilerplate(element: Element, in_content: bool) -> bool:
    """Return whether an element's markup indicates boilerplate. Article headers are exempt, as they hold the title."""
    attributes = element.attributes
    tokens = _extract_name_tokens(element)
    return (
        element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or not BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        or (not in_content and (element.tag == "header" or "header" in tokens))
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _totals(page: Page, values: Iterable[tuple[Element, float]]) -> Counter:
    """Sum the values over each element's subtree."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _collect_subtrees(page: Page, roots: Iterable[Element]) -> set[Element]:
    """Return the given roots and all their descendants."""
    collected = set(roots)
    for element in page.elements:
        if element.parent in collected:
            collected.add(element)
    return collected


def _map_to_layout_blocks(page: Page) -> dict[Element, Element]:
    """Map each text block or header to its nearest enclosing layout block, and any other element to itself."""
    layout = {}
    for element in page.elements:
        layout[element] = (
            layout[element.block]
            if element.tag in TEXT_BLOCK_TAGS or element.tag == "header"
            else element
        )
    return layout


def _extract_content_paragraphs(page: Page) -> list[_Paragraph]:
    lengths = _totals(
        page,
        (
            (fragment.element, len(fragment.text))
            for fragments in page.paragraphs
            for fragment in fragments
        ),
    )
    main_counts = _totals(
        page, ((element, 1) for element in page.elements if _is_main(element))
    )
    title_counts = _totals(
        page, ((element, 1) for element in page.elements if element.tag == "h1")
    )

    def wraps_article(element: Element) -> bool:
        has_most_text = (
            element.tag != "header" and 2 * lengths[element] > lengths[page.elements[0]]
        )
        return element in main_counts or (element in title_counts and has_most_text)

    content = _collect_subtrees(page, filter(_is_content, page.elements))
    flagged = (
        element
        for element in page.elements
        if _is_boilerplate(element, element.parent in content)
    )
    boilerplate = _collect_subtrees(
        page, (element for element in flagged if not wraps_article(element))
    )
    links = _collect_subtrees(
        page, (element for element in page.elements if element.is_link)
    )
    paragraphs = []
    for fragments in page.paragraphs:
        retained = [
            fragment for fragment in fragments if fragment.element not in boilerplate
        ]
        if text := normalise_whitespace(
            "".join(fragment.text for fragment in retained)
        ):
            link_length = sum(
                len(normalise_whitespace(fragment.text))
                for fragment in retained
                if fragment.element in links
            )
            paragraphs.append(
                _Paragraph(retained[0].element.own_block, text, link_length)
            )
    return paragraphs


def _drop_boilerplate_sections(
    page: Page, paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop paragraphs in elements that start with a boilerplate subheading such as "3 comments"."""
    first_children = {element.parent: element for element in reversed(page.elements)}
    headings = (
        para
        for para in paragraphs
        if para.block.tag in HEADING_TAGS - {"h1"} and para.announces_clutter
    )
    sections = (
        heading.block.parent
        for heading in headings
        if first_children[heading.block.parent] is heading.block
    )
    boilerplate = _collect_subtrees(
        page, (element for element in sections if element.parent)
    )
    return [paragraph for paragraph in paragraphs if paragraph.block not in boilerplate]


class _ScoredPage:
    """A page's candidate content paragraphs and the scores of their ancestor blocks."""

    def __init__(self, page: Page):
        self._page = page
        self._paragraphs = _drop_boilerplate_sections(
            page, _extract_content_paragraphs(page)
        )
        self._lengths = _totals(
            page,
            ((paragraph.block, len(paragraph.text)) for paragraph in self._paragraphs),
        )
        self._link_lengths = _totals(
            page,
            (
                (paragraph.block, paragraph.link_length)
                for paragraph in self._paragraphs
            ),
        )
        self._paragraph_counts = Counter(
            paragraph.block for paragraph in self._paragraphs
        )
        self._points = Counter()
        self._own_points = Counter()
        # Blocks containing a title plus other text, and blocks containing only a title.
        self._titled, self._title_wrappers = set(), set()
        layout = _map_to_layout_blocks(page)
        for paragraph in self._paragraphs:
            self._pass_points(paragraph, layout[paragraph.block])

    def _pass_points(self, paragraph: _Paragraph, block: Element) -> None:
        score = paragraph.points
        if paragraph.block.tag == "h1":
            while block.block and self._lengths[block] == len(paragraph.text):
                self._title_wrappers.add(block)
                block = block.block
            self._titled.add(block)
        self._own_points[block] += score
        for divisor in ANCESTOR_SCORE_DIVISORS:
            if block:
                self._points[block] += score / divisor
                block = block.block

    def _score(self, block: Element) -> float:
        factor = (
            ARTICLE_FACTOR
            if _is_article(block)
            else CONTENT_FACTOR if _is_content(block) else 1
        )
        title_bonus = (
            (TITLE_FACTOR - 1) * self._own_points[block] * (block in self._titled)
        )
        return (
            factor
            * (self._points[block] + title_bonus)
            * (1 - self._link_density(block))
        )

    def _link_density(self, element: Element) -> float:
        return self._link_lengths[element] / max(self._lengths[element], 1)

    def _container(self, block: Element) -> Element:
        """Return the block's enclosing article, falling back to its outermost wrapper with no additional text."""
        ancestor = block
        while ancestor and not _is_article(ancestor):
            ancestor = ancestor.parent
        while (
            not ancestor
            and block.parent
            and self._lengths[block.parent] == self._lengths[block]
        ):
            block = block.parent
        return ancestor or block

    def _is_alike(self, container: Element, sibling: Element) -> bool:
        """Return whether tags and classes match. Blocks with no class must be sections or single-paragraph divs."""
        css_class = container.attributes.get("class")
        if (sibling.tag, sibling.attributes.get("class")) != (container.tag, css_class):
            return False
        are_paragraphs = (
            self._paragraph_counts[container] == self._paragraph_counts[sibling] == 1
        )
        return (
            bool(css_class)
            or container.tag == "section"
            or (container.tag == "div" and are_paragraphs)
        )

    def _shares_title(self, container: Element, sibling: Element) -> bool:
        """Return whether a sibling is the container's title, or text under that title in a shared non-root parent."""
        if container in self._titled or container.parent not in self._titled:
            return False
        return sibling in self._title_wrappers or (
            sibling in self._own_points and bool(container.parent.parent)
        )

    def _chosen_blocks(self) -> list[Element]:
        best_block = max(self._points, key=self._score)
        container = self._container(best_block)
        if _is_article(container) or _is_main(container):
            return [container]
        max_scores = self._own_points.copy()
        threshold = max(SIBLING_SHARE * self._points[best_block], SIBLING_POINTS)
        for element in reversed(self._page.elements):
            max_scores[element.parent] = max(
                max_scores[element.parent], max_scores[element]
            )

        def is_continuation(sibling: Element) -> bool:
            is_related = self._is_alike(container, sibling) or self._shares_title(
                container, sibling
            )
            is_candidate = (
                is_related
                or sibling.tag in TEXT_BLOCK_TAGS
                or max_scores[sibling] >= threshold
            )
            return is_candidate and self._link_density(sibling) <= PROSE_LINK_DENSITY

        siblings = (
            element
            for element in self._page.elements
            if element.parent is container.parent
        )
        return [container, *filter(is_continuation, siblings)]

    def _menus(self) -> list[Element]:
        link_counts = _totals(
            self._page,
            ((element, 1) for element in self._page.elements if element.is_link),
        )
        blocks = (
            element
            for element in self._page.elements
            if element.tag in ("div", "ol", "section", "table", "ul")
        )
        return [
            element
            for element in blocks
            if link_counts[element] > 1
            and self._link_density(element) > MENU_LINK_DENSITY
        ]

    def article(self) -> str:
        """Return the text of the selected blocks, excluding nested link lists."""
        if not self._paragraphs:
            return ""
        selected = _collect_subtrees(self._page, self._chosen_blocks())
        content = selected - _collect_subtrees(
            self._page, selected.intersection(self._menus())
        )
        return " ".join(
            paragraph.text
            for paragraph in self._paragraphs
            if paragraph.block in content
        )


def extract_main_text(html: Column | str) -> Column:
    """Return the main text of each page, without menus, banners, sidebars, adverts, forms, scripts or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space
    in document order. Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on
    a best-effort basis, and long pages are never truncated. Score ties resolve to the first block. Extraction
    runs row by row, so it requires no shuffle and preserves duplicate rows.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        sources = (page.as_py().decode("utf-8-sig", errors="replace") for page in pages)
        return pa.array(
            (_ScoredPage(Page(source)).article() for source in sources),
            pa.string(),
            size=len(pages),
        )

    return extract(text_bytes(html))
