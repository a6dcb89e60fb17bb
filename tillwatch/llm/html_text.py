"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

The parser splits a page into one line per block, so minified HTML needs no special handling. A line's ratio is its
number of text characters per tag, excluding links and elements that the markup identifies as boilerplate. The
ratios are smoothed with a Gaussian kernel and split into two clusters. The element containing the high-ratio lines
is the content region, which is returned in full, including headings and short paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from tillwatch.llm.batches import slice_batches

# HTML element categories, by tag name.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("html body main article section div center form td".split())
_BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "p pre blockquote address hr ul ol li dl dt dd figure figcaption details summary fieldset".split()
    )
    | frozenset("hgroup table caption thead tbody tfoot tr th".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio".split()
)
_FORM_CONTROL_TAGS = frozenset("button select textarea".split())
# Maps a start tag to the open elements it implicitly closes, for elements whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead
    footer foot contentinfo copyright sidebar side aside complementary widget related recommended trending
    ad ads advert adverts advertisement advertising adsbygoogle banner promo promotion sponsor sponsored
    cookie cookies consent gdpr notice alert alertdialog dialog modal popup newsletter subscribe signup login search
    share sharing social comment comments commentlist reply replies respond responses discussion
    """.split())
# Class prefixes that describe the page rather than mark boilerplate, e.g. "has-sidebar" or "category-social".
_MODIFIER_WORDS = frozenset("has with without no is tag category".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(reader )?(comments?|kommentare?|commentaires?|comentarios?)[\W\d]*", re.I
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

SMOOTHING_LINES = 1.0

_MIN_REGION_CONTENT_RATIO = 0.8
_MAX_LINK_DENSITY = 0.6
_LINES_BELOW_HEADLINE = 4
_MIN_PARAGRAPH_CHARS = 40


def extract_main_text(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length in code points (``n_chars``) for each row.

    HTML is never truncated. Null or empty HTML and boilerplate-only pages produce empty text. Rows are processed
    independently, so null ids, null URLs and duplicate rows are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    input_df = pages.select(
        col(id_column).cast("long").alias("page_id"),
        col(url_column).cast("string").alias("url"),
        coalesce(col(html_column).cast("string"), lit("")).alias("html"),
    )
    extracted = input_df.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Return the article's text blocks in document order, one per line and separated by blank lines."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    _mark_comment_sections(lines)
    _mark_boilerplate(parser.elements)
    if wrapper := _find_misclassified_wrapper(parser.elements, lines):
        wrapper.main = True
        _mark_boilerplate(parser.elements)
    text_chars = np.array(
        [
            0 if line.element.furniture else line.chars - line.link_chars
            for line in lines
        ],
        float,
    )
    if not text_chars.any():
        return ""
    smoothed = gaussian_smooth(
        text_chars / [max(line.tags, 1) for line in lines], smoothing
    )
    content_chars = text_chars * (smoothed >= compute_two_cluster_threshold(smoothed))
    region = _find_content_region(
        parser.elements, lines, content_chars if content_chars.any() else text_chars
    )
    return "\n\n".join(
        line.text
        for line in lines
        if region.holds(line.element) and _is_article_text(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def compute_two_cluster_threshold(values: np.ndarray) -> float:
    """Split the values, plus an added zero, into two clusters and return the minimum of the upper cluster.

    The split minimizes within-cluster variance of the square roots, so that one very long paragraph does not form
    its own cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    sums = np.cumsum(np.sqrt(sorted_values))
    n_lower = np.arange(1, len(sorted_values))
    n_upper = len(sorted_values) - n_lower
    separation = (
        n_lower
        * n_upper
        * ((sums[-1] - sums[:-1]) / n_upper - sums[:-1] / n_lower) ** 2
    )
    return sorted_values[separation.argmax() + 1]


@dataclass(eq=False)
class _Element:
    """An HTML element, numbered in document order. Its descendants span ``number + 1`` through ``last``."""

    tag: str
    number: int
    parent: _Element | None = None
    block: _Element | None = None
    last: float = float("inf")
    kind: str = ""
    unread: bool = False
    link: bool = False
    main: bool = False
    suspect: bool = False
    furniture: bool = False
    article: _Element | None = None
    in_header: bool = False

    def holds(self, other: _Element) -> bool:
        return self.number <= other.number <= self.last


@dataclass
class _Line:
    text: str
    element: _Element
    tags: int
    chars: int
    link_chars: int


class _LineParser(HTMLParser):
    """Parse a page into text lines, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = _Element("", 0)
        root.block = root
        self.elements = [root]
        self.lines: list[_Line] = []
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._end_line()
        if tag in _BLOCK_TAGS:
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        elif tag == "br":
            self._parts.append(" ")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or tag in _FORM_CONTROL_TAGS
            or self._ends_inline(tag)
        ):
            self._close(tag)
        elif tag == "p" and not self._open[-1].unread:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._parts.append(data)
            if element.link:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse any ``<![...`` as a comment, as browsers do. The base class raises an error for most of them."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = _Element(tag, len(self.elements), parent)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.kind = attributes.get("class") or (tag if tag == "section" else "")
        element.link = parent.link or (tag == "a" and "href" in attributes)
        element.main = (
            tag == "main"
            or attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        element.suspect = tag == "form" or (
            tag not in ("html", "body") and _has_boilerplate_name(tag, attributes)
        )
        hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
        inline_boilerplate = (
            element.suspect and tag not in _BLOCK_TAGS and not self._open_tags["pre"]
        )
        element.unread = (
            parent.unread
            or hidden
            or inline_boilerplate
            or tag in _SKIPPED_TAGS
            or tag in _FORM_CONTROL_TAGS
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _ends_inline(self, tag: str) -> bool:
        """Return whether this tag was opened in the current block. If not, its end tag must not close the block."""
        element = self._open[-1]
        while element.tag != tag and element.block is not element:
            element = element.parent
        return element.tag == tag

    def _close(self, tag: str) -> None:
        while True:
            element = self._open[-1]
            if element.block is element and not element.unread:
                self._end_line()
            element.last = len(self.elements) - 1
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        words = "".join(self._parts).split()
        if words:
            text = " ".join(words)
            chars = len(text) - len(words) + 1
            self.lines.append(
                _Line(text, self._open[-1].block, self._tags, chars, self._link_chars)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts = pa.array(
            [extract_article_text(html) for html in batch["html"].to_pylist()],
            pa.string(),
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the element's class, id or role indicates boilerplate.

    Heading ids are ignored because they are link anchors that just repeat the heading text.
    """
    for attribute in (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    ):
        for name in attributes.get(attribute, "").split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            is_page_header = words[-1:] == ["header"] and words[0] in (
                "header",
                "site",
                "page",
                "top",
                "main",
            )
            if is_page_header or (
                _MODIFIER_WORDS.isdisjoint(words[:-1])
                and not _BOILERPLATE_WORDS.isdisjoint(words)
            ):
                return True
    return False


def _mark_comment_sections(lines: list[_Line]) -> None:
    """Flag containers that start with a heading such as "3 comments" as suspected boilerplate."""
    for prev_line, line in pairwise(lines):
        if line.element.tag in _HEADING_TAGS and _COMMENTS_HEADING_PATTERN.fullmatch(
            line.text
        ):
            section = _find_common_container(line.element)
            section.suspect |= not section.holds(prev_line.element)


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag boilerplate elements based on their tag, class, id or role.

    Forms and elements with boilerplate names are exempt if they wrap the article. A header counts as part of the
    article if it is inside an ``<article>`` or, on pages without one, is a direct child of ``<main>``.
    """
    has_article = any(element.tag == "article" for element in elements)
    for element in elements[1:]:
        element.article = element.parent.article or (
            element if element.tag == "article" else None
        )
    for element in reversed(elements[1:]):
        element.parent.main |= element.main or (
            element.tag == "h1" and element.article is not None
        )
    for element in elements[1:]:
        in_article = (
            element.article is not None if has_article else element.parent.tag == "main"
        )
        is_article_header = element.tag == "header" and in_article
        is_boilerplate = (
            element.tag in _BOILERPLATE_TAGS and not is_article_header
        ) or (element.suspect and not element.main)
        element.furniture = element.parent.furniture or is_boilerplate
        element.in_header = element.parent.in_header or is_article_header


def _find_misclassified_wrapper(
    elements: list[_Element], lines: list[_Line]
) -> _Element | None:
    """Find the innermost element with a headline and most paragraphs, if boilerplate removal left no article.

    Some sites wrap the whole page in a form, or in a layout element with a name such as "content-sidebar-wrap".
    """
    remaining = [line for line in lines if not line.element.furniture]
    has_article_markup = elements[0].main or any(
        line.element.tag == "h1" or line.element.article for line in remaining
    )
    if has_article_markup or sum(map(_is_paragraph, remaining)) > 1:
        return None
    n_headlines = _totals(elements, lines, [line.element.tag == "h1" for line in lines])
    n_paragraphs = _totals(elements, lines, [_is_paragraph(line) for line in lines])
    threshold = max(n_paragraphs[0] / 2, 1)
    wrappers = [
        element
        for element in elements
        if n_headlines[element.number] and n_paragraphs[element.number] > threshold
    ]
    return wrappers[-1] if wrappers else None


def _totals(
    elements: list[_Element], lines: list[_Line], values: list[float]
) -> list[float]:
    """Sum the per-line values over each element's subtree."""
    totals = [0.0] * len(elements)
    for line, value in zip(lines, values):
        totals[line.element.number] += value
    for element in reversed(elements[1:]):
        totals[element.parent.number] += totals[element.number]
    return totals


def _find_content_region(
    elements: list[_Element], lines: list[_Line], content_chars: np.ndarray
) -> _Element:
    """Find the headline's article container, falling back to the innermost container with most of the content.

    A region inside an ``<article>`` is expanded to the whole article.
    """
    weights = _totals(elements, lines, content_chars.tolist())
    candidates = [
        element
        for element in elements
        if weights[element.number] >= _MIN_REGION_CONTENT_RATIO * weights[0]
    ]
    region = _find_article_container(lines, content_chars) or _find_common_container(
        candidates[-1]
    )
    return region.article or region


def _find_article_container(
    lines: list[_Line], content_chars: np.ndarray
) -> _Element | None:
    """Return the container of the headline and its paragraphs, or None if no headline is followed by text.

    Article paragraphs are siblings, whereas each reader comment or teaser has its own wrapper.
    """
    text_indices = [i for i, line in enumerate(lines) if _is_article_text(line)]
    headline_indices = [i for i in text_indices if lines[i].element.tag == "h1"]
    if not headline_indices:
        return None
    start = max(
        [i for i in headline_indices if i <= content_chars.argmax()],
        default=headline_indices[0],
    )
    headline = lines[start].element
    line_sizes: defaultdict[_Element, list[float]] = defaultdict(list)
    for i in text_indices:
        if i > start and content_chars[i] and lines[i].element.parent:
            line_sizes[_find_common_container(lines[i].element.parent)].append(
                content_chars[i]
            )
    if (
        headline.article
        or not line_sizes
        or not content_chars[start + 1 : start + 1 + _LINES_BELOW_HEADLINE].any()
    ):
        return headline.article
    first_container = next(iter(line_sizes))
    candidates = [
        container
        for container in line_sizes
        if container is first_container
        or sum(size >= _MIN_PARAGRAPH_CHARS for size in line_sizes[container]) > 1
    ]
    body = max(candidates, key=lambda container: sum(line_sizes[container]))
    sections = [
        container
        for container in line_sizes
        if container is body or body.kind and container.kind == body.kind
    ]
    ancestor = _find_common_container(headline, *sections)
    return (
        _find_common_container(*sections)
        if ancestor.tag in ("", "html", "body")
        else ancestor
    )


def _find_common_container(element: _Element, *others: _Element) -> _Element:
    """Return the innermost container enclosing all the given elements."""
    while element.parent and not (
        element.tag in _CONTAINER_TAGS and all(map(element.holds, others))
    ):
        element = element.parent
    return element


def _is_paragraph(line: _Line) -> bool:
    return line.chars - line.link_chars >= _MIN_PARAGRAPH_CHARS


def _is_article_text(line: _Line) -> bool:
    element = line.element
    if element.furniture or (element.in_header and element.tag not in _HEADING_TAGS):
        return False
    is_body_text = element.article is not None and (
        element.tag == "p" or element.tag in _HEADING_TAGS
    )
    return is_body_text or line.link_chars <= _MAX_LINK_DENSITY * line.chars
