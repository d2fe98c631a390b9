"""Main content extraction from web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

A streaming parser splits each page into lines, one per text block. The per-line text-to-tag ratios are smoothed and
clustered into dense and sparse lines, and the element containing the dense lines is selected as the article.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.cluster.tasks import repartition_if_small

# HTML tags grouped by their role in a page.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div fieldset form main section summary table td th tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget
    """.split())
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# Score multiplier for dense text in an element that also contains the page's headline.
_HEADLINE_WEIGHT = 5

# Score multiplier for dense text marked up as an article or as the page's main content.
_ARTICLE_WEIGHT = 2


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    style: str = ""
    parent: "_Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    is_named_furniture: bool = False
    is_furniture: bool = False
    in_article: bool = False
    has_headline: bool = False
    first_line: int = 0
    end_line: int = 0
    children: list["_Element"] = field(default_factory=list)


@dataclass(slots=True)
class _Line:
    text: str
    tags: int
    linked: int
    block: _Element


class _LineReader(HTMLParser):
    """Parses HTML into text lines and a tree of their enclosing block elements, repairing unclosed tags."""

    def __init__(self):
        super().__init__()
        self.lines, self.blocks = [], [_Element("")]
        self._open, self._open_tags, self._block = (
            [self.blocks[0]],
            Counter(),
            self.blocks[0],
        )
        self._parts, self._tags, self._linked = [], 0, 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(_Line(text, self._tags, self._linked, self._block))
            self._tags = 0
        self._parts, self._linked = [], 0

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._block:
                self._end_line()
                element.end_line, self._block = len(self.lines), element.parent
                self._block.has_headline |= element.has_headline
            if element.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._open[-1].is_unseen or self._open[-1] is self._block:
            if tag in _BLOCK_TAGS and self._block.tag == "p":
                self._close("p")
            while self._block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._block.tag)
        if tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        enclosing = self._open[-1]
        if (tag in _BLOCK_TAGS or tag in ("br", "hr")) and not enclosing.is_unseen:
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return

        attr_map = {name: value or "" for name, value in attrs}
        names = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
        )
        has_keyword = tag not in ("html", "body", "main") and any(
            token.lower() in _BOILERPLATE_KEYWORDS
            for token in _NAME_TOKEN_PATTERN.findall(names)
        )
        is_hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        element = _Element(
            tag, attr_map.get("class", ""), self._block, first_line=len(self.lines)
        )
        element.is_unseen = enclosing.is_unseen or tag in _IGNORED_TAGS or is_hidden
        element.is_link = (
            tag not in _PROSE_TAGS
            and enclosing.is_link
            or tag == "a"
            and "href" in attr_map
        )
        if tag in _BLOCK_TAGS and not enclosing.is_unseen:
            element.is_named_furniture = (
                tag == "form" or has_keyword and tag not in _HEADINGS
            )
            element.has_headline = tag in ("h1", "main")
            element.in_article = (
                self._block.in_article
                or tag in ("article", "main")
                or attr_map.get("role") == "main"
            )
            self._block.children.append(element)
            self.blocks.append(element)
            self._block = element
        elif has_keyword and not (
            self._open_tags["pre"]
            or self._open_tags["code"]
            or self._block.tag in _HEADINGS
        ):
            element.is_unseen = True
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; some Python versions raise on unknown marked sections."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_line()
        self._block.end_line = len(self.lines)


def _prose_lengths(page: _LineReader) -> np.ndarray:
    """Flag boilerplate blocks and return each line's character count, or 0 for boilerplate and menu entries."""
    lengths = np.array([len(line.text) for line in page.lines])
    offsets = [0, *np.cumsum(lengths).tolist()]
    for block in page.blocks[1:]:
        wraps_page = (
            block.has_headline
            and 2 * (offsets[block.end_line] - offsets[block.first_line]) > offsets[-1]
        )
        is_boilerplate = (
            block.tag in _BOILERPLATE_TAGS
            or block.is_named_furniture
            and not wraps_page
        )
        is_headline = (
            block.tag == "h1"
            and block.parent.in_article
            and not block.parent.parent.is_furniture
        )
        block.is_furniture = (
            is_boilerplate or block.parent.is_furniture and not is_headline
        )

    def is_menu_entry(line: _Line) -> bool:
        return (
            line.linked > 0.7 * len(line.text)
            and line.block.tag != "p"
            and line.block.tag not in _HEADINGS
        )

    return lengths * [
        not line.block.is_furniture and not is_menu_entry(line) for line in page.lines
    ]


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing across neighbouring lines, zero-padding both ends of the page."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary. The sparse centroid is fixed at 0 so that an entire page can be dense."""
    threshold = 0.0
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _find_content_region(
    root: _Element, dense_lengths: np.ndarray, prose_lengths: np.ndarray
) -> _Element:
    """Descend to the element containing most of the dense text, stopping where the content spans several siblings."""
    dense_cumsum, prose_cumsum = (
        [0, *np.cumsum(lengths).tolist()] for lengths in (dense_lengths, prose_lengths)
    )

    def count_chars(cumsum: list[int], element: _Element) -> int:
        return cumsum[element.end_line] - cumsum[element.first_line]

    def score(element: _Element) -> int:
        return count_chars(dense_cumsum, element) * (
            _HEADLINE_WEIGHT if element.has_headline else 1
        )

    def is_continuation(sibling: _Element, best: _Element) -> bool:
        if sibling.tag in _PROSE_TAGS:
            cumsum = dense_cumsum if best.has_headline else prose_cumsum
            return (
                sibling.parent.tag not in ("", "body")
                and count_chars(cumsum, sibling) > 0
            )
        has_same_markup = best.tag != "article" and (sibling.tag, sibling.style) == (
            best.tag,
            best.style,
        )
        if best.tag == "section" or best.style:
            return has_same_markup and count_chars(prose_cumsum, sibling) > 0
        return (
            has_same_markup
            and not best.has_headline
            and count_chars(dense_cumsum, sibling) > 0
        )

    region = root
    while region.children and region.tag != "article":
        best = max(region.children, key=score)
        if best.tag in _PROSE_TAGS or score(best) < 2 * (
            count_chars(dense_cumsum, region) - count_chars(dense_cumsum, best)
        ):
            break
        if any(
            is_continuation(sibling, best)
            for sibling in region.children
            if sibling is not best
        ):
            break
        region = best
    return region


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """Extract the article text from a single page, with one block per line."""
    page = _LineReader()
    page.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    page.close()
    if not page.lines or not (prose_lengths := _prose_lengths(page)).any():
        return ""
    smoothed = smooth(prose_lengths / [max(line.tags, 1) for line in page.lines], sigma)
    is_dense = (prose_lengths > 0) & (
        smoothed >= cluster_threshold(smoothed[prose_lengths > 0])
    )
    weights = [_ARTICLE_WEIGHT if line.block.in_article else 1 for line in page.lines]
    region = _find_content_region(
        page.blocks[0], prose_lengths * is_dense * weights, prose_lengths
    )

    # Headings and short paragraphs have low text density, so keep them based on their position or markup.
    region_indices = [
        i for i in range(region.first_line, region.end_line) if prose_lengths[i]
    ]
    dense_indices = [i for i in region_indices if is_dense[i]]
    dense_markup = {
        (page.lines[i].block.tag, page.lines[i].block.style) for i in dense_indices
    }

    def is_content_line(i: int) -> bool:
        block = page.lines[i].block
        has_content_markup = (
            block.tag in _PROSE_TAGS or (block.tag, block.style) in dense_markup
        )
        return dense_indices[0] <= i <= dense_indices[-1] or has_content_markup

    return "\n".join(page.lines[i].text for i in region_indices if is_content_line(i))


def extract_main_text(
    pages: DataFrame, *, html: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add or replace the ``text`` column with the article text of each page. Pages are processed independently.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order; ``<br>`` ends a block. ``sigma`` is the smoothing kernel's standard deviation, in lines.

    A page that is null, empty or has no article yields an empty string. There is no limit on page length or nesting
    depth, and malformed markup is repaired. Equally dense regions are all kept. Each input row produces exactly one
    output row, including duplicates.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, got {sigma}")

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(source.as_py(), sigma) for source in sources], pa.string()
        )

    return repartition_if_small(pages).withColumn("text", extract(html))
