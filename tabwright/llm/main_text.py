"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised for link text. Its density sum is the total density of
its children, and peaks at the element containing the article's paragraphs. The minimum density on the path from
that element to the body is the threshold that any other part of the article must meet.

Elements marked up as boilerplate (menus, adverts, comments and so on) count as link text and are removed.
So are repeated sibling containers with links after the article, which usually form an unmarked comment thread.
A plain-text container above a menu that precedes the headline is treated as a site notice and is also removed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tabwright.llm.batches import apply_text_udf
from tabwright.llm.columns import text_or_empty
from tabwright.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
)

BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "select",
    "svg",
    "template",
}
# Tokens in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "adverts",
    "alert",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "copyright",
    "dialog",
    "foot",
    "footer",
    "header",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "share",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "widget",
}
PROSE_TAGS = HEADING_TAGS | {"blockquote", "ol", "p", "pre", "ul"}
BOX_TAGS = {"article", "div", "li"}

# A block with multiple links is treated as a menu if link text exceeds this fraction of its text.
MENU_LINK_DENSITY = 0.8
MIN_THREAD_BOXES = 3

_NAME_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*(?![a-z])")
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_ATTR_PATTERN = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the article ``text`` extracted from each page's full HTML, and its length ``n_chars``.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks
    are joined in document order with a blank line. Null, empty and boilerplate-only pages yield an empty string.
    Duplicate rows get identical results. Existing columns with the output names are overwritten, and empty input
    returns no rows.
    """
    text = apply_text_udf(
        text_or_empty(html_col),
        "text string",
        lambda htmls: [list(map(main_text, htmls))],
    )["text"]
    return pages.withColumns({"text": text, "n_chars": length(text).cast("long")})


def main_text(html: str) -> str:
    page = Page(html)
    is_content = DensityStats(page).content()
    blocks = (
        "".join([text for idx, text in runs if is_content[idx]]).split()
        for runs in page.blocks
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


class DensityStats:
    """Per-element counts and text densities, stored in lists parallel to ``page.elements``."""

    def __init__(self, page: Page):
        self.elements = page.elements
        self.parents = [element.parent for element in page.elements]
        direct_chars = [0] * len(self.elements)
        for runs in page.blocks:
            for idx, text in runs:
                direct_chars[idx] += len(text.strip())
        self.chars = self._summed(direct_chars)
        is_link = [
            element.tag == "a" and "href" in element.attributes.lower()
            for element in self.elements
        ]
        self.is_furniture = self._furniture(is_link)
        counts_as_link = [
            link or boilerplate for link, boilerplate in zip(is_link, self.is_furniture)
        ]
        direct_link_chars = [
            n * in_link
            for n, in_link in zip(direct_chars, self._inherited(counts_as_link))
        ]
        self.link_chars, self.links = self._summed(direct_link_chars), self._summed(
            counts_as_link
        )
        self.is_menu = self._menus(direct_chars, direct_link_chars, is_link)

        self.page_link_share = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        tag_counts = [size - 1 for size in self._summed([1] * len(self.elements))]
        self.density = list(
            map(self._composite, self.chars, self.link_chars, tag_counts, self.links)
        )
        # Text directly inside a container counts as one additional child.
        self.density_sum = [
            (
                self._composite(n, n_link_chars, 1, 0)
                if element.tag in CONTAINER_TAGS
                else 0.0
            )
            for element, n, n_link_chars in zip(
                self.elements, direct_chars, direct_link_chars
            )
        ]
        for parent, density in zip(self.parents[1:], self.density[1:]):
            self.density_sum[parent] += density

    def content(self) -> list[bool]:
        """Return a flag per element indicating whether its direct text belongs to the article."""
        peaks = self._peaks()
        article_idx = self._story(peaks[0])
        threshold = min(self.density[idx] for idx in self._path_to_body(peaks[0]))
        is_sparse = self._inherited(
            [density < threshold or not density for density in self.density]
        )
        is_notice = self._notices(article_idx)

        is_selected = [idx == article_idx for idx in range(len(self.elements))]
        for idx, peak in enumerate(peaks):
            if is_sparse[idx] or self.elements[article_idx].tag == "article":
                continue
            if self._continues(idx, article_idx):
                is_selected[idx] = True
            elif peak is not None and not is_notice[peak]:
                is_selected[peak] = True
        is_dropped = self._inherited(
            [menu and idx > article_idx for idx, menu in enumerate(self.is_menu)]
        )
        flags = zip(self._inherited(is_selected), is_dropped, self.is_furniture)
        return [
            selected and not (dropped or boilerplate) and self.density[0] > 0
            for selected, dropped, boilerplate in flags
        ]

    def _composite(
        self, n_chars: int, n_link_chars: int, n_tags: int, n_links: int
    ) -> float:
        if n_chars == n_link_chars:
            return 0.0
        n_tags = max(n_tags, 1)
        base = math.log(
            n_chars / (n_chars - n_link_chars) * n_link_chars
            + self.page_link_share * n_chars
            + math.e
        )
        return (
            n_chars
            / n_tags
            * math.log(
                (n_chars + 1) / max(n_link_chars, 1) * n_tags / max(n_links, 1), base
            )
        )

    def _peaks(self) -> list[int | None]:
        """Return the container with the highest density sum in each element's subtree, taking the first on ties."""
        peaks = [
            idx if element.tag in CONTAINER_TAGS else None
            for idx, element in enumerate(self.elements)
        ]
        for idx in range(len(peaks) - 1, 0, -1):
            candidate = peaks[idx]
            best = peaks[self.parents[idx]]
            if candidate is not None and (
                best is None
                or (self.density_sum[candidate], -candidate)
                > (self.density_sum[best], -best)
            ):
                peaks[self.parents[idx]] = candidate
        return peaks

    def _story(self, peak: int) -> int:
        """Return the outermost ``<article>`` enclosing the peak, else the densest one inside it, else the peak."""
        ancestors = [
            idx
            for idx in self._path_to_body(peak)
            if self.elements[idx].tag == "article"
        ]
        if ancestors:
            return ancestors[-1]
        in_subtree = self._inherited([idx == peak for idx in range(len(self.elements))])
        descendants = [
            idx
            for idx, element in enumerate(self.elements)
            if in_subtree[idx] and element.tag == "article"
        ]
        return max(
            filter(self.density.__getitem__, descendants),
            key=self.density_sum.__getitem__,
            default=peak,
        )

    def _continues(self, idx: int, article_idx: int) -> bool:
        """Check whether a sibling continues the article, as prose (e.g. its headline) or a same-markup section."""
        element = self.elements[idx]
        article = self.elements[article_idx]
        has_same_markup = (element.tag, element.attributes) == (
            article.tag,
            article.attributes,
        )
        is_section = has_same_markup and (
            article.tag == "section" or article.attributes != ""
        )
        is_prose = element.tag in PROSE_TAGS and (
            idx < article_idx or article.parent > 0
        )
        return element.parent == article.parent and (is_prose or is_section)

    def _notices(self, article_idx: int) -> list[bool]:
        """Flag site notices: elements without prose markup that appear above a menu preceding the headline."""
        indices = range(len(self.elements))
        tags = [element.tag for element in self.elements]
        in_article = self._inherited([idx == article_idx for idx in indices])
        headline_idx = next(
            (
                idx
                for idx in indices
                if tags[idx] == "h1" and (idx < article_idx or in_article[idx])
            ),
            0,
        )
        ancestors = set(self._path_to_body(headline_idx))
        menu_idx = max(
            (
                idx
                for idx in range(headline_idx)
                if self.is_menu[idx] and idx not in ancestors
            ),
            default=0,
        )
        prose_counts = self._summed([tag in PROSE_TAGS for tag in tags])
        return [idx < menu_idx and not prose_counts[idx] for idx in indices]

    def _furniture(self, is_link: list[bool]) -> list[bool]:
        """Flag boilerplate and comment threads, ignoring boilerplate markup that wraps ``<main>`` or the headline."""
        tags = [element.tag for element in self.elements]
        in_article = self._inherited([tag == "article" for tag in tags])
        h1_counts, main_counts, p_counts = (
            self._summed([tag == name for tag in tags]) for name in ("h1", "main", "p")
        )
        is_boilerplate = [
            _is_boilerplate(element)
            and not main_counts[idx]
            and not (h1_counts[idx] and in_article[idx])
            and not (
                h1_counts[idx]
                and p_counts[idx] > 1
                and 2 * self.chars[idx] > self.chars[0]
            )
            for idx, element in enumerate(self.elements)
        ]
        # A comment thread follows a headline and its paragraphs, and consists of containers that each link to an author.
        article_candidates = [
            idx for idx in range(len(tags)) if h1_counts[idx] and p_counts[idx] > 1
        ]
        if article_candidates:
            in_last_candidate = self._inherited(
                [idx == article_candidates[-1] for idx in range(len(tags))]
            )
            link_counts = self._summed(is_link)
            sibling_groups = defaultdict(list)
            for idx in range(article_candidates[-1], len(tags)):
                if (
                    not in_last_candidate[idx]
                    and tags[idx] in BOX_TAGS
                    and link_counts[idx]
                ):
                    sibling_groups[
                        self.parents[idx], tags[idx], self.elements[idx].attributes
                    ].append(idx)
            for idx in chain.from_iterable(
                group
                for group in sibling_groups.values()
                if len(group) >= MIN_THREAD_BOXES
            ):
                is_boilerplate[idx] = True
        return self._inherited(is_boilerplate)

    def _menus(
        self, direct_chars: list[int], direct_link_chars: list[int], is_link: list[bool]
    ) -> list[bool]:
        chars, link_chars, links = (
            self._summed(
                [
                    0 if boilerplate else n
                    for n, boilerplate in zip(counts, self.is_furniture)
                ]
            )
            for counts in (direct_chars, direct_link_chars, is_link)
        )
        return [
            n_links > 1
            and n_link_chars > MENU_LINK_DENSITY * n
            and element.tag in BLOCK_TAGS
            and element.tag not in HEADING_TAGS
            for element, n, n_link_chars, n_links in zip(
                self.elements, chars, link_chars, links
            )
        ]

    def _summed(self, values: list) -> list:
        """Sum the values over each element's subtree, including the element itself."""
        sums, parents = list(values), self.parents
        for idx in range(len(sums) - 1, 0, -1):
            sums[parents[idx]] += sums[idx]
        return sums

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each element's flag to all of its descendants."""
        flags = list(flags)
        for idx, parent in enumerate(self.parents):
            if flags[parent]:
                flags[idx] = True
        return flags

    def _path_to_body(self, idx: int) -> Iterator[int]:
        while idx:
            yield idx
            idx = self.parents[idx]
        yield 0


def _is_boilerplate(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS or not element.attributes:
        return element.tag in BOILERPLATE_TAGS
    if _DISPLAY_NONE_PATTERN.search(element.attributes) or _HIDDEN_ATTR_PATTERN.search(
        _QUOTED_VALUE_PATTERN.sub("", element.attributes)
    ):
        return True
    names = " ".join(_NAME_ATTR_PATTERN.findall(element.attributes))
    return element.tag not in HEADING_TAGS and not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
    )
