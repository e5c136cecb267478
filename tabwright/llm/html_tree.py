"""A lenient HTML parser that produces a flat list of elements in document order, and the text between their tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tag names, grouped by how the HTML standard parses and renders them.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {"article", "body", "center", "div", "form", "main", "section", "td"}
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | {
        "address",
        "aside",
        "blockquote",
        "caption",
        "dd",
        "details",
        "dialog",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "header",
        "hgroup",
        "hr",
        "li",
        "menu",
        "nav",
        "ol",
        "p",
        "pre",
        "summary",
        "table",
        "tbody",
        "tfoot",
        "th",
        "thead",
        "tr",
        "ul",
    }
)
# Open blocks that each start tag implicitly closes. Paragraphs and headings are handled separately.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` and ``block`` (nearest block ancestor, or itself) are indices into ``Page.elements``."""

    tag: str
    attributes: str
    parent: int
    block: int


class Page:
    """A parsed HTML page.

    ``elements[0]`` is the body. ``blocks`` has one list of (element index, text) runs per span between block tags.
    Missing and unmatched end tags are tolerated. Parsing is iterative, so any nesting depth is safe.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", "", 0, 0)]
        self.blocks: list[list[tuple[int, str]]] = [[]]
        self._current, self._n_open = 0, Counter()
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag in BLOCK_TAGS and self.blocks[-1]:
                self.blocks.append([])
            if is_end_tag:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        try:
            text = unescape(text)
        except ValueError:
            # Python rejects integers with thousands of digits. Such character references are invalid anyway.
            text = unescape(re.sub(r"&#\d{99,};?", "�", text))
        self.blocks[-1].append((self._current, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                block := self._open_block().tag
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self._end(block)
            if block in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS):
                self._end(block)
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            self._add_text(" ")
        index = len(self.elements)
        block = index if tag in BLOCK_TAGS else self.elements[self._current].block
        self.elements.append(Element(tag, attributes, self._current, block))
        if tag not in VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._current = index
            self._n_open[tag if tag in BLOCK_TAGS else (tag, block)] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any. Inline end tags only match within the current block."""
        is_open = self._n_open.get(
            tag if tag in BLOCK_TAGS else (tag, self.elements[self._current].block)
        )
        while is_open:
            closed = self.elements[self._current]
            self._n_open[
                closed.tag if closed.tag in BLOCK_TAGS else (closed.tag, closed.block)
            ] -= 1
            self._current, is_open = closed.parent, closed.tag != tag

    def _open_block(self) -> Element:
        return self.elements[self.elements[self._current].block]
