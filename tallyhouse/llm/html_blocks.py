"""Parse possibly malformed HTML into text blocks, each linked to its enclosing elements."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import Optional

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
# Elements whose content is parsed as markup but excluded from the page text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element with lowercased attributes. ``block`` is its nearest block-level ancestor-or-self."""

    tag: str
    attributes: dict[str, str]
    parent: Optional["Element"]
    hidden: bool = False
    in_link: bool = False
    block: Optional["Element"] = None


@dataclass(eq=False)
class Block:
    """Text between two block boundaries, with its count of visible link characters and its containing element."""

    text: str
    link_chars: int
    element: Element


def _iter_events(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``('text', text, '')``, ``('start', tag, attributes)`` and ``('end', tag, '')`` in document order."""
    pos, unclosed_tags = 0, set()
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield "text", html[pos : markup.start()], ""
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            yield "end", tag, ""
        elif tag not in _RAW_TEXT_ENDS:
            yield "start", tag, markup["attributes"] or ""
        elif not markup["attributes"].endswith("/") and tag not in unclosed_tags:
            if end_match := _RAW_TEXT_ENDS[tag].search(html, pos):
                pos = end_match.start()
            elif tag in ("script", "style"):
                return
            else:
                unclosed_tags.add(tag)
    yield "text", html[pos:], ""


def _decode_char_refs(text: str) -> str:
    """Decode character references. Decimal ones are truncated to eight digits, as more than seven is out of range."""
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


class _Page:
    """Parser state: the stack of open elements and the text block being built."""

    def __init__(self):
        root = Element("html", {}, None)
        root.block = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._parts = []
        self._link_chars = 0
        self._holder = root
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if element.hidden:
            return
        text = _decode_char_refs(raw_text)
        if not text.isspace() and text:
            # Assign a block with a single text node to its innermost element, so a span's attributes still apply.
            self._holder = element.block if self._parts else element
            self._link_chars += len("".join(text.split())) if element.in_link else 0
            self._after_break = False
        elif not self._parts:
            return
        self._parts.append(text)

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (enclosing_tag := self._open[-1].block.tag) in [
                "p",
                *_IMPLIED_END_TAGS.get(tag, []),
            ]:
                self.end(enclosing_tag)
        elif tag == "a":
            self.end(tag)
        if (
            tag
            and tag not in _VOID_TAGS
            and not (tag in _NON_CONTENT_TAGS and raw_attributes.endswith("/"))
        ):
            self._push(
                tag,
                {
                    name: "".join(value)
                    for name, *value in _ATTRIBUTE.findall(raw_attributes.lower())
                },
            )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def end_block(self) -> None:
        if self._parts:
            self.blocks.append(
                Block(
                    " ".join("".join(self._parts).split()),
                    self._link_chars,
                    self._holder,
                )
            )
            self._parts, self._link_chars = [], 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as a space and two consecutive ones as a block boundary."""
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = True

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_link = tag == "a" and "href" in attributes
        element = Element(
            tag,
            attributes,
            parent,
            parent.hidden or bool(is_hidden),
            parent.in_link or is_link,
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements (parents first) and non-empty text blocks in document order. Accepts any input."""
    page = _Page()
    for event_type, value, attributes in _iter_events(html):
        if event_type == "text":
            page.add_text(value)
        elif event_type == "start":
            page.start(value, attributes)
        else:
            page.end(value)
    page.end_block()
    return page.elements, page.blocks
