"""Parse an HTML page into blocks of visible text and the elements that contain them."""

import re
import zlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import Self

# Elements that start a new block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not body text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?  # a tag
           | !--(?: -?> | .*?(?:--!?>|\Z) )  # a comment
           | [!?/][^>]*+>?  # a declaration, or something broken
         )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_FIRST_NAME = re.compile(r"\s*([^\s\d]*)")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text blocks from ``start`` to ``stop`` (exclusive).

    ``parent`` is the enclosing block element. ``place`` is a hash of the path of tags and first
    class names, which identifies the element's position in the site template.
    """

    tag: str
    attributes: dict[str, str]
    parent: Self | None = None
    place: int = 0
    silent: bool = False
    #: Depth of the innermost block element among this element and its ancestors.
    block_depth: int = 0
    start: int = 0
    stop: int = 0


class Page:
    """A page parsed leniently from any string, with entities decoded and whitespace collapsed.

    An inline element is removed from its block if ``is_ad`` returns true for its attributes and it
    has an end tag. Without an end tag, the extent of the ad is unknown.
    """

    def __init__(self, html: str, is_ad: Callable[[dict[str, str]], bool]):
        #: Parallel lists with each block's text, link character count and enclosing block element.
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        self.holders: list[Element] = []
        #: Inline ads that could not be removed because they contain entire blocks.
        self.advert_boxes: list[Element] = []
        self._is_advert = is_ad
        # State at the start of each inline ad: text buffer, fragment count, link character count.
        self._advert_starts: dict[Element, tuple[list[str], int, int]] = {}
        self._open = [Element("", {})]
        self._n_open: dict[str, int] = defaultdict(int)
        self._pending: list[str] = []
        self._n_link_chars = 0
        self._begun = self._open.copy()
        self._read(html.removeprefix("\N{BYTE ORDER MARK}"))
        #: Block elements that contain text, in document order starting from the root.
        self.elements = [
            element for element in self._begun if element.start < element.stop
        ]

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if pos < markup.start():
                self._add_text(html[pos : markup.start()])
            (slash, name, raw_attrs), pos = markup.groups(), markup.end()
            if not name:
                continue
            tag = name.lower()
            if not slash:
                self._start(tag, _parse_attributes(raw_attrs) if raw_attrs else {})
            if slash or (raw_attrs.endswith("/") and _SELF_CLOSING.search(raw_attrs)):
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        self._end_block()
        self._close_from(0)

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[depth := self._open[-1].block_depth].tag in tags_to_close:
                self._close_from(depth)

        enclosing = self._open[-1]
        skip_text = (
            enclosing.silent
            or tag in _NON_CONTENT_TAGS
            or (tag != "body" and _is_hidden(attributes))
        )
        depth = enclosing.block_depth
        start = len(self.texts)
        element = Element(
            tag, attributes, self._open[depth], enclosing.place, skip_text, depth, start
        )
        if tag in _BLOCK_TAGS:
            name = (
                ""
                if tag in ("html", "body") or not attributes
                else _first_name(tag, attributes)
            )
            element.place = zlib.crc32(f"{tag} {name}".encode(), enclosing.place) >> 1
            element.block_depth = len(self._open)
            self._begun.append(element)
        elif attributes and self._is_advert(attributes):
            self._advert_starts[element] = (
                self._pending,
                len(self._pending),
                self._n_link_chars,
            )
        self._open.append(element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            if self._open[depth] in self._advert_starts:
                self._end_advert(self._open[depth])
            self._close_from(depth)

    def _end_advert(self, ad: Element) -> None:
        fragments, start_index, n_link_chars = self._advert_starts.pop(ad)
        if fragments is self._pending:
            del fragments[start_index:]
            self._n_link_chars = n_link_chars
        else:
            has_preceding_text = any(map(str.strip, fragments[:start_index]))
            ad.start += has_preceding_text
            self.advert_boxes.append(ad)

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1].silent:
            self._pending.append(text := unescape(raw_text))
            if self._n_open["a"]:
                self._n_link_chars += len(text.strip())

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self._end_block()
        while len(self._open) > depth:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            element.stop = len(self.texts)

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := _collapse_whitespace("".join(self._pending)):
            self.texts.append(text)
            self.link_chars.append(self._n_link_chars)
            self.holders.append(self._open[self._open[-1].block_depth])
        self._pending, self._n_link_chars = [], 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _collapse_whitespace(text: str) -> str:
    """Trim ``text`` and collapse runs of whitespace into single spaces.

    Space is the only printable whitespace character, so most strings can skip the split.
    """
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes and _HIDING_STYLE.search(attributes["style"])
    )


def _first_name(tag: str, attributes: dict[str, str]) -> str:
    """Return the first class name, or the id of a ``div`` with no class, up to the first digit.

    Later classes, numbers, and section or heading ids are ignored as they tend to vary by page.
    """
    names = attributes.get("class") or (
        attributes.get("id", "") if tag == "div" else ""
    )
    return _FIRST_NAME.match(names)[1]
