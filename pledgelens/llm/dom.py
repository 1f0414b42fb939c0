"""Lenient HTML parser that builds a DOM tree of a page's visible content."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag groups based on the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_CELL_TAGS = frozenset("td th caption".split())
_TABLE_TAGS = _CELL_TAGS | frozenset("tr tbody thead tfoot table".split())
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _CELL_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu", *_CELL_TAGS}),
    "dd": ({"dd", "dt"}, {"dl", *_CELL_TAGS}),
    "dt": ({"dd", "dt"}, {"dl", *_CELL_TAGS}),
    "td": (_CELL_TAGS, {"table"}),
    "th": (_CELL_TAGS, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
}
# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 256
_TAG_OPENING = re.compile(r"<[A-Za-z/!]")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: "Element | None" = None
    children: list["Element | str"] = field(default_factory=list)

    def elements(self) -> list["Element"]:
        return [child for child in self.children if isinstance(child, Element)]

    def text(self) -> str:
        """Return all descendant text with whitespace collapsed."""
        parts, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                parts.append(node)
            else:
                stack += reversed(node.children)
        return " ".join("".join(parts).split())

    def path(self) -> Iterator["Element"]:
        """Yield this element and its ancestors up to the body."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def subtree(self) -> list["Element"]:
        """Return this element and its descendants in document order."""
        elements, stack = [], [self]
        while stack:
            elements.append(element := stack.pop())
            stack += element.elements()[::-1]
        return elements


def parse(html: str) -> tuple[str, Element]:
    """Return the title and body, decoding character references and dropping scripts, styles, controls and comments."""
    builder = _TreeBuilder()
    truncated_tag = _TAG_OPENING.search(html, html.rfind(">") + 1)
    builder.feed(
        html[: truncated_tag.start() if truncated_tag else None].removeprefix("\ufeff")
    )
    builder.close()
    return (builder.titles[0].text() if builder.titles else ""), builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body = Element("body")
        self.titles: list[Element] = []
        self._open = [self.body]
        self._open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end({"p"}, _CELL_TAGS | _NON_CONTENT_TAGS)
        if len(self._open) > _MAX_DEPTH:
            self._open_tags[self._open.pop().tag] -= 1
        element = Element(tag, dict(attrs), self._open[-1])
        if tag not in _NON_CONTENT_TAGS:
            element.parent.children.append(element)
        elif tag == "title":
            self.titles.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _TABLE_TAGS or tag in _NON_CONTENT_TAGS:
            self._end({tag}, ())
        elif tag in BLOCK_TAGS:
            self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag}, _CELL_TAGS)
        else:
            self._end({tag}, _CELL_TAGS if tag == "a" else BLOCK_TAGS - {"p"})

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as an HTML comment. The base class raises an error on it in some Python versions."""
        return self.parse_bogus_comment(i, report)

    def _end(self, tags, boundary_tags) -> None:
        """Close the innermost open element matching ``tags`` and its descendants, unless a boundary tag comes first."""
        if not any(self._open_tags[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._open_tags[self._open.pop().tag] -= 1
                return
            if self._open[depth].tag in boundary_tags:
                return
