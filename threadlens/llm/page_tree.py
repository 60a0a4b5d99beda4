"""A lenient HTML parser that builds a tree of elements and the text runs inside them."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories, as defined by the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Optional end tags: start tag -> (tags it implicitly closes, tags that limit the scope of that).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names like "has-sidebar" or "tag-news" describe an element's contents or topic, not its role.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``labels`` holds its classes, id and role; ``names`` holds their words."""

    tag: str
    parent: "Element | None" = None
    labels: tuple[str, ...] = ()
    names: frozenset[str] = frozenset()
    classes: str = ""
    is_hidden: bool = False
    in_link: bool = False
    enclosing_block: "Element | None" = None

    @property
    def block(self) -> "Element":
        """The element itself or, if it is inline, its enclosing block."""
        return self.enclosing_block or self


class TextRun(NamedTuple):
    """Text without markup. Runs with the same ``paragraph`` have no block boundary between them."""

    element: Element
    paragraph: int
    text: str


def parse_page(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse HTML into elements (root first, parents before children) and text runs in page order.

    As in a browser, a tag or comment truncated by the end of the page is not treated as text.
    """
    parser = _PageParser()
    # HTMLParser rejects some marked sections, which browsers treat as comments. The trailing space
    # flushes the remaining text, whereas close() would emit incomplete markup as text.
    parser.feed(html.replace("<![", "<! [") + " ")
    return parser.elements, parser.runs


def split_identifier(name: str) -> frozenset[str]:
    """Split an identifier such as ``readerComments`` or ``ad-slot`` into lowercase words."""
    return frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html")]
        self.runs: list[TextRun] = []
        self._open = [self.elements[0]]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._paragraph = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._paragraph += 1
            self._end({"p", "head"})
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        element = Element(tag, parent, in_link=parent.in_link)
        element.enclosing_block = None if tag in _BLOCK_TAGS else parent.block
        if attrs:
            _apply_attributes(element, dict(attrs))
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._paragraph += tag in _BLOCK_TAGS
        if tag not in ("body", "html"):
            self._end(HEADINGS if tag in HEADINGS else {tag})

    def handle_data(self, data: str) -> None:
        self.runs.append(TextRun(self._open[-1], self._paragraph, data))

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _end(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element matching ``tags``, if in scope, and its descendants."""
        depth = self._innermost(tags)
        if not depth or (scope_tags and depth < self._innermost(scope_tags)):
            return
        for element in self._open[depth:]:
            self._depths[element.tag].pop()
            self._paragraph += element.tag in _BLOCK_TAGS
        del self._open[depth:]


def _apply_attributes(element: Element, attributes: dict[str, str | None]) -> None:
    raw_labels = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    labels = _DESCRIPTIVE_NAME_PATTERN.sub("", raw_labels)
    element.labels, element.names = tuple(labels.split()), split_identifier(labels)
    element.classes = attributes.get("class") or ""
    element.in_link |= element.tag == "a" and "href" in attributes
    element.is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
