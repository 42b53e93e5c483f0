"""Parse HTML, including badly nested markup, into lines of text with per-line tag counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element names from the HTML standard, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption li ol p pre ul".split()
)
LAYOUT_TAGS = set(
    """address article aside body center details dialog div fieldset figure footer form header
    hgroup hr html main menu nav section summary table tbody td tfoot th thead tr""".split()
)
IGNORED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Lines up to this length may be just labels, so they count as paragraphs only inside a <p>.
LABEL_LENGTH = 80


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None" = None
    # The nearest enclosing block and layout (non-prose) block; either may be the element itself.
    block: "Element | None" = None
    frame: "Element | None" = None
    classes: str = ""
    # The class, id and role attributes, joined by spaces.
    names: str = ""
    is_article: bool = False
    unseen: bool = False
    in_link: bool = False
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, and the innermost element that contains all of it."""

    text: str
    holder: Element
    # Number of layout tags between this line and the previous one.
    layout_tags: int
    inline_tags: int
    link_length: int

    @property
    def block(self) -> Element:
        return self.holder.block

    @property
    def is_link(self) -> bool:
        return (
            self.link_length > 0.7 * len(self.text)
            and self.block.tag not in HEADING_TAGS
        )

    @property
    def is_paragraph(self) -> bool:
        return not self.is_link and (
            self.block.tag == "p" or len(self.text) > LABEL_LENGTH
        )


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(tag, parent, parent.block, parent.frame)
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.is_article = not {tag, attributes.get("role")}.isdisjoint(
        ("article", "main")
    )
    element.unseen = parent.unseen or tag in IGNORED_TAGS
    if attributes and tag not in ("html", "body", "main"):
        names = [attributes.get(key) or "" for key in ("class", "id", "role")]
        element.classes, element.names = names[0], " ".join(names).strip()
        hidden_by_style = INVISIBLE_STYLE.search(attributes.get("style") or "")
        element.unseen |= "hidden" in attributes or bool(hidden_by_style)
    if tag in PROSE_TAGS:
        element.block = element
    elif tag in LAYOUT_TAGS:
        element.block = element.frame = element
    return element


class Page(HTMLParser):
    """HTML parser that collects a page's ``lines`` and ``elements`` in document order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.block = root.frame = root
        self.elements, self.lines = [root], []
        self._open = [root]
        self._open_tags = Counter([""])
        self._layout_tags = 0
        self._start_line()
        self.feed(html)
        self.close()
        self._close("")

    def _start_line(self) -> None:
        self._parts, self._inline_tags, self._link_length = [], 0, 0
        # The line's containing element so far, and the minimum stack depth since its text began.
        self._holder, self._depth = None, 0

    def _end_line(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            counts = self._layout_tags, self._inline_tags, self._link_length
            self.lines.append(Line(text, self._holder, *counts))
            self._layout_tags = 0
        self._start_line()

    def _close(self, tag: str) -> None:
        while True:
            closed = self._open.pop()
            if closed.block is closed:
                self._end_line()
            closed.end, self._depth = len(self.lines), min(self._depth, len(self._open))
            self._open_tags[closed.tag] -= 1
            self._layout_tags += closed.frame is closed
            if closed.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self._end_line()
            while (
                block := self._open[-1].block.tag
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        else:
            self._inline_tags += 1 if tag in VOID_TAGS else 2
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            element = _build_element(tag, dict(attrs), self._open[-1])
            element.first = len(self.lines)
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            self._layout_tags += element.frame is element

    def handle_endtag(self, tag: str) -> None:
        if tag and self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if visible_length := len(data.strip()):
                self._depth = self._depth if self._holder else len(self._open)
                self._holder = self._open[self._depth - 1]
                self._link_length += visible_length * self._open[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def inside(self, roots: set[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants."""
        descendants = set(roots)
        for element in self.elements if descendants else ():
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    def around(
        self, elements: set[Element], stop_at: Element | None = None
    ) -> set[Element]:
        """Return ``elements`` and their ancestors, up to but excluding ``stop_at``."""
        ancestors = set()
        for element in elements:
            while element and element is not stop_at and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        return ancestors

    def is_all_in(self, element: Element) -> bool:
        """Return whether ``element`` contains every line of the page."""
        return element.end - element.first == len(self.lines)
