"""Extract lines of visible text from a page using the standard library's HTML parser.

Lines break at block elements and ``<br>`` tags, as in a browser, so minified and pretty-printed
pages produce the same lines. Each line keeps a reference to its enclosing elements.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Self

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS
_BLOCK_TAGS |= frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "header hgroup li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps each start tag to the open block elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer gdpr header masthead menu menubar "
    "modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget widgets".split()
)
# Names containing these are modifiers, such as "has-sidebar", and do not give the element's role.
_MODIFIER_KEYWORDS = frozenset("category has is layout no tag with without".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. Its descendants have indices in ``[number + 1, end)``."""

    tag: str
    classes: str
    parent: Self | None
    number: int
    is_furniture: bool
    end: int = 1 << 62


@dataclass(slots=True)
class Line:
    """A line of whitespace-normalised text, with its link character count and tag count."""

    text: str
    link_chars: int
    tags: int
    element: Element


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return non-empty lines and all block elements in page order, tolerating malformed HTML."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines, parser.elements


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("html", "", None, 0, False)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts = Counter()
        self._hiding = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not self._hiding:
            if (
                self._block.tag == "p"
                or self._block.tag in HEADING_TAGS
                and tag != "div"
            ):
                self.handle_endtag(self._block.tag)
            while self._block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._block.tag)
        if is_block or tag in ("br", "hr"):
            self.end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        is_code = self._open_counts["pre"] or self._open_counts["code"]
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(attributes)
            and not is_code
            and _is_boilerplate(attributes)
        )
        skip_text = (
            tag in _SKIPPED_TAGS
            or _is_hidden(attributes)
            or is_boilerplate
            and not is_block
        )
        self._open.append((tag, skip_text))
        self._open_counts[tag] += 1
        self._hiding += skip_text
        if is_block:
            role = (
                "main"
                if attributes.get("role") == "main" and tag in CONTAINER_TAGS
                else tag
            )
            classes = attributes.get("class", "")
            self._block = Element(
                role, classes, self._block, len(self.elements), is_boilerplate
            )
            self.elements.append(self._block)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if not self._open_counts[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, skip_text = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._hiding -= skip_text
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
                self._block.end = len(self.elements)
                self._block = self._block.parent

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            if self._open_counts["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the current line. If it has no text, its tag count carries over to the next one."""
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(Line(text, self._link_chars, self._tags, self._block))
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _is_boilerplate(attributes: dict[str, str]) -> bool:
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
        if not _BOILERPLATE_KEYWORDS.isdisjoint(
            tokens
        ) and _MODIFIER_KEYWORDS.isdisjoint(tokens):
            return True
    return False


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
