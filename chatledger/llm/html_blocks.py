"""Split a web page into text blocks and annotate them with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "p li dd dt blockquote pre td th caption figcaption"
)
_BLOCK_TAGS = PROSE_TAGS | _name_set(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul"""
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _name_set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video"""
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th tr"),
    "th": _name_set("td th tr"),
    "tr": _name_set("tr"),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer disqus footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar"""
)
_CONTENT_WORDS = _name_set("article content entry main post story")
# Classes such as `has-sidebar` or `tag-social` are modifiers and do not indicate an element's role.
_QUALIFIERS = _name_set("category has no tag with without")

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_COMMENTS_HEADING = re.compile(
    r"\W*(\d+ |readers?'? )?(comments?|replies|responses|leave a (comment|reply)"
    r"|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)

# Region roles: boilerplate, followed by three increasingly strong indicators of the article.
FURNITURE, AROUND_TITLE, CONTENT, ARTICLE = range(4)


class Block(NamedTuple):
    """Text between two block boundaries, with its element's tag and parent element ID."""

    text: str
    link_density: float
    tag: str
    parent: int


@dataclass
class Region:
    """An element with a `role`, spanning the blocks from `first` to `end` (exclusive)."""

    role: int
    tag: str
    first: int
    end: int = 0


@dataclass(slots=True)
class _Element:
    tag: str = ""
    number: int = 0
    first_block: int = 0
    block_depth: int = 0
    linked: bool = False
    unseen: bool = False
    holds_title: bool = False
    regions: list[Region] = field(default_factory=list)


def split_blocks(html: str) -> tuple[list[Block], list[Region]]:
    """Return the page's visible blocks in document order, along with its regions."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.blocks, parser.regions


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._stack[self._stack[-1].block_depth].tag, ()
            ):
                self._close_to(self._stack[-1].block_depth)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        attr_map = {name: value or "" for name, value in attrs}
        parent = self._stack[-1]
        role = _classify_role(tag, attr_map)
        if role is not None:
            self._end_block()
        self._elements += 1
        self._open[tag] += 1
        block_depth = len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth
        in_link = parent.linked or (tag == "a" and "href" in attr_map)
        hidden = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or (tag not in ("html", "body") and _is_hidden(attr_map))
        )
        element = _Element(
            tag, self._elements, len(self.blocks), block_depth, in_link, hidden
        )
        self._stack.append(element)
        if role is not None:
            self._declare(element, role)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            self._close_to(depth)
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._parts.append(data)
            if element.linked:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class fails on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any incomplete markup at the end of a truncated page."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._close_to(1)
        self._end_block()

    def _close_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1]
            if element.regions or element.tag in _BLOCK_TAGS:
                self._end_block()
            for region in element.regions:
                region.end = len(self.blocks)
            self._open[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            depth = self._stack[-1].block_depth
            tag = self._stack[depth].tag
            parent = self._stack[max(depth - 1, 0)]
            if tag == "h1" and not self._link_chars:
                self._note_title()
            elif tag in HEADING_TAGS and parent.first_block == len(self.blocks) > 0:
                if _COMMENTS_HEADING.fullmatch(text):
                    self._declare(parent, FURNITURE)
            self.blocks.append(
                Block(text, self._link_chars / len(text), tag, parent.number)
            )
        self._parts, self._link_chars = [], 0

    def _note_title(self) -> None:
        for element in takewhile(
            lambda ancestor: not ancestor.holds_title, reversed(self._stack)
        ):
            element.holds_title = True
            if element.tag in ("div", "td"):
                self._declare(element, AROUND_TITLE)

    def _declare(self, element: _Element, role: int) -> None:
        element.regions.append(Region(role, element.tag, element.first_block))
        self.regions.append(element.regions[-1])


def _classify_role(tag: str, attrs: dict[str, str]) -> int | None:
    if tag in ("html", "body"):
        return None
    if tag == "main" or attrs.get("role") == "main":
        return CONTENT
    words = set()
    for (
        name
    ) in f"{attrs.get('class', '')} {attrs.get('id', '') * (tag not in HEADING_TAGS)}".split():
        parts = [part.lower() for part in _NAME_WORD.findall(name)]
        if _QUALIFIERS.isdisjoint(parts):
            words.update(parts)
    if (
        tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return FURNITURE
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        return ARTICLE
    return (
        CONTENT if tag in ("div", "section", "td") and words & _CONTENT_WORDS else None
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    return "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"]))
