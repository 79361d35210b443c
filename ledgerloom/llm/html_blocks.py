"""Parse HTML into text blocks annotated with markup metadata. Any string is accepted."""

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

# Zones inferred from markup, ordered from boilerplate (FURNITURE) to article content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Raw elements contain no page text, void elements have no end tag, and block elements end a text block.
RAW_ELEMENTS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements and class/id/role keywords that indicate boilerplate, followed by class/id/role names that indicate content.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored subscribe widget".split()
)
CONTENT_NAMES = frozenset(
    "article article-body content entry entry-content main main-content post post-body post-content story".split()
)

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_RAW_ELEMENT_PATTERN = "|".join(
    rf"{name}(?=[\s/>]).*?(?:</{name}\s*>|\Z)" for name in RAW_ELEMENTS
)
_MARKUP_RE = re.compile(
    rf"(<(?:!--.*?(?:-->|\Z)|{_RAW_ELEMENT_PATTERN}|/?[a-z]{_ATTRIBUTES_PATTERN}>?|[!?/][^>]*+>?))",
    re.I | re.S | re.A,
)
_TAG_NAME_RE = re.compile(r"<(/?)([^\s/>]*)")
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block. ``place`` is a hash of its DOM path (tags and classes), stable across pages and parsers."""

    text: str
    place: int
    zone: int
    is_link: bool


class _Tag(NamedTuple):
    name: str
    opens: bool
    closes: bool
    is_block: bool
    is_header: bool = False
    zone: int = UNMARKED
    classes: str = ""


class _Element(NamedTuple):
    name: str
    place: int
    zone: int
    block_name: str


class BlockParser:
    """Parser for the pages of one site. Caches parsed tags and DOM path hashes across pages."""

    def __init__(self) -> None:
        self._tags: dict[str, _Tag] = {}
        self._places: dict[tuple[int, str, str], int] = {}

    def blocks(self, html: str) -> tuple[Block, ...]:
        """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
        state = _PageParseState(self._places)
        parts = _MARKUP_RE.split(html)
        for text, markup in zip(parts[::2], [*parts[1::2], "<br>"]):
            if text:
                state.add_text(text)
            state.add_tag(
                self._tags.get(markup)
                or self._tags.setdefault(markup, _parse_tag(markup))
            )
        return tuple(state.blocks)


class _PageParseState:
    """Parser state for one page: the stack of open elements and the text buffer of the current block."""

    def __init__(self, places: dict[tuple[int, str, str], int]) -> None:
        self.blocks: list[Block] = []
        self._places = places
        self._open = [_Element("", 0, UNMARKED, "")]
        self._open_names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder, self._is_link = self._open[0], True

    def add_text(self, text: str) -> None:
        """Append text to the current block. If its inline elements span several zones, omit the boilerplate."""
        element = self._open[-1]
        if self._pieces and element.zone == FURNITURE != self._holder.zone:
            return
        if not text.isspace():
            if not self._pieces or self._holder.zone == FURNITURE != element.zone:
                self._pieces, self._holder, self._is_link = [], element, True
            self._is_link = self._is_link and (
                self._open_names["a"] > 0 or not any(map(str.isalnum, text))
            )
        elif not self._pieces:
            return
        self._pieces.append(
            unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text)) if "&" in text else text
        )

    def add_tag(self, tag: _Tag) -> None:
        if tag.is_block:
            self._end_block()
            if tag.opens:
                self._close("p")
                if tag.name == self._open[-1].block_name and tag.name in (
                    "li",
                    "dt",
                    "dd",
                    "td",
                    "th",
                ):
                    self._close(tag.name)
        if tag.closes:
            self._close(tag.name)
        elif tag.opens:
            parent = self._open[-1]
            path_key = (parent.place, tag.name, tag.classes)
            path_hash = self._places.get(path_key) or self._places.setdefault(
                path_key, _hash_dom_path(path_key)
            )
            block_name = tag.name if tag.is_block else parent.block_name
            self._open.append(
                _Element(
                    tag.name, path_hash, _classify_zone(tag, parent.zone), block_name
                )
            )
            self._open_names[tag.name] += 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._holder.place, self._holder.zone, self._is_link)
                )
            self._pieces = []

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its unclosed descendants."""
        closed_name = None if self._open_names.get(name) else name
        while closed_name != name:
            closed_name = self._open.pop().name
            self._open_names[closed_name] -= 1


def _hash_dom_path(path_key: tuple[int, str, str]) -> int:
    return int.from_bytes(
        blake2b(ascii(path_key).encode(), digest_size=8).digest(), signed=True
    )


def _classify_zone(tag: _Tag, parent_zone: int) -> int:
    """Determine an element's zone from its tag and its parent's zone.

    All descendants of boilerplate are boilerplate except ``main``, which some sites wrap in a form.
    Headers are boilerplate unless they are inside an article.
    """
    if tag.name == "main":
        return max(tag.zone, parent_zone)
    if FURNITURE in (tag.zone, parent_zone) or tag.is_header and parent_zone != ARTICLE:
        return FURNITURE
    return max(tag.zone, parent_zone)


def _parse_tag(markup: str) -> _Tag:
    name_match = _TAG_NAME_RE.match(markup)
    is_end_tag = bool(name_match[1])
    name = name_match[2].lower()
    is_block = name in BLOCK_ELEMENTS
    if (
        is_end_tag
        or not name[:1].isalpha()
        or name in RAW_ELEMENTS
        or name in VOID_ELEMENTS
        or markup.endswith("/>")
    ):
        return _Tag(name, False, is_end_tag, is_block)

    attributes = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_RE.findall(markup[name_match.end() :].lower())
    }
    identifiers = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    # Modifiers like has-sidebar or tag-social describe the content and do not mark it as boilerplate.
    non_modifiers = [
        value
        for value in identifiers
        if not value.startswith(("has-", "with-", "no-", "tag-", "category-"))
    ]
    keywords = (
        set()
        if name in ("html", "body", "main")
        else set(re.findall("[a-z]+", " ".join(non_modifiers)))
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or name in BOILERPLATE_ELEMENTS or keywords & BOILERPLATE_KEYWORDS:
        zone = FURNITURE
    elif name == "article":
        zone = ARTICLE
    else:
        zone = (
            MAIN
            if name == "main" or is_block and CONTENT_NAMES.intersection(identifiers)
            else UNMARKED
        )
    classes = re.sub("[0-9]+", "", attributes.get("class", ""))
    return _Tag(
        name,
        True,
        False,
        is_block,
        name == "header" or "header" in keywords,
        zone,
        classes,
    )
