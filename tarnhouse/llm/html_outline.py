"""Parse possibly malformed HTML into text blocks, each associated with a root-to-leaf tag path."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block elements that form part of the body text, as opposed to layout containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "address blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Inline elements flow within a text block; void elements have no content.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as page text.
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
} | dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS)

# Keywords that determine an element's role, matched against its tag name, ARIA role, and class and id tokens.
_HEADER_KEYWORDS = {"header", "masthead"}
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus
    foot footer form gdpr login menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
_MAIN_KEYWORDS = {"content", "main"}

# A class such as "has-sidebar" or "tag-social" describes an element's state or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Matches a comment, a non-rendered raw text element, a tag, or a declaration. If unclosed, it runs to the end of input.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|textarea|title)(?=[\s/>]) (?:[^>]*+(?<=/)>|.*?(?:</\1[^>]*+>|\Z))
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
        | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_PAGE_TITLE = re.compile(r"<title>([^<]*)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|id|role|itemprop|style)\s*=|hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits. Truncating to eight is safe, as that already exceeds any code point.
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Role(Enum):
    """Semantic role inferred from an element's own tag and attributes. `FURNITURE` denotes boilerplate."""

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()


class TagPath(NamedTuple):
    """The last node of a tag path, with the index of its parent path.

    Elements share a path if they and their ancestors have the same tag, class and id. Layout regions, such as the plain
    divs or table cells next to a menu, each get a separate path; otherwise a page without classes would collapse into a
    single path.
    """

    parent: int
    tag: str
    names: str
    role: Role


class Block(NamedTuple):
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    path: int
    text: str
    link_length: int


@dataclass
class Outline:
    """A page's tag paths, parents before children, and its blocks in document order. Path 0 is the root."""

    paths: list[TagPath] = field(
        default_factory=lambda: [TagPath(0, "", "", Role.PLAIN)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_outline(page: str) -> Outline:
    """Parse an HTML page into an outline in linear time and memory."""
    builder = _OutlineBuilder()
    *tokens, trailing_text = _MARKUP.split(page)
    for text, _, is_end_tag, tag, attributes in batched(tokens, 5):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(trailing_text)
    outline = builder.finish()
    if title := _PAGE_TITLE.search(page):
        _promote_headline(outline, " ".join(_unescape_html(title[1]).split()))
    return _merge_equivalent_paths(outline)


def parse_attributes(markup: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name. For duplicates, the first occurrence is kept."""
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(markup))
    }


class _OpenElement(NamedTuple):
    tag: str
    path: int
    block_depth: int
    is_link: bool
    is_shown: bool


class _OutlineBuilder:
    """Builds an unmerged outline with one path per block element."""

    def __init__(self) -> None:
        self.outline = Outline()
        self._open = [_OpenElement("", 0, 0, False, True)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0

    def start(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS
        if tag == "a" == self._open[-1].tag:
            self._pop()
        elif not is_inline:
            self._end_block()
            if tag not in _VOID_TAGS:
                self._end_implied(tag)
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return

        names, role, is_hidden = _parse_tag(
            tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        _, path, block_depth, is_link, is_shown = self._open[-1]
        if not is_inline:
            self.outline.paths.append(TagPath(path, tag, names, role))
            path = len(self.outline.paths) - 1
        if tag not in _INLINE_TAGS:
            block_depth = len(self._open)
        # Inside <pre> or <code>, a class such as "comment" is syntax highlighting, not boilerplate.
        is_boilerplate = (
            is_inline
            and role is Role.FURNITURE
            and not (self._open_tags["pre"] or self._open_tags["code"])
        )
        is_shown = is_shown and not (
            tag in _NON_TEXT_TAGS or is_boilerplate or is_hidden
        )
        is_link = is_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(_OpenElement(tag, path, block_depth, is_link, is_shown))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def add_text(self, text: str) -> None:
        if self._open[-1].is_shown:
            self._pieces.append(text := _unescape_html(text))
            self._link_length += (
                len(" ".join(text.split())) if self._open[-1].is_link else 0
            )

    def finish(self) -> Outline:
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self.outline

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            block_tag := self._open[self._open[-1].block_depth].tag
        ) == "p" or block_tag in tags_to_close:
            self.end(block_tag)

    def _pop(self) -> str:
        tag = self._open[-1].tag
        if tag not in _INLINE_TAGS:
            self._end_block()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pieces or not self._open[-1].is_shown:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.outline.blocks.append(
                Block(self._open[-1].path, text, self._link_length)
            )
        self._pieces, self._link_length = [], 0


def _promote_headline(outline: Outline, title: str) -> None:
    """Promote a heading of any level to `h1` if its text makes up more than a third of the page title."""
    for path_index, text, _ in outline.blocks:
        if (
            outline.paths[path_index].tag in HEADING_TAGS
            and 3 * len(text) > len(title)
            and text in title
        ):
            outline.paths[path_index] = outline.paths[path_index]._replace(tag="h1")


def _merge_equivalent_paths(outline: Outline) -> Outline:
    layouts = _find_layout_elements(outline)
    paths = outline.paths[:1]
    merged_index = [0]
    index_by_key = {}
    for index, (parent, tag, names, role) in enumerate(outline.paths[1:], 1):
        key = (
            index
            if parent in layouts and tag not in TEXT_BLOCK_TAGS
            else (merged_index[parent], tag, names, role)
        )
        if key not in index_by_key:
            index_by_key[key] = len(paths)
            paths.append(TagPath(merged_index[parent], tag, names, role))
        merged_index.append(index_by_key[key])
    return Outline(
        paths,
        [
            Block(merged_index[path], text, link_length)
            for path, text, link_length in outline.blocks
        ],
    )


def _find_layout_elements(outline: Outline) -> set[int]:
    """Return the indices of the ancestors of menus and of the title's container, excluding that container itself."""
    link_surplus = [0] * len(outline.paths)
    for path_index, text, link_length in outline.blocks:
        link_surplus[path_index] += 2 * link_length - len(text)
    layouts, title_parents = set(), set()
    for index in range(len(outline.paths) - 1, 0, -1):
        parent, tag, _, _ = outline.paths[index]
        link_surplus[parent] += link_surplus[index]
        if tag == "h1":
            title_parents.add(parent)
        elif (
            index in layouts
            or index in title_parents
            or (link_surplus[index] > 0 and tag not in ("p", "li"))
        ):
            layouts.add(parent)
    return layouts - title_parents


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_LONG_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if "&" in text
        else text
    )


@lru_cache(4096)
def _parse_tag(tag: str, markup: str) -> tuple[str, Role, bool]:
    """Return an element's combined class and id, its role, and whether it is hidden."""
    attributes = parse_attributes(markup)
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    is_hidden = (
        has_hidden_attribute
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
    return (
        f"{attributes.get('class', '')} {attributes.get('id', '')}",
        _infer_role(tag, attributes),
        is_hidden,
    )


def _infer_role(tag: str, attributes: dict[str, str]) -> Role:
    words = {tag}
    if attributes and tag not in ("html", "body", "main"):
        # Ignore the ids of headings and link targets, which just repeat their text, such as "related-work".
        anchor = (
            ""
            if tag in HEADING_TAGS or tag in _INLINE_TAGS
            else attributes.get("id", "")
        )
        names = f"{attributes.get('role', '')} {attributes.get('itemprop', '')} {attributes.get('class', '')} {anchor}"
        words.update(map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))))
    if words & _BOILERPLATE_KEYWORDS:
        return Role.FURNITURE
    if words & _HEADER_KEYWORDS:
        return Role.HEADER
    if words & _ARTICLE_KEYWORDS:
        return Role.ARTICLE
    return Role.MAIN if words & _MAIN_KEYWORDS else Role.PLAIN
