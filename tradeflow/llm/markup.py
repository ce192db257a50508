"""Extract the visible text of an HTML page as blocks with layout features.

The parser is single-pass and tolerates malformed input: unclosed or unmatched tags, or no tags.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np

# Elements that end a text block. Container tags also group the blocks inside them.
_CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header html main "
    "menu nav section td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1(?:\s[^<>]*)?>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_ENDS = ("/", " /", '"/', "'/")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names such as "has-sidebar" or "tag-social" do not describe the element itself.
_QUALIFIED_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)-\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"[-_]\d+$")
# Slot bit flag that distinguishes a container's paragraphs, headings and lists from its direct text.
_IN_PARAGRAPH = 1

LAYOUT_DTYPE = np.dtype(
    [
        # Hash of the ancestor container names; identifies the block's position in the site template.
        ("slot", "<u4"),
        # Block range of the innermost container. Single-block sibling containers with the same
        # slot are treated as paragraphs and merged into one range.
        ("box_start", "<i4"),
        ("box_end", "<i4"),
        # Id of the outermost article element, or 0 if there is none.
        ("article", "<i4"),
        ("in_main", "?"),
        # Whether the container is an unnamed div or td, so other containers may share its slot.
        ("is_anonymous", "?"),
        ("is_furniture", "?"),
        ("is_headline", "?"),
        ("is_links", "?"),
    ]
)


class _TagTraits(NamedTuple):
    """Element properties derived from a start tag."""

    name: bytes
    is_container: bool
    is_anonymous: bool
    is_silent: bool
    is_furniture: bool
    is_header: bool
    is_article: bool
    is_main: bool


class _BlockContext(NamedTuple):
    """Context shared by all text in a block element. Elements have sequential ids; 0 means none."""

    slot: int = 0
    box: int = 0
    outer_box: int = 0
    is_anonymous: bool = False
    article: int = 0
    furniture: int = 0
    in_main: bool = False
    is_headline: bool = False


class _Element(NamedTuple):
    tag: str
    # Stack index of the innermost block element, which may be this element.
    block: int
    context: _BlockContext
    is_silent: bool


class BlockParser:
    """Reusable HTML parser that caches parsed start tags across pages."""

    def __init__(self) -> None:
        self._traits: dict[tuple[str, str], _TagTraits] = {}

    def read(self, html: str) -> tuple[list[str], np.ndarray]:
        """Return non-empty blocks (unescaped, whitespace collapsed) and a `LAYOUT_DTYPE` array."""
        page, position = _PageState(), 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                page.add_text(html[position : match.start()])
            position = match.end()
            _, slash, tag, attributes = match.groups()
            if slash:
                page.close(tag.lower())
            elif tag:
                key = (tag.lower(), attributes)
                if key not in self._traits:
                    self._traits[key] = _parse_tag_traits(*key)
                page.open(
                    key[0], self._traits[key], attributes[-2:] in _SELF_CLOSING_ENDS
                )
        page.add_text(html[position:])
        return page.finish()


def _parse_tag_traits(tag: str, attributes: str) -> _TagTraits:
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    if tag in ("html", "body"):
        names = ""
    words = {
        word.lower() for word in _NAME_WORD.findall(_QUALIFIED_NAME.sub("", names))
    }
    primary_name = _SERIAL_NUMBER.sub("", next(iter(names.split()), ""))
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return _TagTraits(
        name=f"/{tag}.{primary_name}".encode(),
        is_container=tag in _CONTAINER_TAGS or bool(primary_name),
        is_anonymous=tag in ("div", "td") and not primary_name,
        is_silent=tag in _NON_TEXT_TAGS or (is_hidden and tag not in ("html", "body")),
        is_furniture=tag in _BOILERPLATE_TAGS
        or tag == "form"
        or bool(words & _BOILERPLATE_WORDS),
        is_header="header" in {tag, *words} and not words & _ARTICLE_WORDS,
        is_article="article" in (tag, values.get("role")),
        is_main="main" in (tag, values.get("role")),
    )


class _PageState:
    """Parser state for one page: its open elements and completed text blocks."""

    def __init__(self) -> None:
        self._stack = [_Element("", 0, _BlockContext(), False)]
        self._open: dict[str, list[int]] = {}
        self._tags = [""]
        self._box_starts = [0]
        self._box_ends = {}
        self._texts: list[str] = []
        self._blocks: list[tuple[_BlockContext, bool]] = []
        self._pending: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_silent:
            self._pending.append(unescape(text))
            self._link_chars += len(text.strip()) if self._open.get("a") else 0

    def open(self, tag: str, traits: _TagTraits, is_self_closing: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag not in _VOID_TAGS:
                self._open_block(tag, traits)
        elif tag not in _VOID_TAGS and not is_self_closing:
            _, block_index, context, is_silent = self._stack[-1]
            # Exempt code, since syntax highlighting uses spans of class "comment".
            is_boilerplate = traits.is_furniture and not (
                self._open.get("pre") or self._open.get("code")
            )
            self._push(
                _Element(
                    tag,
                    block_index,
                    context,
                    is_silent or traits.is_silent or is_boilerplate,
                )
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        indices = self._open.get(tag)
        if indices and (
            tag in _BLOCK_TAGS
            or indices[-1] > self._stack[-1].block
            or tag in _NON_TEXT_TAGS
        ):
            self._pop_to(indices[-1])
        elif indices and tag == "a":
            indices.pop()

    def finish(self) -> tuple[list[str], np.ndarray]:
        self._end_block()
        self._pop_to(0)
        content_ids = (0, self._mislabelled_wrapper())
        rows = [
            (
                context.slot,
                *block_range,
                context.article,
                context.in_main,
                context.is_anonymous,
            )
            + (context.furniture not in content_ids, context.is_headline, is_link_dense)
            for (context, is_link_dense), block_range in zip(
                self._blocks, self._boxes()
            )
        ]
        return self._texts, np.array(rows, LAYOUT_DTYPE)

    def _boxes(self) -> list[list[int]]:
        block_ranges, sibling_ranges = [], {}
        for context, _ in self._blocks:
            block_range = [
                self._box_starts[context.box],
                end := self._box_ends[context.box],
            ]
            if end - block_range[0] == 1:
                block_range = sibling_ranges.setdefault(
                    (context.outer_box, context.slot), block_range
                )
                block_range[1] = end
            block_ranges.append(block_range)
        return block_ranges

    def _open_block(self, tag: str, traits: _TagTraits) -> None:
        while (inner := self._stack[self._stack[-1].block]).tag in (
            "p",
            *_CLOSED_BY.get(tag, ()),
        ):
            self._pop_to(inner.block)
        parent = self._stack[-1]
        element_id = len(self._tags)
        self._tags.append(tag)
        self._box_starts.append(len(self._texts))
        (
            slot,
            box_id,
            outer_box_id,
            is_anonymous,
            article_id,
            boilerplate_id,
            in_main,
            _,
        ) = parent.context
        if traits.is_container:
            slot = zlib.crc32(traits.name, slot) & ~_IN_PARAGRAPH
            box_id, outer_box_id, is_anonymous = element_id, box_id, traits.is_anonymous
        else:
            slot |= _IN_PARAGRAPH
        if traits.is_main:
            in_main, boilerplate_id = True, 0
        elif traits.is_furniture or (traits.is_header and not (article_id or in_main)):
            boilerplate_id = element_id
        elif traits.is_article:
            article_id = article_id or element_id
        location = (slot, box_id, outer_box_id, is_anonymous)
        context = _BlockContext(
            *location, article_id, boilerplate_id, in_main, tag == "h1"
        )
        self._push(
            _Element(
                tag, len(self._stack), context, parent.is_silent or traits.is_silent
            )
        )

    def _push(self, element: _Element) -> None:
        self._open.setdefault(element.tag, []).append(len(self._stack))
        self._stack.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._box_ends[element.context.box] = len(self._texts)
            if (indices := self._open.get(element.tag)) and indices[-1] == len(
                self._stack
            ):
                indices.pop()

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._texts.append(text)
                self._blocks.append(
                    (self._stack[-1].context, 2 * self._link_chars > len(text))
                )
            self._pending, self._link_chars = [], 0

    def _mislabelled_wrapper(self) -> int:
        """Return the id of a boilerplate-flagged div or form with the headline and most text, or 0."""
        sizes: Counter[int] = Counter()
        for text, (context, _) in zip(self._texts, self._blocks):
            sizes[context.furniture] += len(text)
        for element_id, size in sizes.most_common(1):
            has_headline = any(
                x.is_headline and x.furniture == element_id for x, _ in self._blocks
            )
            if (
                has_headline
                and 2 * size > sizes.total()
                and self._tags[element_id] in ("div", "form")
            ):
                return element_id
        return 0
