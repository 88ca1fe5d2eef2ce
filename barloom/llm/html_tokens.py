"""Tokenize an HTML page into the start and end tags of its block elements and the text between them.

Each token is identified by its *role*, a hash of its DOM path. The ``<p>`` of an article and the ``<p>`` of a comment
are therefore different tokens, while the same template element on two pages of a site yields the same token.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# The role of the root token that starts every page.
PAGE_ROLE = 0

# Tags grouped by their HTML semantics.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Tags, attributes and class/id keywords that indicate boilerplate. A keyword still counts when combined with layout
# words, as in ``share-bar``, but not when combined with any other word, as in ``share-price``.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select svg template".split()
)
_BOILERPLATE_ATTRIBUTES_RE = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|^(?:[^"']*(?:"[^"]*"|'[^']*'))*[^"']*\shidden(?:[\s=]|$)"""
    r"""|\srole\s*=\s*["']?(?:alert|banner|complementary|contentinfo|dialog|menu|navigation|search)"""
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored sponsors subscribe widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles author bar block body bottom box btn button buttons col column container content form "
    "global icon icons inline inner item items left link links list main media meta outer overlay page panel post "
    "posts primary reader right row secondary section side signup site slot stories text thread tools top unit user "
    "wrap wrapper".split()
)
_CLASS_OR_ID_RE = re.compile(r"""\s(?:class|id)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
_FIRST_NAME_RE = re.compile(r"[a-z_-]+")
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects ints with thousands of digits.
_DECIMAL_REFERENCE_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<(iframe|noscript|script|style|textarea|title)(?![^\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning token indices ``first`` to ``last``. ``is_furniture`` flags it as boilerplate."""

    tag: str
    name: str
    role: int
    parent: Element | None
    is_furniture: bool
    first: int
    last: int = 0


class Token(NamedTuple):
    """A start or end tag of ``element``, or ``text`` directly inside it. ``prose`` counts the non-link characters."""

    role: int
    element: Element
    text: str = ""
    prose: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    in_link: bool
    is_muted: bool


def _hash_role(parent_role: int, path_segment: str) -> int:
    return xxh3_64_intdigest(path_segment.encode(), parent_role) >> 1


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    """Return whether any class or id consists solely of boilerplate keywords, ignoring layout words."""
    word_sets = (
        set(re.findall("[a-z]+", name)) - _LAYOUT_WORDS for name in names.split()
    )
    return any(words and words <= _BOILERPLATE_WORDS for words in word_sets)


def _unescape_html(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE_RE.sub(r"&#\1", text) if "&#" in text else text)


class _TokenBuilder:
    """Builds tokens from a stream of tags and text, applying implied end tags as browsers do."""

    def __init__(self) -> None:
        root = Element("div", "", PAGE_ROLE, None, False, 0)
        self.tokens = [Token(PAGE_ROLE, root)]
        self.stack = [_OpenElement("", root, False, False)]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def text(self, text: str) -> None:
        if not self.stack[-1].is_muted:
            self.parts.append(text := _unescape_html(text))
            self.linked += len(text) * self.stack[-1].in_link

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                block = self.stack[-1].block
                self.tokens.append(
                    Token(
                        _hash_role(block.role, f" {text}"),
                        block,
                        text,
                        max(len(text) - self.linked, 0),
                    )
                )
            self.parts, self.linked = [], 0

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block = self.stack[-1][:2]
            if closed_tag in _BLOCK_TAGS or not closed_tag:
                self.end_block()
                block.last = len(self.tokens)
                self.tokens.append(Token(_hash_role(block.role, "/"), block))
            self.open_tags[self.stack.pop().tag] -= 1

    def open(self, tag: str, attributes: str) -> None:
        names = " ".join(_CLASS_OR_ID_RE.findall(attributes))
        is_boilerplate = tag in BOILERPLATE_TAGS or tag == "form"
        if attributes and (
            _has_boilerplate_name(names)
            or _BOILERPLATE_ATTRIBUTES_RE.search(attributes)
        ):
            is_boilerplate = True
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self.open_tags["p"]:
                self.close("p")
            while self.stack[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self.stack[-1].block.tag)
            _, parent, in_link, skip_text = self.stack[-1]
            name = match[0] if (match := _FIRST_NAME_RE.search(names)) else ""
            block = Element(
                tag,
                name,
                _hash_role(parent.role, f"{tag}.{name}"),
                parent,
                is_boilerplate,
                len(self.tokens),
            )
            self.tokens.append(Token(block.role, block))
            self.stack.append(_OpenElement(tag, block, in_link, skip_text))
        else:
            _, block, in_link, skip_text = self.stack[-1]
            self.stack.append(
                _OpenElement(
                    tag, block, in_link or tag == "a", skip_text or is_boilerplate
                )
            )
        self.open_tags[tag] += 1


def tokenize_page(html: str) -> list[Token]:
    """Tokenize ``html``, tolerating malformed markup. The first and last tokens belong to the root element."""
    builder = _TokenBuilder()
    leading_text, *rest = _MARKUP_RE.split(html)
    builder.text(leading_text)
    for _, is_end_tag, tag, attributes, text in zip(*[iter(rest)] * 5):
        if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            if is_end_tag and builder.open_tags[tag]:
                builder.close(tag)
            elif tag in _BREAK_TAGS or (is_end_tag and tag == "p"):
                builder.end_block()
            elif not is_end_tag and (
                tag in _BLOCK_TAGS or not attributes.endswith("/")
            ):
                builder.open(tag, attributes.lower())
        if text:
            builder.text(text)
    builder.close("")
    return builder.tokens
