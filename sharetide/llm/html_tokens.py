"""Tokenize HTML into block-level start tags, end tags and the text blocks between them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import xxhash

OPEN, CLOSE, TEXT = range(3)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])[^>]*+>?.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""",
    re.IGNORECASE,
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=\s*+=|\s*+/?$)|aria-hidden=["']?true|display:\s*+none""",
    re.IGNORECASE,
)
_LONG_CHARREF_PATTERN = re.compile(r"&#0*+[0-9]{8,};?")
_LEADING_ZEROS_PATTERN = re.compile(r"&#0+(?=[0-9])")
_MAX_DEPTH = 256

# Inline elements do not break a text block. Void elements have no end tag.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}}
# Elements that may contain an entire article.
_CONTAINER_TAGS = frozenset("html body main article section div td center form".split())
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)


@dataclass(slots=True)
class Token:
    """An HTML token. ``key`` hashes its content and DOM path, so the same text gets a different key on another path."""

    key: int
    kind: int
    tag: str
    text: str = ""
    linked: int = 0
    furniture: bool = False


@dataclass(slots=True)
class _Element:
    tag: str
    path: int
    first_token: int
    furniture: bool


def tokenize(html: str) -> list[Token]:
    """Tokenize any string as HTML, closing open elements and skipping unmatched end tags, scripts and comments."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end, tag, attributes = markup.groups()
        if is_end:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


def is_container(token: Token) -> bool:
    return token.kind == OPEN and token.tag in _CONTAINER_TAGS


def _token_key(content: str, path_hash: int) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(errors="replace"), path_hash) >> 1


class _PageParser:
    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.open: list[_Element] = []
        self.furniture: list[slice] = []
        self.pieces: list[str] = []
        self.in_link = False
        self.linked = 0
        self.muted = []
        self._push("html", [], False)

    def add_text(self, raw: str) -> None:
        if raw and not self.muted:
            if "&#" in raw:
                # Character references with thousands of digits exceed Python's integer conversion limit.
                raw = _LEADING_ZEROS_PATTERN.sub(
                    "&#", _LONG_CHARREF_PATTERN.sub("�", raw)
                )
            self.pieces.append(unescape(raw))
            self.linked += len(self.pieces[-1]) * self.in_link

    def start(self, tag: str, attributes: str) -> None:
        attr_words = [
            word.lower()
            for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
            for word in _NAME_WORD_PATTERN.findall(value)
        ]
        markers = _BOILERPLATE_WORDS.intersection(
            attr_words
        ) | _BOILERPLATE_TAGS.intersection([tag])
        if "header" in markers and any(
            element.tag in ("article", "main") for element in self.open
        ):
            markers -= {"header"}
        is_boilerplate = bool(
            markers or attributes and _HIDDEN_PATTERN.search(attributes)
        ) and tag not in ("body", "main")
        if tag in _INLINE_TAGS:
            self.in_link |= tag == "a"
            if tag not in _VOID_TAGS and (is_boilerplate or self.muted[-1:] == [tag]):
                self.muted.append(tag)
            return
        self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head") or attributes.endswith("/"):
            return
        while self.open[-1].tag == "p" or self.open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        if len(self.open) < _MAX_DEPTH:
            self._push(tag, [] if tag == "body" else attr_words, is_boilerplate)

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self.in_link &= tag != "a"
            if self.muted[-1:] == [tag]:
                self.muted.pop()
            return
        self._end_block()
        if tag not in ("html", "body") and any(
            element.tag == tag for element in reversed(self.open)
        ):
            while self._pop() != tag:
                pass

    def finish(self) -> list[Token]:
        """Return the tokens with boilerplate flagged, exempting page wrappers around the main content or headline."""
        self._end_block()
        while self.open:
            self._pop()
        n_chars = sum(len(token.text) for token in self.tokens)
        for subtree in map(self.tokens.__getitem__, self.furniture):
            tags = {token.tag for token in subtree}
            if not (
                "main" in tags
                or {"h1", "p"} <= tags
                and 2 * sum(len(token.text) for token in subtree) > n_chars
            ):
                for token in subtree:
                    token.furniture = True
        return self.tokens

    def _push(self, tag: str, attr_words: list[str], is_boilerplate: bool) -> None:
        path_hash = _token_key(
            f"<{tag} {' '.join(attr_words)}", self.open[-1].path if self.open else 0
        )
        self.open.append(_Element(tag, path_hash, len(self.tokens), is_boilerplate))
        self.tokens.append(Token(path_hash, OPEN, tag))

    def _pop(self) -> str:
        element = self.open.pop()
        self.tokens.append(Token(_token_key("</", element.path), CLOSE, element.tag))
        if element.furniture:
            self.furniture.append(slice(element.first_token, len(self.tokens)))
        return element.tag

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            parent = self.open[-1]
            n_link_chars = min(self.linked, len(text))
            self.tokens.append(
                Token(
                    _token_key(f">{text}", parent.path),
                    TEXT,
                    parent.tag,
                    text,
                    n_link_chars,
                )
            )
        self.pieces, self.linked, self.muted, self.in_link = [], 0, [], False
