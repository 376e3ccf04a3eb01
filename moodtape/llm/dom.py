"""A lenient HTML parser that builds a tree of blocks in linear time, even for malformed pages."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape

TEXT, ROOT = "#text", "#root"

# As in a browser, an unclosed comment, tag or quoted value extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""
      <(/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
    | <!-- (?: -?> | .*?(?:--!?>|\Z) )
    | <[!?/] [^>]*+ >?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+)["']?)?"""
)
_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NON_RENDERED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style template textarea title".split()
}
_IGNORED_TAGS = set(
    "area base body col embed head html img link meta param source track wbr".split()
)
# Inline elements whose text is not part of the surrounding text block.
_WIDGET_TAGS = set("audio button canvas label object option select svg video".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys([*_HEADING_TAGS, "p"], _HEADING_TAGS),
}


class Hint(IntEnum):
    """An element's likely category, inferred from its class, id, role and visibility."""

    NONE, CONTENT, MIXED, FURNITURE, ADVERT, COMMENTS, HIDDEN = range(7)


# Keywords commonly used in class names, ids and roles.
HINT_WORDS = {
    Hint.COMMENTS: "comment comments commentlist discussion disqus feedback replies reply respond responses thread",
    Hint.ADVERT: "ad ads adsbygoogle adv advert advertisement advertising banner promo promoted sponsor sponsored",
    Hint.FURNITURE: (
        "alert aside bar breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright crumbs "
        "dialog disclaimer foot footer gdpr header legal links login masthead menu modal more nav navbar navigation "
        "newsletter notice overlay pager pagination popular popup rail recommended related search share sharing side "
        "sidebar signup social subscribe tags teaser toolbar topbar trending widget"
    ),
    Hint.CONTENT: "article body content entry headline main post prose story text",
}
_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}


@dataclass(slots=True)
class Node:
    """An element or a text block. For text blocks, ``link_chars`` counts the characters inside links."""

    tag: str
    parent: int
    depth: int
    hint: Hint = Hint.NONE
    classes: str = ""
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of the root, block elements and text blocks, in document order.

    In each text block, character references are decoded and runs of ASCII whitespace collapse to one space. Inline
    markup, comments and non-rendered content such as scripts and styles are dropped.
    """
    builder = _DomBuilder()
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag == "br":
            builder.add_text(" ")
        elif closing_slash:
            builder.end(tag)
        elif tag not in _NON_RENDERED_END_TAG_PATTERNS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and (
            end_match := _NON_RENDERED_END_TAG_PATTERNS[tag].search(html, pos)
        ):
            pos = end_match.end()
        elif tag in ("script", "style") and not attributes.endswith("/"):
            pos = len(html)
        else:
            unclosed_tags.add(tag)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes


@lru_cache(maxsize=4096)
def _infer_hint(names: str) -> Hint:
    hints = {
        _HINT_BY_WORD.get(word.lower())
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)
    } - {None}
    return (
        Hint.MIXED
        if hints == {Hint.CONTENT, Hint.FURNITURE}
        else max(hints, default=Hint.NONE)
    )


def _parse_hint_and_class(attributes: str) -> tuple[Hint, str]:
    attrs = {
        name.lower(): value.lstrip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    style = attrs.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    if hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return Hint.HIDDEN, ""
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return _infer_hint(names), attrs.get("class", "")


class _DomBuilder:
    def __init__(self):
        self.nodes = [Node(ROOT, -1, 0)]
        # Stack of open elements, as (node index, inline tags open directly inside that node).
        self._open: list[tuple[int, list[str]]] = [(0, [])]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._link_depth = 0

    def add_text(self, text: str) -> None:
        self._parts.append(
            unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if self._link_depth:
            self._link_chars += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts:
            text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", "".join(self._parts)).strip(
                " "
            )
            if text and not text.isspace():
                link_chars = min(self._link_chars, len(text))
                self.nodes.append(
                    Node(
                        TEXT,
                        self._open[-1][0],
                        len(self._open),
                        text=text,
                        link_chars=link_chars,
                    )
                )
            self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
            return
        hint, classes = (
            _parse_hint_and_class(attributes) if attributes else (Hint.NONE, "")
        )
        is_self_closing = tag in ("hr", "input") or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS
        )
        if not (
            tag in _BLOCK_TAGS
            or tag in _WIDGET_TAGS
            or tag in ("hr", "input")
            or hint in (Hint.ADVERT, Hint.HIDDEN)
        ):
            self._open[-1][1].append(tag)
            return
        self.end_block()
        while (
            parent_tag := self.nodes[self._open[-1][0]].tag
        ) in _IMPLIED_END_TAGS.get(tag, ()) or (
            parent_tag == "p" and tag in _BLOCK_TAGS
        ):
            self._close()
        self.nodes.append(Node(tag, self._open[-1][0], len(self._open), hint, classes))
        if not is_self_closing:
            self._open.append((len(self.nodes) - 1, []))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        inline_tags = self._open[-1][1]
        if tag == "a":
            self._link_depth = 0
        elif inline_tags and inline_tags[-1] == tag:
            inline_tags.pop()
        elif self._open_tags[tag]:
            self.end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def _close(self) -> str:
        tag = self.nodes[self._open.pop()[0]].tag
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag
