"""Parse HTML into text blocks, each associated with a normalised container path.

Parsing takes a single pass and runs in linear time, even with unclosed or misnested tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# Tags grouped by their effect on text flow. All other tags are treated as inline.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote body caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5
    h6 header hgroup hr html li menu nav ol p pre summary table th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disclaimer discussion disqus footer
    gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget widgets""".split()
)
# Tokens that may indicate a layout wrapper, tokens that identify the article, and prefixes of
# modifier classes, which describe an element without identifying its purpose.
_LAYOUT_WORDS = frozenset("content layout main page".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")

_TAG_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |[!?][^>]*+>?
    |(?P<raw>{_RAW_TEXT_TAGS})(?![^\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)[^>]*+>?|\Z))
    |(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Text in a _DOUBTFUL zone is skipped like boilerplate, but the zone may still wrap the article, as some forms do.
_CONTENT, _DOUBTFUL, _SURROUNDING = range(3)


class Container(NamedTuple):
    """A group of elements with the same normalised `path`. `parent` is an index into `Outline.containers`."""

    path: int
    parent: int
    tag: str


class Block(NamedTuple):
    text: str
    link_chars: int
    container: int
    is_headline: bool


class _Element(NamedTuple):
    tag: str
    zone: int
    container: int


class Outline:
    """A parsed page with its non-boilerplate text `blocks` and its `containers`, ordered parents first.

    A path is a hash of the tags and class tokens from the root to a container. Digits and sibling positions
    are ignored, so paths are stable across pages that share a template.
    """

    def __init__(self, page: str):
        self.containers = [Container(0, -1, "body")]
        self.blocks = []
        self._places: dict[tuple[int, str], int] = {}
        self._stack = [_Element("", _CONTENT, 0)]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0
        position = 0
        for tag_match in _TAG_PATTERN.finditer(page):
            self._add_text(page[position : tag_match.start()])
            position = tag_match.end()
            if tag_match["end"]:
                self._end(tag_match["name"].lower())
            elif tag_match["name"]:
                self._start(tag_match["name"].lower(), tag_match["attributes"])
        self._add_text(page[position:])
        self._close_block()

    def _add_text(self, text: str) -> None:
        if text and self._stack[-1].zone == _CONTENT:
            # Replace oversized numeric entities: they are not valid characters and can exceed Python's int conversion limit.
            self._pieces.append(
                html.unescape(re.sub(r"&#\d{100,}", "&#0", text))
                if "&" in text
                else text
            )
            self._link_chars += len(self._pieces[-1].strip()) if self._open["a"] else 0

    def _close_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._link_chars,
                        self._stack[-1].container,
                        self._open["h1"] > 0,
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while self._stack[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end(self._stack[-1].tag)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._end("a")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return
        parent = self._stack[-1]
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_main = attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody"
        effective_tag = "main" if is_main and tag != "article" else tag
        container = (
            self._container(parent.container, effective_tag, attrs)
            if tag in _CONTAINER_TAGS
            else parent.container
        )
        self._stack.append(
            _Element(tag, self._zone(effective_tag, attrs, parent.zone), container)
        )
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_block()
        elif (
            self._stack[-1].tag in _BLOCK_TAGS
            and tag not in _BOILERPLATE_TAGS
            and tag != "a"
        ):
            return
        while self._open[tag]:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._close_block()
            self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _container(self, parent: int, tag: str, attrs: dict[str, str]) -> int:
        classes = (attrs.get("class") or attrs.get("id", "")).split()
        path_segment = ".".join([tag, *_tokenize_names(" ".join(classes[:1]))])
        if (parent, path_segment) not in self._places:
            self._places[parent, path_segment] = len(self.containers)
            path = (
                xxhash.xxh3_64_intdigest(
                    path_segment.encode(), seed=self.containers[parent].path
                )
                >> 1
            )
            self.containers.append(Container(path, parent, tag))
        return self._places[parent, path_segment]

    def _zone(self, tag: str, attrs: dict[str, str], parent_zone: int) -> int:
        if (
            tag in _BOILERPLATE_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return _SURROUNDING
        if tag == "main":
            return _CONTENT
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role")
        ).split()
        tokens = set(
            _tokenize_names(
                " ".join(
                    name for name in names if not name.startswith(_MODIFIER_PREFIXES)
                )
            )
        )
        is_page_header = (tag == "header" or "header" in tokens) and not (
            self._open["article"] or self._open["main"]
        )
        element_zone = _DOUBTFUL if tag == "form" else _CONTENT
        if tokens & _BOILERPLATE_WORDS or (
            is_page_header and not tokens & _ARTICLE_WORDS
        ):
            element_zone = _DOUBTFUL if tokens & _LAYOUT_WORDS else _SURROUNDING
        zone = max(element_zone, parent_zone)
        is_article = tag == "article" or (
            element_zone == _CONTENT and tokens & _ARTICLE_WORDS
        )
        return _CONTENT if is_article and zone == _DOUBTFUL else zone


def _tokenize_names(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]
