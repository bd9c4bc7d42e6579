"""A lenient, non-recursive HTML parser that builds an element tree with a hash for each subtree."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import xxhash

# Tag categories, as defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption li ol p pre table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset figure footer form header hgroup "
    "main menu nav section summary".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | {"hr"}

# These wrap the whole page, or hold only raw text and void elements, and are often left unclosed.
_IGNORED_TAGS = frozenset(("html", "head", "body"))

# Start tag -> (tags it closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Element:
    """An HTML element whose ``children`` are elements and text nodes with entities decoded.

    ``close`` computes the subtree's hash (``digest``), text length (``chars``), link text length
    (``link_chars``), and whether it contains an h1 (``has_headline``) or a main element
    (``has_main``). The digest covers tags and text but excludes attributes and whitespace, which
    vary between instances of a template.
    """

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.digest = self.chars = self.link_chars = 0
        self.has_headline = tag == "h1"
        self.has_main = tag == "main"

    def close(self) -> None:
        parts = [self.tag]
        for child in self.children:
            if isinstance(child, Element):
                parts.append(str(child.digest))
                self.chars += child.chars
                self.link_chars += child.link_chars
                self.has_headline |= child.has_headline
                self.has_main |= child.has_main
            elif normalized := " ".join(child.split()):
                parts.append(normalized)
                self.chars += len(normalized)
        if self.tag == "a" and "href" in self.attributes.lower():
            self.link_chars = self.chars
        self.digest = xxhash.xxh64_intdigest("\0".join(parts).encode()) - 2**63

    def elements(self) -> list[Element]:
        """Return this element and its descendants in breadth-first order."""
        nodes = [self]
        for element in nodes:
            nodes.extend(
                child for child in element.children if isinstance(child, Element)
            )
        return nodes

    def text(self) -> str:
        """Return the subtree's text in document order, with one space between words and blocks."""
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return " ".join("".join(parts).split())


def _tokenize(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_closing, attributes)`` for each text span and the tag after it."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        text, pos = page[pos : match.start()], match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS and not closing:
            pos = _RAW_END[tag].search(page, pos).end()
        yield text, "" if tag in RAW_TEXT_TAGS or tag in _IGNORED_TAGS else tag, bool(
            closing
        ), attributes
    yield page[pos:], "", False, ""


def parse(page: str) -> Element:
    """Parse any string as HTML, skipping scripts, styles, titles and comments."""
    root = Element("")
    stack, depths = [root], defaultdict(lambda: [0])

    def close_from(depth: int) -> None:
        while 0 < depth < len(stack):
            element = stack.pop()
            depths[element.tag].pop()
            element.close()
            if element.tag in BLOCK_TAGS:
                stack[-1].children.append(" ")

    def max_open_depth(tags) -> int:
        return max((depths[tag][-1] for tag in tags), default=0)

    for text, tag, closing, attributes in _tokenize(page.removeprefix("\ufeff")):
        if text:
            stack[-1].children.append(html.unescape(text))
        if closing:
            close_from(
                max_open_depth(HEADING_TAGS) if tag in HEADING_TAGS else depths[tag][-1]
            )
        elif tag in BLOCK_TAGS:
            close_from(depths["p"][-1])
        if not closing and tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = map(max_open_depth, _IMPLICIT_CLOSE_RULES[tag])
            close_from(close_depth if close_depth > scope_depth else 0)
        if tag in BLOCK_TAGS or tag == "br":
            stack[-1].children.append(" ")
        self_closing = tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        if tag and not (closing or self_closing or tag in VOID_TAGS):
            depths[tag].append(len(stack))
            stack[-1].children.append(element := Element(tag, attributes))
            stack.append(element)
    close_from(1)
    root.close()
    return root
