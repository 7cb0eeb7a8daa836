"""Split an HTML page into text blocks, each tagged with its page region."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape

# HTML tags grouped by their role in text extraction.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply share sidebar social sponsor sponsored"
    " subscribe widget".split()
)
# Classes with these prefixes are modifiers (e.g. has-sidebar) and do not identify the element's role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits. Truncating to eight significant digits is safe,
# since that already exceeds the maximum code point.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Region(Enum):
    PAGE = auto()
    MAIN = auto()
    ARTICLE = auto()
    BOILERPLATE = auto()
    # Boilerplate that a nested article overrides, such as a form wrapping the whole page.
    WRAPPER = auto()
    # An article's header, from which only headings are extracted.
    ARTICLE_HEADER = auto()


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``start`` and ``end`` are page offsets; ``box`` is the nearest block-level ancestor."""

    tag: str
    attributes: str
    region: Region
    box: "Element | None"
    start: int
    end: float = math.inf

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start < self.end

    def is_twin_of(self, other: "Element") -> bool:
        return (self.tag, self.attributes, self.box) == (
            other.tag,
            other.attributes,
            other.box,
        )


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    link_density: float
    region: Region
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADINGS

    @property
    def container(self) -> Element:
        return self.element.box or self.element


def split_blocks(html: str) -> list[Block]:
    """Return the text blocks outside boilerplate regions, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            parser.close(markup["tag"].lower(), position)
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"], position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Track the open elements and the current text block while parsing a page."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [Element("html", "", Region.PAGE, None, 0)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if self._stack[-1].region in (Region.PAGE, Region.MAIN, Region.ARTICLE):
            self._pieces.append(_decode_char_refs(text))
            if self._open["a"]:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.close("p", position)
            if self._box().tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self.close(self._box().tag, position)
        elif tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            region = _resolve_region(self._stack[-1].region, tag, attributes)
            self._stack.append(Element(tag, attributes, region, self._box(), position))
            self._open[tag] += 1

    def close(self, tag: str, position: int) -> None:
        """Close the innermost ``tag`` and any unclosed elements inside it."""
        while self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            element = self._stack.pop()
            element.end = position
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._box()
            self.blocks.append(
                Block(text, self._link_chars / len(text), element.region, element)
            )
        self._pieces, self._link_chars = [], 0

    def _box(self) -> Element:
        innermost = self._stack[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.box


def _decode_char_refs(text: str) -> str:
    """Decode character references, mapping invalid code points to the replacement character."""
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _resolve_region(parent_region: Region, tag: str, attributes: str) -> Region:
    if tag in ("html", "body") or (
        parent_region is Region.BOILERPLATE and tag != "main"
    ):
        return parent_region
    tokens = _extract_attribute_tokens(attributes)
    boilerplate_markers = (tokens & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if "hidden" in tokens:
        return Region.BOILERPLATE
    if boilerplate_markers == {"header"} and parent_region is Region.ARTICLE:
        return Region.ARTICLE if tag in _HEADINGS else Region.ARTICLE_HEADER
    if boilerplate_markers and tag != "main":
        return Region.WRAPPER if boilerplate_markers == {"form"} else Region.BOILERPLATE
    if (
        tag == "article"
        or "articlebody" in tokens
        or (parent_region is Region.ARTICLE_HEADER and tag in _HEADINGS)
    ):
        return Region.ARTICLE
    return (
        Region.MAIN
        if (tag == "main" or "rolemain" in tokens)
        and parent_region is not Region.ARTICLE
        else parent_region
    )


@lru_cache(maxsize=1024)
def _extract_attribute_tokens(attributes: str) -> frozenset[str]:
    """Return class, id and role tokens, plus ``hidden``, ``rolemain`` and ``articlebody`` where applicable."""
    tokens = set()
    for name, raw_value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'").lower()
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            tokens.add("hidden")
        elif (name, value) == ("role", "main"):
            tokens.add("rolemain")
        elif (name, value) in (("role", "article"), ("itemprop", "articlebody")):
            tokens.add("articlebody")
        elif name in ("class", "id", "role"):
            for words in (
                re.findall("[a-z]+", identifier) for identifier in value.split()
            ):
                if words and words[0] not in _MODIFIER_WORDS:
                    tokens.update(
                        word for word in words if word != "hidden" or len(words) == 1
                    )
    return frozenset(tokens)
