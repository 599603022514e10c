"""Parse HTML into blocks of visible text, each linked to its containing box.

No visible text is removed here. A box only records whether it looks like boilerplate, and
``html_text`` uses text density to decide what to keep.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

# Tags grouped by role. Any other element is inline and neither ends a block nor hides text.
CONTAINER_TAGS = frozenset(
    "article aside body dialog div fieldset footer form header main menu nav section table td".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | set(_HEADING_LEVELS)
    | frozenset(
        "address blockquote br caption center dd details dl dt figcaption figure hr li ol p pre summary th tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Words in a class, id or role that indicate boilerplate. Ambiguous words count only if the rest of the name
# consists of layout words, as in "share-buttons" but not "share-price".
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alertdialog breadcrumb breadcrumbs comment commentlist comments "
    "complementary contentinfo disqus footer gdpr masthead nav navbar pager pagination popup sidebar topbar".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "advertising alert aside banner consent cookie cookies copyright dialog disclaimer foot login menu modal "
    "navigation newsletter notice overlay promo promotion recommended related replies reply respond share sharing side "
    "signup social sponsor sponsored subscribe toolbar trending widget".split()
)
_LAYOUT_WORDS = _AMBIGUOUS_WORDS | frozenset(
    "area article articles bar block bottom box buttons container content icons left links list main page panel post "
    "posts right section site stories top wrap wrapper".split()
)
_CONTENT_WORDS = frozenset("content main".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"^(?:has|with|no|is|tag|category)[-_]|[-_](?:open|closed|enabled|disabled|free)$"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class BoilerplateLikelihood(IntEnum):
    """Confidence that a box is boilerplate.

    Some sites wrap the whole page in a form, or in a layout named after its sidebar, so those are only ``LIKELY``.
    """

    NO = 0
    LIKELY = 1
    CERTAIN = 2


@dataclass(eq=False, slots=True)
class Box:
    """A container or boilerplate element spanning blocks ``[first, end)``, of which ``n_own`` are direct children."""

    tag: str = ""
    parent: "Box | None" = field(default=None, repr=False)
    furniture: BoilerplateLikelihood = BoilerplateLikelihood.NO
    article: "Box | None" = field(default=None, repr=False)
    in_content: bool = False
    first: int = 0
    end: int = 0
    n_own: int = 0


class Block(NamedTuple):
    """The text between block-level tags, with its heading level (0 if not a heading)."""

    text: str
    box: Box
    heading: int
    is_links: bool


class Page(NamedTuple):
    """A page's text blocks and non-empty boxes, with parent boxes listed before their descendants."""

    blocks: list[Block]
    boxes: list[Box]


def parse_html(markup: str) -> Page:
    """Parse HTML into a ``Page``. Malformed markup never raises; open tags are closed roughly as a browser would."""
    parser, offset = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(markup):
        parser.text(markup[offset : match.start()])
        offset = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.text(markup[offset:])
    return parser.finish()


class _Element(NamedTuple):
    """An open element and the state inherited by the text inside it."""

    tag: str
    box: Box
    hidden: bool = False
    link: bool = False
    heading: int = 0


class _BlockParser:
    """Tracks the stack of open elements and collects a page's text blocks."""

    def __init__(self) -> None:
        self._blocks, self._boxes = [], [Box()]
        self._open = [_Element("", self._boxes[0])]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0

    def text(self, fragment: str) -> None:
        if fragment and not self._open[-1].hidden:
            decoded = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", fragment)
            )
            self._pieces.append(decoded)
            self._link_chars += len(decoded.strip()) if self._open[-1].link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._open_tags["p"]:
                self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        attr_pairs = (
            () if tag in ("html", "body") else _ATTRIBUTE_PATTERN.findall(attributes)
        )
        attrs = {name.lower(): value.strip("\"'") for name, value in attr_pairs}
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        box = (
            self._box_of(tag, attrs, parent.box)
            if tag in _BLOCK_TAGS and tag not in _HEADING_LEVELS
            else parent.box
        )
        in_link = tag == "a" or (parent.link and tag != "p")
        self._open.append(
            _Element(
                tag,
                box,
                is_hidden or parent.hidden,
                in_link,
                _HEADING_LEVELS.get(tag, parent.heading),
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An unmatched end tag closes nothing, and an inline end tag does not close block elements opened inside it.
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.box.end = len(self._blocks)
            if element.tag == tag:
                break

    def finish(self) -> Page:
        self._end_block()
        for element in self._open:
            element.box.end = len(self._blocks)
        return Page(self._blocks, [box for box in self._boxes if box.first < box.end])

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        if text:
            is_prose = element.heading or (element.tag == "p" and element.box.article)
            is_link_heavy = 2 * self._link_chars > len(text) and not is_prose
            self._blocks.append(
                Block(text, element.box, element.heading, is_link_heavy)
            )
            element.box.n_own += 1
        self._pieces, self._link_chars = [], 0

    def _box_of(self, tag: str, attributes: dict[str, str], parent: Box) -> Box:
        """Create a box for a container or boilerplate element, or return ``parent`` for any other element."""
        names = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        word_sets = [
            set(map(str.lower, _IDENTIFIER_WORD_PATTERN.findall(name)))
            for name in names
            if not _MODIFIER_CLASS_PATTERN.search(name)
        ]
        words = set().union(*word_sets)
        is_header = tag == "header" or "header" in words
        has_article_name = bool(words & _ARTICLE_WORDS)
        # Article sections are often named after their topic, which may itself be cookies or advertising.
        is_article_section = tag == "section" and parent.article
        likelihood = BoilerplateLikelihood.NO
        if tag in _BOILERPLATE_TAGS or (
            is_header and not (parent.in_content or has_article_name)
        ):
            likelihood = BoilerplateLikelihood.CERTAIN
        elif tag == "form" or words & _BOILERPLATE_WORDS:
            likelihood = BoilerplateLikelihood.LIKELY
        elif any(
            word_set & _AMBIGUOUS_WORDS
            and word_set <= _LAYOUT_WORDS
            and len(word_set) > bool(is_article_section)
            for word_set in word_sets
        ):
            likelihood = BoilerplateLikelihood.LIKELY
        elif tag not in CONTAINER_TAGS:
            return parent
        box = Box(tag, parent, likelihood, parent.article, first=len(self._blocks))
        if not parent.article and (
            tag == "article" or (has_article_name and not is_header)
        ):
            box.article = box
        box.in_content = (
            parent.in_content
            or tag == "main"
            or bool(words & _CONTENT_WORDS or box.article)
        )
        self._boxes.append(box)
        return box
