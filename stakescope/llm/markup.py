"""Parse HTML, including malformed markup, into an element tree and text blocks.

An element's *role* is a hash of its path from the root, including the class or id at each level.
It distinguishes identical tokens that appear in different contexts, and is stable across the
pages of a site.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
RAW_TEXT_TAGS = _name_set("script style title textarea iframe noembed noframes")
IGNORED_TAGS = _name_set(
    "html head body area base col embed img input link meta param source track wbr"
)
INLINE_TAGS = _name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q ruby s samp"
    " small span strike strong sub sup time tt u var"
)
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr figure figcaption hgroup"
    " address details summary"
)
BOILERPLATE_TAGS = _name_set(
    "nav aside footer menu dialog form button label select noscript template svg canvas object"
    " audio video"
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Keywords in a class, id or ARIA role that indicate headers and boilerplate.
HEADER_WORDS = _name_set("header masthead")
BOILERPLATE_WORDS = _name_set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar"
    " footer contentinfo copyright sidebar aside complementary widget related recommended"
    " ad ads advert adverts advertisement advertising banner promo sponsor sponsored"
    " cookie cookies consent gdpr notice alert dialog popup modal newsletter subscribe signup"
    " search share sharing social comment comments reply replies respond discussion"
    " side rail teaser trending popular login disclaimer byline meta tags"
)
# Keywords that indicate the article itself.
ARTICLE_WORDS = _name_set("article post story entry")

TAG = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names that describe an element's contents or neighbours rather than the element itself.
MODIFIER = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[_-]\S*")
SERIAL_NUMBER = re.compile(r"[_-]\d++$|(?<!\d)\d{3,}+$")
# Auto-generated names, whose letters could match a keyword by accident.
GENERATED_NAME = re.compile(r"(?<![A-Za-z\d])[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHAR_REF = re.compile(r"&#(\d{9,})")


class Purpose(IntEnum):
    """An element's purpose according to its markup; ``FURNITURE`` means boilerplate.

    A child inherits its parent's value if that is higher than its own.
    """

    CONTENT = 0
    HEADER = 1
    FURNITURE = 2


class _StartTag(NamedTuple):
    name: str
    purpose: Purpose
    is_article: bool
    is_story: bool


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    role: int
    position: int = 0
    parent: "Element | None" = None
    is_named: bool = False
    purpose: Purpose = Purpose.CONTENT
    is_story: bool = False
    # The closest element marked up as an article: this one or an ancestor.
    article: "Element | None" = None
    child_roles: dict[int, int] = field(default_factory=dict)
    chars: int = 0
    holds_title: bool = False
    # The container that prose is attributed to: the closest non-prose element, starting from this one.
    slot: "Element | None" = None

    @property
    def is_repeated(self) -> bool:
        return self.parent is not None and self.parent.child_roles[self.role] > 1


class Block(NamedTuple):
    """A contiguous run of text. ``token`` is a hash of the text and its element's role."""

    text: str
    token: int
    position: int
    element: Element
    is_link: bool


def hash_token(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text, seed) >> 1


@lru_cache(maxsize=4_096)
def _parse_start_tag(tag: str, attributes: str) -> _StartTag:
    values = {
        key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)
    }
    classes, identifier, role = (values.get(key, "") for key in ("class", "id", "role"))
    # Ignore heading ids: they are derived from the heading text and can contain any keyword.
    descriptors = MODIFIER.sub(
        "", f"{classes} {'' if tag in HEADING_TAGS else identifier} {role}"
    )
    words = {
        word.lower() for word in NAME_WORD.findall(GENERATED_NAME.sub("", descriptors))
    }
    is_hidden = "hidden" in values or HIDDEN_STYLE.search(values.get("style", ""))
    if is_hidden or tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        purpose = Purpose.FURNITURE
    else:
        purpose = (
            Purpose.HEADER
            if tag == "header" or words & HEADER_WORDS
            else Purpose.CONTENT
        )
    name = SERIAL_NUMBER.sub("", next(iter(classes.split()), identifier))
    is_article = "article" in (tag, role) or values.get("itemprop") == "articleBody"
    return _StartTag(name, purpose, is_article, bool(words & ARTICLE_WORDS))


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references.

    Numbers too long to convert are truncated, since they are outside the Unicode range anyway.
    """
    if "&" not in text:
        return text
    return html.unescape(
        OVERLONG_CHAR_REF.sub(lambda m: f"&#{m[1].lstrip('0')[:9] or 0}", text)
    )


class Page:
    """A parsed HTML page, with ``elements`` and ``blocks`` in document order."""

    def __init__(self, source: str):
        self.elements = [Element("body", 0)]
        self.blocks = []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._texts = []
        self._link_depth = 0
        self._unlinked = False
        pos = 0
        while match := TAG.search(source, pos):
            if match.start() > pos:
                self._add_text(source[pos : match.start()])
            pos, (closing_slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                if not attributes.endswith("/"):
                    pos = RAW_TEXT_END_PATTERNS[tag].search(source, pos).end()
            elif tag and tag not in IGNORED_TAGS:
                self._start(tag, attributes)
        self._add_text(source[pos:])
        self._end_block()
        self._settle()

    def _add_text(self, text: str) -> None:
        self._texts.append(text := _decode_char_refs(text))
        if not (self._unlinked or self._link_depth):
            self._unlinked = any(map(str.isalnum, text))

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            position = len(self.elements) + len(self.blocks)
            is_link = not self._unlinked and any(map(str.isalnum, text))
            token = hash_token(text, element.role + 1)
            self.blocks.append(Block(text, token, position, element, is_link))
            element.chars += len(text)
        self._texts, self._unlinked = [], False

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
            return
        name, purpose, is_article, is_story = _parse_start_tag(tag, attributes)
        if (
            tag in INLINE_TAGS
            and purpose < Purpose.FURNITURE
            and not self._open_tags[tag]
        ):
            return
        self._end_block()
        if tag in ("br", "hr") or attributes.endswith("/"):
            return
        if tag not in INLINE_TAGS and tag not in BOILERPLATE_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        parent = self._open[-1]
        position = len(self.elements) + len(self.blocks)
        role = hash_token(f"{tag} {name}", parent.role)
        element = Element(tag, role, position, parent, bool(name), purpose, is_story)
        element.article = element if is_article else parent.article
        parent.child_roles[role] = parent.child_roles.get(role, 0) + 1
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _settle(self) -> None:
        """Aggregate text lengths and title flags bottom-up, then propagate purposes and slots top-down."""
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.holds_title |= element.tag in ("h1", "main")
            element.parent.holds_title |= element.holds_title
            element.parent.chars += element.chars
        root.slot = root
        for element in descendants:
            # A wrapper around the title and most of the text is content, regardless of its name.
            is_wrapper = (
                element.tag in ("article", "main") or 2 * element.chars > root.chars
            )
            if element.holds_title and is_wrapper and element.tag != "header":
                element.purpose = Purpose.CONTENT
            element.purpose = max(element.purpose, element.parent.purpose)
            is_prose = (
                element.tag in PROSE_TAGS
                or element.is_repeated
                and not element.child_roles
            )
            element.slot = element.parent.slot if is_prose else element
