"""Tokenize HTML, including malformed or deeply nested pages, into a balanced stream of block tags and text nodes.

Inline markup is merged into the surrounding text. Scripts, styles, comments and elements without text emit no tokens.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

import xxhash

TEXT, LINKS, END = "#text", "#links", "/"
# Element roles: boilerplate, boilerplate inferred from the id, and main content. An id often just repeats a heading,
# so it is weaker evidence than a class.
FURNITURE, FURNITURE_ID, MAIN = "!", "?", "*"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in ARIA roles and class names, that indicate boilerplate around the article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header login masthead
    menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Neutral words that only describe position or size. A name containing any other word is not treated as boilerplate.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons col column container form global inline inner item items left
    links list main mobile outer page panel post posts primary reader right secondary section site slot sticky thread
    top unit user wrap wrapper""".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, since HTML allows their end tags to be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?
    |(script|style|title|textarea|noscript|iframe|template)(?![\w-]).*?(?:</\1(?![\w-])[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"(?i)class|id|role|style|itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Page(NamedTuple):
    """A parsed page: its ``tokens``, and its ``texts`` with character references decoded and whitespace collapsed.

    An element is encoded as a (tag, name, role) token, followed by its content and ``END``. A text node is encoded as
    ``TEXT`` (or ``LINKS`` if it is mostly link text), its length, and a ``fingerprint`` of the text and its tag path.
    This allows tokens to be stored and compared without the texts.
    """

    tokens: list[tuple]
    texts: list[str]


def parse_page(markup: str) -> Page:
    """Parse an HTML page into tokens and texts."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(markup):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        position = match.end()
    parser.add_text(markup[position:])
    return parser.finish()


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of a text or name. Pass another fingerprint as ``seed`` to include its context."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _has_boilerplate_name(names: list[str]) -> bool:
    """Return whether any name has at least one boilerplate word and otherwise only layout words."""
    keyword_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} - _LAYOUT_WORDS
        for name in names
    )
    return any(words and words <= _BOILERPLATE_WORDS for words in keyword_sets)


def _extract_name_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name (first class or id, without digits) and role. Names never set an inline element's role."""
    role = (
        FURNITURE
        if tag in _BOILERPLATE_TAGS
        else MAIN if tag in ("article", "main") else ""
    )
    if not (attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)):
        return "", role
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, ids, aria_roles = (
        attrs.get(name, "").split() for name in ("class", "id", "role")
    )
    names = classes + ids
    is_container = tag in _BLOCK_TAGS and tag not in HEADINGS
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        role = FURNITURE
    elif (
        attrs.get("role") in ("article", "main")
        or attrs.get("itemprop") == "articleBody"
    ):
        role = MAIN
    elif is_container and _has_boilerplate_name(classes + aria_roles):
        role = FURNITURE
    elif is_container and not role and _has_boilerplate_name(ids):
        names, role = ids, FURNITURE_ID
    return "-".join(_NAME_WORD_PATTERN.findall(names[0] if names else "")), role


class _OpenElement(NamedTuple):
    """An unclosed element: its tag, the token count up to and including its start token, and its tag path hash."""

    tag: str
    tokens: int
    place: int


class _PageParser:
    """An incremental parser that tracks the partial page, the stack of open elements, and the buffered text."""

    def __init__(self) -> None:
        self.page = Page([], [])
        self.open = [_OpenElement("", 0, 0)]
        self.open_tags: dict[str, int] = defaultdict(int)
        self.pieces: list[str] = []
        self.in_link, self.link_chars = False, 0

    def add_text(self, raw: str) -> None:
        text = (
            html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        self.pieces.append(text)
        if self.in_link:
            self.link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            self.pieces.append(" " if tag in ("br", "hr") else "")
            return
        name, role = _extract_name_and_role(tag, attributes)
        if tag in _BLOCK_TAGS or role == FURNITURE:
            self._end_text()
            if tag in _BLOCK_TAGS and self.open_tags["p"]:
                self.end("p")
            while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self.page.tokens.append((tag, name, role))
            self.open.append(
                _OpenElement(
                    tag, len(self.page.tokens), fingerprint(tag, self.open[-1].place)
                )
            )
            self.open_tags[tag] += 1
        if tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if self.open_tags[tag]:
            self._end_text()
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self.pieces.append(" ")
        if tag == "a" or tag in _BLOCK_TAGS:
            self.in_link = False

    def finish(self) -> Page:
        self._end_text()
        while len(self.open) > 1:
            self._close()
        return self.page

    def _end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            kind = LINKS if 2 * self.link_chars > len(text) else TEXT
            self.page.tokens.append(
                (kind, len(text), fingerprint(text, self.open[-1].place))
            )
            self.page.texts.append(text)
        self.pieces, self.link_chars = [], 0

    def _close(self) -> str:
        """Close the innermost element and return its tag. If the element is empty, remove its start token instead."""
        tag, tokens_at_start, _ = self.open.pop()
        self.open_tags[tag] -= 1
        if len(self.page.tokens) > tokens_at_start:
            self.page.tokens.append((END,))
        else:
            self.page.tokens.pop()
        return tag
