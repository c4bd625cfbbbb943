"""Parse an HTML page into text blocks and the hashed element subtrees that contain them.

Like a browser, the parser tolerates unclosed and unmatched tags, and markup inside scripts and comments. It is
non-recursive and runs in linear time regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML elements by category.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object search select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes when they are the innermost block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu menubar modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar".split()
)
# A class with one of these prefixes describes the element's context or topic, e.g. `has-sidebar`.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())

PLAIN, IN_MAIN, IN_ARTICLE = range(3)
# Some sites wrap the whole page in a form, so an article in a form is still content, and so is a `main` anywhere.
# A header is boilerplate except inside an article or `main`, where it contains the headline.
_CONTENT, _FORM, _FURNITURE, _HEADER = range(4)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LABEL_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9])")


@dataclass(slots=True)
class Block:
    """A block's `text`, its link character count (`linked`), and its main or article context (`standing`)."""

    text: str
    linked: int
    standing: int


@dataclass(slots=True)
class Page:
    """A page's non-boilerplate `blocks`, and the hash and block range of each subtree."""

    blocks: list[Block] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)


@dataclass(slots=True)
class _Element:
    name: str
    marking: int
    standing: int
    first_block: int
    contents: list[str]


def read_page(html: str) -> Page:
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            parser.text(html[pos : markup.start()])
        closing, name, attributes = markup.groups()
        pos = markup.end()
        if name is None:
            continue
        name = name.lower()
        if closing:
            parser.close(name)
        elif name in RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END[name].search(html, pos).end()
        else:
            parser.open(name, attributes)
    parser.text(html[pos:])
    return parser.finish()


class _BlockParser:
    """Maintains stacks of open elements and open block elements. A subtree's hash covers its tags and text."""

    def __init__(self) -> None:
        self._page = Page()
        self._open = [_Element("", _CONTENT, PLAIN, 0, [])]
        self._open_blocks = self._open.copy()
        self._open_names: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = 0

    def text(self, raw: str) -> None:
        if self._open[-1].marking == _CONTENT:
            decoded = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#0\1", raw)) if "&" in raw else raw
            )
            self._pending.append(decoded)
            if self._open_names["a"]:
                self._linked += len(decoded.strip())

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(name, ())
            while (
                innermost := self._open_blocks[-1].name
            ) == "p" or innermost in tags_to_close:
                self.close(innermost)
        if name in VOID or (name in ("svg", "math") and attributes.endswith("/")):
            self._pending.append(" " if name == "br" else "")
            return
        parent = self._open[-1]
        category, context = _classify_tag(name, attributes)
        if category == _HEADER:
            category = _CONTENT if parent.standing > PLAIN else _FURNITURE
        overrides_parent = context == IN_MAIN or (
            context == IN_ARTICLE and parent.marking == _FORM
        )
        inherited = _CONTENT if overrides_parent else parent.marking
        element = _Element(
            name,
            max(category, inherited),
            max(context, parent.standing),
            len(self._page.blocks),
            [],
        )
        self._open.append(element)
        self._open_names[name] += 1
        if name in BLOCK_TAGS:
            self._open_blocks.append(element)

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self._end_block()
            if name in HEADING_TAGS and self._open_blocks[-1].name in HEADING_TAGS:
                name = self._open_blocks[-1].name
        if self._open_names[name]:
            while self._pop() != name:
                pass

    def finish(self) -> Page:
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self._page

    def _pop(self) -> str:
        element = self._open[-1]
        if element.name in BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            if element.contents:
                self._add_subtree(
                    f"<{element.name} {' '.join(element.contents)}", element.first_block
                )
        self._open_names[element.name] -= 1
        return self._open.pop().name

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._page.blocks.append(Block(text, self._linked, self._open[-1].standing))
            self._open_blocks[-1].contents.append(text)
        self._pending, self._linked = [], 0

    def _add_subtree(self, serialised: str, first_block: int) -> None:
        digest = xxh3_64_intdigest(serialised.encode()) >> 1
        self._page.subtrees.append((digest, first_block, len(self._page.blocks)))
        self._open_blocks[-1].contents.append(f"\n{digest}")


@lru_cache(maxsize=4096)
def _classify_tag(name: str, attributes: str) -> tuple[int, int]:
    """Return a start tag's category (content, form, boilerplate or header) and context (plain, main or article)."""
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    is_article = "article" in (name, role) or attrs.get("itemprop") == "articleBody"
    context = IN_ARTICLE if is_article else IN_MAIN if "main" in (name, role) else PLAIN
    if name in ("html", "body", "main"):
        return _CONTENT, context
    # Ignore heading ids, which are usually generated from the heading text.
    labels = f"{role} {attrs.get('class', '')} {'' if name in HEADING_TAGS else attrs.get('id', '')}".split()
    label_words = [
        [word.lower() for word in words]
        for label in labels
        if (words := _LABEL_WORD.findall(label))
    ]
    is_boilerplate = any(
        words[0] not in MODIFIER_WORDS and BOILERPLATE_WORDS.intersection(words)
        for words in label_words
    )
    if (
        name in NON_CONTENT_TAGS
        or is_boilerplate
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return _FURNITURE, context
    if (
        name == "header"
        or ["header"] in label_words
        or ["site", "header"] in label_words
    ):
        return _HEADER, context
    return (_FORM if name == "form" else _CONTENT), context
