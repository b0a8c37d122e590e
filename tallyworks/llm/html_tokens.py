"""Tokenize HTML into tags and text spans, each annotated with features (cues) from its enclosing elements."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# Elements that delimit a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements with no end tag, and elements implicitly closed by a sibling with the same tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ITEM_TAGS = frozenset("dd dt li td th tr".split())

# Elements that never contain prose. No other element has its text dropped based on its name.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements whose tag is a cue for all of their descendants.
SECTION_TAGS = frozenset(
    "aside dialog figure footer form header menu nav section table".split()
)

# Class names that describe an element's state or properties rather than its purpose.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:has|with|no|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Long character references are truncated: eight digits already exceed Unicode, and int() rejects thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

LINK_WORDS = "link words"
UNSHOWN_TAG = "<unshown>"
INLINE_TAG = "<inline>"

# Cue for elements marked up as an article or as the main content.
MARKED = "marked"


class Token(NamedTuple):
    """A tag such as `<p>`, or a text span such as `words in <p>`. A block's enclosing tags share its block number.

    `cues` holds features of the enclosing elements: `<nav>`, `role=banner`, `.word` for each word in a class name or
    id, and `=word` for single-word names. `mark` is the 1-based index of the nearest enclosing `MARKED` element.
    """

    kind: str
    text: str
    block: int
    cues: frozenset[str]
    mark: int


def tokenize_html(html: str) -> list[Token]:
    """Tokenize an HTML string, tolerating malformed markup."""
    return _HtmlTokenizer().read(html)


def extract_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the whitespace-normalized text of each non-empty block, in document order."""
    blocks = groupby(tokens, lambda token: token.block)
    texts = (
        (block, " ".join("".join(token.text for token in group).split()))
        for block, group in blocks
    )
    return {block: text for block, text in texts if text}


class _Element(NamedTuple):
    tag: str
    nearest_block: str
    unshown: bool
    cues: frozenset[str]
    mark: int


_ROOT_ELEMENT = _Element("", "body", False, frozenset(), 0)

# Cues are not inherited from a parent with this many or more, which keeps parsing linear on deeply nested pages.
_MAX_CUES = 200


class _HtmlTokenizer(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = [_ROOT_ELEMENT]
        self._open_tags = Counter()
        self._tokens = []
        self._block = self._marks = 0

    def read(self, html: str) -> list[Token]:
        self.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
        # Skip `close` if the input ends in an unterminated tag or comment, since it would emit that markup as text.
        if not self.rawdata.startswith("<") or self.rawdata == "<":
            self.close()
        return self._tokens

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        open_block_tag = self._open[-1].nearest_block
        if (
            is_block
            and tag != "br"
            and (open_block_tag == "p" or open_block_tag == tag and tag in ITEM_TAGS)
        ):
            self._close_through(open_block_tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        cues = self._cues(tag, attributes)
        hidden = parent.unshown or _is_hidden(tag, attributes)
        self._marks += MARKED in cues
        inherited_cues = (
            parent.cues if len(parent.cues) < _MAX_CUES else _ROOT_ELEMENT.cues
        )
        nearest_block = tag if is_block else parent.nearest_block
        mark = self._marks if MARKED in cues else parent.mark
        element = _Element(
            tag,
            nearest_block,
            hidden,
            inherited_cues | cues if cues else inherited_cues,
            mark,
        )
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1
        if not parent.unshown:
            self._block += is_block and tag != "br"
            self._add_tag(tag, element)
            self._block += tag == "br"

    def handle_endtag(self, tag: str) -> None:
        element = self._close_through(tag) if self._open_tags[tag] else self._open[-1]
        if not element.unshown and tag not in VOID_TAGS:
            self._add_tag(tag, element)
        if not self._open[-1].unshown:
            self._block += tag in BLOCK_TAGS

    def handle_data(self, data: str) -> None:
        if not (element := self._open[-1]).unshown:
            kind = (
                LINK_WORDS
                if self._open_tags["a"]
                else f"words in <{_mask_content_tag(element.nearest_block)}>"
            )
            self._tokens.append(
                Token(kind, data, self._block, element.cues, element.mark)
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unrecognized forms."""
        return self.parse_bogus_comment(i)

    def _add_tag(self, tag: str, element: _Element) -> None:
        kind = (
            f"<{_mask_content_tag(tag)}>"
            if tag in BLOCK_TAGS or tag == "a"
            else INLINE_TAG
        )
        # <article> and <main> tags separate content from its surroundings, so their tokens carry no cues.
        cues = element.cues if _mask_content_tag(tag) == tag else _ROOT_ELEMENT.cues
        self._tokens.append(
            Token(
                UNSHOWN_TAG if element.unshown else kind,
                "",
                self._block,
                cues,
                element.mark,
            )
        )

    def _close_through(self, tag: str) -> _Element:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return element

    def _cues(self, tag: str, attributes: dict[str, str]) -> set[str]:
        """Extract cues. Classes and ids of the page, headings and highlighted code describe content and are ignored."""
        cues = {f"<{tag}>"} if tag in SECTION_TAGS else set()
        if role := attributes.get("role"):
            cues.add(MARKED if role == "main" else f"role={role}")
        if _mask_content_tag(tag) != tag:
            cues.add(MARKED)
        if (
            attributes
            and tag not in ("html", "body", "h1", "h2", "h3")
            and not self._open_tags["pre"]
        ):
            for (
                name
            ) in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
                if not _DESCRIPTIVE_NAME.fullmatch(name):
                    words = [word.lower() for word in _NAME_WORDS.findall(name)]
                    cues.update(
                        prefix + word
                        for word in words
                        for prefix in (".=" if len(words) == 1 else ".")
                    )
        # Inside an article or section, a header contains the title rather than the site banner.
        return (
            cues - {"<header>", ".header", "=header"}
            if self._open[-1].mark or self._open_tags["section"]
            else cues
        )


def _mask_content_tag(tag: str) -> str:
    return "div" if tag in ("article", "main") else tag


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body", "main"):
        return tag in HIDDEN_TAGS
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
