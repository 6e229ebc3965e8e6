"""Parse a web page into an outline of its block-level elements and the text blocks they contain."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Element roles, inferred from the markup. FURNITURE marks boilerplate.
BOX, PROSE, HEADLINE, ARTICLE, MAIN, FURNITURE = range(6)

# HTML tags grouped by layout behaviour.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_BLOCK_TAGS = (
    _PROSE_TAGS | _BOILERPLATE_TAGS | set("article center div main section".split())
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Keywords in classes, ids and ARIA roles that indicate boilerplate around the main content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar".split()
)
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# Classes with these prefixes describe a state or a topic, as in "has-sidebar", and are ignored.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMBER_PATTERN = re.compile("[0-9]+")
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element.

    ``label`` is the tag plus its classes and id, with digits removed. ``parent`` is an index into
    the element list.
    """

    tag: str
    label: str
    name_words: set[str]
    parent: int
    role: int = BOX
    children: list[int] = field(default_factory=list)


class Block(NamedTuple):
    """A run of text between block boundaries, with the number of its characters inside links."""

    element: int
    text: str
    n_linked: int


def parse_outline(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root first, parents before children) and the text blocks in order."""
    parser = _OutlineParser()
    # HTMLParser fails on overlong numeric character references and on marked sections, which HTML
    # treats as comments.
    html = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<!-[")
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.finish()
    _assign_roles(parser.elements, parser.blocks)
    return parser.elements, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    element: int
    is_unread: bool
    is_link: bool


class _OutlineParser(HTMLParser):
    """HTML parser that applies implied end tags as browsers do and ignores unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", "", set(), -1)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._n_linked = 0

    def finish(self) -> None:
        """Flush the last block, discarding a truncated tag or comment at the end of the page."""
        if not re.match("<[A-Za-z!/?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._stack[-1].is_unread:
            self._end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        names, is_hidden = _parse_attributes(tag, attrs) if attrs else ([], False)
        name_words = {
            word.lower() for name in names for word in _NAME_TOKEN_PATTERN.findall(name)
        }
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        _, element_index, is_skipped, is_link = self._stack[-1]
        if tag not in _BLOCK_TAGS:
            # Inside code, a class such as "comment" is only syntax highlighting.
            is_code = self._depths["pre"] or self._depths["code"]
            is_hidden |= tag in _SKIPPED_TAGS or not (
                is_code or name_words.isdisjoint(_BOILERPLATE_KEYWORDS)
            )
        elif not is_skipped:
            self._end_block()
            label = ".".join(
                [tag, *sorted({_NUMBER_PATTERN.sub("", name) for name in names})]
            )
            self.elements[element_index].children.append(len(self.elements))
            self.elements.append(Element(tag, label, name_words, element_index))
            element_index = len(self.elements) - 1
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, element_index, is_skipped or is_hidden, is_link or tag == "a"
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        open_element = self._stack[self._depths[tag][-1]]
        # An inline end tag, such as </em> or </a>, doesn't close a block opened inside it.
        if tag in _BLOCK_TAGS or open_element.element == self._stack[-1].element:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        _, _, is_skipped, is_link = self._stack[-1]
        if not is_skipped:
            self._parts.append(data)
            self._n_linked += len(data) if is_link else 0

    def _end_implied(self, tag: str) -> None:
        while True:
            current_tag = self.elements[self._stack[-1].element].tag
            if current_tag != "p" and current_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            elements_to_close = self._stack[self._depths[current_tag][-1] :]
            if any(
                open_element.tag in _SKIPPED_TAGS for open_element in elements_to_close
            ):
                return
            self._close(current_tag)

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if self._stack[depth - 1].element != self._stack[-1].element:
            self._end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._stack[-1].element, text, min(self._n_linked, len(text)))
            )
        self._parts, self._n_linked = [], 0


def _parse_attributes(
    tag: str, attrs: list[tuple[str, str | None]]
) -> tuple[list[str], bool]:
    """Return an element's classes, id and ARIA role, and whether it is hidden."""
    values = {name: value or "" for name, value in reversed(attrs)}
    # Ignore a heading's id, which is an anchor generated from its text.
    name_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = " ".join(values.get(name, "") for name in name_attrs).split()
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return [
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    ], is_hidden


def _assign_roles(elements: list[Element], blocks: list[Block]) -> None:
    """Set each element's role in place.

    An element that wraps the article, as a form or an unclosed menu may, is never boilerplate.
    """
    n_chars = [0] * len(elements)
    for block in blocks:
        n_chars[block.element] += len(block.text)
    has_headline = [element.tag == "h1" for element in elements]
    has_article = [element.tag == "main" for element in elements]
    for index in range(len(elements) - 1, 0, -1):
        element = elements[index]
        has_article[index] |= element.tag == "article" and has_headline[index]
        n_chars[element.parent] += n_chars[index]
        has_headline[element.parent] |= has_headline[index]
        has_article[element.parent] |= has_article[index]
    for index, element in enumerate(elements[1:], start=1):
        boilerplate_hints = (element.name_words & _BOILERPLATE_KEYWORDS) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        has_most_text = 2 * n_chars[index] > n_chars[0]
        is_wrapper = has_article[index] or (
            has_headline[index] and has_most_text and element.tag in ("div", "form")
        )
        is_article_header = boilerplate_hints == {"header"} and (
            elements[element.parent].role in (ARTICLE, MAIN)
            or element.name_words & _ARTICLE_KEYWORDS
        )
        if (
            boilerplate_hints
            and not is_wrapper
            and not (is_article_header and has_headline[index])
        ):
            element.role = FURNITURE
        elif element.tag in ("h1", "article", "main"):
            element.role = {"h1": HEADLINE, "article": ARTICLE, "main": MAIN}[
                element.tag
            ]
        elif element.label in _PROSE_TAGS and not has_headline[index]:
            element.role = PROSE
