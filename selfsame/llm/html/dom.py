"""A lenient HTML parser that builds an element tree and flags boilerplate based on the markup."""

import re
from collections import Counter
from html.parser import HTMLParser

# Elements with no end tag, and elements whose content is not rendered as page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements that group blocks, and all elements that delimit a text block.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li
    menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright foot footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)

# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_DOCUMENT_TAGS = ("html", "head", "body")
_NAMING_ATTRIBUTES = ("class", "id", "role")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Character references this long can exceed Python's integer conversion limit, and are not valid code points anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")


class Element:
    """A DOM node whose ``children`` are elements and strings.

    ``named`` is true if it has a class, id or role. ``furniture`` flags boilerplate and ``unseen`` invisible content.
    """

    def __init__(
        self,
        tag: str,
        parent: "Element | None",
        style_class: str = "",
        boilerplate: bool = False,
        invisible: bool = False,
    ):
        self.tag = tag
        self.style_class = style_class
        self.parent = parent
        self.furniture = boilerplate
        self.unseen = invisible
        self.named = False
        self.children: list[Element | str] = []


def parse_elements(html: str) -> list[Element]:
    """Parse a page and return its visible elements in document order, starting with the body."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("body", None)
        self.elements = [self.current]
        self.open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])

        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        invisible = self.current.unseen or tag in INVISIBLE_TAGS or hidden
        element = Element(
            tag,
            self.current,
            attributes.get("class", ""),
            self._is_furniture(tag, attributes),
            invisible,
        )
        element.named = any(map(attributes.get, _NAMING_ATTRIBUTES))
        if not invisible:
            self.current.children.append(element)
            self.elements.append(element)
        if tag not in VOID_TAGS:
            self.current = element
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def handle_data(self, data: str) -> None:
        self.current.children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unrecognised marked sections."""
        return self.parse_bogus_comment(i, report)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def _end_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        element = (
            self.current if any(self.open_tags[tag] for tag in sibling_tags) else None
        )
        while (
            element
            and element.tag not in sibling_tags
            and element.tag not in scope_tags
        ):
            element = element.parent
        if element and element.tag in sibling_tags:
            self._end(element.tag)

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        names = " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
        matches = BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_WORD_PATTERN.findall(names))
        ) | BOILERPLATE_TAGS & {tag}
        # Unlike the page header, an article's header contains its title and is not boilerplate.
        return bool(matches - {"header"} if self.open_tags["article"] else matches)
