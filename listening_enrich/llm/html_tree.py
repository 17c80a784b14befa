"""Parse HTML, including malformed markup, into a tree of its visible content.

Tags that are optional in the HTML standard are inferred, and elements that cannot contain the next
tag are closed implicitly. Content that a browser would not display is omitted from the tree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Tag categories, following the HTML standard's parsing rules and default display styles.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_TABLE_PARENTS = {
    "td": _TABLE_CONTAINER_TAGS,
    "th": _TABLE_CONTAINER_TAGS,
    "tr": _TABLE_CONTAINER_TAGS - {"tr"},
}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS | _TABLE_PART_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li listing main nav p pre search section summary table"
    " xmp".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_FOREIGN_TAGS = frozenset("math svg".split())
_IGNORED_TAGS = frozenset("body colgroup head html".split())

# Scope boundaries: the search for an open element to close stops at these tags.
_SCOPE = CELL_TAGS | {"caption", "object", "table", "template"}
_ITEM_SCOPE = (BLOCK_TAGS | _SCOPE) - {"address", "div", "p"}
_TABLE_SCOPE = frozenset(["table", "template"])

# Maps a start tag to the tags it implicitly closes and the scope boundaries for that search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "a": ({"a"}, BLOCK_TAGS),
    "option": ({"option"}, BLOCK_TAGS),
    "optgroup": ({"optgroup"}, BLOCK_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, BLOCK_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS)),
}

# Elements nested deeper become siblings, as in browsers. This bounds stack searches and recursion.
MAX_DEPTH = 128

# Matches a comment, a tag (groups: slash, name, attributes) or a declaration, even if unterminated.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
_CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{32,};?")


@dataclass
class Element:
    """An HTML element and its displayed children (text nodes or elements).

    Attributes:
        is_block: Whether the element has a line break before and after it.
        invisible: Whether its own text is omitted. Child elements can override this.
        preformatted: Whether its whitespace is preserved.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    is_block: bool = False
    invisible: bool = False
    preformatted: bool = False


def build_tree(html: str) -> Element:
    """Parse a page and return the root element of its visible content."""
    builder, position = _TreeBuilder(), 0
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_decode_entities(html[position : match.start()]))
        position = match.end()
        is_end_tag, tag, attribute_text = match.groups("")
        tag = tag.lower()
        if not tag or tag in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, attribute_text)
        if tag in _RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            start = position
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            builder.add_raw_text(html[start:position])
    builder.add_text(_decode_entities(html[position:]))
    return builder.open[0]


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))


class _TreeBuilder:
    """Parser state: the stack of open elements (outermost first) and CSS rules by selector."""

    def __init__(self) -> None:
        self.open = [Element("html", is_block=True)]
        self._rules: dict[str, dict[str, str]] = {}

    def add_text(self, text: str) -> None:
        if text and not (text.isspace() and self.open[-1].tag in _TABLE_CONTAINER_TAGS):
            if not self.open[-1].invisible:
                self._insert(text)

    def add_raw_text(self, text: str) -> None:
        element = self.open[-1]
        if element.tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self._add_rules(text)
        self.add_text(_decode_entities(text) if element.tag == "textarea" else text)

    def start(self, tag: str, attribute_text: str = "") -> None:
        if tag in _TABLE_PART_TAGS:
            self._enter_table_part(tag)
        elif tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "table" and self.open[-1].tag in _TABLE_CONTAINER_TAGS:
            self._close({"table"}, _TABLE_SCOPE)

        element, is_displayed = self._styled(tag, attribute_text)
        if len(self.open) >= MAX_DEPTH:
            self.open.pop()
        if is_displayed:
            self._insert(element)
        is_self_closing = attribute_text.endswith("/") and (
            tag in _FOREIGN_TAGS or self._find(_FOREIGN_TAGS, ())
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _HIDDEN_TAGS:
            self._close({tag}, ())
        elif tag in BLOCK_TAGS:
            scope = _SCOPE | LIST_TAGS if tag == "li" else _SCOPE
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
                and tag == "p"
            ):
                self._insert(Element(tag, is_block=True))
        elif depth := self._find({tag}, _SCOPE):
            self.open[depth:] = [
                inner for inner in self.open[depth + 1 :] if inner.tag in BLOCK_TAGS
            ]

    def _find(self, tags, scope) -> int:
        """Return the depth of the innermost open element matching `tags` within `scope`, or 0."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0

    def _close(self, tags, scope) -> bool:
        if depth := self._find(tags, scope):
            del self.open[depth:]
        return bool(depth)

    def _enter_table_part(self, tag: str) -> None:
        """Close elements open inside the table part's parent, and add a row if a cell lacks one."""
        if depth := self._find(_TABLE_PARENTS.get(tag, {"table"}), _TABLE_SCOPE):
            del self.open[depth + 1 :]
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start("tr")

    def _insert(self, node: Element | str) -> None:
        """Append `node` to the innermost open element, or to the table if it is between cells."""
        depth = len(self.open) - 1
        if (
            self.open[depth].tag in _TABLE_CONTAINER_TAGS
            and getattr(node, "tag", "") not in _TABLE_PART_TAGS
        ):
            depth = self._find({"table"}, ()) or depth
        self.open[depth].children.append(node)

    def _styled(self, tag: str, attribute_text: str) -> tuple[Element, bool]:
        """Return a new styled child of the innermost open element, and whether it is displayed."""
        matches = reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        style: dict[str, str] = {}
        if self._rules:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            for selector in ["", *class_selectors, f"#{attributes.get('id', '')}"]:
                style |= self._rules.get(selector, {}) | self._rules.get(
                    tag + selector, {}
                )
        if "style" in attributes:
            style.update(_CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))

        parent = self.open[-1]
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = style.get(
            "display",
            "none" if is_hidden else "block" if tag in BLOCK_TAGS else "inline",
        )
        visibility = style.get(
            "visibility", "hidden" if parent.invisible else "visible"
        )
        default_whitespace = (
            "pre" if parent.preformatted or tag in _PREFORMATTED_TAGS else "normal"
        )
        element = Element(
            tag,
            attributes,
            is_block=not display.startswith(("inline", "contents")),
            invisible=visibility in ("hidden", "collapse"),
            preformatted=style.get("white-space", default_whitespace).startswith("pre"),
        )
        return element, display != "none" and tag not in _HIDDEN_TAGS

    def _add_rules(self, stylesheet: str) -> None:
        """Store a stylesheet's unconditional rules. Only simple selectors are ever matched."""
        depth = 0
        for rule in _CSS_COMMENT_PATTERN.sub("", stylesheet).split("}"):
            *preludes, body = rule.split("{")
            if (
                depth == 0
                and len(preludes) == 1
                and (style := _CSS_DECLARATION_PATTERN.findall(body.lower()))
            ):
                for selector in filter(
                    None, map(str.strip, preludes[0].split(";")[-1].split(","))
                ):
                    self._rules.setdefault(selector, {}).update(style)
            depth = max(depth + len(preludes) - 1, 0)
