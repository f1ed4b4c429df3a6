"""Parse HTML into an element tree, inferring omitted tags as a browser would."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("ul ol menu dir")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("thead tbody tfoot")
TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("tr caption colgroup")
BLOCKS = (
    HEADINGS
    | LISTS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
        "table xmp"
    )
)
_VOID = tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = tag_set("script style textarea title xmp iframe noembed noframes noscript")
_FORMATTING = tag_set("a b big code em font i nobr s small strike strong tt u")
# Elements whose end tag also closes any nested blocks.
_CONTAINER_TAGS = BLOCKS | tag_set("button object select svg math")
# Scope boundaries: explicit and implied end tags do not close elements outside these.
_SCOPE = CELLS | tag_set("table caption template object")
_PARAGRAPH_SCOPE = _SCOPE | {"button"}
_INLINE_SCOPE = _SCOPE | BLOCKS
_TABLE_SCOPE = tag_set("table template")
_ITEM_SCOPE = _SCOPE | LISTS | {"dl"}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "table": ({"table"}, _SCOPE),
    "a": ({"a"}, _INLINE_SCOPE),
    "option": ({"option"}, _INLINE_SCOPE),
    "optgroup": ({"option", "optgroup"}, _INLINE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _INLINE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+[0-9]{8,};?|(&#)0+(?=[0-9])")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)
    parent: "Element | None" = field(default=None, repr=False)

    def append(self, child: "Element | str") -> None:
        self.children.append(child)
        if isinstance(child, Element):
            child.parent = self

    def ancestors(self) -> Iterator["Element"]:
        element = self
        while element := element.parent:
            yield element


def parse_html(html: str) -> tuple[Element, str]:
    """Parse a page and return its body, whose children are elements and strings, and its CSS.

    `html`, `head` and `body` tags are optional and contribute at most their attributes, since
    head content is hidden wherever it appears.
    """
    html = (
        html.removeprefix("\N{BOM}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    tree, styles, pos = _TreeBuilder(), [], 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            tree.text(_decode_char_refs(html[pos : match.start()]))
        pos, (closing, tag, attributes) = match.end(), match.groups()
        if not tag or (tag := tag.lower()) == "head":
            continue
        if tag in tree.roots:
            for name, value in _parse_attributes(attributes).items():
                tree.roots[tag].attributes.setdefault(name, value)
            continue
        if closing:
            tree.end(tag)
            continue
        element = tree.start(tag, _parse_attributes(attributes) if attributes else {})
        if tag in _VOID or (attributes.endswith("/") and tree.in_foreign_content):
            tree.close({tag}, ())
        elif tag in _RAW_TEXT:
            end = (
                re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                .search(html, pos)
                .start()
            )
            tree.text(
                _decode_char_refs(html[pos:end]) if tag == "textarea" else html[pos:end]
            )
            if tag == "style" and element.attributes.get("media", "all") in (
                "all",
                "screen",
            ):
                styles.append(html[pos:end])
            pos = end
    tree.text(_decode_char_refs(html[pos:]))
    return tree.open[0], "\n".join(styles)


def _decode_char_refs(text: str) -> str:
    """Decode character references, guarding against Python's digit limit for integer parsing."""
    if "&#" in text:
        text = _OVERSIZED_CHAR_REF.sub(
            lambda match: match[1] or "\N{REPLACEMENT CHARACTER}", text
        )
    return unescape(text)


def _parse_attributes(markup: str) -> dict[str, str]:
    pairs = reversed(_ATTRIBUTE.findall(markup))
    return {name.lower(): _decode_char_refs("".join(value)) for name, *value in pairs}


class _TreeBuilder:
    """Maintains the stack of open elements and inserts the tags implied by the HTML standard."""

    def __init__(self):
        self.roots = {tag: Element(tag, {}) for tag in ("html", "body")}
        self.roots["html"].append(self.roots["body"])
        self.open = [self.roots["body"]]
        # Index the stack positions of open elements by tag to avoid scanning the stack.
        self._open_tags = defaultdict(list)

    @property
    def in_foreign_content(self) -> bool:
        return bool(self._open_tags["svg"] or self._open_tags["math"])

    def text(self, text: str) -> None:
        self.open[-1].children.append(text)

    def start(self, tag: str, attributes: dict[str, str]) -> Element | None:
        if tag in TABLE_PARTS:
            if not self._open_tags["table"]:
                return None
            self._make_room_in_table(tag)
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS and self._open_tags["p"]:
            self.close({"p"}, _PARAGRAPH_SCOPE)
        return self._push(Element(tag, attributes))

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag:
            self._pop()
        elif tag in ("p", "br"):
            if not self.close({tag}, _PARAGRAPH_SCOPE):
                self.open[-1].append(Element(tag, {}))
        elif tag in HEADINGS:
            self.close(HEADINGS, _SCOPE)
        elif tag == "template":
            self.close({tag}, ())
        elif tag in TABLE_PARTS or tag == "table":
            self.close({tag}, _TABLE_SCOPE)
        elif tag in _CONTAINER_TAGS:
            self.close({tag}, _ITEM_SCOPE if tag == "li" else _SCOPE)
        elif self._open_tags[tag]:
            self._end_inline(tag)

    def close(self, tags: Iterable[str], scope: Iterable[str]) -> list[Element]:
        """Close and return the innermost matching element and its open descendants, if in scope."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope):
            return []
        closed = self.open[depth:]
        for _ in closed:
            self._pop()
        return closed

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0."""
        return max(
            (depths[-1] for depths in map(self._open_tags.get, tags) if depths),
            default=0,
        )

    def _end_inline(self, tag: str) -> None:
        """Close an inline element and reopen the unclosed block and formatting elements in it.

        `<b>1<p>2</b>3` becomes `<b>1</b><p><b>2</b>3`.
        """
        closed = self.close({tag}, _SCOPE)
        for element in closed[1:]:
            if element.tag in BLOCKS:
                wrapper = Element(tag, closed[0].attributes)
                for child in element.children:
                    wrapper.append(child)
                # An element that was open is the last child of its parent.
                element.parent.children.pop()
                self._push(Element(element.tag, element.attributes)).append(wrapper)
            elif element.tag in _FORMATTING:
                self._push(Element(element.tag, element.attributes))

    def _make_room_in_table(self, tag: str) -> None:
        """Close elements that cannot contain this table tag, and open a row if a cell needs one."""
        valid_parents = _TABLE_SCOPE
        if tag in CELLS or tag == "tr":
            valid_parents |= ROW_GROUPS | ({"tr"} - {tag})
        while self.open[-1].tag not in valid_parents:
            self._pop()
        if tag in CELLS and self.open[-1].tag != "tr":
            self._push(Element("tr", {}))

    def _push(self, element: Element) -> Element:
        self._open_tags[element.tag].append(len(self.open))
        self.open[-1].append(element)
        self.open.append(element)
        return element

    def _pop(self) -> None:
        self._open_tags[self.open.pop().tag].pop()
