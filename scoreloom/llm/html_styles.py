"""The subset of the CSS cascade that controls text visibility and line breaks.

Supports tag, class, id and attribute selectors with descendant and child combinators. Other
selectors, and rules nested in at-rules such as @media, never match.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from scoreloom.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|list-style)(?:-type)?\s*:\s*([\w-]++)"
    r"([^;!:]*+!\s*+important)?"
)
_SIMPLE_SELECTOR = re.compile(
    r"""([.#])([\w-]++) | \[([\w-]++)(=(?:"([^"]*+)"|'([^']*+)'|([\w-]++)))?\]""",
    re.VERBOSE,
)
_COMPOUND_SELECTOR = re.compile(
    rf"(?P<joint>\s*+>\s*+|\s++)(?=[\w*.#\[])(?P<tag>[\w-]++|\*)?(?P<rest>(?:{_SIMPLE_SELECTOR.pattern})*+)",
    re.VERBOSE,
)


class _Declarations(NamedTuple):
    normal: dict[str, str]
    important: dict[str, str]

    @classmethod
    def parse(cls, text: str) -> "_Declarations":
        declarations = cls({}, {})
        for name, value, important in _DECLARATION.findall(text.lower()):
            (declarations.important if important else declarations.normal)[name] = value
        return declarations


@dataclass(frozen=True, slots=True)
class _Compound:
    """A compound selector such as `p.note[lang]`. `child` is true after a `>` combinator."""

    child: bool
    tag: str | None
    ids: list[str]
    classes: list[str]
    attributes: list[tuple[str, str | None]]

    @classmethod
    def parse(cls, match: re.Match) -> "_Compound":
        tag = None if match["tag"] in (None, "*") else match["tag"].lower()
        compound = cls(">" in match["joint"], tag, [], [], [])
        for prefix, name, attribute, equals, *value in _SIMPLE_SELECTOR.findall(
            match["rest"]
        ):
            if prefix:
                (compound.ids if prefix == "#" else compound.classes).append(name)
            else:
                compound.attributes.append(
                    (attribute.lower(), "".join(value) if equals else None)
                )
        return compound

    @property
    def key(self) -> str:
        """The rule index key: the first id, class or tag, in that order of preference, or `*`."""
        keys = [f"#{name}" for name in self.ids] + [f".{name}" for name in self.classes]
        return keys[0] if keys else self.tag or "*"

    def matches(self, element: Element) -> bool:
        attrs = element.attributes
        return (
            self.tag in (None, element.tag)
            and all(attrs.get("id") == name for name in self.ids)
            and all(name in attrs.get("class", "").split() for name in self.classes)
            and all(
                name in attrs and value in (None, attrs[name])
                for name, value in self.attributes
            )
        )


class _Rule(NamedTuple):
    """A CSS rule. Rules sort by specificity, then source order, with highest precedence last.

    `reached` caches a bitmask per element of the compound selectors its children may match next.
    """

    specificity: tuple[int, int, int]
    order: int
    selector: list[_Compound]
    declarations: _Declarations
    reached: dict[Element, int]

    def matches(self, element: Element) -> bool:
        """Test the selector, tracking all partial matches so that each ancestor is visited once."""
        if not self.selector[-1].matches(element):
            return False
        if len(self.selector) == 1:
            return True
        unvisited = list(
            takewhile(lambda node: node not in self.reached, element.ancestors())
        )
        for ancestor in reversed(unvisited):
            parent_mask = self.reached.get(ancestor.parent, 1)
            mask = 1
            for i, compound in enumerate(self.selector):
                if parent_mask >> i & 1:
                    mask |= (not compound.child) << i | compound.matches(ancestor) << (
                        i + 1
                    )
            self.reached[ancestor] = mask
        return bool(self.reached[element.parent] >> (len(self.selector) - 1) & 1)


class StyleSheet:
    """A page's CSS rules, indexed by the key of their rightmost compound selector."""

    def __init__(self, css: str):
        self._rules = {}
        for order, (selector_text, declarations) in enumerate(
            _parse_top_level_rules(css)
        ):
            if selector := _parse_selector(selector_text):
                rule = _Rule(_specificity(selector), order, selector, declarations, {})
                self._rules.setdefault(selector[-1].key, []).append(rule)

    def declared(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property set on the element, without inheritance."""
        attributes, declared = element.attributes, {}
        if "hidden" in attributes or (
            element.tag == "dialog" and "open" not in attributes
        ):
            declared["display"] = "none"
        blocks = (
            [rule.declarations for rule in self._matching(element)]
            if self._rules
            else []
        )
        if "style" in attributes:
            blocks.append(_Declarations.parse(attributes["style"]))
        for block in blocks:
            declared |= block.normal
        for block in blocks:
            declared |= block.important
        return declared

    def _matching(self, element: Element) -> list[_Rule]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        keys = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
        candidates = (rule for key in keys for rule in self._rules.get(key, ()))
        return sorted(rule for rule in candidates if rule.matches(element))


def _parse_selector(selector_text: str) -> list[_Compound] | None:
    text = f" {selector_text.strip()}"
    pos = 0
    selector = []
    while match := _COMPOUND_SELECTOR.match(text, pos):
        selector.append(_Compound.parse(match))
        pos = match.end()
    return selector if pos == len(text) else None


def _specificity(selector: list[_Compound]) -> tuple[int, int, int]:
    return (
        sum(len(compound.ids) for compound in selector),
        sum(len(compound.classes) + len(compound.attributes) for compound in selector),
        sum(compound.tag is not None for compound in selector),
    )


def _parse_top_level_rules(css: str) -> Iterator[tuple[str, _Declarations]]:
    """Yield (selector, declarations) pairs for top-level rules that set a supported property."""
    depth, selectors = 0, ""
    without_comments = re.sub(r"/\*.*?(?:\*/|\Z)|<!--|-->", "", css, flags=re.DOTALL)
    for text, brace in re.findall(r"([^{}]*+)([{}]|\Z)", without_comments):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2].strip()
        elif brace == "}" and depth == 1 and not selectors.startswith("@"):
            if any(declarations := _Declarations.parse(text)):
                # Commas inside a function such as :is(a, b, c) do not separate selectors.
                for selector in re.findall(r"(?:[^,(]|\([^)]*+\)?)++", selectors):
                    yield selector, declarations
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
