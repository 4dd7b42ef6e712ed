"""Parse an HTML page, even a malformed one, into a tree of block elements with text leaves."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_NODE = "#text"

# HTML elements grouped by layout and closing rules.
_PROSE_TAGS = set("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre tr ul".split())
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside caption center details dialog div fieldset figcaption figure footer "
    "form header hgroup legend main menu nav section summary table tbody td tfoot th thead".split()
)
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
_BREAK_TAGS = {"br", "hr"}
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?<!tag-)(?<!category-)"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup"
    r"|promo|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)

# Every alternative can also terminate at end of input, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")
_DIGITS_PATTERN = re.compile(r"\d+")


@dataclass(eq=False)
class Node:
    """A block element or a text node.

    ``label`` is the tag with its classes, id and role. ``style`` describes the inner layout: the
    labels of an element's children, or the inline tags in a text node. ``furniture`` flags
    boilerplate, and ``linked_share`` is the link density of the text.
    """

    tag: str
    label: str
    parent: "Node | None" = None
    furniture: bool = False
    style: list[str] = field(default_factory=list)
    text: str = ""
    linked_share: float = 0.0

    @property
    def is_prose(self) -> bool:
        """Whether this is text, or a paragraph, heading or list with no class, id or role."""
        return self.label in _PROSE_TAGS or self.label == TEXT_NODE


def parse(page: str) -> list[Node]:
    """Parse a page and return its nodes in document order, starting with the root."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in _BREAK_TAGS:
            builder.end_text()
        elif closing_slash:
            builder.close(tag)
        elif tag in _BLOCK_TAGS or not attributes.endswith("/") or tag == "a":
            builder.open(tag, attributes)
    builder.add_text(page[position:])
    builder.end_text()
    return builder.nodes


def normalize_numbers(text: str) -> str:
    """Replace each run of digits with ``0`` so texts that differ only in counters or dates match."""
    return _DIGITS_PATTERN.sub("0", text)


class _TreeBuilder:
    def __init__(self):
        self.block = Node("body", "body")
        self.nodes = [self.block]
        self.open_blocks = Counter()
        self.pieces, self.inline_tags = [], set()
        self.in_link, self.linked_chars = False, 0
        # The inline boilerplate tag whose text is being skipped, and its nesting depth.
        self.muted_tag, self.muted_depth = None, 0

    def open(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        boilerplate_hints = (
            set(_BOILERPLATE_NAME_PATTERN.findall(names)) if names else set()
        )
        if tag in _BOILERPLATE_TAGS:
            boilerplate_hints.add(tag)
        if self.open_blocks["article"]:
            boilerplate_hints.discard("header")
        if tag not in _BLOCK_TAGS:
            self._open_inline(tag, is_hidden or bool(boilerplate_hints))
            return
        while self.block.tag == "p" or self.block.tag in _CLOSED_BY.get(tag, ()):
            self._leave_block()
        self._end_inline_run()
        self.block = self._add(
            Node(
                tag,
                f"{tag} {names}".strip(),
                furniture=is_hidden or bool(boilerplate_hints),
            )
        )
        self.open_blocks[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag == self.muted_tag:
            self.muted_depth -= 1
            self.muted_tag = tag if self.muted_depth else None
        elif self.open_blocks[tag]:
            while self._leave_block() != tag:
                pass

    def add_text(self, text: str) -> None:
        if not self.muted_tag:
            if "&" in text:
                text = html.unescape(
                    _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self.pieces.append(text)
            self.linked_chars += len(text) * self.in_link

    def end_text(self) -> None:
        if self.pieces:
            raw_text = "".join(self.pieces)
            if text := " ".join(raw_text.split()):
                style = sorted(self.inline_tags)
                link_density = self.linked_chars / len(raw_text)
                self._add(
                    Node(
                        TEXT_NODE,
                        TEXT_NODE,
                        style=style,
                        text=text,
                        linked_share=link_density,
                    )
                )
            self.pieces, self.inline_tags, self.linked_chars = [], set(), 0

    def _open_inline(self, tag: str, is_boilerplate: bool) -> None:
        self.inline_tags.add(tag)
        self.in_link |= tag == "a"
        if tag == self.muted_tag or (is_boilerplate and not self.muted_tag):
            self.muted_tag, self.muted_depth = tag, self.muted_depth + 1

    def _end_inline_run(self) -> None:
        self.end_text()
        self.muted_tag, self.muted_depth = None, 0

    def _leave_block(self) -> str:
        self._end_inline_run()
        tag, self.block, self.in_link = self.block.tag, self.block.parent, False
        self.open_blocks[tag] -= 1
        return tag

    def _add(self, node: Node) -> Node:
        node.parent = self.block
        if self.block.style[-1:] != [node.label]:
            self.block.style.append(node.label)
        self.nodes.append(node)
        return node


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's classes, id and role as one normalized string, and whether it is hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return normalize_numbers(names), is_hidden
