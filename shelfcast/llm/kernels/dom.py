"""Parse an HTML page into a tree of elements and text blocks. Malformed markup is tolerated, as in a browser."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Deeper elements are flattened into their ancestor at this depth. Flattening preserves their text.
MAX_DEPTH = 64

# HTML tag categories. Prose tags only get their own tree node if they have a class or id.
RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noframes",
    "noembed",
}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
PROSE_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "hgroup",
    "li",
    "dt",
    "dd",
    "pre",
    "blockquote",
    "address",
}
ROOT_TAGS = {"html", "head", "body"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# A class starting with one of these is a modifier (e.g. has-sidebar) and does not mark its element as boilerplate.
MODIFIER_WORDS = {"category", "has", "is", "no", "tag", "with", "without"}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and no reference that long is a valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class TextBlock:
    """Text between block-level tags. ``tag`` is the innermost enclosing tag and ``linked`` is the link text length."""

    __slots__ = ("linked", "tag", "text")

    def __init__(self, text: str, tag: str, link_length: int):
        self.text = text
        self.tag = tag
        self.linked = link_length


class Element:
    """A tree node. ``label`` combines the tag with its class and id words, and must be equal to match across pages."""

    __slots__ = ("children", "is_furniture", "label", "slot", "tag")

    def __init__(self, tag: str, label: str, is_boilerplate: bool = False):
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.slot = ""
        self.children: list[Element | TextBlock] = []

    def elements(self) -> list[Element]:
        return [child for child in self.children if type(child) is Element]

    def own_blocks(self) -> list[TextBlock]:
        return [child for child in self.children if type(child) is TextBlock]

    def blocks(self) -> list[TextBlock]:
        """Return all text blocks in this subtree, in document order."""
        return [
            block
            for child in self.children
            for block in ([child] if type(child) is TextBlock else child.blocks())
        ]

    def descendants(self) -> list[Element]:
        """Return this element and all its descendant elements."""
        return [
            self,
            *(element for child in self.elements() for element in child.descendants()),
        ]


def parse_html(html: str) -> Element:
    """Parse a page into an element tree, dropping scripts, styles, comments and hidden elements."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        (is_end_tag, tag, attributes), position = markup.groups(), markup.end()
        if tag is None or (tag := tag.lower()) in ROOT_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            position = _RAW_TEXT_END[tag].search(html, position).end()
        else:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.open[0][1]


class _TreeBuilder:
    def __init__(self) -> None:
        # Stack of open tags, each paired with the element that receives its content.
        self.open: list[tuple[str, Element]] = [("", Element("", ""))]
        self.n_open: Counter[str] = Counter()
        self.pending: list[str] = []
        self.linked, self.in_link = 0, False

    def add_text(self, text: str) -> None:
        self.pending.append(
            unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
        )
        if self.in_link:
            self.linked += len(self.pending[-1].strip())

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                tag, element = self.open[-1]
                element.children.append(TextBlock(text, tag, self.linked))
            self.pending, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            self.pending.append(" " if tag in ("br", "hr") else "")
            return
        element, is_hidden = (
            _parse_start_tag(tag, attributes)
            if attributes
            else (Element(tag, tag), False)
        )
        element.is_furniture |= tag in BOILERPLATE_TAGS
        if tag in INLINE_TAGS:
            self.in_link |= tag == "a" and "href" in attributes.lower()
            if not (element.is_furniture or is_hidden or self.n_open[tag]):
                return
        self.end_block()
        while tag not in INLINE_TAGS and (
            self.open[-1][0] == "p" or self.open[-1][0] in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        parent = self.open[-1][1]
        is_too_deep = len(self.open) > MAX_DEPTH
        if not (is_hidden or is_too_deep and element.is_furniture):
            if is_too_deep or element.label in PROSE_TAGS and not element.is_furniture:
                element = parent
            else:
                parent.children.append(element)
        self.open.append((tag, element))
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        self.in_link &= tag in INLINE_TAGS and tag != "a"
        if self.n_open[tag] or tag not in INLINE_TAGS:
            self.end_block()
        if self.n_open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, _ = self.open.pop()
        self.n_open[tag] -= 1
        return tag


def _parse_start_tag(tag: str, attributes: str) -> tuple[Element, bool]:
    """Return the element for a start tag and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    words = [[word.lower() for word in _WORD.findall(name)] for name in names]
    # A heading's id is often a slug of its text, so it is not a reliable boilerplate signal.
    signals = words if tag not in PROSE_TAGS or "class" in attrs or tag == "p" else []
    is_boilerplate = any(
        BOILERPLATE_WORDS.intersection(name) and name[0] not in MODIFIER_WORDS
        for name in signals
    )
    is_hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(_INVISIBLE.search(attrs["style"]))
    )
    label = ".".join([tag, *sorted("-".join(name) for name in words if name)])
    return (
        Element("main" if attrs.get("role") == "main" else tag, label, is_boilerplate),
        is_hidden,
    )
