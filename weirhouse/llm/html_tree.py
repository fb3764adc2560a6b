"""Parse HTML pages into trees of block elements and text blocks."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"
# Tags that become nodes, grouped by role. Text in any other element is merged into the enclosing block, unless the
# element is hidden or boilerplate.
TAG_GROUPS = {
    "article": "article main",
    "furniture": "aside dialog footer menu nav",
    "header": "header",
    "form": "button fieldset form label legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "blockquote caption figcaption figure p pre",
    "list": "dd dl dt li ol ul",
    "table": "table tbody td tfoot th thead tr",
    "box": "#page address center details div section summary",
    "silent": "audio canvas iframe noscript object script select style svg template textarea title video",
    "text": TEXT,
}
_TAG_TO_GROUP = {
    tag: group for group, tags in TAG_GROUPS.items() for tag in tags.split()
}
# Void elements and document-level elements never become nodes.
_IGNORED_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr body head html".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {"li": ("li",), "tr": ("td", "th", "tr")}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), ("dd", "dt")) | dict.fromkeys(
    ("td", "th"), ("td", "th")
)

# Keywords in an element's class, id or role that suggest it is boilerplate.
BOILERPLATE_HINT = re.compile(
    r"advert|banner|breadcrumb|byline|comment|complementary|consent|contentinfo|cookie|copyright|discuss|footer|gdpr"
    r"|legal|login|masthead|menu|nav|newsletter|notice|popup|promo|related|repl[iy]|respond|response|(?<!re)search"
    r"|share|sidebar|signup|social|sponsor|subscri|toolbar|topbar|widget"
    r"|(?<![a-z])(?:ads?|alert|aside|bottom|foot|meta|modal|rail|side|tags|top)(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# HTMLParser raises on numeric character references with thousands of digits and on unknown marked sections.
_UNPARSABLE = re.compile(r"&#[0-9]{100,};?|<!\[")


@dataclass(slots=True)
class Node:
    """An element or a text block. ``hint`` holds an element's class, id and role."""

    tag: str
    parent: int
    depth: int
    hint: str = ""
    is_silent: bool = False
    text: str = ""
    link_chars: int = 0
    controls: int = 0

    @property
    def group(self) -> str:
        """The node's key in ``TAG_GROUPS``."""
        return _TAG_TO_GROUP.get(self.tag, "box")


class _TreeBuilder(HTMLParser):
    """Appends the nodes of one page in document order, recovering from unclosed and unmatched tags."""

    def __init__(self, nodes: list[Node]) -> None:
        super().__init__()
        self._nodes = nodes
        self._open = [len(nodes)]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        nodes.append(Node("#page", len(nodes), 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("input", "button", "select", "textarea"):
            self._nodes[self._open[-1]].controls += 1
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        # Custom element names, which contain a hyphen, are as informative as class names.
        hints = [
            attributes[name] for name in ("class", "id", "role") if name in attributes
        ] + [tag] * ("-" in tag)
        hint = " ".join(hints).lower()
        if (
            tag in _TAG_TO_GROUP
            or tag not in _IGNORED_TAGS
            and (is_hidden or self._n_open[tag] or self._is_inset(tag, hint))
        ):
            self._begin(tag, hint, is_hidden)
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag in ("br", "hr"):
            self._pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._end() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._nodes[self._open[-1]].is_silent:
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._end()
        self._end_block()

    def _is_inset(self, tag: str, hint: str) -> bool:
        """Return whether an inline element has a boilerplate hint and appears between paragraphs, not inside one."""
        if not hint or tag == "a" or not BOILERPLATE_HINT.search(hint):
            return False
        return self._nodes[self._open[-1]].group in ("article", "box")

    def _begin(self, tag: str, hint: str, is_hidden: bool) -> None:
        # Invisible elements, such as scripts, do not split the surrounding text block.
        is_invisible = is_hidden or _TAG_TO_GROUP.get(tag) == "silent"
        if not is_invisible and tag in _TAG_TO_GROUP and tag not in ("button", "label"):
            while self._nodes[self._open[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end()
        is_invisible |= self._nodes[self._open[-1]].is_silent
        if not is_invisible:
            self._end_block()
        self._nodes.append(
            Node(tag, self._open[-1], len(self._open), hint, is_invisible)
        )
        self._open.append(len(self._nodes) - 1)
        self._n_open[tag] += 1

    def _end(self) -> str:
        node = self._nodes[self._open[-1]]
        if not node.is_silent:
            self._end_block()
            self._in_link = False
        self._open.pop()
        self._n_open[node.tag] -= 1
        return node.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(
                    TEXT,
                    self._open[-1],
                    len(self._open),
                    text=text,
                    link_chars=link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0


def parse_pages(pages: Iterable[str]) -> list[Node]:
    """Return a flat list of the nodes of all pages. Each page starts with its root; ``parent`` indexes this list."""
    nodes = []
    for html in pages:
        builder = _TreeBuilder(nodes)
        builder.feed(
            _UNPARSABLE.sub(
                lambda match: (
                    "<! " if match[0] == "<![" else "\N{REPLACEMENT CHARACTER}"
                ),
                html,
            )
        )
        builder.close()
    return nodes
