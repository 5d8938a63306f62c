"""Lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from html.parser import HTMLParser
from itertools import product
from operator import or_

# Labels the main-content elements of a training page. Never used as a feature.
LABEL_ATTRIBUTE = "data-main"

# Node kinds that the model distinguishes. Other block elements default to "box".
NODE_KINDS = {
    "text": "",
    "box": "",
    "page": "html body",
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "inset": "blockquote pre figure figcaption",
}
# Keywords that indicate an element's purpose when they occur in its tag, class, id or role.
CUES = {
    "content": "article articlebody main content post entry story prose text",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs skip",
    "header": "header masthead topbar logo hdr",
    "footer": "footer foot contentinfo copyright legal colophon ftr",
    "sidebar": "aside sidebar side widget widgets complementary rail",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond responses discussion disqus feedback",
    "links": "related recommended share sharing social tags trending popular",
    "hidden": "",
}
# Names containing these words, such as "has-sidebar" or "category-social", describe a state or topic, not a purpose.
STATE_WORDS = frozenset(
    "has with without no is open opened closed enabled disabled category tag".split()
)
# Words that are often concatenated with a cue, as in "topnav" or "commentlist".
NEUTRAL_WORDS = frozenset(
    "area bar block body bottom box container left list page reader right section site slot sub top unit user wrap "
    "wrapper".split()
)
CUE_BITS = {name: 1 << bit for bit, name in enumerate(CUES)}

_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}
_TEXT, _BOX, _PAGE = range(3)
_WORD_TO_CUE = {
    word: CUE_BITS[name] for name, words in CUES.items() for word in words.split()
}
_NAME_WORDS = dict.fromkeys(NEUTRAL_WORDS, 0) | _WORD_TO_CUE
_NAME_TO_CUES = {
    first + second: _NAME_WORDS[first] | _NAME_WORDS[second]
    for first, second in product(sorted(_NAME_WORDS), repeat=2)
} | _WORD_TO_CUE
_INLINE_BOILERPLATE_CUES = CUE_BITS["advert"] | CUE_BITS["notice"] | CUE_BITS["hidden"]
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings, and no valid code point needs this many digits.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Element categories of the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_NON_PROSE_TAGS = _FORM_CONTROL_TAGS | frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "body": ("head",),
}


@dataclass(slots=True)
class Node:
    """A block element or text run, indexed in document order. ``end`` is the exclusive end of its subtree.

    ``signature`` is a checksum of an element's tag and class, or 0 if it has no class.
    """

    parent: int
    kind: int
    end: int = 0
    cues: int = 0
    labelled: bool = False
    controls: int = 0
    text: str = ""
    link_chars: int = 0
    signature: int = 0


def parse(html: str | None) -> list[Node]:
    """Parse a page into nodes, root first. Accepts malformed and arbitrarily nested markup."""
    parser = _Parser()
    parser.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html or ""))
    parser.close()
    return parser.nodes


def _extract_cues(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    cues = _WORD_TO_CUE.get(tag, 0)
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for token in (value or "").split():
                words = [word.lower() for word in _NAME_PARTS.findall(token)]
                if STATE_WORDS.isdisjoint(words):
                    cues = reduce(
                        or_, (_NAME_TO_CUES.get(word, 0) for word in words), cues
                    )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            cues |= CUE_BITS["hidden"]
    return cues


def _element_signature(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    class_names = dict(attributes).get("class")
    return zlib.crc32(f"{tag} {class_names}".encode()) if class_names else 0


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(parent=0, kind=_PAGE)]
        # Stack of open elements: (tag, index of the node receiving its content, whether it created that node).
        self._open = [("", 0, True)]
        self._n_open: Counter[str] = Counter()
        self._n_muting = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1][1]].controls += 1
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag == "a" and self._open[-1][0] == "a":
            self._pop()
        cues = _extract_cues(tag, attrs)
        if (
            self._n_muting
            or tag in _NON_PROSE_TAGS
            or (tag in _INLINE_TAGS and not cues & _INLINE_BOILERPLATE_CUES)
        ):
            self._push(tag, self._open[-1][1], False)
            return

        if tag not in _INLINE_TAGS:
            self._end_implied(_IMPLIED_END_TAGS.get(tag, ("p",)))
        self._end_text()
        parent = self._open[-1][1]
        labelled = self.nodes[parent].labelled or any(
            name == LABEL_ATTRIBUTE for name, _ in attrs
        )
        self._push(tag, len(self.nodes), True)
        kind = _TAG_TO_KIND.get(tag, _BOX)
        self.nodes.append(
            Node(
                parent,
                kind,
                cues=cues,
                labelled=labelled,
                signature=_element_signature(tag, attrs),
            )
        )

    def handle_endtag(self, tag):
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data):
        if not self._n_muting:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=True):
        # Browsers parse "<![" as a comment, whereas the base class may raise an error.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while self._open:
            self._pop()

    def _push(self, tag: str, node_index: int, is_block: bool) -> None:
        self._open.append((tag, node_index, is_block))
        self._n_open[tag] += 1
        self._n_muting += tag in _NON_PROSE_TAGS

    def _pop(self) -> str:
        tag, node_index, is_block = self._open[-1]
        if is_block:
            self._end_text()
            self.nodes[node_index].end = len(self.nodes)
        self._open.pop()
        self._n_open[tag] -= 1
        self._n_muting -= tag in _NON_PROSE_TAGS
        return tag

    def _end_implied(self, tags: tuple[str, ...]) -> None:
        for tag in tags:
            if (
                self._n_open[tag]
                and next(name for name, _, is_block in reversed(self._open) if is_block)
                == tag
            ):
                self.handle_endtag(tag)

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1][1]
            link_chars = min(self._link_chars, len(text))
            labelled = self.nodes[parent].labelled
            self.nodes.append(
                Node(
                    parent, _TEXT, len(self.nodes) + 1, 0, labelled, 0, text, link_chars
                )
            )
        self._pieces, self._link_chars = [], 0
