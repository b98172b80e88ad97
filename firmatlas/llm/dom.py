"""Parse HTML pages into trees of block elements whose leaves are the text runs between block tags."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

# Block-level HTML tags, grouped by role.
BLOCK_KINDS = {
    "box": "div center header footer nav aside form fieldset dialog details hgroup address search",
    "section": "section",
    "article": "article",
    "main": "main",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl menu li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "inset": "blockquote pre figure figcaption",
    "insertion": "",
}

# Keywords in tag names and in class, id and role attributes that indicate a page region.
HINT_WORDS = {
    "content": "article main content post entry story body text prose",
    "header": "header masthead banner logo topbar",
    "menu": "nav navbar navigation menu menubar submenu breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "footer": "footer foot copyright legal contentinfo colophon",
    "sidebar": "aside sidebar side widget widgets rail complementary related recommended popular trending",
    "notice": "notice notification cookie cookies consent gdpr alert popup modal overlay dialog paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form search login signup subscribe subscription newsletter share sharing social",
    "comments": "comment comments commentlist reply replies respond responses discussion feedback",
}
# Equivalent keywords in German, French, Spanish, Portuguese, Italian and Dutch.
FOREIGN_HINT_WORDS = {
    "content": "inhalt artikel beitrag contenu contenido articulo conteudo artigo contenuto articolo inhoud",
    "header": "kopf kopfzeile entete cabecera encabezado cabecalho testata",
    "menu": "menue hauptmenue navegacion navegacao navigazione navigatie",
    "footer": "fuss fusszeile impressum pied rodape",
    "sidebar": "seitenleiste lateral laterale relacionados relacionadas correlati zijbalk",
    "notice": "hinweis avis aviso avviso melding",
    "advert": "werbung anzeige reklame publicite publicidad publicidade anuncio anuncios pubblicita advertentie",
    "form": "suche teilen recherche partage buscar compartir compartilhar condividi",
    "comments": "kommentar kommentare commentaire commentaires comentario comentarios commenti reacties",
}
# Hint words that can also be article topics, and therefore appear in ids generated from headings.
TOPIC_WORDS = frozenset(
    """banner logo navigation skip foot copyright legal side rail complementary related recommended popular notice
    consent alert modal dialog advertising promotion form search subscription share sharing social reply respond
    responses discussion feedback""".split()
)
# Prefixes of class names that describe an element's topic or context rather than its role.
MODIFIER_WORDS = frozenset("category cat tag topic format has with without no".split())

HINT_BITS = {category: 1 << index for index, category in enumerate(HINT_WORDS)}
BOILERPLATE_MASK = sum(HINT_BITS.values()) - HINT_BITS["content"]
# Boilerplate that can also appear within body text. An inline element with one of these hints becomes a node.
INSERTED_CONTENT_MASK = sum(
    HINT_BITS[category] for category in ("notice", "advert", "form", "comments")
)
# Source of an element's strongest boilerplate hint, in increasing order of confidence.
FROM_DESCRIPTION = 1
FROM_TOPIC_ID = 2
FROM_NAME = 3
FROM_TAG = 4
# Separator between a leaf and the previous leaf.
TEXT_SEPARATORS = ("", " ", "\n\n")
NO_GAP, SPACE, BLOCK_GAP = range(len(TEXT_SEPARATORS))

_TAG_TO_KIND = {
    tag: index
    for index, tags in enumerate(BLOCK_KINDS.values())
    for tag in tags.split()
}
_INSERTION_KIND = list(BLOCK_KINDS).index("insertion")
_WORD_TO_HINT = {
    word: HINT_BITS[category]
    for category, words in (*HINT_WORDS.items(), *FOREIGN_HINT_WORDS.items())
    for word in words.split()
}

# Special-case tags: ignored tags, raw-text elements, elements without page text, and tags that implicitly close others.
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_NON_TEXT_TAGS = frozenset(
    "template svg canvas video audio object select datalist button".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--(?:-?>|.*?-->|.*)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Trees:
    """The nodes of a batch of pages in document order; the subtree of node ``n`` is ``range(n, end[n])``.

    A root is its own parent. A leaf inherits its parent's kind and hints, and only leaves have characters, ``texts``
    and ``gaps``. Inserted content, such as an ad within a sentence, splits a text block into multiple leaves.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    hint_source: np.ndarray
    end: np.ndarray
    characters: np.ndarray
    link_characters: np.ndarray
    hinted_characters: np.ndarray
    text_pieces: np.ndarray
    texts: list[str]
    gaps: list[int]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Trees":
        builder = _TreeBuilder()
        for page in pages:
            builder.add_page(page)
        return cls(
            *np.array(builder.nodes, np.int64).reshape(-1, 10).T.copy(),
            builder.texts,
            builder.gaps,
        )


class _OpenElement(NamedTuple):
    """An element on the parser stack, with its nearest enclosing node and block and the flags for its text."""

    tag: str
    node: int
    block_tag: str
    linked: bool = False
    hinted: bool = False
    hidden: bool = False
    is_node: bool = True


class _TreeBuilder:
    """A lenient, linear-time HTML parser that infers missing end tags and ignores unmatched ones."""

    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.gaps: list[int] = []
        self._gap = BLOCK_GAP
        self._stack: list[_OpenElement] = []
        self._open_tags: Counter[str] = Counter()
        self._pending: list[tuple[str, _OpenElement]] = []

    def add_page(self, html: str) -> None:
        self._push(_OpenElement("", len(self.nodes), ""))
        self.nodes.append([len(self.nodes), *[0] * 9])
        pos, unclosed_tags = 0, set()
        while match := _MARKUP.search(html, pos):
            self._text(html[pos : match.start()])
            pos, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in _RAW_END and not closing:
                # A raw-text tag can only self-close inside SVG, or when it has no matching end tag.
                is_self_closing = attributes.endswith("/")
                if not (
                    is_self_closing and (tag in unclosed_tags or self._open_tags["svg"])
                ):
                    end_match = _RAW_END[tag].search(html, pos)
                    unclosed_tags.update(() if end_match[0] else [tag])
                    pos = (
                        end_match.end() if end_match[0] or not is_self_closing else pos
                    )
            elif tag == "br":
                self._text(" ")
            elif tag == "hr":
                self._flush()
            elif tag and tag not in _IGNORED_TAGS:
                self._end(tag) if closing else self._start(tag, attributes)
        self._text(html[pos:])
        self._end("")

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            # Python rejects very long integers, so truncate references to eight digits; longer ones are invalid anyway.
            decoded = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._pending.append((decoded, self._stack[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        hints, source, hidden = _read_attributes(tag, attributes)
        is_block = tag in _TAG_TO_KIND
        if not is_block and tag != "a" and attributes.endswith("/"):
            return
        while is_block and self._stack[-1].block_tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(self._stack[-1].block_tag)
        # In code blocks, classes such as "comment" are only syntax highlighting.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        is_node = is_block or bool(
            hints & INSERTED_CONTENT_MASK and source >= FROM_NAME and not in_code
        )
        _, node, block_tag, linked, hinted, parent_hidden, _ = self._stack[-1]
        if is_node:
            self._flush(BLOCK_GAP if is_block else NO_GAP)
            self.nodes.append(
                [
                    node,
                    self.nodes[node][1] + 1,
                    _TAG_TO_KIND.get(tag, _INSERTION_KIND),
                    hints,
                    source,
                    *[0] * 5,
                ]
            )
            node = len(self.nodes) - 1
        flags = (
            linked or tag == "a",
            hinted or not is_node and bool(hints & BOILERPLATE_MASK),
            parent_hidden or hidden,
        )
        self._push(
            _OpenElement(tag, node, tag if is_block else block_tag, *flags, is_node)
        )

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _end(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, node, block_tag, *_, is_node = self._stack[-1]
            if is_node:
                self._flush(BLOCK_GAP if closed_tag == block_tag else NO_GAP)
                self.nodes[node][5] = len(self.nodes)
            self._stack.pop()
            self._open_tags[closed_tag] -= 1

    def _flush(self, gap_after: int = BLOCK_GAP) -> None:
        fragments, self._pending = self._pending, []
        raw_text = "".join(fragment for fragment, _ in fragments)
        self._gap = max(self._gap, SPACE * raw_text[:1].isspace())
        if text := " ".join(raw_text.split()):
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.linked
            )
            hinted_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.hinted
            )
            parent, length = self._stack[-1].node, len(text)
            _, depth, *inherited_fields = self.nodes[parent][:5]
            counts = (
                length,
                min(link_chars, length),
                min(hinted_chars, length),
                len(fragments),
            )
            self.nodes.append(
                [parent, depth + 1, *inherited_fields, len(self.nodes) + 1, *counts]
            )
            self.texts.append(text)
            self.gaps.append(self._gap)
            self._gap = SPACE * raw_text[-1].isspace()
        self._gap = max(self._gap, gap_after)


@lru_cache(maxsize=1024)
def _read_attributes(tag: str, attributes: str) -> tuple[int, int, bool]:
    """Return an element's hint bitmask, the source of its strongest boilerplate hint, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)} | {
        "tag": tag
    }
    hints = source = 0
    for attribute in ("tag", "role", "class", "itemprop", "id"):
        for name in values.get(attribute, "").split():
            words = [part.lower() for part in _NAME_PART.findall(name)]
            for word in words:
                hints |= (hint := _WORD_TO_HINT.get(word, 0))
                if hint & BOILERPLATE_MASK:
                    source = max(source, _get_hint_source(attribute, words[0], word))
    return (
        hints,
        source,
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or bool(_INVISIBLE.search(values.get("style", ""))),
    )


def _get_hint_source(attribute: str, first_word: str, word: str) -> int:
    if attribute in ("tag", "role"):
        return FROM_TAG
    if first_word in MODIFIER_WORDS:
        return FROM_DESCRIPTION
    return FROM_TOPIC_ID if attribute == "id" and word in TOPIC_WORDS else FROM_NAME
