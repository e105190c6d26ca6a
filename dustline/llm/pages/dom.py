"""Parse HTML into tables of DOM nodes in document order. Tolerates malformed markup and runs in linear time."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*+>?
      | <(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "with-sidebar" or "tag-cookies" do not describe the element's own role.
MODIFIER = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category|margin|padding|border|align)[-_]\S*+"
)
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML void elements, inline elements, and elements skipped because their content is not prose.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark math nobr picture q "
    "rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
SKIPPED_TAGS = set("audio canvas datalist object select svg template video".split())
ROOT_TAGS = {"html", "body"}
# Open elements that a start tag implicitly closes if only inline elements intervene. Any block closes a paragraph.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Cues derived from an element's tag name.
TAG_CUES = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td th thead tr",
    "quotation": "blockquote figcaption figure pre",
    "link": "a",
    "article": "article",
    "main": "main",
    "navigation": "menu nav",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "fieldset form",
    "control": "button label",
}
# Cues derived from tokens in the class, id, role and itemprop attributes.
TOKEN_CUES = {
    "named_content": "article body content entry main post story text",
    "named_menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags toolbar topbar",
    "named_header": "head header masthead top",
    "named_footer": "bottom colophon contentinfo copyright foot footer legal",
    "named_sidebar": "aside complementary popular rail recommended related share sharing side sidebar social widget",
    "named_notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "named_advert": "ad ads adsbygoogle advert advertisement advertising banner promo promotion sponsor sponsored",
    "named_form": "login newsletter search signin signup subscribe subscription",
    "named_comment": "comment commentlist comments discussion feedback replies reply respond responses",
}
CUES = {name: 1 << bit for bit, name in enumerate([*TAG_CUES, *TOKEN_CUES])}
LANDMARK_CUES = CUES["article"] | CUES["main"]
BOILERPLATE_CUES = sum(
    CUES[name]
    for name in (
        "navigation",
        "header",
        "footer",
        "aside",
        "form",
        "control",
        *TOKEN_CUES,
    )
)
BOILERPLATE_CUES -= CUES["named_content"]
# Two extra flags that are not model features: hidden content and explicitly labelled main content.
HIDDEN, LABELLED = 1 << len(CUES), 2 << len(CUES)
LABEL_ATTRIBUTE = "data-main-text"

_CUE_OF_TAG = {
    tag: CUES[name] for name, tags in TAG_CUES.items() for tag in tags.split()
}
_CUE_OF_TAG |= dict.fromkeys(SKIPPED_TAGS, HIDDEN)
_CUE_OF_TOKEN = {
    token: CUES[name] for name, tokens in TOKEN_CUES.items() for token in tokens.split()
}


@dataclass
class Nodes:
    """Element and text nodes for a batch of pages, with parents before children. A root is its own parent.

    Inline elements get a node only if they have their own cues. ``cues`` is the node's bitmask and ``context`` is
    the union of its ancestors' cues. Text nodes with the same ``block`` form one output line; elements have no text.
    """

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    context: list[int] = field(default_factory=list)
    block: list[int] = field(default_factory=list)
    text: list[list[str]] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(self, parent: int | None, cues: int = 0, block: int = -1) -> int:
        node = len(self.parent)
        self.parent.append(node if parent is None else parent)
        self.depth.append(0 if parent is None else self.depth[parent] + 1)
        self.context.append(
            0 if parent is None else self.context[parent] | self.cues[parent]
        )
        self.cues.append(cues)
        self.block.append(block)
        self.text.append([])
        self.link_chars.append(0)
        return node


def parse_pages(pages: list[str]) -> Nodes:
    nodes = Nodes()
    for html in pages:
        builder, pos = _TreeBuilder(nodes), 0
        for markup in MARKUP.finditer(html):
            if markup.start() > pos:
                builder.add_text(html[pos : markup.start()])
            pos = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                builder.end_tag(tag.lower())
            elif tag:
                builder.start_tag(tag.lower(), attributes)
        builder.add_text(html[pos:])
    return nodes


class _TreeBuilder:
    """DOM builder that tracks open elements on a stack of (tag, nearest node, stack index of the nearest block)."""

    def __init__(self, nodes: Nodes):
        self.nodes = nodes
        self.stack = [("", nodes.add(None), 0)]
        self.n_open: dict[str, int] = {}
        self.block: int | None = None
        self.last_text = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        is_inline = tag in INLINE_TAGS
        if not is_inline:
            self.block = None
            while (
                block_tag := self.stack[self.stack[-1][2]][0]
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(block_tag)
        if tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (tag in SKIPPED_TAGS and attributes.endswith("/")):
            return
        _, node, nearest_block = self.stack[-1]
        cues = _CUE_OF_TAG.get(tag, 0) | (
            _attribute_cues(attributes) if attributes and tag not in ROOT_TAGS else 0
        )
        # Inside code, class names such as "comment" come from syntax highlighting.
        in_code = self.n_open.get("pre") or self.n_open.get("code")
        inline_cue_mask = HIDDEN if in_code else ~(CUES["link"] | CUES["named_content"])
        if not is_inline or cues & inline_cue_mask:
            node = self.nodes.add(node, cues)
        self.stack.append((tag, node, nearest_block if is_inline else len(self.stack)))
        self.n_open[tag] = self.n_open.get(tag, 0) + 1

    def end_tag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.block = None
        while self.n_open.get(tag):
            closed_tag = self.stack.pop()[0]
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, raw: str) -> None:
        nodes, parent = self.nodes, self.stack[-1][1]
        if (nodes.context[parent] | nodes.cues[parent]) & HIDDEN:
            return
        text = _unescape_html(raw)
        if not text or text.isspace():
            if self.block is not None:
                nodes.text[self.last_text].append(text)
            return
        if self.block is None:
            self.block = self.last_text = nodes.add(parent, block=len(nodes.parent))
        elif nodes.parent[self.last_text] != parent:
            self.last_text = nodes.add(parent, block=self.block)
        nodes.text[self.last_text].append(text)
        if self.n_open.get("a"):
            nodes.link_chars[self.last_text] += len(text)


def _unescape_html(raw: str) -> str:
    """Decode character references, first truncating long numeric ones to stay within Python's integer digit limit."""
    if "&#" in raw:
        raw = re.sub(r"&#0*([0-9]{1,8})[0-9]*+", r"&#\1", raw)
    return unescape(raw)


def _attribute_cues(attributes: str) -> int:
    cues = 0
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            cues |= _token_cues(value)
        elif name == "hidden" or (name == "style" and INVISIBLE.search(value)):
            cues |= HIDDEN
        elif name == LABEL_ATTRIBUTE:
            cues |= LABELLED
    return cues


@lru_cache(maxsize=4096)
def _token_cues(value: str) -> int:
    return sum(
        {
            _CUE_OF_TOKEN.get(token.lower(), 0)
            for token in TOKEN.findall(MODIFIER.sub("", value))
        }
    )
