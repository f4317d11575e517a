"""Parse HTML, including malformed markup, into a tree of layout nodes containing text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tags grouped by how the parser handles them.
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe template".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set("audio button canvas datalist object select svg video".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_LAYOUT_TAGS = _BOILERPLATE_TAGS | set(
    "article center div fieldset main section".split()
)
_NON_ARTICLE_LAYOUT_TAGS = set("ol td ul".split())
_PROSE_TAGS = set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr"
    " legend li p pre summary table tbody tfoot th thead tr".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _NON_ARTICLE_LAYOUT_TAGS | _PROSE_TAGS
# Maps each start tag to the enclosing elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog foot footer masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " search share side sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_HINT = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A layout element. `blocks` holds its plain paragraphs and headings as (position, text)."""

    tag: str
    parent: "Node | None" = None
    words: tuple[str, ...] = ()
    is_furniture: bool = False
    has_headline: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0

    @property
    def style(self) -> str:
        """The tag and its class, id and role words. Numbers are omitted as they vary by page."""
        return ".".join((self.tag, *self.words))


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    node: Node
    unread: bool


def parse(html: str) -> list[Node]:
    """Parse a page in linear time and return its nodes, parents before children."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if tag and (tag := tag.lower()) not in ("html", "head", "body"):
            if closing_slash:
                builder.close(tag)
            else:
                builder.open(tag, attributes)
    builder.text(html[position:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body")]
        self._stack = [_OpenElement("body", "body", self.nodes[0], False)]
        self._depths = Counter()
        self._pieces = []
        self._block_count = 0

    def text(self, text: str) -> None:
        current = self._stack[-1]
        if current.unread:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append(text)
        if self._depths["a"] and not self._depths["h1"]:
            current.node.link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS and not self._stack[-1].unread
        if is_block:
            self.end_block()
            if tag != "br" and self._depths["p"]:
                self.close("p")
            while self._stack[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._stack[-1].block_tag)
        elif tag == "a":
            self.close("a")
            if "href" not in attributes.lower():
                return
        if tag in _VOID_TAGS or (
            not is_block and attributes.endswith("/") and tag != "a"
        ):
            return

        _, block_tag, node, skip_text = self._stack[-1]
        words, hidden = (
            _parse_attributes(attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else ((), False)
        )
        has_boilerplate_hint = hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        if is_block:
            node = self._node_for(tag, words, has_boilerplate_hint)
            block_tag = tag
        else:
            # Syntax-highlighted code uses spans with class "comment", which are not boilerplate.
            in_code = self._depths["pre"] or self._depths["code"]
            skip_text = (
                skip_text
                or tag in _IGNORED_TAGS
                or (has_boilerplate_hint and not in_code)
            )
        self._stack.append(_OpenElement(tag, block_tag, node, skip_text))
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].unread:
            self.end_block()
        while self._depths[tag]:
            current = self._stack[-1]
            if current.tag in _BLOCK_TAGS and not current.unread:
                self.end_block()
            self._depths[self._stack.pop().tag] -= 1
            if current.tag == tag:
                break

    def end_block(self) -> None:
        if self._pieces and (block := " ".join("".join(self._pieces).split())):
            node = self._stack[-1].node
            node.blocks.append((self._block_count, block))
            node.chars += len(block)
            node.has_headline |= self._depths["h1"] > 0
            self._block_count += 1
        self._pieces.clear()

    def _node_for(
        self, tag: str, words: tuple[str, ...], has_boilerplate_hint: bool
    ) -> Node:
        parent = self._stack[-1].node
        in_article = self._depths["article"] or self._depths["main"]
        is_layout = tag in _LAYOUT_TAGS or (
            tag in _NON_ARTICLE_LAYOUT_TAGS and not in_article
        )
        if not (is_layout or words or has_boilerplate_hint):
            return parent
        if tag == "header" or "header" in words:
            is_boilerplate = has_boilerplate_hint or not (
                in_article or {"article", "entry", "post"} & set(words)
            )
        else:
            is_boilerplate = has_boilerplate_hint or tag in _BOILERPLATE_TAGS
        node = Node(tag, parent, words, is_boilerplate)
        parent.children.append(node)
        self.nodes.append(node)
        return node


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = _LAYOUT_HINT.sub("", names)
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return tuple(word.lower() for word in _NAME_WORD.findall(names)), hidden
