"""Split an HTML page into blocks of visible text, each annotated with its markup context."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
IGNORED_TAGS = frozenset(
    [
        *RAW_TEXT_TAGS,
        *"audio button canvas datalist object select svg template video".split(),
    ]
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Markers are tags and roles that explicitly identify a page section (article markers are weighted).
# Keywords are words in class names and ids that only hint at one.
ARTICLE_MARKERS = {"main": 1, "article": 2, "articlebody": 2}
BOILERPLATE_MARKERS = frozenset(
    """alert alertdialog aside banner comment complementary contentinfo dialog footer menu menubar nav
    navigation search""".split()
)
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# After one of these words, the rest of a class name describes a layout or topic, not the element itself.
LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ElementContext(NamedTuple):
    """An element and the state it inherits from its ancestors.

    ``box`` is the id of the nearest block element, and ``parent`` is the id of that element's parent block.
    ``named_furniture`` counts enclosing elements with a boilerplate class or id, up to the nearest article.
    ``wrappers`` counts those outside that article, which indicate either a user comment or just page layout.
    """

    tag: str = ""
    box: int = 0
    parent: int = 0
    unread: bool = False
    in_link: bool = False
    in_heading: bool = False
    article_marks: int = 0
    in_furniture: bool = False
    in_header: bool = False
    in_form: bool = False
    named_article: bool = False
    named_furniture: int = 0
    wrappers: int = 0


class Block(NamedTuple):
    """Decoded, whitespace-normalized text with its link density and element context."""

    text: str
    link_share: float
    place: ElementContext


def split_blocks(html: str) -> list[Block]:
    """Split any string into non-empty blocks in document order. One ``<br>`` is a space; two end a block."""
    parser = _BlockParser()
    # Match browsers: treat marked sections as comments and drop an unterminated trailing tag or comment.
    parser.feed(html.replace("<![", "<! [").removeprefix("\ufeff"))
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


def _build_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None], element_id: int
) -> ElementContext:
    """Derive an element's context from its parent. The main element resets inherited boilerplate signals."""
    markers, keywords, is_hidden = {tag}, set(), False
    if attributes and tag not in ("html", "body"):
        attr_values = {
            name: attributes.get(name) or ""
            for name in ("role", "itemprop", "class", "id", "style")
        }
        markers.update(
            f"{attr_values['role']} {attr_values['itemprop']}".lower().split()
        )
        if tag in BLOCK_TAGS:
            class_and_id = LAYOUT_CLASS_PATTERN.sub("", attr_values["class"]) + (
                "" if tag in HEADING_TAGS else " " + attr_values["id"]
            )
            keywords = {
                word.lower() for word in NAME_TOKEN_PATTERN.findall(class_and_id)
            }
        style = attr_values["style"].lower().replace(" ", "")
        is_hidden = (
            "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        )
    article_weight = max(ARTICLE_MARKERS.get(marker, 0) for marker in markers)
    is_main = "main" in markers
    has_boilerplate_name = not (is_main or keywords.isdisjoint(BOILERPLATE_KEYWORDS))
    return ElementContext(
        tag=tag,
        box=element_id if tag in BLOCK_TAGS else parent.box,
        parent=parent.box if tag in BLOCK_TAGS else parent.parent,
        unread=parent.unread or is_hidden or tag in IGNORED_TAGS,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_heading=parent.in_heading or tag in HEADING_TAGS,
        article_marks=max(parent.article_marks, article_weight),
        in_furniture=not is_main
        and (parent.in_furniture or not markers.isdisjoint(BOILERPLATE_MARKERS)),
        in_header=not article_weight
        and (parent.in_header or tag == "header" or "header" in keywords),
        in_form=not article_weight and (parent.in_form or tag == "form"),
        named_article=parent.named_article or not keywords.isdisjoint(ARTICLE_KEYWORDS),
        named_furniture=(0 if article_weight else parent.named_furniture)
        + has_boilerplate_name,
        wrappers=(
            0
            if is_main
            else parent.wrappers + (parent.named_furniture if article_weight else 0)
        ),
    )


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._n_elements = 0
        # Indices of the block elements in the stack of open elements.
        self._box_depths = [0]
        self._parts: list[tuple[str, ElementContext]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS:
            self.end_block()
            while (
                block_tag := self._open[self._box_depths[-1]].tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        if tag not in VOID_TAGS:
            self._n_elements += 1
            if tag in BLOCK_TAGS:
                self._box_depths.append(len(self._open))
            self._open.append(
                _build_child_context(self._open[-1], tag, dict(attrs), self._n_elements)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_open_count >= 0:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._box_depths.pop()
                self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread and (self._parts or not data.isspace()):
            self._parts.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if self._parts:
            raw_text = "".join(part for part, _ in self._parts)
            if text := " ".join(raw_text.split()):
                n_link_chars = sum(
                    len(part.strip())
                    for part, context in self._parts
                    if context.in_link
                )
                self.blocks.append(
                    Block(text, min(n_link_chars / len(text), 1), self._parts[0][1])
                )
            self._parts = []
