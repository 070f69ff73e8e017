"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors. The
container with the highest score, discounted by link density, is selected as the article, along
with any siblings that appear to continue it.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickrank.llm.batches import make_row_udf
from clickrank.llm.frames import text_or_empty

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_GROUP_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUP_TAGS | _CONTAINER_TAGS
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe label menu nav noscript object "
    "script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination paywall popup promo related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())

# A class such as "has-sidebar" or "tag-social" says what an element has, not what it is.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Comment section headings. A bare keyword such as "Comments" may also be a chapter title.
_COMMENTS_PATTERN = (
    "(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"(?:(?P<bare>{_COMMENTS_PATTERN})|(?:\d+|readers?'?|user) {_COMMENTS_PATTERN}|{_COMMENTS_PATTERN} ?\(\d+\)"
    r"|(?:add|leave|post) a (?:comment|reply)):?",
    re.IGNORECASE,
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_TAG_BONUS = {"article": 30, "main": 15}
_NAME_BONUS = 10
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5
_MIN_PROSE_CHARS = 80


class _Element:
    """An HTML element with its inherited flags and the text statistics of its subtree."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "_Element | None"
    ):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        }
        self.tag = tag
        self.parent = parent and parent.block
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        # Avoid false positives: a heading's id repeats its text, and classes in code mark syntax.
        is_anchor = tag in _HEADING_TAGS and "class" not in attributes
        in_code = self.block is not self and self.block.tag == "pre"
        has_boilerplate_name = bool(tokens & _BOILERPLATE_KEYWORDS) and not (
            is_anchor or in_code
        )
        self.in_article = (tag in _TAG_BONUS and not has_boilerplate_name) or bool(
            parent and parent.in_article
        )
        has_article_context = self.in_article or tokens & _ARTICLE_KEYWORDS - {"main"}
        is_page_header = (
            tag == "header" or "header" in tokens
        ) and not has_article_context
        is_boilerplate = has_boilerplate_name or is_page_header or tag == "form"
        self.furniture = self if is_boilerplate else parent and parent.furniture
        self.is_hidden = bool(
            (parent and parent.is_hidden)
            or tag in _NON_CONTENT_TAGS
            or (is_boilerplate and self.block is not self)
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self.bonus = _TAG_BONUS.get(
            tag, _NAME_BONUS if tokens & _ARTICLE_KEYWORDS else 0
        )
        self.look = (tag, attributes.get("class"))
        self.points = self.chars = self.link_chars = self.paragraphs_before = 0
        self.has_heading = False

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0

    @property
    def score(self) -> float:
        return (self.points + self.bonus) * (1 - self.link_density)


class _Paragraph(NamedTuple):
    """The text between two block tags, with its enclosing block."""

    block: _Element
    text: str
    link_chars: int


class _PageParser(HTMLParser):
    """Collect block elements and paragraphs in document order, tolerating malformed HTML."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks = [_Element("body", {}, None)]
        self.paragraphs: list[_Paragraph] = []
        self._open = self.blocks[:]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        # HTMLParser raises on unknown marked sections, whereas browsers skip them.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_paragraph()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag("a")
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        element = _Element(tag, dict(attrs), self._open[-1])
        # Inline formatting tags are not tracked, so their misplaced end tags cannot close a block.
        if tag in _BLOCK_TAGS or tag == "a" or element.is_hidden:
            self._open.append(element)
            self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            element.paragraphs_before = len(self.paragraphs)
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_paragraph()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._texts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            block = self._open[-1].block
            if self._opens_comments(block, text):
                block.furniture = block.parent.furniture = block.parent
            self.paragraphs.append(_Paragraph(block, text, self._link_chars))
        self._texts, self._link_chars = [], 0

    def _opens_comments(self, block: _Element, text: str) -> bool:
        """Return whether the text is a comment section heading at the start of its container."""
        if block.tag not in _HEADING_TAGS - {"h1"} or not block.parent.parent:
            return False
        is_first = block.parent.paragraphs_before == len(self.paragraphs)
        heading_match = is_first and _COMMENTS_HEADING_PATTERN.fullmatch(text)
        return bool(heading_match) and not (heading_match["bare"] and block.in_article)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying :func:`article_text` to each row's ``html``.

    The text is empty if the page is null or has no article. Rows are processed independently, so
    null or duplicate ids do not affect the result.
    """
    return pages.withColumn(
        "text", make_row_udf(article_text, "string")(text_or_empty("html"))
    )


def article_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed.

    If containers tie on score, the first one is selected.
    """
    page = _PageParser(html)
    paragraphs = _drop_boilerplate_paragraphs(page.paragraphs)
    if not paragraphs:
        return ""
    _score_blocks(page.blocks, paragraphs)
    best = _find_best_container(page.blocks)
    article_blocks = {best}
    for block in page.blocks:
        if block.parent in article_blocks and not _is_link_list(block):
            article_blocks.add(block)
        elif block.parent is best.parent and _is_article_continuation(best, block):
            article_blocks.add(block)
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.block in article_blocks
    )


def _drop_boilerplate_paragraphs(paragraphs: list[_Paragraph]) -> list[_Paragraph]:
    """Drop paragraphs in boilerplate elements, unless the element wraps the article.

    Some pages are wrapped entirely in a form or a class such as ``sidebar-layout``. The article is
    identified by an ``article`` or ``main`` element, or by an ``h1`` title. Both signals are
    required if the page has prose outside boilerplate elements.
    """
    has_non_boilerplate_prose = any(
        not block.furniture and len(text) - link_chars >= _MIN_PROSE_CHARS
        for block, text, link_chars in paragraphs
    )
    min_signals = 2 if has_non_boilerplate_prose else 1
    blocks = (paragraph.block for paragraph in paragraphs)
    candidates = (
        block
        for block in blocks
        if block.in_article + (block.tag == "h1") >= min_signals
    )
    ancestor = min(candidates, key=lambda block: bool(block.furniture), default=None)
    wrappers = {None}
    while ancestor:
        wrappers.add(ancestor)
        ancestor = ancestor.parent
    return [
        paragraph for paragraph in paragraphs if paragraph.block.furniture in wrappers
    ]


def _score_blocks(blocks: list[_Element], paragraphs: list[_Paragraph]) -> None:
    nearest_container: dict[_Element | None, _Element | None] = {None: None}
    for block in blocks:
        is_container = block.tag in _CONTAINER_TAGS or not block.parent
        nearest_container[block] = (
            block if is_container else nearest_container[block.parent]
        )
    for block, text, link_chars in paragraphs:
        block.chars += len(text)
        block.link_chars += link_chars
        block.has_heading = block.tag == "h1"
        n_commas = sum(map(text.count, ",，、،"))
        paragraph_score = min(len(text) / 25, 1) + n_commas + min(len(text) // 100, 3)
        ancestor = nearest_container[block]
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            if ancestor:
                ancestor.points += weight * paragraph_score
                ancestor = nearest_container[ancestor.parent]
    for block in reversed(blocks[1:]):
        block.parent.chars += block.chars
        block.parent.link_chars += block.link_chars
        block.parent.has_heading |= block.has_heading


def _find_best_container(blocks: list[_Element]) -> _Element:
    """Return the top-scoring block, expanded to its ``article`` or to wrappers that add no text."""
    best = ancestor = max(
        (block for block in blocks if block.points), key=lambda block: block.score
    )
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while best.parent and best.parent.chars == best.chars and best.tag != "main":
        best.parent.points = best.points
        best = best.parent
    return best


def _is_article_continuation(best: _Element, sibling: _Element) -> bool:
    """Return whether a sibling of the best container continues the article."""
    if sibling.link_density > _MAX_LINK_DENSITY / 2:
        return False
    if best.tag in _TAG_BONUS:
        return (
            sibling.look == best.look
            and sibling.points >= _SIBLING_SCORE_RATIO * best.points
        )
    if sibling.has_heading or (sibling.look == best.look and best.look[1]):
        return True
    if sibling.tag in _CONTAINER_TAGS:
        return sibling.points >= max(_SIBLING_SCORE_RATIO * best.points, 5)
    return sibling.chars >= _MIN_PROSE_CHARS


def _is_link_list(block: _Element) -> bool:
    return (
        block.tag in ("div", "section", "ul", "ol")
        and block.link_density > _MAX_LINK_DENSITY
    )
