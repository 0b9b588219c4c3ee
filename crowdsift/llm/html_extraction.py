"""Main-text extraction from web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its
ancestors. An element's score is discounted by its link density, and the top-scoring container is
kept together with the siblings that continue it. Similar sibling containers that each start with a
byline are treated as a comment thread, and are down-weighted so that together they contribute less
than one of them would alone.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from crowdsift.functions.sharing import evaluate_once
from crowdsift.llm.corpus import text_or_empty

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre li dt dd figcaption caption summary address".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html legend main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_LANDMARK_TAGS = ("article", "main")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# For tags with an optional end tag: the open elements that a new start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav noscript object select svg "
    "template video".split()
)
_COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | set(
    "ad ads adsbygoogle adv advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot "
    "footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry hentry post story".split())
_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | {"body", "content", "main", "text"}
_TAG_SCORES = {
    "article": 25,
    "main": 10,
    "div": 5,
    "section": 5,
    "td": 3,
    "ol": -3,
    "ul": -3,
}
_HINT_SCORE = 25
# Divisors applied to a paragraph's score for its parent, its grandparent and so on.
_ANCESTOR_SCORE_DIVISORS = (1, 2, 6, 9, 12)
_CONTAINER_TAGS = ("article", "div", "li")
_MAX_BYLINE_CHARS = 60
_SENTENCE_TERMINATORS = tuple(".!?。")

# Every branch can end at end of input and none backtracks, so malformed HTML parses in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|iframe|noframes)(?=[\s>])[^>]*+
        (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<gap><br\s*+/?>\s*+<br\s*+/?>)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?
      | (?P<text>.[^<]*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LAYOUT_FLAG_PATTERN = re.compile(
    r"\b(?:(?:has|with|without|no|tag|category)[-_]\S+|comments[-_](?:open|closed))"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element. Counts include its descendants after ``_aggregate_subtree_counts`` runs."""

    tag: str
    parent: _Element | None = None
    classes: str = ""
    words: frozenset[str] = frozenset()
    block: _Element | None = None
    article: _Element | None = None
    in_story: bool = False
    in_link: bool = False
    dropped: bool = False
    headline_depth: float = inf
    has_heading: bool = False
    has_landmark: bool = False
    levels: int = 0  # Maximum nesting depth of descendant blocks that contain text.
    thread: int = (
        0  # Number of containers in the comment thread this element belongs to.
    )
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0

    @property
    def has_headline(self) -> bool:
        return self.headline_depth < inf

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        """The content score, discounted by link density.

        Points are boosted by up to 2x near the headline, then tag and keyword scores are added.
        """
        keyword_bonus = (
            min(2 * self.points, _HINT_SCORE) if self.words & _CONTENT_KEYWORDS else 0
        )
        points = self.points * (1 + 1 / max(self.headline_depth, 1))
        return (points + keyword_bonus + _TAG_SCORES.get(self.tag, 0)) * (
            1 - self.link_density
        )


# The text runs between two block boundaries, each paired with its containing element.
_Block = list[tuple[_Element, str]]


def _create_element(tag: str, raw_attrs: str, parent: _Element) -> _Element:
    element = _Element(tag, parent, in_link=parent.in_link)
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.article = element if tag == "article" else parent.article
    if raw_attrs and tag not in ("html", "body"):
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        names = _LAYOUT_FLAG_PATTERN.sub(
            "", " ".join(attrs.get(k, "") for k in ("class", "id", "role"))
        )
        element.classes = attrs.get("class", "")
        element.words = frozenset(
            word.lower() for word in _NAME_TOKEN_PATTERN.findall(names)
        )
        element.in_link |= tag == "a" and "href" in attrs
        element.dropped = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
    is_article = tag in _LANDMARK_TAGS or bool(element.words & _ARTICLE_KEYWORDS)
    element.in_story = parent.in_story or is_article
    return element


def _parse_html(html: str) -> tuple[list[_Element], list[_Block]]:
    """Parse a page into its elements (parents first) and its text blocks in document order."""
    root = current = _Element("")
    root.block = root
    elements, blocks, open_tags = [root], [[]], Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        remaining = open_tags[tag] - 1
        while open_tags[tag] > remaining:
            open_tags[current.tag] -= 1
            current = current.parent

    for match in _MARKUP_PATTERN.finditer(
        _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
    ):
        tag = (match["tag"] or "").lower()
        if (tag in _BLOCK_TAGS or match["gap"]) and blocks[-1]:
            blocks.append([])
        if match["text"] or tag == "br":
            blocks[-1].append((current, unescape(match["text"] or " ")))
        elif match["end"]:
            if open_tags[tag]:
                close_tag(tag)
        elif tag:
            while tag in _BLOCK_TAGS and current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_tag(current.block.tag)
            if tag not in _VOID_TAGS and not (
                tag == "svg" and match["attributes"].endswith("/")
            ):
                current = _create_element(tag, match["attributes"], current)
                elements.append(current)
                open_tags[tag] += 1
    return elements, blocks


def _aggregate_subtree_counts(elements: list[_Element], blocks: list[_Block]) -> None:
    for element in elements:
        element.chars = element.link_chars = element.levels = 0
        element.headline_depth = (
            0 if element.tag == "h1" and not element.dropped else inf
        )
        element.has_heading = element.tag in _HEADING_TAGS
        element.has_landmark = element.tag in _LANDMARK_TAGS
    for block in blocks:
        for element, text in block:
            chars = len(text.strip())
            element.chars += chars
            element.link_chars += chars * element.in_link
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.headline_depth = min(parent.headline_depth, element.headline_depth + 1)
        parent.has_heading |= element.has_heading
        parent.has_landmark |= element.has_landmark
        if element.chars:
            parent.levels = max(
                parent.levels, element.levels + (element.tag in _BLOCK_TAGS)
            )


def _find_article_ancestors(elements: list[_Element]) -> set[_Element]:
    """Return the first ``main`` element, the first article headline and their ancestors.

    Ancestors are included regardless of class, id or role. Only ``aside`` elements are excluded.
    """
    main_elements = (e for e in elements if e.tag == "main")
    headlines = (
        e for e in elements if e.tag == "h1" and e.in_story and not e.link_chars
    )
    ancestors = set()
    for element in (next(main_elements, None), next(headlines, None)):
        while element:
            ancestors.add(element)
            element = element.parent
    return {element for element in ancestors if element.tag != "aside"}


def _is_boilerplate(element: _Element, root: _Element) -> bool:
    """Return whether the element is marked as boilerplate and is not just an article wrapper."""
    if element.tag == "header" or "header" in element.words:
        is_flagged = not (element.has_heading and element.in_story)
    elif element.tag == "form":
        is_flagged = element.chars < root.chars
    else:
        keyword_match = (
            element.tag not in _HEADING_TAGS and element.words & _BOILERPLATE_KEYWORDS
        )
        is_flagged = element.tag in _BOILERPLATE_TAGS or bool(keyword_match)
    # Reader comments are often ``article`` elements too, and may be nested in the main article.
    if (
        element.tag == "article"
        and (outer := element.parent.article)
        and outer.has_headline
    ):
        is_flagged |= not element.has_heading and 2 * element.chars <= outer.chars
    has_article = element.has_landmark and not element.words & _COMMENT_KEYWORDS
    has_most_text = (
        2 * (element.chars - element.link_chars) > root.chars - root.link_chars
    )
    return is_flagged and not (has_most_text and (has_article or element.has_headline))


def _is_byline(runs: _Block) -> bool:
    """Return whether a block is a short label rather than a heading or a regular paragraph."""
    first_element = runs[0][0]
    return (
        first_element.tag != "p"
        and first_element.block.tag not in _HEADING_TAGS
        and sum(len(text) for _, text in runs) <= _MAX_BYLINE_CHARS
        and not runs[-1][1].endswith(_SENTENCE_TERMINATORS)
    )


def _mark_comment_threads(elements: list[_Element], blocks: list[_Block]) -> None:
    visited, byline_groups = set(), defaultdict(list)
    for block in blocks:
        runs = [(element, text.strip()) for element, text in block if text.strip()]
        node, is_byline = (runs[0][0], _is_byline(runs)) if runs else (None, False)
        chars = sum(len(text) for _, text in runs)
        while node and node not in visited:
            visited.add(node)
            if (
                is_byline
                and node.tag in _CONTAINER_TAGS
                and node.chars > chars
                and not node.has_headline
            ):
                byline_groups[
                    node.parent, node.tag, node.classes, runs[0][0].tag
                ].append(node)
            node = node.parent
    for siblings in byline_groups.values():
        if len(comments := [node for node in siblings if node.link_density < 0.5]) > 1:
            for node in comments:
                node.thread = len(comments)
    for element in elements[1:]:
        element.thread = max(element.thread, element.parent.thread)


def _is_paragraph(element: _Element, block: _Block) -> bool:
    """Return whether the element acts as a paragraph.

    A ``div`` qualifies if it contains only this block and its siblings have no nested text blocks.
    """
    if (
        element.tag == "div"
        and element.parent.levels == 1
        and not element.words & _CONTENT_KEYWORDS
    ):
        return element.chars == sum(len(text.strip()) for _, text in block)
    return element.tag in _PARAGRAPH_TAGS


def _propagate_score(block: _Block) -> None:
    text = " ".join(
        "".join(text for element, text in block if not element.in_link).split()
    )
    commas = sum(map(text.count, ",，、،"))
    container = block[0][0].block
    points = (min(len(text) / 25, 1) + min(len(text) / 100, 3) + commas) / max(
        2 * container.thread, 1
    )
    ancestor = container.parent if _is_paragraph(container, block) else container
    ancestor.own_points += points
    for divisor in _ANCESTOR_SCORE_DIVISORS:
        if ancestor is None:
            break
        ancestor.points += points / divisor
        ancestor = ancestor.parent


def _is_article_continuation(
    sibling: _Element, content_root: _Element, top_score: float
) -> bool:
    """Return whether a sibling continues the article in ``content_root``.

    Only its direct paragraphs are scored, so many small containers such as comments do not add up.
    """
    is_similar = (sibling.tag, sibling.classes) == (
        content_root.tag,
        content_root.classes,
    )
    return sibling.link_density < 0.25 and (
        sibling.tag in _PARAGRAPH_TAGS
        or sibling.has_headline
        or (
            is_similar
            and (
                bool(content_root.classes or content_root.thread)
                or content_root.tag == "section"
            )
        )
        or sibling.own_points >= max(5, top_score / 4)
    )


def _extract_article_text(html: str) -> str:
    elements, blocks = _parse_html(html)
    _aggregate_subtree_counts(elements, blocks)
    article_ancestors = _find_article_ancestors(elements)
    for element in elements[1:]:
        element.dropped |= element.parent.dropped or (
            element not in article_ancestors and _is_boilerplate(element, elements[0])
        )
    blocks = [
        runs
        for block in blocks
        if (runs := [run for run in block if not run[0].dropped])
    ]
    _aggregate_subtree_counts(elements, blocks)
    _mark_comment_threads(elements, blocks)
    for block in blocks:
        _propagate_score(block)
    for element in reversed(elements[1:]):
        if (
            element.chars == element.parent.chars
        ):  # The parent is a wrapper with no other text.
            element.parent.own_points += element.own_points

    top_candidate = max(
        reversed(elements), key=lambda element: (element.points > 0, element.score)
    )
    content_root = top_candidate.article or top_candidate
    while content_root.parent and content_root.parent.chars == content_root.chars:
        content_root = content_root.parent
    selected = {content_root} if top_candidate.points else set()
    for element in elements[1:]:
        is_container = element.tag in _BLOCK_TAGS and element.tag not in _PARAGRAPH_TAGS
        is_link_list = (
            is_container
            and element.link_density > 0.5
            and element.chars < content_root.chars
        )
        if element.parent in selected and not is_link_list:
            selected.add(element)
        elif element.parent is content_root.parent and _is_article_continuation(
            element, content_root, top_candidate.score
        ):
            if not top_candidate.article or element.tag == "h1":
                selected.add(element)
    texts = (
        "".join(text for element, text in block if element in selected)
        for block in blocks
    )
    return "\n\n".join(filter(None, (" ".join(text.split()) for text in texts)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from ``html`` as ``text``, with its code point count as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A null or boilerplate-only page yields an empty string. Malformed HTML is
    parsed on a best-effort basis, with no limit on length or nesting depth. If containers tie, the
    last is selected. Rows are processed independently, without a shuffle, and the output columns
    overwrite existing columns of the same name.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_article_text(html.as_py()) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    extracted = pages.withColumn(
        "text", evaluate_once(extract_text_udf(text_or_empty("html")))
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
