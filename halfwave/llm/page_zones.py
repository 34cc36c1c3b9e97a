"""Classify the blocks of a single page as article or boilerplate, based on its markup.

Tags are stronger signals than names. A class or id counts only if the whole name describes
boilerplate, as ``cookie-notice`` does. A partial match, like ``has-sidebar`` or ``related-work``,
is a weak signal that link density or repetition must confirm; so is every name inside an article,
except those of adverts and comments. An element that contains the article is never removed, and a
teaser in a sidebar does not take precedence over a story outside any boilerplate element.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from halfwave.llm.html_blocks import Element, Page

# Block zones: unclassified, article content, or boilerplate.
UNMARKED, ARTICLE, SURROUNDING = range(3)
# Block hints: none, possible boilerplate, or main heading.
PLAIN, SUSPECT, TITLE = range(3)
# Boilerplate signals, weakest first: partial name, full name, tag or role, advert or comment.
_WORD, _NAME, _TAG, _INSERT = range(1, 5)

# Tags and roles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
    " toolbar".split()
)
# Class or id keywords that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "alert banner breadcrumb breadcrumbs consent cookie cookies copyright dialog footer header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " share sidebar social subscribe toolbar topbar widget".split()
)
# Keywords for adverts and reader comments, which can also appear inside an article.
_ADVERT_WORDS = frozenset("ad ads adsbygoogle advert advertisement adverts".split())
_COMMENT_WORDS = frozenset(
    "comentarios comment commentaires commentlist comments disqus kommentare replies reply".split()
)
_ADVERT_OR_COMMENT_WORDS = _ADVERT_WORDS | _COMMENT_WORDS | {"sponsor", "sponsored"}
# Keywords for the parts of a comment and for comment thread headings.
_COMMENT_PARTS = frozenset("author content date entry message meta metadata".split())
_THREAD_LABELS = _COMMENT_WORDS | {"responses"}
# Keywords that only describe an element's position or container type.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form global inline inner item"
    " left links list main page panel posts primary reader right secondary section signup site slot"
    " stories text thread top unit user wrap wrapper".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HEADLINES = ("h1", "h2")
_COMMENT_TAGS = frozenset("article blockquote div li".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Maximum length of a byline or label, and minimum length of a full paragraph.
_SHORT_CHARS, _PARAGRAPH_CHARS = 60, 100


class Blocks(NamedTuple):
    """A page's blocks in document order."""

    texts: list[str]
    places: list[int]
    zones: list[int]
    hints: list[int]


def split_blocks(html: str) -> Blocks:
    """Parse any string as HTML and assign each block a zone and a hint."""
    page = Page(html, _is_inline_advert)
    signals, in_article, in_content = _classify_elements(page)
    link_mask = [3 * n >= 2 * len(text) for n, text in zip(page.link_chars, page.texts)]
    title_mask = _containment_mask(
        page, (element for element in page.elements if element.tag == "h1")
    )
    prose_chars = [
        0 if is_link or container.tag in _HEADINGS else len(text)
        for text, container, is_link in zip(page.texts, page.holders, link_mask)
    ]

    for element in _find_article_wrappers(
        page, signals, in_article, in_content, title_mask, prose_chars
    ):
        signals.pop(element, None)
    boilerplate_mask = _containment_mask(
        page, (element for element, signal in signals.items() if signal > _WORD)
    )
    prose_chars = [
        0 if excluded else n for n, excluded in zip(prose_chars, boilerplate_mask)
    ]
    prose_sums = _BlockSums(prose_chars)
    link_sums = _BlockSums(page.link_chars)
    text_sums = _BlockSums(map(len, page.texts))
    suspects = [
        e
        for e, signal in signals.items()
        if signal == _WORD and 2 * prose_sums.of(e) <= prose_sums.total
    ]
    to_exclude = [
        element
        for element in suspects
        if 3 * link_sums.of(element) >= text_sums.of(element)
    ]
    to_exclude += _find_comment_threads(page, in_article, prose_chars)
    to_exclude += [
        advert
        for advert in page.advert_boxes
        if 2 * prose_sums.of(advert) < prose_sums.total
    ]
    boilerplate_mask = [
        excluded or flagged
        for excluded, flagged in zip(
            boilerplate_mask, _containment_mask(page, to_exclude)
        )
    ]

    articles = _find_article_elements(page, boilerplate_mask, _BlockSums(title_mask))
    article_mask = _containment_mask(page, articles)
    lacks_title = not any(
        is_title and is_article
        for is_title, is_article in zip(title_mask, article_mask)
    )

    def classify_zone(
        is_boilerplate: bool, is_article: bool, is_title: bool, is_link: bool
    ) -> int:
        if is_boilerplate:
            return SURROUNDING
        if is_article:
            return ARTICLE
        if is_title and lacks_title:
            return UNMARKED
        return SURROUNDING if articles or is_link else UNMARKED

    hint_flags = zip(title_mask, _containment_mask(page, suspects))
    return Blocks(
        page.texts,
        [container.place for container in page.holders],
        list(map(classify_zone, boilerplate_mask, article_mask, title_mask, link_mask)),
        [
            TITLE if is_title else SUSPECT if is_suspect else PLAIN
            for is_title, is_suspect in hint_flags
        ],
    )


class _BlockSums:
    """Prefix sums of per-block values, for computing the total within any element."""

    def __init__(self, values: Iterable[int]):
        self.before = [0, *accumulate(values)]
        self.total = self.before[-1]

    def of(self, element: Element) -> int:
        return self.before[element.stop] - self.before[element.start]


@dataclass(slots=True)
class _ElementContents:
    """Summary of an element's contents, excluding descendants flagged as boilerplate.

    *Content* means anything inside an article or main element.
    """

    prose: int = 0
    has_title: bool = False
    has_headline: bool = False
    has_article: bool = False
    has_content: bool = False
    has_titled_content: bool = False

    @property
    def has_story(self) -> bool:
        return self.has_headline and self.prose >= _PARAGRAPH_CHARS


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_peripheral(element: Element) -> bool:
    """Check for a boilerplate tag other than ``form``, which commonly wraps a whole page."""
    return element.tag in _BOILERPLATE_TAGS and element.tag != "form"


def _classify_elements(
    page: Page,
) -> tuple[dict[Element, int], set[Element], set[Element]]:
    """Return boilerplate signals by element, and the elements of article and content subtrees."""
    signals, in_article, in_content = {}, set(), set()
    for element in page.elements:
        tag = element.tag
        attributes = element.attributes
        parent = element.parent
        if parent in in_article or _is_article(element):
            in_article.add(element)
        if parent in in_content or element in in_article or _is_main(element):
            in_content.add(element)
        if (not attributes and tag not in _BOILERPLATE_TAGS) or tag in ("html", "body"):
            continue

        names = attributes.get("class", "").split()
        names += attributes.get("id", "").split() if tag not in _HEADINGS else []
        word_sets = list(map(_tokenize_name, names))
        is_content = parent in in_content or any(
            words & {"article", "entry", "post"} for words in word_sets
        )
        signal = max(
            (
                _classify_name(words - {"header"} if is_content else words)
                for words in word_sets
            ),
            default=0,
        )
        if signal == _NAME and parent in in_article:
            signal = _WORD
        has_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
            is_content and tag == "header"
        )
        if has_boilerplate_tag or attributes.get("role") in _BOILERPLATE_ROLES:
            signal = max(signal, _TAG)
        if signal:
            signals[element] = signal
    return signals, in_article, in_content


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD.findall(name)))


def _is_inline_advert(attributes: dict[str, str]) -> bool:
    """Match adverts only: inline, ``comment`` marks highlighted code and ``sponsor`` is prose."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return any(
        words & _ADVERT_WORDS and _classify_name(words) == _INSERT
        for words in map(_tokenize_name, names)
    )


def _classify_name(words: frozenset[str]) -> int:
    matched = words & _BOILERPLATE_WORDS | words & _ADVERT_OR_COMMENT_WORDS
    if not matched:
        return 0
    unmatched = words - matched - _LAYOUT_WORDS
    if unmatched and not (words & _COMMENT_WORDS and unmatched <= _COMMENT_PARTS):
        return _WORD
    return _INSERT if words & _ADVERT_OR_COMMENT_WORDS else _NAME


def _find_article_wrappers(
    page: Page,
    signals: dict[Element, int],
    in_article: set[Element],
    in_content: set[Element],
    title_mask: list[bool],
    prose_chars: list[int],
) -> set[Element]:
    """Find the elements that are or contain the article, regardless of boilerplate signals."""
    nearest_flagged: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        nearest_flagged[element] = (
            element
            if signals.get(element, 0) > _WORD
            else nearest_flagged[element.parent]
        )
    summaries: dict[Element | None, _ElementContents] = defaultdict(_ElementContents)
    for container, is_title, n_chars in zip(page.holders, title_mask, prose_chars):
        summary = summaries[nearest_flagged[container]]
        summary.prose += n_chars
        summary.has_title |= is_title
        summary.has_headline |= is_title or container.tag in _HEADLINES
        summary.has_article |= container in in_article and n_chars > 0
        summary.has_content |= container in in_content and n_chars > 0
        summary.has_titled_content |= is_title and container in in_content
    unflagged = summaries.pop(None, _ElementContents())

    def is_likely_wrapper(element: Element) -> bool:
        return (
            summaries[element].has_article
            or summaries[element].has_title
            or element.tag == "form"
        )

    def is_side_content(element: Element) -> bool:
        is_outside = unflagged.has_article or element not in in_content
        is_secondary = (
            unflagged.has_titled_content
            and is_outside
            and not summaries[element].has_title
        )
        return unflagged.has_story and (is_secondary or _is_peripheral(element))

    def is_dominant_content(element: Element) -> bool:
        candidate = summaries[element]
        no_other_article = not (unflagged.has_title or unflagged.has_article)
        is_far_longer = candidate.prose > 10 * unflagged.prose + 2 * _PARAGRAPH_CHARS
        if candidate.has_article and candidate.has_title and no_other_article:
            return True
        if is_side_content(element) and not is_far_longer:
            return False
        if signals[element] == _INSERT and not candidate.has_title:
            return candidate.has_article and not unflagged.prose
        if is_likely_wrapper(element):
            return (
                candidate.prose > (1 if candidate.has_article else 2) * unflagged.prose
            )
        return signals[element] == _NAME and is_far_longer

    candidates = filter(is_dominant_content, summaries)
    best_match = sorted(
        candidates, key=lambda e: (is_likely_wrapper(e), summaries[e].prose)
    )[-1:]
    if not (best_match or unflagged.has_story or unflagged.has_content):
        best_match = _find_sole_article(page, in_article, prose_chars, unflagged.prose)
    wrappers = set()
    for element in (*best_match, *filter(_is_main, page.elements)):
        while element and element not in wrappers:
            wrappers.add(element)
            element = element.parent
    return wrappers


def _find_sole_article(
    page: Page, in_article: set[Element], prose_chars: list[int], other_prose_chars: int
) -> list[Element]:
    """Find the sole article, if it is not peripheral and has a headline and 25% of the text."""
    articles = [
        e for e in page.elements if _is_article(e) and e.parent not in in_article
    ]
    if len(articles) != 1:
        return []
    blocks = slice(articles[0].start, articles[0].stop)
    has_headline = any(
        container.tag in _HEADLINES for container in page.holders[blocks]
    )
    in_peripheral = _containment_mask(page, filter(_is_peripheral, page.elements))[
        blocks.start
    ]
    return (
        articles
        if has_headline
        and not in_peripheral
        and 3 * sum(prose_chars[blocks]) >= other_prose_chars
        else []
    )


def _find_article_elements(
    page: Page, boilerplate_mask: list[bool], title_sums: _BlockSums
) -> list[Element]:
    """Find articles, skipping teasers with no title and under 25% of the non-boilerplate text."""
    text_sums = _BlockSums(
        0 if excluded else len(text)
        for text, excluded in zip(page.texts, boilerplate_mask)
    )
    candidates = [
        element
        for element in page.elements
        if (_is_article(element) or _is_main(element))
        and text_sums.of(element) > 0
        and (title_sums.of(element) > 0 or 4 * text_sums.of(element) >= text_sums.total)
    ]
    return [element for element in candidates if element.tag == "article"] or candidates


def _find_comment_threads(
    page: Page, in_article: set[Element], prose_chars: list[int]
) -> Iterator[Element]:
    """Find runs of similar siblings in their own container after the page's last paragraph.

    Either each sibling has a byline, or together they are shorter than the preceding text. An
    article element may legitimately end in such a run, like the steps of a recipe. There, each
    sibling needs a byline, and they must be labeled as comments or be short articles themselves.
    """
    sibling_groups: dict[tuple[Element, int], list[Element]] = defaultdict(list)
    for element in page.elements:
        if element.tag in _COMMENT_TAGS:
            sibling_groups[element.parent, element.place].append(element)
    prose_sums = _BlockSums(prose_chars)
    running_argmax = list(
        accumulate(
            range(len(prose_chars)),
            lambda best, i: i if prose_chars[i] > prose_chars[best] else best,
        )
    )
    last_block_by_location = {
        container.place: i for i, container in enumerate(page.holders) if prose_chars[i]
    }

    def has_byline(comment: Element) -> bool:
        first, last = comment.start, comment.stop - 1
        is_short = min(len(page.texts[first]), len(page.texts[last])) <= _SHORT_CHARS
        return first < last and is_short

    def is_thread_label(index: int) -> bool:
        text = page.texts[index]
        container = page.holders[index]
        is_standalone = (
            len(text) <= _SHORT_CHARS and container.stop - container.start == 1
        )
        words = _tokenize_name(text) - _LAYOUT_WORDS if is_standalone else frozenset()
        return bool(words) and words <= _THREAD_LABELS

    for (wrapper, _), comments in sibling_groups.items():
        start = comments[0].start
        if len(comments) < 2 or prose_sums.before[start] < _PARAGRAPH_CHARS:
            continue
        paragraph = page.holders[running_argmax[start - 1]]
        has_heading = any(
            page.holders[comment.start].tag in ("h1", "h2", "h3")
            for comment in comments
        )
        if has_heading or last_block_by_location[paragraph.place] >= wrapper.start:
            continue
        while wrapper.parent.start > paragraph.start:
            wrapper = wrapper.parent
        is_separate = wrapper.parent is not paragraph.parent
        n_chars = sum(map(prose_sums.of, comments))
        all_have_bylines, is_short = (
            all(map(has_byline, comments)),
            n_chars < prose_sums.before[start],
        )
        if all_have_bylines and is_thread_label(start - 1):
            is_thread = True
            yield page.holders[start - 1]
        elif comments[0].parent in in_article:
            is_thread = all_have_bylines and is_short and comments[0].tag == "article"
        elif all_have_bylines:
            is_thread = is_separate or wrapper.parent.tag in ("", "body", "main")
        else:
            is_thread = is_separate and is_short and comments[0].tag != "li"
        if is_thread:
            yield from (
                [wrapper]
                if prose_sums.of(wrapper) - n_chars <= _PARAGRAPH_CHARS
                else comments
            )


def _containment_mask(page: Page, elements: Iterable[Element]) -> list[bool]:
    depth_deltas = [0] * (len(page.texts) + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
