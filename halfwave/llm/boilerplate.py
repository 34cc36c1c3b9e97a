"""Classify the blocks of a page as boilerplate, based on how many pages share each substring.

A word scores 1 / n, where n is the number of pages that share a substring covering it. The mean
score is the *uniqueness* of a block, or of a DOM path in the host's template. A page's *body* is
its declared article. Without one, the body spans from the first to the last block at the DOM path
with the highest uniqueness-weighted word count.
"""

from dataclasses import dataclass

import numpy as np

from halfwave.llm.page_stream import PageStream
from halfwave.llm.page_zones import ARTICLE, SURROUNDING, SUSPECT, TITLE
from halfwave.llm.words import coverage_mask


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying a block as boilerplate.

    A *repeat* is a substring of ``min_tokens`` tokens, or an entire shorter block, that occurs on
    two or more of a host's distinct pages, and on at least ``min_share`` of them.

    - Outside the body, and in suspect elements, a block is removed if its uniqueness is at most
      ``block_ratio`` times the body's, or its DOM path's uniqueness is at most ``place_ratio``
      times that of the body's path. This removes even ads that appear only once, while
      near-duplicate pages keep their shared text.
    - Inside the body, a long block is removed if ``min_covered`` of it consists of repeats found on
      at least ``common_pages`` pages and ``common_share`` of the host's pages (``sitewide_pages``
      and ``sitewide_share`` if the article is declared). Such blocks must also make up less than
      half of the body, since articles quote each other.
    """

    min_tokens: int = 8
    min_share: float = 0.02
    block_ratio: float = 0.65
    place_ratio: float = 0.85
    min_covered: float = 0.7
    common_pages: int = 3
    common_share: float = 0.3
    sitewide_pages: int = 5
    sitewide_share: float = 0.6


def find_boilerplate(
    stream: PageStream,
    page_frequency: np.ndarray,
    path_uniqueness: np.ndarray,
    host_pages: np.ndarray,
    rules: BoilerplateRules,
) -> np.ndarray:
    """Return a mask of the boilerplate blocks.

    ``page_frequency`` is given per word; ``path_uniqueness`` and ``host_pages`` are per block.
    """
    pages = stream.pages
    n_words = stream.n_words
    uniqueness = stream.per_block(1 / page_frequency)
    has_article = stream.per_page(stream.zones == ARTICLE)[pages] > 0
    eligible = np.where(
        has_article, stream.zones == ARTICLE, stream.zones != SURROUNDING
    )
    in_dominant_path, in_span = _find_dominant_dom_path(
        stream, eligible * n_words * uniqueness * path_uniqueness
    )
    in_body = (eligible & (has_article | in_span)) | (stream.hints == TITLE)
    in_body &= (stream.zones != SURROUNDING) & (stream.hints != SUSPECT)

    def average_over_dominant_path(values: np.ndarray) -> np.ndarray:
        weights = n_words * in_dominant_path
        total = stream.per_page(values * weights)
        weight = stream.per_page(weights)
        return np.divide(total, weight, out=np.ones(len(total)), where=weight > 0)[
            pages
        ]

    in_template = uniqueness <= rules.block_ratio * average_over_dominant_path(
        uniqueness
    )
    in_template |= path_uniqueness <= rules.place_ratio * average_over_dominant_path(
        path_uniqueness
    )

    min_pages = np.where(
        has_article,
        np.maximum(rules.sitewide_pages, rules.sitewide_share * host_pages),
        np.maximum(rules.common_pages, rules.common_share * host_pages),
    )
    is_frequent = (
        stream.per_block(page_frequency >= np.repeat(min_pages, n_words))
        >= rules.min_covered
    )
    is_frequent &= in_body & (n_words + 2 >= rules.min_tokens)
    is_minority = 2 * stream.per_page(n_words * is_frequent) < stream.per_page(
        n_words * in_body
    )
    return np.where(in_body, is_frequent & is_minority[pages], in_template)


def _find_dominant_dom_path(
    stream: PageStream, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the DOM path with the highest total weight on each page.

    Return two masks: the positive-weight blocks at that path, and all blocks from the first of
    those to the last.
    """
    page_path_keys = (
        stream.pages << 32 | np.unique(stream.places, return_inverse=True)[1]
    )
    _, first_indices, group_ids = np.unique(
        page_path_keys, return_index=True, return_inverse=True
    )
    order = np.lexsort(
        (first_indices, -np.bincount(group_ids, weights), stream.pages[first_indices])
    )
    dominant_groups = order[np.diff(stream.pages[first_indices[order]], prepend=-1) > 0]
    in_dominant_path = np.isin(group_ids, dominant_groups) & (weights > 0)
    blocks = np.flatnonzero(in_dominant_path)
    pages = stream.pages[in_dominant_path]
    first_blocks = blocks[np.diff(pages, prepend=-1) != 0]
    last_blocks = blocks[np.diff(pages, append=-1) != 0]
    return in_dominant_path, coverage_mask(
        len(page_path_keys), first_blocks, last_blocks + 1
    )
