"""Extract ancestor, text and position features from a page's leaf blocks for the conditional random field (CRF)."""

import re
from bisect import bisect
from collections import Counter
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

from paytally.llm.crf import FeatureChain
from paytally.llm.html_blocks import TextBlock, Element, ParsedPage

# Page regions and the keywords that commonly identify them in class, id and role attributes.
REGION_KEYWORDS = {
    "comments": "comment comments discussion disqus replies reply respond responses reviews",
    "advert": "ad ads advert advertisement adsbygoogle banner promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice notification overlay paywall popup",
    "form": "form login newsletter search signup subscribe",
    "sidebar": "aside complementary popular recommended related share sharing side sidebar social tags trending widget",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "head header masthead topbar",
    "content": "article body content entry main post story text",
}
# Semantic HTML tags and the regions they imply.
REGION_TAGS = {
    "article": "content",
    "aside": "sidebar",
    "button": "form",
    "dialog": "notice",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "label": "form",
    "main": "content",
    "menu": "menu",
    "nav": "menu",
    "select": "form",
}
# Regions that can contain the main article text.
ARTICLE_REGIONS = frozenset(("content", "header"))
# Transition types between consecutive blocks: same container; parent, child or sibling container; anything else.
TOGETHER, NEAR, APART = STEP_KINDS = range(3)

_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
# Text formatting tags. A block's container is its nearest non-formatting ancestor.
_FORMATTING_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody tfoot th thead "
    "tr ul".split()
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""(?i)(?<![\w"'-])hidden(?:\s*=|\s*$)|display\s*:\s*none"""
)
_MAX_NAME_WORDS = 12
_WORD_COUNT_BINS = (2, 4, 8, 16, 32, 64)
_RATIO_BINS = (0.01, 0.1, 0.3, 0.6, 0.9)
_SENTENCE_TERMINATORS = ".!?。"


class AncestorContext(NamedTuple):
    """Context accumulated from a block's element and its ancestors."""

    tags: frozenset[str]
    regions: frozenset[str]
    innermost_regions: tuple[str, ...]
    name_words: tuple[str, ...]
    container: Element


def compute_ancestor_contexts(page: ParsedPage) -> dict[Element, AncestorContext]:
    """Compute the ancestor context of every element, deriving each from its parent's context.

    A wrapper around the headline or the whole page is often named after something it merely contains, as in
    `has-sidebar`, so its attributes are ignored when they indicate a non-article region.
    """
    root, wrappers = page.elements[0], set()
    if (headline_idx := _find_headline_index(page)) is not None:
        wrappers = _get_ancestors(page.blocks[headline_idx])
    elif len(page.blocks) > 1:
        wrappers = _get_ancestors(page.blocks[0]) & _get_ancestors(page.blocks[-1])
    contexts = {root: AncestorContext(frozenset(), frozenset(), (), (), root)}
    for element in page.elements[1:]:
        parent_context = contexts[element.parent]
        region, words = _classify_element(element.tag, element.attributes)
        if element in wrappers and region not in ARTICLE_REGIONS:
            region, words = REGION_TAGS.get(element.tag), ()
        contexts[element] = AncestorContext(
            parent_context.tags | {"custom" if "-" in element.tag else element.tag},
            parent_context.regions | {region} if region else parent_context.regions,
            (
                (*parent_context.innermost_regions[-1:], region)
                if region
                else parent_context.innermost_regions
            ),
            words or parent_context.name_words,
            (
                parent_context.container
                if element.tag in _FORMATTING_TAGS and not region
                else element
            ),
        )
    return contexts


def extract_block_features(page: ParsedPage) -> FeatureChain:
    """Return the features of each block and the transition type between each pair of consecutive blocks."""
    context_by_element = compute_ancestor_contexts(page)
    contexts = [context_by_element[block.element] for block in page.blocks]
    text_lengths: Counter[Element] = Counter()
    for block, context in zip(page.blocks, contexts):
        if context.regions <= ARTICLE_REGIONS:
            text_lengths[context.container] += len(block.text) * (1 - block.link_share)
    total_length = text_lengths.total() or 1
    largest_container = max(text_lengths, key=text_lengths.get, default=None)

    headline_idx = _find_headline_index(page)
    headline_container = (
        None if headline_idx is None else contexts[headline_idx].container
    )
    headline_subtree = _get_descendants(page, headline_container)
    largest_subtree = _get_descendants(page, largest_container)

    features = []
    for i, (block, context) in enumerate(zip(page.blocks, contexts)):
        container = context.container
        position = (
            "none"
            if headline_idx is None
            else "before" if i < headline_idx else "after" if i > headline_idx else "at"
        )
        position_features = (
            f"headline:{position}",
            f"headline:{position}:{container in headline_subtree}:{container in largest_subtree}",
            f"fullest:{container is largest_container}",
            f"headed:{container is headline_container}:{container is largest_container}",
            f"prose:{bisect(_RATIO_BINS, text_lengths[container] / total_length)}",
        )
        tags = block.element.tag, container.tag
        features.append(
            [
                *_ancestor_features(*tags, *context[:-1]),
                *_text_features(block),
                *position_features,
            ]
        )
    return FeatureChain(
        features,
        [
            _get_transition_type(prev.container, curr.container)
            for prev, curr in pairwise(contexts)
        ],
    )


@lru_cache(maxsize=4096)
def _ancestor_features(
    own_tag: str,
    container_tag: str,
    tags: frozenset[str],
    regions: frozenset[str],
    innermost_regions: tuple[str, ...],
    name_words: tuple[str, ...],
) -> tuple[str, ...]:
    return (
        f"tag:{own_tag}",
        f"container:{container_tag}",
        f"regions:{'>'.join(innermost_regions)}",
        f"aside:{bool(regions - ARTICLE_REGIONS)}:{'content' in regions}",
        *(f"under:{tag}" for tag in sorted(tags)),
        *(f"region:{region}" for region in sorted(regions)),
        *(f"name:{word}" for word in name_words),
    )


def _text_features(block: TextBlock) -> tuple[str, ...]:
    text = block.text
    return (
        f"words:{bisect(_WORD_COUNT_BINS, text.count(' ') + 1)}",
        f"links:{bisect(_RATIO_BINS, block.link_share)}",
        f"sentence:{text[-1] in _SENTENCE_TERMINATORS}",
        f"copyright:{'©' in text}",
    )


def _classify_element(tag: str, attributes: str) -> tuple[str | None, tuple[str, ...]]:
    """Return an element's region (the first match in `REGION_KEYWORDS` order) and its class, id and role tokens."""
    if not attributes:
        return REGION_TAGS.get(tag), ()
    words = [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
    ]
    candidates = {
        REGION_TAGS.get(tag),
        *map(_REGION_BY_KEYWORD.get, words),
        _HIDDEN_PATTERN.search(attributes) and "notice",
    }
    region = next((region for region in REGION_KEYWORDS if region in candidates), None)
    return region, tuple(dict.fromkeys(words))[:_MAX_NAME_WORDS]


def _find_headline_index(page: ParsedPage) -> int | None:
    """Return the index of the `h1` block with the most non-link text. A site name is usually short or a link."""
    blocks = page.blocks
    h1_indices = (
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and block.link_share < 1
    )
    return max(
        h1_indices,
        key=lambda i: len(blocks[i].text) * (1 - blocks[i].link_share),
        default=None,
    )


def _get_ancestors(block: TextBlock) -> set[Element]:
    ancestors, element = set(), block.element
    while element is not None:
        ancestors.add(element)
        element = element.parent
    return ancestors


def _get_descendants(page: ParsedPage, root: Element | None) -> set[Element | None]:
    descendants = {root}
    for element in page.elements[1:]:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _get_transition_type(prev: Element, curr: Element) -> int:
    if prev is curr:
        return TOGETHER
    return NEAR if prev.parent in (curr, curr.parent) or curr.parent is prev else APART
