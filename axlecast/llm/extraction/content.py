"""Classify layout nodes as article content or boilerplate, based on how their slots vary across a host's pages."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from axlecast.llm.extraction.dom import PROSE_TAGS, build_child_lists, get_tag

# Ads, comments and similar boilerplate vary between pages just as articles do, so they must be detected by markup.
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination pager header masthead topbar footer contentinfo sidebar complementary widget "
    "related share sharing social newsletter subscribe cookie cookies consent notice alert popup modal dialog "
    "comment comments replies hidden".split()
)
# Classes with these prefixes describe an element's topic or state, not its role in the page.
DESCRIPTIVE_PREFIXES = ("tag-", "category-", "has-", "with-", "no-", "overflow-")
# A slot is part of the template if its texts appear on at least this many distinct pages on average.
TEMPLATE_REUSE_FACTOR = 3
MAX_LINK_DENSITY = 0.5
# A headline container with fewer variable characters per page is only the article's header.
MIN_ARTICLE_CHARS = 300

CHAR_COUNT_FIELDS = ("chars", "link_chars", "new_chars")

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def content_nodes(
    labels: list[str], parents: list[int], usage: Sequence[Mapping[str, float]]
) -> list[bool]:
    """Return a flag per node indicating whether its text belongs to the article.

    ``usage`` holds the average character counts per page for each node's slot: all text (``chars``), link text
    (``link_chars``), and distinct text, counted once regardless of how many pages contain it (``new_chars``).
    """
    tags = [get_tag(label) for label in labels]
    children = build_child_lists(parents)
    scores = [
        slot["new_chars"] * max(1 - slot["link_chars"] / max(slot["chars"], 1), 0.01)
        for slot in usage
    ]
    is_markup_boilerplate = _flag_markup_boilerplate(
        labels, parents, _sum_subtrees(parents, scores)
    )
    weights = _sum_subtrees(
        parents,
        [
            0 if excluded else score
            for score, excluded in zip(scores, is_markup_boilerplate)
        ],
    )

    is_template = [
        slot["chars"] >= TEMPLATE_REUSE_FACTOR * slot["new_chars"] for slot in usage
    ]
    is_headline = [
        tag == "h1" and weights[node] > 0 and not is_template[node]
        for node, tag in enumerate(tags)
    ]
    headline_counts = _sum_subtrees(parents, is_headline)

    root = 0
    while (
        child := _find_article_child(root, labels, children, weights, headline_counts)
    ) is not None:
        root = child
    in_root_subtree = _propagate_to_descendants(
        parents, [node == root for node in range(len(tags))]
    )
    in_article_tag = _propagate_to_descendants(
        parents, [tag == "article" for tag in tags]
    )
    chars, link_chars, new_chars = (
        _sum_subtrees(parents, [slot[name] for slot in usage])
        for name in CHAR_COUNT_FIELDS
    )
    is_embedded_boilerplate = _flag_embedded_boilerplate(
        tags, parents, root, chars, link_chars, new_chars
    )
    has_headline = any(
        tag == "h1" and inside for tag, inside in zip(tags, in_root_subtree)
    )

    def is_content(node: int) -> bool:
        if is_markup_boilerplate[node]:
            return False
        if not in_root_subtree[node]:
            return is_headline[node] and not has_headline
        if is_embedded_boilerplate[node]:
            return False
        if in_article_tag[node] or 2 * scores[node] > weights[root]:
            return True
        return (
            not is_template[node] and link_chars[node] <= MAX_LINK_DENSITY * chars[node]
        )

    return [is_content(node) for node in range(len(tags))]


def _find_article_child(
    node: int,
    labels: list[str],
    children: list[list[int]],
    weights: list[float],
    headline_counts: list[float],
) -> int | None:
    """Return the child that contains the article, or None if ``node`` is already the article root.

    Prefer a child with a headline and body text, then a ``<main>`` or ``<article>`` element, then the highest weight.
    """

    def sum_paragraph_weights(parent: int) -> float:
        return sum(
            weights[child]
            for child in children[parent]
            if get_tag(labels[child]) == "p"
        )

    containers = [
        child
        for child in children[node]
        if weights[child] and get_tag(labels[child]) not in PROSE_TAGS - {"tr"}
    ]
    if get_tag(labels[node]) == "article" or not containers:
        return None
    headline_containers = [
        child
        for child in containers
        if headline_counts[child] and weights[child] >= MIN_ARTICLE_CHARS
    ]
    semantic_containers = [
        child
        for child in headline_containers or containers
        if get_tag(labels[child]) in ("main", "article")
        and (headline_counts[child] or 5 * weights[child] >= weights[node])
    ]
    best_child = max(
        semantic_containers or headline_containers or containers,
        key=weights.__getitem__,
    )
    has_specific_label = labels[best_child] not in ("div", "td")
    if (
        has_specific_label
        and sum(labels[child] == labels[best_child] for child in containers) > 1
    ):
        return None
    if semantic_containers:
        return best_child
    if headline_containers:
        # Each user comment has its own container, whereas the rest of an article consists of plain paragraphs.
        remaining_weight = sum(
            sum_paragraph_weights(other)
            for other in (node, *containers)
            if other != best_child
        )
        return (
            best_child
            if weights[best_child]
            > max(remaining_weight, 10 * sum_paragraph_weights(node))
            else None
        )
    return (
        best_child
        if 2 * weights[best_child] > weights[node] > 10 * sum_paragraph_weights(node)
        else None
    )


def _flag_embedded_boilerplate(
    tags: list[str],
    parents: list[int],
    root: int,
    chars: list[float],
    link_chars: list[float],
    new_chars: list[float],
) -> list[bool]:
    """Flag nodes in minor containers within the article that are mostly links or reused far more than the rest.

    Tables and code blocks can legitimately repeat across pages, so their containers are exempt, as is the headline's.
    """
    is_below_root = _propagate_to_descendants(
        parents, [parent == root for parent in parents]
    )
    exempt_tag_counts = _sum_subtrees(
        parents, [tag in ("h1", "table", "pre") for tag in tags]
    )

    def is_boilerplate_container(node: int) -> bool:
        if (
            tags[node] not in ("div", "section")
            or exempt_tag_counts[node]
            or 2 * new_chars[node] > new_chars[root]
        ):
            return False
        is_reused = (
            chars[node] * new_chars[root]
            > TEMPLATE_REUSE_FACTOR * new_chars[node] * chars[root]
        )
        return is_below_root[node] and (
            is_reused or link_chars[node] > MAX_LINK_DENSITY * chars[node]
        )

    return _propagate_to_descendants(
        parents, [is_boilerplate_container(node) for node in range(len(tags))]
    )


def _flag_markup_boilerplate(
    labels: list[str], parents: list[int], subtree_scores: list[float]
) -> list[bool]:
    """Flag nodes whose markup, or an ancestor's, indicates boilerplate. Containers of the article are exempt."""
    tags = [get_tag(label) for label in labels]
    in_article_tag = _propagate_to_descendants(
        parents, [tag == "article" for tag in tags]
    )
    is_boilerplate = [
        tag in BOILERPLATE_TAGS or _has_boilerplate_name(label)
        for tag, label in zip(tags, labels)
    ]
    headline_counts = _sum_subtrees(parents, [tag == "h1" for tag in tags])
    for node, tag in enumerate(tags):
        contains_article = (
            headline_counts[node] and 2 * subtree_scores[node] > subtree_scores[0]
        )
        if (
            tag == "main"
            or contains_article
            or (in_article_tag[node] and headline_counts[node])
        ):
            is_boilerplate[node] = False
    return _propagate_to_descendants(parents, is_boilerplate)


def _has_boilerplate_name(label: str) -> bool:
    names = (
        name for name in label.split()[1:] if not name.startswith(DESCRIPTIVE_PREFIXES)
    )
    return any(
        part.lower() in BOILERPLATE_NAMES
        for name in names
        for part in _NAME_PART_PATTERN.findall(name)
    )


def _sum_subtrees(parents: list[int], values: Sequence[float]) -> list[float]:
    sums = list(values)
    for node in range(len(parents) - 1, 0, -1):
        sums[parents[node]] += sums[node]
    return sums


def _propagate_to_descendants(parents: list[int], flags: Sequence[bool]) -> list[bool]:
    inherited = list(flags)
    for node in range(1, len(parents)):
        inherited[node] |= inherited[parents[node]]
    return inherited
