"""Simple tree matching (Yang, 1991): the maximum mapping between two trees that preserves labels, depth and order."""

from __future__ import annotations

from collections import Counter

from xxhash import xxh3_64_intdigest

from axlecast.llm.extraction.dom import build_child_lists

Tree = tuple[list[str], list[int]]


def match_trees(left: Tree, right: Tree) -> dict[int, int]:
    """Map each matched node of ``left`` to its counterpart in ``right``. A tree is a ``(labels, parents)`` pair."""
    (left_labels, left_parents), (right_labels, right_parents) = left, right
    if left == right:
        return {node: node for node in range(len(left_labels))}
    left_children = build_child_lists(left_parents)
    right_children = build_child_lists(right_parents)

    def match_subtrees(left_node: int, right_node: int) -> list[tuple[int, int]]:
        # Each DP cell holds the size of the best alignment of two child-list prefixes and a linked list of its pairs.
        row = [(0, None)] * (len(right_children[right_node]) + 1)
        for left_child in left_children[left_node]:
            prev_row, row = row, row[:1]
            for column, right_child in enumerate(right_children[right_node]):
                best = (
                    prev_row[column + 1]
                    if prev_row[column + 1][0] >= row[column][0]
                    else row[column]
                )
                if left_labels[left_child] == right_labels[right_child]:
                    pairs = match_subtrees(left_child, right_child)
                    if prev_row[column][0] + len(pairs) > best[0]:
                        best = prev_row[column][0] + len(pairs), (
                            pairs,
                            prev_row[column][1],
                        )
                row.append(best)
        matched_pairs = [(left_node, right_node)]
        backpointer = row[-1][1]
        while backpointer:
            pairs, backpointer = backpointer
            matched_pairs += pairs
        return matched_pairs

    return dict(match_subtrees(0, 0)) if left_labels[0] == right_labels[0] else {}


def name_slots(layout: Tree, model: Tree) -> list[int]:
    """Assign each node a *slot*, an id shared by corresponding nodes across all of a host's layouts.

    A matched node uses the index of its counterpart in the host's ``model`` layout. An unmatched node uses a hash
    of its path from the nearest matched ancestor.
    """
    matches = match_trees(layout, model)
    slots = []
    sibling_counts = Counter()
    for node, (label, parent) in enumerate(zip(*layout)):
        if node in matches:
            slots.append(matches[node])
        else:
            sibling_counts[parent, label] += 1
            slots.append(
                xxh3_64_intdigest(
                    f"{slots[parent]} {sibling_counts[parent, label]} {label}".encode()
                )
                >> 1
            )
    return slots
