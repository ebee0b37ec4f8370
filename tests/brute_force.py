"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

import numpy as np


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def frequent_itemsets(
    basket_items: Iterable[tuple], size: int, min_support: int
) -> dict[tuple, int]:
    baskets = group_by_key(basket_items).values()
    counts = Counter(
        itemset for items in baskets for itemset in combinations(sorted(items), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def components(edges: Iterable[tuple]) -> set[frozenset]:
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


def pagerank(nodes: Iterable, edges: Iterable[tuple], damping: float = 0.85) -> dict:
    """Solve for the random walk's exact stationary distribution using a dense transition matrix."""
    node_index = {node: i for i, node in enumerate(nodes)}
    n = len(node_index)
    weights = np.zeros((n, n))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(node_index, scores, strict=True))


def pairwise_auc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the fraction of pairs in which the positive scores higher, counting ties as half."""
    margins = np.subtract.outer(list(positives), list(negatives))
    return float(((np.sign(margins) + 1) / 2).mean())
