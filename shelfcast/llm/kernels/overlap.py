"""Pairwise set similarity within one join cell, and connected components of the matching pairs."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from shelfcast.llm.kernels.arrays import Ragged, find_sorted_positions, concat_ranges

# Values with longer posting lists are counted by matrix multiplication, ``VALUES_PER_TILE`` at a time.
MAX_SPARSE_POSTINGS = 8
VALUES_PER_TILE = 2048


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes between the left sets (rows) and right sets (columns)."""
    order = np.argsort(right.values)
    index = right.values[order]
    postings = right.owners()[order]
    starts = np.searchsorted(index, left.values)
    n_postings = np.searchsorted(index, left.values, side="right") - starts
    n_sparse = np.where(n_postings <= MAX_SPARSE_POSTINGS, n_postings, 0)
    pairs = (
        np.repeat(left.owners() * len(right), n_sparse)
        + postings[concat_ranges(starts, n_sparse)]
    )
    counts = np.bincount(pairs, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )
    frequent_values = np.unique(left.values[n_postings > MAX_SPARSE_POSTINGS])
    for start in range(0, len(frequent_values), VALUES_PER_TILE):
        tile = frequent_values[start : start + VALUES_PER_TILE]
        counts += (
            _incidence_matrix(left, tile) @ _incidence_matrix(right, tile).T
        ).astype(np.int64)
    return counts


def _incidence_matrix(sets: Ragged, values: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets), len(values) + 1), np.float32)
    matrix[sets.owners(), find_sorted_positions(values, sets.values)] = 1
    return matrix[:, :-1]


def find_similar_pairs(
    left: np.ndarray,
    right: np.ndarray,
    sets: Ragged,
    sizes: np.ndarray,
    filters: Sequence[Ragged],
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs with ``left < right`` that share a key in every filter and meet the Jaccard threshold.

    ``sets`` may omit values that occur in only one set, but ``sizes`` must still count them.
    """
    min_sizes = np.minimum.outer(sizes[left], sizes[right])
    max_sizes = np.maximum.outer(sizes[left], sizes[right])
    candidates = np.less.outer(left, right) & (
        min_sizes * threshold.denominator >= max_sizes * threshold.numerator
    )
    for keys in filters:
        candidates &= intersection_sizes(keys.take(left), keys.take(right)) > 0
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left = left[rows]
        right = right[columns]
        candidates = candidates[rows][:, columns]
    intersection = intersection_sizes(sets.take(left), sets.take(right))
    union = np.add.outer(sizes[left], sizes[right]) - intersection
    rows, columns = np.nonzero(
        candidates
        & (intersection * threshold.denominator >= union * threshold.numerator)
    )
    return left[rows], right[columns]


def find_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edge list (``src``, ``dst``) and the smallest node in each one's connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]
