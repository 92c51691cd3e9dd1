"""Exact Shapley values for the predictions of a tree ensemble.

An excluded feature is marginalised by weighting each branch by its fraction of training rows (Lundberg
et al., "From local explanations to global understanding with explainable AI for trees", 2020).
The ensemble is a sum over leaves, and a leaf's contribution to a row depends only on which of the
few conditions on its path the row satisfies. Contributions are therefore precomputed into one lookup
table per leaf, indexed by a bitmask of the satisfied conditions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf


class Condition(NamedTuple):
    """The predicate ``low < value <= high``. ``share`` is the fraction of tested training rows that satisfied it."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's weighted prediction and its path conditions, keyed by feature index."""

    value: float
    conditions: dict[int, Condition]


def shapley_values(leaves: Sequence[Leaf], features: Sequence[str]) -> Column:
    """Return an array of per-feature contributions that sum to the prediction minus the mean prediction."""

    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_tables = [
            (leaf, _contributions_by_pattern(leaf))
            for leaf in leaves
            if leaf.conditions
        ]
        for batch in batches:
            values = batch.flatten().to_numpy().reshape(-1, len(features)).T.copy()
            contributions = np.zeros_like(values)
            for leaf, table in lookup_tables:
                bitmask = sum(
                    ((low < values[feature]) & (values[feature] <= high)) << bit
                    for bit, (feature, (low, high, _)) in enumerate(
                        leaf.conditions.items()
                    )
                )
                contributions[list(leaf.conditions)] += table[:, bitmask]
            offsets = pa.array(np.arange(len(batch) + 1) * len(features), pa.int32())
            yield pa.ListArray.from_arrays(offsets, contributions.T.ravel())

    return arrow_udf(explain, "array<double>")(array(*features).cast("array<double>"))


def _contributions_by_pattern(leaf: Leaf) -> np.ndarray:
    """Return the contribution of each condition (rows) for each bitmask of satisfied conditions (columns).

    A Shapley value is the integral of the game's multilinear extension along its diagonal (Owen, 1972).
    Here the integrand is a low-degree polynomial, which Gaussian quadrature integrates exactly.
    """
    n_conditions = len(leaf.conditions)
    shares = np.array([[condition.share] for condition in leaf.conditions.values()])
    deltas = (
        np.arange(2**n_conditions) >> np.arange(n_conditions)[:, None] & 1
    ) - shares
    points, weights = np.polynomial.legendre.leggauss((n_conditions + 1) // 2)
    factors = shares + deltas * (points[:, None, None] + 1) / 2
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return (
        leaf.value * deltas * np.tensordot(weights / 2, leave_one_out_products, axes=1)
    )
