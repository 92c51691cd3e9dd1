"""MinHash signatures of a batch of texts (Broder, "On the Resemblance and Containment of Documents", 1997)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfcast.llm.kernels.arrays import Ragged, mix64
from shelfcast.llm.kernels.texts import set_digests, shingle_sets


class MinHasher:
    """MinHash with permutations ``a * x + b`` modulo 2**64 for odd ``a``, whose high bits form a universal hash family."""

    def __init__(self, shingle_words: int, n_bands: int, rows_per_band: int, seed: int):
        self.shingle_words = shingle_words
        self.band_shape = (n_bands, rows_per_band)
        self.factors, self.addends = (
            mix64(np.arange(2 * n_bands * rows_per_band), seed)
            .view(np.uint64)
            .reshape(2, -1)
        )
        self.factors |= np.uint64(1)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return each set's minimum value under each permutation. Empty sets get all zeros."""
        signatures = np.zeros((len(sets), len(self.factors)), np.uint64)
        shingles = sets.values.view(np.uint64)
        nonempty_rows = np.flatnonzero(sets.sizes)
        permuted = np.empty_like(shingles)
        starts = sets.starts[nonempty_rows]
        for position, (factor, addend) in enumerate(zip(self.factors, self.addends)):
            np.multiply(shingles, factor, out=permuted)
            permuted += addend
            signatures[nonempty_rows, position] = np.minimum.reduceat(permuted, starts)
        return signatures

    def shingles(self, texts: pa.Array) -> pa.Array:
        return shingle_sets(texts, self.shingle_words).to_lists()

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return a compact signature for each text, with two bytes per MinHash value."""
        signatures = self.signatures(shingle_sets(texts, self.shingle_words))
        return Ragged.of_matrix(mix64(signatures).astype("<u2")).to_binaries()

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text with its shingle set's ``size`` and ``digest``, and LSH band hashes as ``keys``."""
        sets = shingle_sets(texts, self.shingle_words)
        bands = (
            mix64(self.signatures(sets))
            .reshape(len(sets), *self.band_shape)
            .sum(axis=2)
        )
        fields = {
            "size": sets.sizes,
            "digest": set_digests(sets),
            "keys": Ragged.of_matrix(bands).to_binaries(),
        }
        return pa.record_batch(fields).to_struct_array()
