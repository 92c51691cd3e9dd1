"""Utilities for ragged arrays: variable-length rows stored in flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from os import SEEK_END
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer. Each seed gives a different permutation."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * int(GOLDEN_RATIO) % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def run_offsets(run_start_mask: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask), len(run_start_mask))


def find_sorted_positions(sorted_lookup: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_lookup``, or -1 if it is missing."""
    if not len(sorted_lookup):
        return np.full(len(values), -1)
    positions = np.searchsorted(sorted_lookup, values)
    return np.where(sorted_lookup.take(positions, mode="clip") == values, positions, -1)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, downcasting so NumPy can sort small values in linear time."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, offsets: np.ndarray, values: np.ndarray):
        self.offsets, self.values = offsets, values
        self.starts = offsets[:-1]
        self.sizes = offsets[1:] - offsets[:-1]

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Ragged:
        return cls(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> Ragged:
        return cls(
            sizes_to_offsets(np.array([len(row) for row in rows])), np.concatenate(rows)
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Build from an Arrow array of numeric lists. Nulls become empty rows."""
        return cls(
            sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
            lists.flatten().to_numpy(),
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> Ragged:
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset :][
            : len(strings) + 1
        ]
        values = np.frombuffer(strings.buffers()[2], np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls((offsets - offsets[0]) // values.itemsize, values)

    def to_lists(self, null_mask: pa.Array | None = None) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values, mask=null_mask
        )

    def to_binaries(self) -> pa.Array:
        """Return an Arrow binary array containing each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> Ragged:
        return Ragged(self.offsets, values)

    def take(self, rows: np.ndarray | slice) -> Ragged:
        sizes = self.sizes[rows]
        return Ragged(
            sizes_to_offsets(sizes),
            self.values[concat_ranges(self.starts[rows], sizes)],
        )

    def heads(self, limits: np.ndarray | int) -> Ragged:
        sizes = np.clip(limits, 0, self.sizes)
        return Ragged(
            sizes_to_offsets(sizes), self.values[concat_ranges(self.starts, sizes)]
        )

    def where(self, mask: np.ndarray) -> Ragged:
        indices = np.flatnonzero(mask)
        return Ragged(np.searchsorted(indices, self.offsets), self.values[indices])

    def sorted(self) -> Ragged:
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        return self.holding(values)

    def counted(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        sorted_rows = self.sorted()
        run_start_mask = is_run_start(sorted_rows.values)
        run_start_mask[self.starts[self.sizes > 0]] = True
        run_bounds = run_offsets(run_start_mask)
        return Ragged(
            np.searchsorted(run_bounds, self.offsets),
            sorted_rows.values[run_bounds[:-1]],
        ), np.diff(run_bounds)

    def sums(self) -> np.ndarray:
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(self.values, self.starts[is_nonempty])
        return totals


class KeyTable:
    """A multilevel hash table mapping 64-bit keys to their positions. Collisions overflow into a smaller table.

    Each distinct key is indexed once. ``repeats`` holds the positions of the remaining duplicates, and
    ``standing_in`` the corresponding indexed positions.
    """

    def __init__(self, keys: np.ndarray):
        self._keys, self._tables = keys, []
        pending = np.arange(len(keys), dtype=np.int32)
        duplicates = [pending[:0]]
        representatives = [pending[:0]]
        while len(pending):
            # Each slot stores its key's 1-based position, negated if a different key collided with it.
            table = np.zeros(2 << len(pending).bit_length(), np.int32)
            slots = self._slots(keys, len(self._tables), table)
            table[slots] = pending + 1
            stored_positions = table.take(slots) - 1
            collisions = np.flatnonzero(stored_positions != pending)
            is_duplicate = (
                self._keys.take(stored_positions[collisions]) == keys[collisions]
            )
            duplicates.append(pending[collisions[is_duplicate]])
            representatives.append(stored_positions[collisions[is_duplicate]])
            overflow = collisions[~is_duplicate]
            table[slots[overflow]] = -1 - stored_positions[overflow]
            self._tables.append(table)
            pending, keys = pending[overflow], keys[overflow]
        self.repeats = np.concatenate(duplicates)
        self.standing_in = np.concatenate(representatives)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` that are present, in arbitrary order, and their stored positions."""
        pending = np.arange(len(keys))
        hits, positions = [pending[:0]], [pending[:0]]
        for level, table in enumerate(self._tables):
            entries = table.take(self._slots(keys, level, table))
            occupied = np.flatnonzero(entries != 0)
            pending = pending[occupied]
            keys = keys[occupied]
            entries = entries[occupied]
            stored_positions = np.abs(entries) - 1
            is_hit = self._keys.take(stored_positions) == keys
            hits.append(pending[is_hit])
            positions.append(stored_positions[is_hit])
            overflow = np.flatnonzero(~is_hit & (entries < 0))
            pending, keys = pending[overflow], keys[overflow]
        return np.concatenate(hits), np.concatenate(positions)

    @staticmethod
    def _slots(keys: np.ndarray, level: int, table: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(
            pow(int(GOLDEN_RATIO), level + 1, 2**64)
        )
        hashes >>= np.uint64(65 - len(table).bit_length())
        return hashes.view(np.int64)


class SpooledRows(Sequence):
    """A sequence of int32 rows that are appended to a file and read back on demand."""

    def __init__(self, file: BinaryIO, rows: Iterable[np.ndarray] = ()):
        self._file, self._spans = file, []
        for row in rows:
            self.append(row)

    def append(self, row: np.ndarray) -> None:
        self._spans.append(
            (
                self._file.seek(0, SEEK_END),
                self._file.write(row.astype(np.int32).tobytes()),
            )
        )

    def __len__(self) -> int:
        return len(self._spans)

    def __getitem__(self, index: int) -> np.ndarray:
        start, n_bytes = self._spans[index]
        self._file.seek(start)
        return np.frombuffer(self._file.read(n_bytes), np.int32)
