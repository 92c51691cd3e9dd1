"""Segment index for edit-distance matching. Keys include part of the next segment, so unrelated lines rarely collide.

Given two lines within ``k`` edits, split the shorter into ``k + 1`` segments. The last segment ``i`` that is preceded
by ``i`` edits is unchanged, and the next segment has at most one edit (Qin and Xiao, "Pigeonring", 2018). The longer
line therefore contains that segment, followed either immediately by the first half of the next segment or by its
second half shifted by at most one position. Each spare segment adds another match: the last with one fewer prior edit.

Lines in a length class are split at the same positions. At one byte per character they form a matrix, and a zone of
adjacent segments needs only a strip of its columns. Byte or hash collisions only add candidate pairs to verify.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.kernels.arrays import (
    GOLDEN_RATIO,
    KeyTable,
    Ragged,
    is_run_start,
    distinct,
    concat_ranges,
)
from shelfcast.llm.kernels.edits import EditThreshold, to_padded_bytes

# An index entry packs the segment hash into its high bits, followed by this many bits for each half of the next segment.
HALF_BITS = 18
SEGMENT_BITS = 64 - 2 * HALF_BITS

# Approximate segment length when spare segments are enabled, as a fraction of the characters per allowed edit.
SHORT_SEGMENT_SHARE = 0.75

# Sentinel for a slot with multiple entries. It cannot collide with a segment tag because those are always odd.
_SHARED = 2


def byte_matrix(lines: Ragged, width: int) -> np.ndarray:
    """Return a zero-padded matrix with one byte for each of the first ``width`` characters of each line."""
    matrix = sliding_window_view(to_padded_bytes(lines.values, width), width)[
        lines.starts
    ]
    masks = sliding_window_view(np.repeat(np.array([255, 0], np.uint8), width), width)
    matrix &= masks[np.maximum(width - lines.sizes, 0)]
    return matrix


class Zone(NamedTuple):
    """A range of ``segments``, each ``step`` characters long, in a length class that allows up to ``edits`` edits.

    Each line has ``spare`` extra segments, so matching lines share keys at more than ``spare`` positions.
    """

    segments: range
    step: int
    edits: int
    spare: int = 0

    @property
    def columns(self) -> slice:
        """The column slice covering the segments at every possible shift, plus lookahead."""
        first, last = self._reach()
        return slice(int(first[0]), int(last[-1]) + self._far + 9)

    def entries(
        self, strips: np.ndarray, max_edits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and index entries for the lines' segments, skipping lines whose ``max_edits`` is -1.

        Keep at most two copies of an entry, which is enough to mark it as shared. Its other owners find it by lookup.
        """
        words = _sliding_uint64(strips)
        start = self.segments.start * self.step - self.columns.start
        prefixes, suffixes, first_halves, second_halves = (
            words[:, start + offset :: self.step][:, : len(self.segments)].ravel()
            for offset in (0, self._tail, self.step, self._far)
        )
        entries = (
            self._hashes(prefixes, suffixes) << HALF_BITS
            | self._half_hashes(first_halves)
        ) << HALF_BITS
        owned = concat_ranges(
            np.arange(len(max_edits)) * len(self.segments), self._n_owned(max_edits)
        )
        entries = (entries | self._half_hashes(second_halves))[owned]
        order = np.argsort(entries)
        is_first = is_run_start(entries[order])
        redundant = order[~(is_first | np.roll(is_first, 1))]
        return np.delete(owned, redundant) // len(self.segments), np.delete(
            entries, redundant
        )

    def probes(self, strips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions to which the allowed edits can shift a segment, and each line's hashes at them."""
        first, last = self._reach()
        first[1:] = np.maximum(first[1:], last[:-1] + 1)
        words = _sliding_uint64(strips)
        positions = concat_ranges(first - self.columns.start, last - first + 1)
        prefixes, suffixes = (
            words[:, positions[0] + offset : positions[-1] + offset + 1]
            for offset in (0, self._tail)
        )
        hashes = self._hashes(prefixes, suffixes)
        return positions, (
            hashes
            if hashes.shape[1] == len(positions)
            else hashes.take(positions - positions[0], axis=1)
        )

    def look_up(
        self, strips: np.ndarray, max_edits: np.ndarray, index: SegmentIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that contain indexed keys and those keys' first owners, once per matching position."""
        positions, hashes = self.probes(strips)
        is_candidate = index.may_have(hashes)
        start = self.segments.start * self.step - self.columns.start
        # Skip lookups for segments that belong only to the probing line.
        own_probes = np.searchsorted(
            positions, start + self.step * np.arange(len(self.segments))
        )
        not_owned = np.arange(len(self.segments)) >= self._n_owned(max_edits)[:, None]
        is_candidate[:, own_probes] &= not_owned | index.may_have_several(
            hashes[:, own_probes]
        )
        candidates = np.flatnonzero(is_candidate)
        rows = candidates // len(positions)
        flat_indices = (
            rows * strips.shape[1] + positions[candidates - rows * len(positions)]
        )
        words = _sliding_uint64(strips.reshape(1, -1))[0]
        offsets = self.step, self._far - 1, self._far, self._far + 1
        half_hashes = [
            self._half_hashes(words[offset:][flat_indices]) for offset in offsets
        ]
        hits, owners = index.owners_by_place(hashes.take(candidates), half_hashes)
        return rows[hits], owners

    def look_up_own(
        self, strips: np.ndarray, max_edits: np.ndarray, index: SegmentIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``look_up``, but only for the keys of the lines' own segments."""
        (rows, positions), words = self._own_places(max_edits), _sliding_uint64(strips)
        hashes = self._hashes(
            words[rows, positions], words[rows, positions + self._tail]
        )
        candidates = np.flatnonzero(index.may_have_several(hashes))
        rows, positions = rows[candidates], positions[candidates]
        half_hashes = [
            self._half_hashes(words[rows, positions + offset])
            for offset in (self.step, self._far)
        ]
        hits, owners = index.owners_by_place(hashes[candidates], half_hashes)
        return rows[hits], owners

    def _reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's first and last possible start position in a matching line of equal or greater length."""
        segments = np.arange(self.segments.start, self.segments.stop)
        edits_before = np.minimum(segments, self.edits)
        edits_after = self.edits + self.spare - segments
        return (
            segments * self.step
            - np.minimum(edits_before, edits_after).clip(max=self.edits // 2),
            segments * self.step + edits_before,
        )

    def _n_owned(self, max_edits: np.ndarray) -> np.ndarray:
        return np.clip(
            max_edits + 1 + self.spare - self.segments.start, 0, len(self.segments)
        ) * (max_edits >= 0)

    def _own_places(self, max_edits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self._n_owned(max_edits)
        positions = (
            concat_ranges(self.segments.start, counts) * self.step - self.columns.start
        )
        return np.repeat(np.arange(len(max_edits)), counts), positions

    @property
    def _tail(self) -> int:
        return max(self.step - 8, 0)

    @property
    def _far(self) -> int:
        return 2 * self.step - self.step // 2

    def _hashes(self, prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        hashes = _hash_prefix_bytes(prefixes, self.step)
        if self._tail:
            hashes += suffixes
        hashes *= GOLDEN_RATIO
        hashes >>= np.uint64(64 - SEGMENT_BITS)
        return hashes.view(np.int64)

    def _half_hashes(self, words: np.ndarray) -> np.ndarray:
        return _leading_bits(_hash_prefix_bytes(words, self.step // 2), HALF_BITS)


def build_zones(
    length_class: int,
    threshold: EditThreshold,
    max_segments: int,
    with_spare: bool = False,
) -> list[Zone]:
    """Build the zones for a length class. Zone width grows with the maximum shift to bound the strips' overlap ratio."""
    min_length, length_stop = threshold.floors()[
        length_class : length_class + 2
    ].tolist()
    min_edits, max_edits = threshold.edits(
        np.array([min_length, length_stop - 1])
    ).tolist()
    n_spare = (
        max(int(min_edits / SHORT_SEGMENT_SHARE) - min_edits - 1, 0)
        if with_spare
        else 0
    )
    zone_size = max(
        min((min_edits + n_spare) // 5 + 1, max_segments),
        (max_edits + n_spare) // 64 + 1,
    )
    segments = range(max_edits + 1 + n_spare if max_edits else 0)
    step = min_length // (min_edits + 1 + n_spare)
    return [
        Zone(segments[start : start + zone_size], step, max_edits, n_spare)
        for start in segments[::zone_size]
    ]


class SegmentIndex:
    """Maps each key to its first (lowest) owner. An entry yields two keys: its segment plus either half of the next."""

    def __init__(self, entries: np.ndarray, owners: np.ndarray):
        first_half_keys = _leading_bits(
            entries.view(np.uint64), SEGMENT_BITS + HALF_BITS
        )
        keys = np.concatenate(
            [
                first_half_keys,
                first_half_keys
                ^ ((first_half_keys ^ entries) & ((1 << HALF_BITS) - 1)),
            ]
        )
        self._keys = KeyTable(keys)
        self._owners = np.tile(owners, 2)
        np.minimum.at(
            self._owners, self._keys.standing_in, self._owners[self._keys.repeats]
        )
        # A prefilter rejects most segments before key lookup. Each slot is empty, a single entry's tag, or _SHARED.
        self._n_bits = min((4 * len(entries)).bit_length(), SEGMENT_BITS)
        self._tags = np.zeros(1 << self._n_bits, np.uint8)
        segment_hashes = np.sort((first_half_keys >> HALF_BITS).astype(np.int32))
        slots = self._slots(segment_hashes)
        self._tags[slots] = _tags(segment_hashes)
        self._tags[slots[~is_run_start(slots)]] = _SHARED

    def may_have(self, segment_hashes: np.ndarray) -> np.ndarray:
        tags = self._tags.take(self._slots(segment_hashes))
        return (tags == _tags(segment_hashes)) | (tags == _SHARED)

    def may_have_several(self, segment_hashes: np.ndarray) -> np.ndarray:
        return self._tags.take(self._slots(segment_hashes)) == _SHARED

    def owners_by_place(
        self, segment_hashes: np.ndarray, half_hashes: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each segment with each of its half hashes and return the distinct (input index, first owner) pairs."""
        hits, key_indices = self._keys.find(
            (segment_hashes << HALF_BITS | np.array(half_hashes)).ravel()
        )
        hits = hits % max(len(segment_hashes), 1)
        owners = self._owners[key_indices]
        order = np.argsort(hits)
        hits, owners, is_first = hits[order], owners[order], np.ones(len(hits), bool)
        for lag in range(1, len(half_hashes)):
            is_first[lag:] &= (hits[lag:] != hits[:-lag]) | (
                owners[lag:] != owners[:-lag]
            )
        return hits[is_first], owners[is_first]

    def _slots(self, segment_hashes: np.ndarray) -> np.ndarray:
        return segment_hashes >> (SEGMENT_BITS - self._n_bits)


def assign_entry_shards(entries: np.ndarray, n_shards: int) -> np.ndarray:
    return _leading_bits(entries.view(np.uint64), SEGMENT_BITS) % n_shards


def assign_strip_shards(
    zone: Zone, strips: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, shard) pairs that route each strip to every index shard it probes."""
    if n_shards == 1:
        return np.arange(len(strips)), np.zeros(len(strips), np.int64)
    shards = zone.probes(strips)[1] % n_shards
    return np.divmod(
        distinct((np.arange(len(strips))[:, None] * n_shards + shards).ravel()),
        n_shards,
    )


def _tags(segment_hashes: np.ndarray) -> np.ndarray:
    return segment_hashes.astype(np.uint8) | 1


def _sliding_uint64(strips: np.ndarray) -> np.ndarray:
    """View each sliding window of eight bytes as a little-endian uint64."""
    n_rows, width = strips.shape
    return np.ndarray(
        (n_rows, max(width - 7, 0)),
        "<u8",
        np.ascontiguousarray(strips),
        strides=(width, 1),
    )


def _hash_prefix_bytes(words: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return a multiplicative hash of the first ``n_bytes`` bytes of each 64-bit word."""
    return words * np.uint64((int(GOLDEN_RATIO) << 8 * max(8 - n_bytes, 0)) % 2**64)


def _leading_bits(words: np.ndarray, n_bits: int) -> np.ndarray:
    return (words >> np.uint64(64 - n_bits)).view(np.int64)
