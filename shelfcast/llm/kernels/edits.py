"""Candidate filtering and verification for a partition-based edit distance join (Li et al., "Pass-Join", 2011)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.kernels.arrays import (
    GOLDEN_RATIO,
    Ragged,
    is_run_start,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
)

# Lower bound of each length class, in units of ``chars_per_edit``. Bounds grow by about 25% per class.
LENGTH_CLASS_LOWER_BOUNDS = np.array(
    list(accumulate(range(100), lambda bound, _: bound + bound // 4 + 1, initial=0))
)
# Approximate number of diagonals processed per verification batch.
DIAGONALS_PER_BATCH = 1 << 17
# Sketches set one bit per character n-gram of this size. A single edit changes at most this many n-grams.
NGRAM_SIZE = 4
# Size of a sketch's character histogram, in 64-bit words of four counters each.
HISTOGRAM_WORDS = 8
# Maximum number of characters compared along a diagonal in one verification step.
MAX_STRIDE = 1 << 10

_POPCOUNT_TABLE = (
    np.unpackbits(np.arange(1 << 16, dtype=np.uint16).view(np.uint8))
    .reshape(-1, 16)
    .sum(axis=1, dtype=np.uint8)
)


@dataclass(frozen=True)
class EditThreshold:
    """Allows one edit per ``chars_per_edit`` characters of the shorter line, capped at ``max_edits`` if set."""

    max_edits: int | None = None
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if (self.max_edits or 0) < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "max_edits must not be negative, and chars_per_edit must be at least 2"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        edits = lengths // self.chars_per_edit
        return edits if self.max_edits is None else np.minimum(edits, self.max_edits)

    def floors(self) -> np.ndarray:
        """Return the minimum line length of each length class."""
        return LENGTH_CLASS_LOWER_BOUNDS * self.chars_per_edit

    def classes(self, lengths: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.floors(), lengths, side="right") - 1


def segment_keys(
    lines: Ragged,
    threshold: EditThreshold,
    class_range: slice = slice(0, len(LENGTH_CLASS_LOWER_BOUNDS)),
) -> tuple[Ragged, np.ndarray]:
    """Return each line's probe keys for the length classes in ``class_range``, and a mask marking its index keys.

    A line that allows ``k`` edits is indexed under ``k + 1`` segments, at least one of which must appear unchanged
    in any match. Lines in the same length class share segment boundaries. Each line probes for candidates no longer
    than itself, and probes segment ``i`` only at shifts reachable with ``i`` edits before it and ``k - i`` after it.

    A key hashes the length class, a bucket of adjacent segments, and the segment's characters. Buckets widen with
    the shift range and each position is probed once per bucket, so the key count is linear in the line length
    rather than quadratic.
    """
    lengths, bounds = lines.sizes, threshold.floors()
    line_class = threshold.classes(lengths)
    min_class = np.maximum(
        threshold.classes(lengths - threshold.edits(lengths)), max(class_range.start, 1)
    )
    n_classes = np.maximum(
        np.minimum(line_class + 1, class_range.stop) - min_class, 0
    ) * (threshold.edits(lengths) > 0)
    rows = np.repeat(np.arange(len(lines)), n_classes)
    classes = concat_ranges(min_class, n_classes)
    max_length = np.minimum(lengths[rows], bounds[classes + 1] - 1)
    edits = threshold.edits(max_length)
    min_edits = threshold.edits(bounds[classes])
    probes = (
        rows,
        classes,
        edits,
        bounds[classes] // (min_edits + 1),
        min_edits // 4 + 1,
        lengths[rows] - max_length,
    )
    segment = concat_ranges(0, edits + 1)
    rows, classes, edits, segment_size, bucket_size, min_gap = np.repeat(
        probes, edits + 1, axis=1
    )

    edits_after = edits - segment
    max_gap = np.minimum(lengths[rows] - bounds[classes], edits)
    segment_start = segment * segment_size
    bucket_keys = mix64(classes << 32 | segment // bucket_size)
    first = segment_start + np.maximum(-segment, min_gap - edits_after)
    last = np.minimum(
        segment_start + np.minimum(segment, max_gap + edits_after),
        lengths[rows] - segment_size,
    )
    first = np.where(
        is_run_start(rows, bucket_keys), first, np.maximum(first, np.roll(last, 1) + 1)
    )
    counts = np.maximum(last - first + 1, 0) * (min_gap <= edits)
    offsets = sizes_to_offsets(counts)
    is_index_key = np.zeros(offsets[-1], bool)
    is_index_key[
        (offsets[:-1] + segment_start - first)[classes == line_class[rows]]
    ] = True
    keys = _sliding_hashes(
        lines.values, lines.starts[rows] + first, counts, segment_size, bucket_keys
    )
    return (
        Ragged(offsets[np.searchsorted(rows, np.arange(len(lines) + 1))], keys),
        is_index_key,
    )


def _sliding_hashes(
    codes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    salts: np.ndarray,
) -> np.ndarray:
    """Return salted hashes of ``counts`` sliding windows of ``sizes`` characters from each start, with stride 1.

    Only a window's first and last eight characters are hashed, one byte each. A collision only adds a pair to verify.
    """
    words = np.ndarray(len(codes) + 1, "<u8", to_padded_bytes(codes, 8), strides=(1,))
    positions = concat_ranges(starts, counts)
    unused_bits = np.repeat((64 - 8 * np.minimum(sizes, 8)).astype(np.uint8), counts)
    prefixes = words[positions] << unused_bits
    suffixes = (
        words[positions + np.repeat(np.maximum(sizes - 8, 0), counts)] << unused_bits
    )
    return mix64(
        mix64(prefixes)
        + (suffixes * GOLDEN_RATIO).view(np.int64)
        + np.repeat(salts, counts)
    )


def build_sketches(lines: Ragged) -> Ragged:
    """Build each line's sketch as 64-bit words: a bitset of n-gram hashes, then a histogram of hashed characters.

    The histogram distinguishes highly repetitive lines, which have too few distinct n-grams.
    """
    n_words = _bitset_word_counts(lines.sizes)
    ngrams = _ngram_hashes(lines)
    offsets = sizes_to_offsets(n_words + HISTOGRAM_WORDS)
    slots = np.repeat(64 * offsets[:-1], ngrams.sizes)
    slots += ngrams.values & np.repeat(
        (64 * n_words - 1).astype(np.uint32), ngrams.sizes
    )
    bits = np.zeros(64 * offsets[-1], bool)
    bits[slots] = True
    n_bins = 4 * HISTOGRAM_WORDS
    slots = np.repeat(n_bins * np.arange(len(lines)), lines.sizes)
    slots += lines.values & (n_bins - 1)
    words = np.packbits(bits).view(np.uint64)
    counts = np.bincount(slots, minlength=n_bins * len(lines))
    positions = (offsets[:-1] + n_words)[:, None] + np.arange(HISTOGRAM_WORDS)
    words[positions.ravel()] = counts.clip(max=0xFFFF).astype(np.uint16).view(np.uint64)
    return Ragged(offsets, words)


def _bitset_word_counts(lengths: np.ndarray) -> np.ndarray:
    """Return n-gram bitset sizes in words. Each is a power of two, so it can be folded to a shorter line's width."""
    return 1 << np.frexp(3 * lengths // 128)[1].astype(np.int64)


def _ngram_hashes(lines: Ragged) -> Ragged:
    """Hash every n-gram of ``NGRAM_SIZE`` characters in each line, using one byte per character."""
    char_bytes = to_padded_bytes(lines.values, NGRAM_SIZE)
    is_complete = np.ones(len(lines.values), bool)
    n_partial = np.minimum(lines.sizes, NGRAM_SIZE - 1)
    is_complete[concat_ranges(lines.offsets[1:] - n_partial, n_partial)] = False
    hashes = np.ndarray(len(is_complete), f"<u{NGRAM_SIZE}", char_bytes, strides=(1,))[
        is_complete
    ]
    for _ in range(2):
        hashes *= np.uint32(int(GOLDEN_RATIO) >> 32)
        hashes ^= hashes >> 16
    return Ragged(sizes_to_offsets(lines.sizes - n_partial), hashes)


def to_padded_bytes(codes: np.ndarray, n_zeros: int) -> np.ndarray:
    """Reduce each character to one byte and append ``n_zeros`` zero bytes."""
    char_bytes = (
        codes if codes.itemsize == 1 else (codes ^ (codes >> 8)).astype(np.uint8)
    )
    return np.append(char_bytes, np.zeros(n_zeros, np.uint8))


def may_match_in_group(
    sketches: Ragged, lengths: Ragged, threshold: EditThreshold
) -> np.ndarray:
    """Return a mask of the lines whose sketch has a candidate match in their group (one row of ``lengths``).

    A pair is pruned only if its histograms or bitsets differ by more than the allowed edits could account for.
    Bitsets are folded to the width of the pair's shorter line, so a short line does not weaken the filter for the
    whole group.
    """
    order = np.lexsort((lengths.values, lengths.owners()))
    has_candidate = np.zeros(len(sketches), bool)
    sizes = lengths.values[order]
    groups = lengths.owners() << 32
    max_width = _bitset_word_counts(sizes)
    min_width = _bitset_word_counts(sizes - threshold.edits(sizes))
    histograms = sketches.values[
        sketches.offsets[1:, None] - HISTOGRAM_WORDS + np.arange(HISTOGRAM_WORDS)
    ].view(np.uint16)
    for width in np.unique(max_width):
        indices = np.flatnonzero((min_width <= width) & (width <= max_width))
        rows = order[indices]
        max_missing = NGRAM_SIZE * threshold.edits(sizes[indices])
        # Compare each line with the preceding lines that have this bitset width and pass the length filter.
        has_width = max_width[indices] == width
        targets = np.flatnonzero(has_width)
        stops = sizes_to_offsets(has_width)[:-1]
        upper_bounds = (groups[indices] + sizes[indices] + max_missing // NGRAM_SIZE)[
            targets
        ]
        counts = stops - np.searchsorted(upper_bounds, groups[indices] + sizes[indices])
        windows = sliding_window_view(sketches.values, width)
        folded = (
            windows[sketches.starts[rows]]
            | windows[sketches.offsets[rows + 1] - HISTOGRAM_WORDS - width]
        )
        n_bits = _count_bits(folded)
        # Compare adjacent lines first, which resolves most lines in a group of near-duplicates.
        for n_probes in (np.minimum(counts, 1), counts):
            for batch in slices_by_size(
                n_probes * (width + HISTOGRAM_WORDS), DIAGONALS_PER_BATCH
            ):
                left = np.repeat(np.arange(batch.start, batch.stop), n_probes[batch])
                right = targets[
                    concat_ranges(stops[batch] - n_probes[batch], n_probes[batch])
                ]
                is_unresolved = ~(
                    has_candidate[rows[left]] & has_candidate[rows[right]]
                )
                left = left[is_unresolved]
                right = right[is_unresolved]
                left_hist = histograms[rows[left]]
                right_hist = histograms[rows[right]]
                is_similar = (
                    NGRAM_SIZE
                    * (left_hist - np.minimum(left_hist, right_hist)).sum(
                        axis=1, dtype=np.int64
                    )
                    <= max_missing[right]
                )
                left, right = left[is_similar], right[is_similar]
                n_missing = np.maximum(n_bits[left], n_bits[right]) - _count_bits(
                    folded[left] & folded[right]
                )
                is_candidate = n_missing <= max_missing[right]
                has_candidate[rows[left[is_candidate]]] = has_candidate[
                    rows[right[is_candidate]]
                ] = True
    return has_candidate


def _count_bits(words: np.ndarray) -> np.ndarray:
    counts = (
        np.bitwise_count(words)
        if hasattr(np, "bitwise_count")
        else _POPCOUNT_TABLE.take(words.view(np.uint16))
    )
    return counts.sum(axis=1, dtype=np.int64)


def within_threshold(
    lines: Ragged, longer: np.ndarray, shorter: np.ndarray, threshold: EditThreshold
) -> np.ndarray:
    """Return a mask of the line pairs whose Levenshtein distance is within the threshold.

    For each successive edit count, track the furthest reachable position on each diagonal of the distance matrix
    (Ukkonen, "Algorithms for Approximate String Matching", 1985). Similar pairs exit early, even with a high threshold.
    """
    max_edits = threshold.edits(lines.sizes[shorter])
    gaps = lines.sizes[longer] - lines.sizes[shorter]
    is_match = np.zeros(len(gaps), bool)
    candidates = np.flatnonzero(gaps <= max_edits)
    windows = sliding_window_view(
        np.append(lines.values, np.zeros(MAX_STRIDE, lines.values.dtype)), MAX_STRIDE
    )
    for batch in slices_by_size(max_edits[candidates] + 3, DIAGONALS_PER_BATCH):
        pairs, edits = candidates[batch], 0
        limit, gap, size = max_edits[pairs], gaps[pairs], lines.sizes[shorter[pairs]]
        # Only a band of diagonals can reach the final cell. Pad it with an unvisited sentinel diagonal on each side.
        min_diagonal = -((limit - gap) // 2) - 1
        widths = limit + 3
        diagonals, origin = (
            concat_ranges(min_diagonal, widths),
            sizes_to_offsets(widths)[:-1] - min_diagonal,
        )
        ends = np.repeat(size, widths) + np.minimum(
            np.repeat(gap, widths) - diagonals, 0
        )
        left_starts, right_starts = np.repeat(
            lines.starts[[shorter[pairs], longer[pairs]]], widths, axis=1
        )
        right_starts = right_starts + diagonals
        furthest = np.full(len(diagonals), -1)
        while len(pairs):
            first = np.maximum(-edits, gap - limit + edits)
            last = np.minimum(edits, gap + limit - edits)
            band = concat_ranges(origin + first, last - first + 1)
            pos = np.maximum(
                furthest[band - 1], np.maximum(furthest[band], furthest[1:][band]) + 1
            )
            end = ends[band]
            pos = np.minimum(pos, end)
            furthest[band] = pos + _common_prefix_lengths(
                windows, left_starts[band] + pos, right_starts[band] + pos, end - pos
            )
            is_match[pairs] = furthest[origin + gap] == size
            is_active, edits = ~is_match[pairs] & (limit > edits), edits + 1
            pairs, limit, gap, size, origin = (
                column[is_active] for column in (pairs, limit, gap, size, origin)
            )
    return is_match


def passes_segment_filter(
    lines: Ragged, left: np.ndarray, right: np.ndarray, threshold: EditThreshold
) -> np.ndarray:
    """Return a mask of the pairs where ``left`` is missing at most one segment of ``right`` per allowed edit.

    Segments do not overlap, so an edit changes at most one. A segment only matches near its original position. This
    distinguishes long lines in linear time, even when they share most of their n-grams.
    """
    max_edits = threshold.edits(np.minimum(lines.sizes[left], lines.sizes[right]))
    (unique_left, left), (unique_right, right) = (
        np.unique(rows, return_inverse=True) for rows in (left, right)
    )
    ngrams = _ngram_hashes(lines.take(unique_left))
    segments = _ngram_hashes(lines.take(unique_right))
    segment_pos = concat_ranges(0, segments.sizes)
    segments = segments.where(segment_pos % NGRAM_SIZE == 0)
    segment_pos = segment_pos[segment_pos % NGRAM_SIZE == 0]
    # Split each line into blocks wider than its shift range. Its hash table has a bit for each block near an n-gram.
    max_shift = threshold.edits(lines.sizes[unique_left])
    row_ids = ngrams.owners()
    block_bits, n_bits = np.frexp([2 * max_shift, ngrams.sizes])[1].astype(np.int64)
    offsets = sizes_to_offsets(4 << n_bits)
    masks = np.diff(offsets) - 1
    table = np.zeros(offsets[-1], np.uint8)
    ngram_pos = concat_ranges(0, ngrams.sizes)
    slots = offsets[row_ids] + (ngrams.values & masks[row_ids])
    first_bit, last_bit = (
        1 << ((ngram_pos + sign * max_shift[row_ids]) >> block_bits[row_ids] & 7)
        for sign in (-1, 1)
    )
    np.bitwise_or.at(table, slots, (first_bit | last_bit).astype(np.uint8))
    n_missing = segments.sizes[right]
    for batch in slices_by_size(segments.sizes[right], DIAGONALS_PER_BATCH):
        counts, rows = segments.sizes[right[batch]], left[batch]
        indices = concat_ranges(segments.starts[right[batch]], counts)
        start, mask, width = (
            np.repeat(column[rows], counts) for column in (offsets, masks, block_bits)
        )
        is_present = (
            table[start + (segments.values[indices] & mask)]
            >> (segment_pos[indices] >> width & 7)
            & 1
        )
        n_missing[batch] -= Ragged(sizes_to_offsets(counts), is_present).sums()
    return n_missing <= max_edits


def _common_prefix_lengths(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of start positions in ``windows``, capped at ``limits``."""
    codes = windows[:, 0]
    is_equal = (limits > 0) & (codes[left] == codes[right])
    lengths = is_equal.astype(np.int64)
    active = np.flatnonzero(is_equal)
    width = 8
    while len(active):
        n_matched = lengths[active]
        is_mismatch = (
            windows[left[active] + n_matched, :width]
            != windows[right[active] + n_matched, :width]
        )
        is_mismatch[:, -1] = True
        increments = is_mismatch.argmax(axis=1)
        lengths[active] = n_matched = n_matched + increments
        active = active[(increments == width - 1) & (n_matched < limits[active])]
        width = min(
            12 * width, 8 * DIAGONALS_PER_BATCH // (len(active) + 1) + 2, MAX_STRIDE
        )
    return np.minimum(lengths, limits)
