"""Encode the characters, words and shingles of a batch of texts as numeric arrays. Nulls are treated as empty strings."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.arrays import (
    GOLDEN_RATIO,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
)

# Kernels use tens of bytes of memory per input byte, so text is processed in chunks of this size.
CHUNK_BYTES = 1 << 18
# Larger chunk size for kernels that benefit from combining values shared across texts.
LARGE_CHUNK_BYTES = 1 << 21


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def code_points(texts: pa.Array) -> Ragged:
    decoded = Ragged.of_bytes(texts).values.tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Ragged(
        sizes_to_offsets(lengths), np.frombuffer(decoded.encode("utf-32-le"), np.uint32)
    )


def character_bytes(texts: pa.Array) -> Ragged:
    """Return the last UTF-8 byte of each character, which is sufficient for filters that tolerate collisions."""
    encoded = Ragged.of_bytes(texts).values
    is_last_byte = np.roll(encoded & 0xC0 != 0x80, -1)
    return Ragged(
        sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy()),
        encoded[is_last_byte],
    )


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each span of symbols by summing its eight-byte blocks, each mixed with its position."""
    starts = starts * symbols.itemsize
    lengths = lengths * symbols.itemsize
    data = np.append(symbols.view(np.uint8), np.zeros(8, np.uint8))
    block_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n_blocks = (lengths + 7) >> 3
    offsets = sizes_to_offsets(n_blocks)
    positions = concat_ranges(0, n_blocks)
    blocks = block_view[np.repeat(starts, n_blocks) + 8 * positions]
    partial = np.flatnonzero(lengths & 7)
    blocks[offsets[partial + 1] - 1] <<= (64 - 8 * (lengths[partial] & 7)).astype(
        np.uint64
    )
    position_keys = mix64(np.arange(n_blocks.max(initial=0)), seed)
    return mix64(
        Ragged(offsets, mix64(blocks.view(np.int64) ^ position_keys[positions])).sums()
        + lengths
    )


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a space to both ends of each text so that words cannot span text boundaries."""
    return pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )


def word_spans(word_mask: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and length of each run of true values. Every row must begin and end with a false value."""
    boundaries = np.flatnonzero(word_mask.values[1:] != word_mask.values[:-1]) + 1
    starts = boundaries[::2].copy()
    return (
        Ragged(np.searchsorted(starts, word_mask.offsets), starts),
        boundaries[1::2] - starts,
    )


def letter_code_points(texts: pa.Array) -> Ragged:
    """Pad the texts and return lowercase code points for letters and combining marks, and 0 for everything else."""
    codes = code_points(pad_with_spaces(texts))
    counts = np.bincount(codes.values)
    lowercase_table = np.zeros(len(counts), np.uint32)
    for code in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code))[0] in "LM":
            lowercase_table[code] = ord(chr(code).lower()[0])
    return codes.holding(lowercase_table[codes.values])


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct hashes of each text's shingles of ``width`` words.

    Shorter texts produce a single shingle, or none if they have no words. Words are split on ASCII whitespace,
    and only ASCII letters are lowercased.
    """
    text = Ragged.of_bytes(pc.ascii_lower(pad_with_spaces(texts)))
    words, lengths = word_spans(
        text.holding((text.values != 32) & ((text.values < 9) | (text.values > 13)))
    )
    # Zero-pad short texts to one full shingle.
    offsets = sizes_to_offsets(np.maximum(words.sizes, width))
    word_hashes = np.zeros(offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(offsets[:-1], words.sizes)] = span_hashes(
        text.values, words.values, lengths
    ).view(np.uint64)
    window_hashes = word_hashes[:-width].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO
        window_hashes += word_hashes[shift : shift - width]
    shingles = Ragged(offsets, mix64(window_hashes)).heads(
        np.maximum(words.sizes - width + 1, words.sizes > 0)
    )
    return shingles.counted()[0]


def set_digests(sets: Ragged) -> pa.Array:
    """Return an order-independent 16-byte digest of each set of hashes."""
    halves = np.column_stack(
        [sets.holding(mix64(sets.values, seed)).sums() for seed in (1, 2)]
    )
    return Ragged.of_matrix(halves).to_binaries()
