"""SentencePiece encoding and decoding. Token ids match those of the SentencePiece library for the same model."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col

from shelfcast.llm.frames import as_text
from shelfcast.llm.kernels.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    slices_by_size,
)
from shelfcast.llm.kernels.texts import (
    LARGE_CHUNK_BYTES,
    iter_chunk_slices,
    code_points,
)
from shelfcast.llm.kernels.transducer import (
    SPACE,
    PieceTrie,
    MergeGrammar,
    Normaliser,
    ShortestPathSearch,
)
from shelfcast.llm.piece_models import BYTE, CONTROL, NORMAL, UNKNOWN, Piece, PieceModel

# Approximate number of characters per lattice.
LATTICE_CHARACTERS = 1 << 16
# Decoded text of the unknown piece.
UNKNOWN_TEXT = " ⁇ "


class PieceCodec:
    """A tokeniser compiled to transducers (see ``kernels.transducer``). It ships with tasks and needs no shuffle."""

    def __init__(self, model: PieceModel):
        pieces = list(enumerate(model.pieces))
        vocab = {
            piece.text.replace("▁", " "): piece_id
            for piece_id, piece in pieces
            if piece.kind == NORMAL
        }
        scores = np.array([piece.score for piece in model.pieces])
        self.unknown = next(
            piece_id for piece_id, piece in pieces if piece.kind == UNKNOWN
        )
        self.normaliser = Normaliser(model.adds_prefix, model.squeezes_spaces)
        self.lexicon = PieceTrie(vocab)
        self.grammar = MergeGrammar(vocab, scores) if model.is_bpe else None
        self.weights = (
            np.where(self.grammar.reachable, 1.0, np.inf) if self.grammar else -scores
        )
        self.byte_ids = np.array(
            [piece_id for piece_id, piece in pieces if piece.kind == BYTE], np.int32
        )
        self.surfaces = pa.array(map(_decode_piece, model.pieces), pa.binary())
        self.byte_ids = self.byte_ids[
            pc.sort_indices(self.surfaces.take(self.byte_ids))
        ]
        self.prefix = b" " if model.adds_prefix else b""

    @classmethod
    def read(cls, path: str | Path) -> PieceCodec:
        """Load and compile a model from a file on the driver."""
        return cls(PieceModel.read(path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenise ``text`` without truncation or BOS/EOS, adding ``token_ids``, ``n_tokens`` and ``round_trips``.

        ``round_trips`` is true if the ids decode back to the text, which holds unless normalisation is lossy: it treats
        ``▁`` as a space, and some models collapse spaces. All three columns are null for null text, and empty text
        has no ids. Ties go to the leftmost merge (BPE) or to the path with the longest last piece (unigram).
        Rows are encoded independently, including duplicates, and empty input gives an empty result. Existing columns
        with the output names are overwritten.
        """
        encoded = arrow_udf(self._encode_batch, "ids array<int>, round_trips boolean")(
            as_text("text")
        )
        ids = col("token_ids.ids")
        return docs.withColumn("token_ids", encoded).withColumns(
            {
                "token_ids": ids,
                "n_tokens": array_size(ids),
                "round_trips": col("token_ids.round_trips"),
            }
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``text``, overwriting any existing column. A null list decodes to null.

        Control pieces are skipped, null and unknown ids decode to ``UNKNOWN_TEXT``, and invalid UTF-8 to U+FFFD.
        """
        return docs.withColumn(
            "text",
            arrow_udf(self.texts_of, "string")(col("token_ids").cast("array<bigint>")),
        )

    def ids_of(
        self, texts: pa.Array, search: ShortestPathSearch | None = None
    ) -> pa.Array:
        """Encode texts to token ids. Pieces never cross word boundaries, so each distinct word is encoded only once."""
        search = search or self._search()
        normalised = self.normaliser.transduce(
            code_points(pc.replace_substring(texts, "▁", " "))
        )
        is_word_start = normalised.values == SPACE
        is_word_start[1:] &= normalised.values[:-1] != SPACE
        is_word_start[normalised.starts[normalised.sizes > 0]] = True
        word_offsets = run_offsets(is_word_start)
        words = (
            Ragged(word_offsets, normalised.values).to_binaries().dictionary_encode()
        )
        unique_words = Ragged.of_bytes(words.dictionary, np.uint32)
        id_chunks = [
            self._word_ids(unique_words.take(rows), search)
            for rows in slices_by_size(unique_words.sizes, LATTICE_CHARACTERS)
        ]
        ids_by_word = Ragged.of_lists(
            pa.chunked_array(id_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        offsets = ids_by_word.offsets[np.searchsorted(word_offsets, normalised.offsets)]
        return Ragged(offsets, ids_by_word.values).to_lists(texts.is_null())

    def texts_of(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to texts."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self.surfaces)), self.unknown, ids)
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        raw_texts = pc.binary_join(
            Ragged(offsets, self.surfaces.take(ids)).to_lists(id_lists.is_null()), b""
        ).to_pylist()
        texts = [
            (
                None
                if raw is None
                else raw.removeprefix(self.prefix).decode(errors="replace")
            )
            for raw in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _search(self) -> ShortestPathSearch:
        return ShortestPathSearch(
            self.lexicon, self.weights, self.grammar, self.unknown
        )

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        search, batches = self._search(), []
        for rows in iter_chunk_slices(texts, LARGE_CHUNK_BYTES):
            ids = self.ids_of(texts[rows], search)
            batches.append(
                pa.record_batch(
                    {
                        "ids": ids,
                        "round_trips": pc.equal(self.texts_of(ids), texts[rows]),
                    }
                )
            )
        return pa.concat_batches(batches).to_struct_array()

    def _word_ids(self, words: Ragged, search: ShortestPathSearch) -> pa.Array:
        path = search.shortest_path(search.compose(words), len(words.values))
        token_counts = (path >= 0).astype(np.int64)
        unknown_positions = np.flatnonzero(path == self.unknown)
        # Byte fallback emits one token per UTF-8 byte. These are the first code points that need 1, 2, 3 and 4 bytes.
        token_counts[unknown_positions] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], words.values[unknown_positions], side="right"
        )
        ids = np.repeat(path, token_counts)
        offsets = sizes_to_offsets(token_counts)
        fallback_bytes = (
            words.values[unknown_positions].tobytes().decode("utf-32-le").encode()
        )
        ids[
            concat_ranges(offsets[unknown_positions], token_counts[unknown_positions])
        ] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return Ragged(offsets[words.offsets], ids).to_lists()


def _decode_piece(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}
        .get(piece.kind, piece.text.replace("▁", " "))
        .encode()
    )
