"""Tests for transducer-based encoding against SentencePiece, and for decoding. The small models are synthetic."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.piece_models import BPE, BYTE, CONTROL, NORMAL, UNIGRAM, UNKNOWN
from shelfcast.llm.pieces import UNKNOWN_TEXT, PieceCodec
from shelfcast.llm.queries import (
    PIECE_MODEL_FILE,
    document_pieces,
    piece_codec,
    read_documents,
)
from shelfcast.session import create_small_dataframe
from tests.llm.support import make_documents_df, random_text, add_conflicting_columns


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))
    )


def write_model_file(
    path,
    model_type,
    add_dummy_prefix=True,
    remove_extra_whitespaces=False,
    byte_fallback=True,
):
    """Write a SentencePiece model with random pieces over a three-letter alphabet. BPE models have many tied scores."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, bytes):
            return (
                encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
        return encode_varint(8 * field_number) + encode_varint(value)

    rng = random.Random(0)
    vocab = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    vocab |= {*"▁abc", "▁▁"}
    scores = {
        text: float(-rng.randint(1, 9)) if model_type == BPE else -rng.uniform(1, 9)
        for text in sorted(vocab)
    }
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        *((f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256)),
    ]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    model = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + encode_field(2, score)
            + encode_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    model += encode_field(
        2, encode_field(3, model_type) + encode_field(35, byte_fallback)
    )
    path.write_bytes(
        model
        + encode_field(
            3,
            encode_field(3, add_dummy_prefix)
            + encode_field(4, remove_extra_whitespaces),
        )
    )
    return path


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\tthe▁=é0梦😀"), min_size=1, max_size=20))
def test_encoding_matches_sentencepiece_and_round_trips(library, texts):
    ids = piece_codec().ids_of(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert piece_codec().texts_of(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize(
    "adds_prefix, squeezes_spaces",
    [(True, True), (True, False), (False, True), (False, False)],
)
@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_matches_sentencepiece_across_model_configs(
    tmp_path, model_type, adds_prefix, squeezes_spaces
):
    path = write_model_file(
        tmp_path / "model", model_type, adds_prefix, squeezes_spaces
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbbccc  é", k=rng.randint(0, 25))) for _ in range(500)
    ]
    reference = SentencePieceProcessor(model_file=str(path))
    actual_ids = PieceCodec.read(path).ids_of(pa.array(texts)).to_pylist()
    # Permutations of the same pieces have equal unigram scores, so floating-point rounding breaks the tie.
    normalise = list if model_type == BPE else sorted
    assert list(map(normalise, actual_ids)) == list(
        map(normalise, reference.encode(texts))
    )
    assert [reference.decode(ids) for ids in actual_ids] == [
        reference.decode(ids) for ids in reference.encode(texts)
    ]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceCodec.read(write_model_file(tmp_path / "model", BPE, byte_fallback=False))


def test_matches_sentencepiece_on_sample_documents(spark, data_root, library):
    texts = dict(
        read_documents(spark, f"{data_root}/sf0.001").select("doc_id", "text").collect()
    )
    rows = document_pieces(spark, f"{data_root}/sf0.001").collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_handles_edge_case_rows(spark, library):
    texts = [
        "",
        " ",
        "a▁b",
        "<s> <0x41>",
        "\0",
        "a" * 20_000,
        " " * 3000 + "x",
        random_text(400_000, "long"),
        "hi",
        "hi",
    ]
    encoded_df = piece_codec().encode(
        add_conflicting_columns(
            make_documents_df(spark, [*texts, (None, None)]), "token_ids", "n_tokens"
        )
    )
    *rows, null_row = piece_codec().decode(encoded_df).collect()
    assert [row.token_ids for row in rows] == library.encode(texts)
    assert [row.text for row in rows] == [text.replace("▁", " ") for text in texts]
    assert [row.round_trips for row in rows] == ["▁" not in text for text in texts]
    assert (
        null_row.text,
        null_row.token_ids,
        null_row.n_tokens,
        null_row.round_trips,
        null_row.salt,
    ) == (None, None, None, None, "mine")
    assert (
        piece_codec()
        .decode(piece_codec().encode(make_documents_df(spark, [])))
        .isEmpty()
    )


def test_decodes_control_and_invalid_token_ids(spark, library):
    id_sequences = [[1, *library.encode("so"), 2], [None], [-1], [10**6], [3 + 0xFF]]
    decoded_df = piece_codec().decode(
        create_small_dataframe(spark, zip(id_sequences), "token_ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == [
        "so",
        *[UNKNOWN_TEXT[1:]] * 3,
        "�",
    ]
