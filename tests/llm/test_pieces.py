"""Test that token IDs match the SentencePiece library and decode back to the original text."""

import os
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from starcart.llm import pieces, queries
from starcart.llm.piece_model import NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from tests.llm.support import make_df, collect_sorted, read_parquet_rows, make_texts_df

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def make_model_file(model_type, scored_pieces, squeeze_spaces=True, kind=NORMAL):
    """Serialize a minimal SentencePiece model protobuf without byte-fallback pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, UNKNOWN),
        *((piece, score, kind) for piece, score in scored_pieces),
    ]
    serialized_pieces = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in entries
    )
    settings = encode_field(2, bytes([24, model_type])) + encode_field(
        3, bytes([32, squeeze_spaces])
    )
    return b"".join(encode_field(1, piece) for piece in serialized_pieces) + settings


def test_corpus_token_ids_match_sentencepiece(spark, corpus_dir, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(corpus_dir, "documents")
    }
    rows = queries.piece_ids(spark, corpus_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == dict(
        zip(texts, library.encode(list(texts.values())))
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_randomly_concatenated_pieces_match_sentencepiece(piece_model, library):
    rng = random.Random(8)
    edge_cases = [
        " " * 19,
        "  ",
        "\n",
        "\r",
        "\t",
        "\0",
        "▁",
        "🧪",
        "é",
        "é",
        "<s>",
        "<0x41>",
        "=" * 23,
        "aaaaa",
        "....",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([edge_cases, piece_model.pieces])) for _ in range(6)
        )
        for _ in range(8_000)
    ]
    texts += [*piece_model.pieces, *(" " * count for count in range(70))]
    token_ids = pieces.PieceEncoder(piece_model).encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert pieces.PieceDecoder(piece_model).decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(6))
def test_random_vocabularies_with_tied_scores_match_sentencepiece(model_type, seed):
    rng = random.Random(seed)
    vocabulary = sorted(
        {
            *"ab▁",
            *("".join(rng.choices("aab▁", k=rng.randint(2, 5))) for _ in range(80)),
        }
    )
    model_proto = make_model_file(
        model_type,
        [(piece, -rng.randint(1, 6)) for piece in vocabulary],
        squeeze_spaces=seed % 2,
    )
    texts = [
        "".join(rng.choices("aaaaabbb  ñ", k=rng.randrange(25))) for _ in range(500)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert (
        pieces.PieceEncoder(PieceModel.parse(model_proto))
        .encode(pa.array(texts))
        .to_pylist()
        == expected
    )


def test_edge_case_texts_round_trip(spark, piece_model, library):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "</s> 🧪\0\n",
        "a" * 3_000,
        "long text " * 200_000,
    ]
    documents_df = make_texts_df(spark, texts).withColumn("n_tokens", F.lit("clash"))
    rows = collect_sorted(
        pieces.decode(pieces.encode(documents_df, piece_model), piece_model)
    )
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert [row.token_ids for row in rows[:-1]] == library.encode(
        [text or "" for text in texts[:-1]]
    )
    assert pieces.encode(documents_df.limit(0), piece_model).isEmpty()
    assert pieces.PieceEncoder(piece_model).encode(pa.array([""])).to_pylist() == [[]]


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model, library):
    hello_ids = library.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**10],
        [library.piece_to_id("<0xFF>")],
    ]
    rows = collect_sorted(
        pieces.decode(
            make_df(spark, enumerate(id_lists), "doc_id long, token_ids array<long>"),
            piece_model,
        )
    )
    assert [row.text for row in rows] == [
        "",
        "",
        "Hello",
        "Hello" + 3 * pieces.UNKNOWN_TEXT,
        "�",
    ]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(make_model_file(BPE, [("<tag>", 0)], kind=USER_DEFINED))
