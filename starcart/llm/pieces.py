"""Shuffle-free SentencePiece encoding and decoding of full texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.llm.batches import (
    to_list_array,
    pack,
    to_offsets,
    unpack_binary_array,
    with_arrow_columns,
)
from starcart.llm.piece_model import NORMAL, SPACE_MARK, PieceModel
from starcart.llm.viterbi import NO_PIECE, Viterbi

UNKNOWN_TEXT = " ⁇ "

# Each distinct word in a slice is segmented only once, so larger slices save work.
_SLICE_BYTES = 4 << 20


def encode(
    documents: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize `text_col` and add `token_ids` and `n_tokens`, overwriting any existing columns with those names.

    The ids match SentencePiece output without BOS/EOS tokens; a literal `<s>` is treated as plain text.
    Null or empty text yields no ids, and invalid UTF-8 is encoded as U+FFFD. With `verify`, a `round_trips`
    column indicates whether decoding reproduces the text exactly. The round trip can fail if the text contains
    the space marker U+2581 (read as a space), or if the model collapses spaces or has no byte fallback.
    """
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            *([pc.equal(decoder.decode(ids), texts)] if verify else []),
        ]

    text = F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    schema = "token_ids array<int>, n_tokens long" + ", round_trips boolean" * verify
    return with_arrow_columns(documents, [text], encode_batch, schema, _SLICE_BYTES)


def decode(df: DataFrame, model: PieceModel, ids_col: str = "token_ids") -> DataFrame:
    """Decode `ids_col` into a `text` column, overwriting any existing column with that name.

    A null list decodes to an empty string. Control ids are skipped, null and unknown ids decode to
    `UNKNOWN_TEXT`, and invalid UTF-8 byte sequences decode to U+FFFD.
    """
    decoder = PieceDecoder(model)
    ids = F.coalesce(F.col(ids_col).cast("array<long>"), F.array())
    return with_arrow_columns(
        df, [ids], lambda batch: [decoder.decode(batch)], "text string", _SLICE_BYTES
    )


class PieceEncoder:
    """Encodes an Arrow array of texts as lists of token ids."""

    def __init__(self, model: PieceModel):
        self._viterbi = Viterbi(model)
        self._unknown = model.unknown_id
        self._dummy_prefix = model.dummy_prefix
        self._squeeze_spaces = model.squeeze_spaces
        byte_ids = model.byte_ids()
        self._fallbacks = np.array(
            [byte_ids.get(byte, self._unknown) for byte in range(256)], np.int32
        )
        # Split words at character boundaries whose byte pair occurs in no piece, e.g. before a space.
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in model.ids_of(NORMAL) for pair in pairwise(piece.encode())
        }:
            is_boundary[first, second] = False
        self._is_border = is_boundary.ravel()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, byte_offsets = unpack_binary_array(self._prepare(texts))
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = self._is_border[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_word_start[byte_offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = pack(data, word_starts).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[word_starts.searchsorted(byte_offsets)]

        unknown_indices = np.flatnonzero(ids == self._unknown)
        if len(
            repeat_indices := np.setdiff1d(
                unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
            )
        ):
            ids = np.delete(ids, repeat_indices)
            offsets = offsets - repeat_indices.searchsorted(offsets)
        return to_list_array(ids, offsets)

    def _prepare(self, texts: pa.Array) -> pa.Array:
        if self._squeeze_spaces:
            texts = pc.replace_substring_regex(texts, "  +", " ")
            texts = pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), " " + SPACE_MARK)
        if self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring_regex(texts, SPACE_MARK, " ")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = unpack_binary_array(words)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = to_offsets(is_char_start)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        ids = self._viterbi.segment(code_points, np.diff(char_offsets[byte_offsets]))[
            char_offsets[1:] - 1
        ]
        is_unknown = ids == self._unknown
        is_token = is_unknown | is_char_start & (ids != NO_PIECE)
        return to_list_array(
            np.where(is_unknown, self._fallbacks[data], ids)[is_token],
            to_offsets(is_token)[byte_offsets],
        )


class PieceDecoder:
    """Decodes an Arrow array of token id lists into texts."""

    def __init__(self, model: PieceModel):
        token_bytes = {
            token_id: piece.encode() for piece, token_id in model.ids_of(NORMAL).items()
        }
        first_token_bytes = {
            token_id: encoded.removeprefix(b" " * model.dummy_prefix)
            for token_id, encoded in token_bytes.items()
        }
        token_bytes |= {
            token_id: bytes([byte]) for byte, token_id in model.byte_ids().items()
        }
        token_bytes[model.unknown_id] = UNKNOWN_TEXT.encode()
        self._size = len(model.pieces)
        self._unknown = model.unknown_id
        self._is_spoken = np.array(
            [token_id in token_bytes for token_id in range(self._size)]
        )
        # The second half of the lookup table decodes a text's first token, with any dummy prefix stripped.
        lookups = (token_bytes, token_bytes | first_token_bytes)
        self._spellings = pa.array(
            [
                lookup.get(token_id, b"")
                for lookup in lookups
                for token_id in range(self._size)
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        offsets = to_offsets(id_lists.value_lengths().to_numpy())
        skipped_indices = np.flatnonzero(~self._is_spoken[ids])
        ids = np.delete(ids, skipped_indices)
        offsets = offsets - skipped_indices.searchsorted(offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        data, byte_offsets = unpack_binary_array(self._spellings.take(ids))
        texts = pack(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
