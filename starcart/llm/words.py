"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcart.llm.batches import (
    expand_group_indices,
    pack,
    to_offsets,
    unpack_binary_array,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` spans the word indices `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> Words:
        """Tokenize `texts` into maximal runs of non-separator bytes. `lower` lowercases ASCII letters only."""
        data, byte_offsets = unpack_binary_array(texts)
        # Terminate each text with a separator, and pad the buffer so `hashes` can read eight bytes at any word.
        data = (
            np.insert(data, byte_offsets[1:], separators[0]).tobytes()
            + separators[:1] * 8
        )
        data = data.lower() if lower else data
        word_mask = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        offsets = np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets)))
        return cls(np.frombuffer(data, np.uint8), starts, ends, offsets)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = pack(
            self.data,
            np.append(np.stack([self.starts, self.ends], axis=1), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across batches and processes."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_group_indices(n_chunks)
        remaining = lengths[word_idx] - 8 * chunk_idx
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = (
            uint64_view[self.ends[word_idx] - remaining]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(values + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
            to_offsets(n_chunks)[:-1],
        )


def ngram_hashes(
    tokens: np.ndarray, token_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram within each text.

    `token_counts` holds the number of tokens per text. A non-empty text with fewer than `n` yields a single n-gram.
    """
    text_ids = np.arange(len(token_counts))
    padded = np.zeros(len(tokens) + len(token_counts) * n, np.uint64)
    padded[np.arange(len(tokens)) + np.repeat(text_ids * n, token_counts)] = tokens
    window_hashes = padded[: len(padded) - n + 1].copy()
    for offset in range(1, n):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + len(window_hashes)]
    ngram_text_ids, positions = expand_group_indices(
        np.maximum(token_counts - n + 1, token_counts > 0)
    )
    text_starts = to_offsets(token_counts)[:-1] + text_ids * n
    return mix64(window_hashes[text_starts[ngram_text_ids] + positions]), ngram_text_ids
