"""Check whether a text window matches a language's spelling, using only examples of that language.

A classifier can only pick the most likely of its known languages. Here, a per-language byte trigram model with
Witten-Bell smoothing is compared against a reject class, which assigns every byte the same probability: the
geometric mean of the unigram probabilities of the language's own bytes, weighted by frequency.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from starcart.llm.recurrent import PADDING

_NO_LETTER, _UNSEEN, _FIRST_LETTER = range(3)
_ASCII_LETTERS = np.array(
    [bytes([byte]).lower()[0] * bytes([byte]).isalpha() for byte in range(256)],
    np.uint8,
)
# Rejection threshold for log odds against a language. Also caps each byte's penalty, so one byte cannot reject a window.
_REJECTION_LOG_ODDS = 6.0
_ATYPICAL_FRACTION = 0.1


class SpellingModel(NamedTuple):
    """Trigram model: `symbols` maps bytes to symbol ids, and `log_odds` scores each symbol given the previous two."""

    symbols: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def learned_from(cls, windows: np.ndarray, text_ids: np.ndarray) -> SpellingModel:
        """Fit a model to windows (columns of `normalize_letters` output), given each window's source text id.

        Some examples quote other languages, whose words would otherwise be accepted too. The model is
        therefore refitted without the texts that score lowest under the first fit.
        """
        text_ids = np.unique(text_ids, return_inverse=True)[1]
        letter_counts = np.maximum(
            np.bincount(text_ids, is_letter(windows).sum(axis=0)), 1
        )
        mean_log_odds = (
            np.bincount(text_ids, cls._counted(windows)._evidence(windows))
            / letter_counts
        )
        is_typical = mean_log_odds >= np.quantile(
            mean_log_odds, _ATYPICAL_FRACTION, method="lower"
        )
        return cls._counted(windows[:, is_typical[text_ids]])

    @classmethod
    def _counted(cls, windows: np.ndarray) -> SpellingModel:
        seen_bytes = np.flatnonzero(np.bincount(windows[is_letter(windows)]))
        vocab_size = _FIRST_LETTER + len(seen_bytes)
        symbols = np.full(PADDING + 1, _UNSEEN, np.int32)
        symbols[[0, PADDING]], symbols[seen_bytes] = _NO_LETTER, np.arange(
            _FIRST_LETTER, vocab_size
        )
        counts = np.bincount(
            _trigrams(symbols[windows], vocab_size).ravel(), minlength=vocab_size**3
        ).reshape(vocab_size, vocab_size, vocab_size)
        counts[:, _NO_LETTER, _NO_LETTER] = 0
        unigram_probs = _smooth_probabilities(counts.sum(axis=(0, 1)), 1 / vocab_size)
        bigram_probs = _smooth_probabilities(counts.sum(axis=0), unigram_probs)
        trigram_probs = _smooth_probabilities(counts, bigram_probs)
        trigram_probs[:, _NO_LETTER] = bigram_probs[_NO_LETTER]
        log_odds = np.log(trigram_probs) - unigram_probs @ np.log(unigram_probs)
        log_odds[:, :, _UNSEEN], log_odds[:, _NO_LETTER, _NO_LETTER] = -np.inf, 0
        return cls(symbols, log_odds.clip(min=-_REJECTION_LOG_ODDS).astype(np.float32))

    def admits(self, windows: np.ndarray) -> np.ndarray:
        """Return a mask of windows that could be in this language. Windows too short to judge are accepted."""
        return self._evidence(windows) >= -_REJECTION_LOG_ODDS

    def _evidence(self, windows: np.ndarray) -> np.ndarray:
        trigrams = _trigrams(self.symbols.take(windows), len(self.log_odds))
        return self.log_odds.take(trigrams).sum(axis=0, dtype=np.float64)


def normalize_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lowercase the letters and combining marks in words and zero all other bytes, preserving byte offsets."""
    lead_indices = np.flatnonzero(data >= 0xC0)
    byte_indices = lead_indices[:, None] + np.arange(4)
    char_bytes = data.take(byte_indices, mode="clip")
    is_char_byte = (char_bytes[:, :1] >= [0, 0xC0, 0xE0, 0xF0]) & (
        byte_indices < len(data)
    )
    is_char_byte[:, 1:] &= char_bytes[:, 1:] >> 6 == 2
    unique_chars, inverse_indices = np.unique(
        (char_bytes * is_char_byte).view(np.uint32).ravel(), return_inverse=True
    )
    lowercased = np.array(
        [_normalize_letter(character) for character in unique_chars.view("S4")], "S4"
    )
    letters = _ASCII_LETTERS.take(data) * ~_identifier_mask(data, offsets)
    letters[byte_indices[is_char_byte]] = lowercased[inverse_indices].view(np.uint8)[
        is_char_byte.ravel()
    ]
    return letters


def is_letter(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the letter bytes in padded windows of `normalize_letters` output."""
    return (windows != 0) & (windows != PADDING)


def _identifier_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag bytes in unspaced ASCII tokens containing a digit or @, since keys and addresses are language-neutral."""
    boundaries = np.ones(len(data) + 1, bool)
    boundaries[1:], boundaries[offsets] = (data <= ord(" ")) | (data > ord("~")), True
    boundaries = np.flatnonzero(boundaries)
    marker_indices = np.flatnonzero(
        (data >= ord("0")) & (data <= ord("9")) | (data == ord("@"))
    )
    is_identifier = np.zeros(len(boundaries) - 1, bool)
    is_identifier[boundaries.searchsorted(marker_indices, "right") - 1] = True
    return np.repeat(is_identifier, np.diff(boundaries))


def _normalize_letter(encoded: bytes) -> bytes:
    character = encoded.decode(errors="replace")[0]
    if unicodedata.category(character)[0] not in "LM":
        return b""
    lowercased = character.lower().encode()
    return lowercased if len(lowercased) == len(encoded) else encoded


def _trigrams(symbols: np.ndarray, vocab_size: int) -> np.ndarray:
    return (symbols[:-2] * vocab_size + symbols[1:-1]) * vocab_size + symbols[2:]


def _smooth_probabilities(
    counts: np.ndarray, backoff_probs: np.ndarray | float
) -> np.ndarray:
    """Apply Witten-Bell smoothing along the last axis. Contexts with more distinct symbols get more backoff weight."""
    distinct_counts = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + distinct_counts * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + distinct_counts
    )
