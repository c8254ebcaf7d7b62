"""Batched Viterbi segmentation of words into vocabulary pieces.

Words of equal length are processed together, one character per step. Rolling hashes of the substrings ending
at that position are looked up in the sorted piece keys, and the best-scoring match sets each word's backpointer.

In a unigram model, each piece adds its score to the path. BPE scores are merge priorities, so their sum is
meaningless. Instead, a piece adds 0 if BPE merging would preserve both it and the previous piece, and negative
infinity otherwise. A sequence is the BPE encoding if and only if every adjacent pair passes this test
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so only the correct path remains.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np

from starcart.llm.batches import to_offsets
from starcart.llm.piece_model import NORMAL, PieceModel
from starcart.llm.words import GOLDEN_RATIO_64

NO_PIECE = -1

_UNKNOWN_PENALTY = 10.0
_WORDS_PER_BATCH = 8192
_PAIR_CACHE_SIZE = 1_048_573


class Viterbi:
    """Segments words using a sorted lookup table of the hashes of a model's pieces and their prefixes."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        prefix_keys = {piece: _prefix_hashes(piece) for piece in ids}
        id_by_key = {key: NO_PIECE for keys in prefix_keys.values() for key in keys}
        id_by_key |= {keys[-1]: ids[piece] for piece, keys in prefix_keys.items()}
        self._keys = np.array(sorted(id_by_key), np.uint64)
        self._pieces = np.array(
            [id_by_key[key] for key in self._keys.tolist()], np.int32
        )
        self._unknown = model.unknown_id
        self._scores = np.array(model.scores)
        self._unknown_gain = (
            0.0
            if model.is_bpe
            else self._scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        )
        self._merges = _MergeHistories(model) if model.is_bpe else None
        self._answers: np.ndarray | None = None

    def segment(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point of the concatenated words, or NO_PIECE."""
        piece_ids = np.empty(len(code_points), np.int32)
        starts = to_offsets(lengths)[:-1]
        length_order = np.argsort(lengths, kind="stable")
        for word_indices in np.split(
            length_order, np.flatnonzero(np.diff(lengths[length_order])) + 1
        ):
            for batch_start in range(0, len(word_indices), _WORDS_PER_BATCH):
                char_indices = (
                    starts[word_indices[batch_start : batch_start + _WORDS_PER_BATCH]]
                    + np.arange(lengths[word_indices[0]])[:, None]
                )
                piece_ids[char_indices] = self._best_paths(code_points[char_indices])
        return piece_ids

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Segment a matrix of equal-length words, one word per column. See `segment` for the output values."""
        word_length, num_words = code_points.shape
        word_indices = np.arange(num_words)
        zero_lengths = np.zeros(num_words, np.int64)
        zero_keys = np.zeros(num_words, np.uint64)
        best_scores = np.zeros((word_length + 1, num_words))
        last_pieces = np.full(best_scores.shape, self._unknown, np.int32)
        backpointers = np.zeros(best_scores.shape, np.int32)
        prefix_words = word_indices[:0]
        prefix_lengths = zero_lengths[:0]
        prefix_keys = zero_keys[:0]
        for end, current_chars in enumerate(code_points, 1):
            # Extend the substrings that match a piece prefix, and start a new substring in every word.
            prefix_words = np.concatenate([prefix_words, word_indices])
            prefix_lengths = np.concatenate([prefix_lengths, zero_lengths]) + 1
            prefix_keys = np.concatenate([prefix_keys, zero_keys]) * GOLDEN_RATIO_64 + (
                current_chars[prefix_words] + 1
            )
            is_prefix, match_ids = self._probe(prefix_keys)
            hits = np.flatnonzero(match_ids != NO_PIECE)
            match_words = prefix_words[hits]
            match_starts = end - prefix_lengths[hits]
            match_ids = match_ids[hits]

            # One row per start position, in ascending order, so ties resolve to the longest piece.
            min_start = end - prefix_lengths[0]
            candidate_scores = np.full((end - min_start, num_words), -np.inf)
            candidate_ids = np.full(candidate_scores.shape, self._unknown, np.int32)
            candidate_scores[-1] = best_scores[end - 1] + self._unknown_gain
            candidate_scores[match_starts - min_start, match_words] = best_scores[
                match_starts, match_words
            ] + self._gains(last_pieces[match_starts, match_words], match_ids)
            candidate_ids[match_starts - min_start, match_words] = match_ids
            best_rows = candidate_scores.argmax(axis=0)
            best_scores[end], last_pieces[end], backpointers[end] = (
                candidate_scores[best_rows, word_indices],
                candidate_ids[best_rows, word_indices],
                min_start + best_rows,
            )
            prefix_words = prefix_words[is_prefix]
            prefix_lengths = prefix_lengths[is_prefix]
            prefix_keys = prefix_keys[is_prefix]

        piece_ids = np.full(best_scores.shape, NO_PIECE, np.int32)
        positions = np.full(num_words, word_length)
        while positions.any():
            piece_ids[positions, word_indices], positions = (
                last_pieces[positions, word_indices],
                backpointers[positions, word_indices],
            )
        return piece_ids[1:]

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up substring hashes and return a prefix-match mask and the exact-match piece ids (or NO_PIECE)."""
        slots = self._keys.searchsorted(keys)
        is_prefix = self._keys.take(slots, mode="clip") == keys
        return is_prefix, np.where(
            is_prefix, self._pieces.take(slots, mode="clip"), NO_PIECE
        )

    def _gains(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the score each piece adds to a path ending in the corresponding piece of `prev_ids`."""
        if self._merges is None:
            return self._scores[piece_ids]
        if self._answers is None:
            self._answers = np.full(_PAIR_CACHE_SIZE, -1, np.int64)
        # Pairs recur, so use a direct-mapped cache: each slot holds its latest pair, with the result in the low bit.
        pair_keys = prev_ids.astype(np.int64) * len(self._scores) + piece_ids
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            self._answers[slots[misses]] = entries[misses] = pair_keys[
                misses
            ] << 1 | self._stay_apart(prev_ids[misses], piece_ids[misses])
        return np.where(entries & 1, 0.0, -np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE builds both pieces of each adjacent pair without merging across their boundary.

        The subwords on either side of the boundary grow in merge order. A cross-boundary merge happens instead if
        it scores higher than a pending merge on the left and at least as high as a pending merge on the right.
        """
        merges = self._merges
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.flatnonzero(left != self._unknown)
        left_stages = merges.right_edges[left[active_pairs]]
        right_stages = merges.left_edges[right[active_pairs]]
        while len(active_pairs):
            _, merged_ids = self._probe(
                merges.keys[left_stages] * merges.shifts[right_stages]
                + merges.keys[right_stages]
            )
            merge_scores = self._scores[merged_ids]
            left_scores = merges.weakest[left_stages]
            right_scores = merges.weakest[right_stages]
            merges_across = (
                (merged_ids != NO_PIECE)
                & (merge_scores > left_scores)
                & (merge_scores >= right_scores)
            )
            is_compatible[active_pairs[merges_across]] = False
            is_active = ~merges_across & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            advance_left = left_scores >= right_scores
            active_pairs = active_pairs[is_active]
            left_stages = (left_stages + advance_left)[is_active]
            right_stages = (right_stages + ~advance_left)[is_active]
        return is_compatible & merges.is_reachable[right]


class _MergeHistories:
    """Precomputed BPE merge histories for the left and right edges of each piece.

    `left_edges[piece]` and `right_edges[piece]` index a sequence of stages: the successive subwords at that edge,
    from one character to the whole piece. For each stage, `keys` holds the subword's rolling hash, `shifts` the
    multiplier for appending it to another hash, and `weakest` the minimum merge score up to the next stage.
    """

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        scores = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        self.left_edges, self.right_edges = np.zeros((2, len(model.pieces)), np.int32)
        self.is_reachable = np.zeros(len(model.pieces), bool)
        stages = []
        for piece, piece_id in ids.items():
            history = _merge_history(piece, scores)
            self.is_reachable[piece_id] = history[-1][0] == [piece]
            for edges, side in ((self.left_edges, 0), (self.right_edges, -1)):
                min_scores = {}
                for subwords, score in history:
                    min_scores[subwords[side]] = min(
                        score, min_scores.get(subwords[side], math.inf)
                    )
                edges[piece_id] = len(stages)
                stages += min_scores.items()
        key_by_subword = {
            subword: _prefix_hashes(subword)[-1] for subword in dict(stages)
        }
        self.keys = np.array(
            [key_by_subword[subword] for subword, _ in stages], np.uint64
        )
        self.shifts = GOLDEN_RATIO_64 ** np.array(
            [len(subword) for subword, _ in stages], np.uint64
        )
        self.weakest = np.array([score for _, score in stages], np.float32)


def _merge_history(
    piece: str, scores: dict[str, float]
) -> list[tuple[list[str], float]]:
    """Return (subwords, next merge score) for each BPE step on `piece`. The final score is negative infinity."""
    subwords, history = list(piece), []
    while True:
        pair_scores = [
            scores.get(first + second, -math.inf)
            for first, second in pairwise(subwords)
        ]
        history.append((subwords, best_score := max(pair_scores, default=-math.inf)))
        if best_score == -math.inf:
            return history
        index = pair_scores.index(best_score)
        subwords = [
            *subwords[:index],
            subwords[index] + subwords[index + 1],
            *subwords[index + 2 :],
        ]


def _prefix_hashes(text: str) -> list[int]:
    """Return the polynomial rolling hash of each prefix of `text`."""
    base = int(GOLDEN_RATIO_64)
    return list(
        accumulate(
            (ord(character) + 1 for character in text),
            lambda acc, code: (acc * base + code) % 2**64,
        )
    )
