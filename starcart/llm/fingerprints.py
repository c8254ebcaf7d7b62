"""Document fingerprinting and diffing with invertible Bloom lookup tables (IBLTs) of paragraph digests.

Based on Eppstein et al., "What's the Difference? Efficient Set Reconciliation without Prior Context" (2011).
Each distinct paragraph is inserted into one cell per hash function of a small IBLT sketch. Subtracting the
sketches of two versions cancels their shared paragraphs, regardless of document length. The result is decoded by
peeling: a pure cell (one with a single entry) yields a digest, and removing that entry can make other cells pure.

Each entry also stores a MinHash signature of the paragraph's word trigrams. The signature is decoded
with the digest and distinguishes revised paragraphs from replaced ones.

A paragraph is a non-blank line. Whitespace is normalised before hashing.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.llm.batches import (
    to_list_array,
    to_offsets,
    to_utf8_bytes,
    with_arrow_columns,
)
from starcart.llm.words import GOLDEN_RATIO_64, Words, ngram_hashes, mix64

DEFAULT_CELLS = 32

_NUM_HASHES = 4
_SALTS = GOLDEN_RATIO_64 * np.arange(1, _NUM_HASHES + 2, dtype=np.uint64)
_MARKS, _RUN_WORDS = 4, 3
_MINHASH_MULTIPLIERS = mix64(np.arange(1, _MARKS + 1, dtype=np.uint64)) | 1
# Each cell holds wrapping 64-bit sums of digests, packed checksums and counts, and packed pairs of MinHash values.
_SUMS_PER_CELL = 2 + _MARKS // 2
_DIFF_FIELDS = {
    "fingerprint": "string",
    "likeness": "double",
    "resemblance": "double",
    "removed": "array<long>",
    "added": "array<long>",
    "revised": "int",
    "cells": "int",
}
_DIFF_SCHEMA = (
    "struct<"
    + ", ".join(f"{name}: {data_type}" for name, data_type in _DIFF_FIELDS.items())
    + ">"
)


def with_fingerprint(
    df: DataFrame, text_col: str = "text", num_cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Add or replace a `fingerprint` column computed from the full text.

    The fingerprint is a Base64-encoded IBLT of `num_cells` 32-byte cells, enough to decode about half as many differing
    paragraphs. Texts with the same set of paragraphs have the same fingerprint. Null texts are treated as empty.
    """
    _validate_cell_count(num_cells)

    def compute_fingerprints(texts: pa.Array) -> list[list[str]]:
        return [
            _encode_fingerprints(
                _build_sketches(_hash_paragraphs(texts), len(texts), num_cells)
            )
        ]

    return with_arrow_columns(
        df, [to_utf8_bytes(text_col)], compute_fingerprints, "fingerprint string"
    )


def compare_fingerprints(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add a `difference` struct (see `compare_versions`) from two stored fingerprints, without the source texts.

    `likeness` and `resemblance` are null and the digest arrays are empty if the diff exceeds the sketch capacity,
    or if the fingerprints are null, corrupt or of different sizes.
    """

    def compute_diffs(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> list[pa.Array]:
        pairs = [
            (_decode_fingerprint(old), _decode_fingerprint(new))
            for old, new in zip(
                old_fingerprints.to_pylist(), new_fingerprints.to_pylist()
            )
        ]
        sizes = np.array(
            [len(old) if len(old) == len(new) else 0 for old, new in pairs]
        )
        state = _DiffState(len(pairs))
        for size in np.unique(sizes[sizes > 0]):
            pair_indices = np.flatnonzero(sizes == size)
            state.attempt(
                pair_indices,
                *(
                    np.stack(side)
                    for side in zip(*(pairs[idx] for idx in pair_indices))
                ),
            )
        return [state.to_arrow(new_fingerprints)]

    inputs = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (old_col, new_col)
    ]
    return with_arrow_columns(df, inputs, compute_diffs, f"difference {_DIFF_SCHEMA}")


def compare_versions(
    df: DataFrame,
    text_col: str,
    versions: Mapping[str, str],
    num_cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Add the text's `fingerprint` and a diff struct for each entry of `versions` (output column -> text column).

    Each diff contains the version's own `fingerprint`, the sorted digests of `removed` and `added` paragraphs,
    and `likeness`, the Jaccard similarity of the paragraph sets (1 if both are empty). `revised` counts removed
    paragraphs that share a MinHash value with an added one. `resemblance` adjusts `likeness` by counting each
    revision once, weighted by its estimated overlap; it is 1 only if the paragraph sets are identical.

    Sketches that fail to decode are rebuilt at twice the size, and the `cells` field reports the final size.
    Null texts are treated as empty and existing output columns are replaced. No shuffle is required.
    """
    _validate_cell_count(num_cells)

    def compute_diffs(texts: pa.Array, *version_texts: pa.Array) -> list:
        base_paragraphs = _hash_paragraphs(texts)
        diffs = [
            _reconcile(
                base_paragraphs, _hash_paragraphs(version), len(texts), num_cells
            )
            for version in version_texts
        ]
        return [
            _encode_fingerprints(
                _build_sketches(base_paragraphs, len(texts), num_cells)
            ),
            *diffs,
        ]

    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {_DIFF_SCHEMA}" for name in versions)]
    )
    return with_arrow_columns(
        df,
        [to_utf8_bytes(name) for name in (text_col, *versions.values())],
        compute_diffs,
        schema,
    )


def paragraph_digest(paragraph: bytes) -> int:
    """Return the signed 64-bit hash that identifies a paragraph in a diff."""
    return int.from_bytes(
        xxhash.xxh3_64_digest(b" ".join(paragraph.split())), signed=True
    )


class _ParagraphEntries(NamedTuple):
    """The IBLT entry for each paragraph, with the index of its source text in `owners`."""

    owners: np.ndarray
    entries: np.ndarray

    def of_texts(self, text_indices: np.ndarray) -> _ParagraphEntries:
        """Return the entries for the selected texts, reindexed by position in `text_indices`."""
        is_selected = np.isin(self.owners, text_indices)
        return _ParagraphEntries(
            text_indices.searchsorted(self.owners[is_selected]),
            self.entries[is_selected],
        )


class _DiffState:
    """Accumulates decoded diffs for a batch of sketch pairs."""

    def __init__(self, num_pairs: int):
        self._likeness, self._resemblance = np.full((2, num_pairs), np.nan)
        self._revised, self._cells = np.zeros((2, num_pairs), np.int32)
        self._changes = [np.empty((3, 0), np.int64)]

    def attempt(
        self, pair_indices: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Subtract and decode the sketches, record the diffs, and return the indices of pairs that failed to decode."""
        diff_sketches = old - new
        decoded = _peel(diff_sketches)
        is_decoded = ~diff_sketches.any(axis=(1, 2))
        decoded = decoded[:, is_decoded[decoded[0]]]
        decoded_pairs = pair_indices[is_decoded]
        sketch_indices, signs, digests = decoded[:3]
        diff_sizes = np.bincount(sketch_indices, minlength=len(pair_indices))
        union_sizes = (
            (_get_cell_counts(old) + _get_cell_counts(new)).sum(axis=1) // _NUM_HASHES
            + diff_sizes
        ) // 2
        revision_counts, overlaps = _measure_revisions(decoded, len(pair_indices))
        self._likeness[decoded_pairs] = (1 - diff_sizes / np.maximum(union_sizes, 1))[
            is_decoded
        ]
        self._resemblance[decoded_pairs] = (
            1
            - (diff_sizes - revision_counts - overlaps)
            / np.maximum(union_sizes - revision_counts, 1)
        )[is_decoded]
        self._revised[decoded_pairs], self._cells[decoded_pairs] = (
            revision_counts[is_decoded],
            diff_sketches.shape[1],
        )
        self._changes.append(np.stack([pair_indices[sketch_indices], signs, digests]))
        return pair_indices[~is_decoded]

    def to_arrow(self, fingerprints: pa.Array) -> pa.Array:
        changes = np.concatenate(self._changes, axis=1)
        pair_indices, signs, digests = changes[:, np.lexsort(changes[::-1])]
        removed, added = (
            to_list_array(
                digests[mask],
                to_offsets(
                    np.bincount(pair_indices[mask], minlength=len(fingerprints))
                ),
            )
            for mask in (signs > 0, signs < 0)
        )
        scores = (
            pa.array(values, from_pandas=True)
            for values in (self._likeness, self._resemblance)
        )
        fields = [
            fingerprints,
            *scores,
            removed,
            added,
            pa.array(self._revised),
            pa.array(self._cells),
        ]
        return pa.StructArray.from_arrays(fields, list(_DIFF_FIELDS))


def _measure_revisions(
    decoded: np.ndarray, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of revised paragraphs and the sum of their estimated overlaps for each pair."""
    pair_indices = decoded[0]
    is_removed = decoded[1] > 0
    minhashes = decoded[4:].T.copy().view(np.uint32)
    is_revised, match_counts = np.zeros(len(pair_indices), bool), np.zeros(num_pairs)
    for keys in pair_indices << 32 | minhashes.T:
        shared_keys = np.intersect1d(keys[is_removed], keys[~is_removed])
        is_revised |= np.isin(keys, shared_keys)
        match_counts += np.bincount(shared_keys >> 32, minlength=num_pairs)
    counts_by_side = (
        np.bincount(pair_indices[is_revised & mask], minlength=num_pairs)
        for mask in (is_removed, ~is_removed)
    )
    # Treat the digest as one extra MinHash value that is known to differ.
    return np.minimum(*counts_by_side), match_counts / (_MARKS + 1)


def _reconcile(
    old: _ParagraphEntries, new: _ParagraphEntries, num_texts: int, num_cells: int
) -> pa.Array:
    state, pending_indices, sketch_size = (
        _DiffState(num_texts),
        np.arange(num_texts),
        num_cells,
    )
    while len(pending_indices):
        sketches = (
            _build_sketches(
                side.of_texts(pending_indices), len(pending_indices), sketch_size
            )
            for side in (old, new)
        )
        pending_indices, sketch_size = (
            state.attempt(pending_indices, *sketches),
            2 * sketch_size,
        )
    return state.to_arrow(
        pa.array(_encode_fingerprints(_build_sketches(new, num_texts, num_cells)))
    )


def _hash_paragraphs(texts: pa.Array) -> _ParagraphEntries:
    paragraphs_by_text = [
        {paragraph_digest(line): line for line in text.splitlines() if line.strip()}
        for text in texts.to_pylist()
    ]
    digests = np.fromiter(
        (digest for paragraphs in paragraphs_by_text for digest in paragraphs), np.int64
    ).view(np.uint64)
    minhashes = _compute_minhashes(
        pa.array(
            [line for paragraphs in paragraphs_by_text for line in paragraphs.values()],
            pa.large_binary(),
        )
    ).view(np.uint64)
    entries = np.column_stack(
        [digests, _compute_checksums(digests, minhashes), minhashes]
    )
    return _ParagraphEntries(
        np.repeat(
            np.arange(len(paragraphs_by_text)), list(map(len, paragraphs_by_text))
        ),
        entries,
    )


def _compute_minhashes(paragraphs: pa.Array) -> np.ndarray:
    """Return the MinHash signature of each paragraph's word n-grams, with each value truncated to 32 bits."""
    words = Words.of(paragraphs)
    shingle_hashes, paragraph_indices = ngram_hashes(
        words.hashes(), words.counts(), _RUN_WORDS
    )
    offsets = to_offsets(np.bincount(paragraph_indices))[:-1]
    return np.column_stack(
        [
            np.minimum.reduceat(shingle_hashes * multiplier, offsets)
            for multiplier in _MINHASH_MULTIPLIERS
        ]
    ).astype(np.uint32)


def _compute_checksums(digests: np.ndarray, minhashes: np.ndarray) -> np.ndarray:
    """Pack a checksum (high 32 bits) and a count of one (low 32 bits), used to detect pure cells."""
    return mix64(digests ^ minhashes.sum(axis=1) ^ _SALTS[-1]) << 32 | 1


def _build_sketches(
    paragraphs: _ParagraphEntries, num_texts: int, num_cells: int
) -> np.ndarray:
    """Build one IBLT sketch per text."""
    sketches = np.zeros((num_texts, num_cells, _SUMS_PER_CELL), np.uint64)
    np.add.at(
        sketches,
        (paragraphs.owners, _places(paragraphs.entries, num_cells)),
        paragraphs.entries[None],
    )
    return sketches


def _places(entries: np.ndarray, num_cells: int) -> np.ndarray:
    """Return each entry's cell index for each hash function."""
    keys = entries.sum(axis=1)
    cells_per_hash = num_cells // _NUM_HASHES
    return (mix64(keys ^ _SALTS[:_NUM_HASHES, None]) % cells_per_hash).astype(
        np.int64
    ) + np.arange(0, num_cells, cells_per_hash)[:, None]


def _get_cell_counts(sketches: np.ndarray) -> np.ndarray:
    return sketches[..., 1].astype(np.int32)


def _peel(sketches: np.ndarray) -> np.ndarray:
    """Peel pure cells in place until none remain, and return the stacked sketch indices, signs and decoded entries."""
    decoded = [np.empty((2 + _SUMS_PER_CELL, 0), np.int64)]
    # Each iteration permanently clears at least one cell, unless the sketch is corrupt.
    for _ in range(sketches.shape[1]):
        sketch_indices, cell_indices = np.nonzero(
            np.abs(_get_cell_counts(sketches)) == 1
        )
        signs = _get_cell_counts(sketches[sketch_indices, cell_indices]).astype(
            np.int64
        )
        candidates = (
            sketches[sketch_indices, cell_indices] * signs.view(np.uint64)[:, None]
        )
        is_pure = candidates[:, 1] == _compute_checksums(
            candidates[:, 0], candidates[:, 2:]
        )
        if not is_pure.any():
            break
        recovered = np.vstack([sketch_indices, signs, candidates.view(np.int64).T])[
            :, is_pure
        ]
        recovered = recovered[:, np.lexsort(recovered[:4])]
        recovered = recovered[:, np.diff(recovered, prepend=-1).any(axis=0)]
        signs = recovered[1].view(np.uint64)
        entries = recovered[2:].view(np.uint64).T
        np.subtract.at(
            sketches,
            (recovered[0], _places(entries, sketches.shape[1])),
            (entries * signs[:, None])[None],
        )
        decoded.append(recovered)
    return np.concatenate(decoded, axis=1)


def _encode_fingerprints(sketches: np.ndarray) -> list[str]:
    return [base64.b64encode(sketch).decode() for sketch in sketches.astype("<u8")]


def _decode_fingerprint(fingerprint: str) -> np.ndarray:
    """Deserialise a Base64 fingerprint, returning a sketch with no cells if it is malformed."""
    try:
        values = np.frombuffer(base64.b64decode(fingerprint, validate=True), "<u8")
        return values.reshape(-1, _SUMS_PER_CELL * _NUM_HASHES).reshape(
            -1, _SUMS_PER_CELL
        )
    except ValueError:
        return np.empty((0, _SUMS_PER_CELL), np.uint64)


def _validate_cell_count(num_cells: int) -> None:
    if num_cells < 1 or num_cells % _NUM_HASHES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_HASHES}")
