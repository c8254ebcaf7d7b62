"""Build word shingle sets and count the shingles unique to each document."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.llm.batches import (
    to_list_array,
    pack,
    split_batch,
    to_offsets,
    unpack_binary_array,
    limit_arrow_batch_size,
    with_arrow_columns,
)
from starcart.llm.words import Words, ngram_hashes

_SHINGLES_PER_BUCKET = 1 << 20
_MIN_BUCKETS = 256
_SLICE_BYTES = 4 << 20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    A shingle is `width` consecutive words, or all words of a shorter text. Words are split on ASCII
    whitespace and ASCII-lowercased before comparison.
    """
    words = Words.of(texts, lower=True)
    shingles, text_indices = ngram_hashes(words.hashes(), words.counts(), width)
    for start, end in pairwise(to_offsets(np.bincount(text_indices)).tolist()):
        shingles[start:end].sort()
    is_first = _differs_from_previous(shingles) | _differs_from_previous(text_indices)
    return shingles[is_first], to_offsets(
        np.bincount(text_indices[is_first], minlength=len(texts))
    )


def with_shingles(texts: DataFrame, width: int, keep_sets: bool = True) -> DataFrame:
    """Replace binary `text` with its shingle set's `size`, 128-bit `digest` and, if `keep_sets`, the `shingles`."""

    def compute_shingle_columns(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, width)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]
        return [
            np.diff(offsets),
            digests,
            *([to_list_array(shingles.view(np.int64), offsets)] if keep_sets else []),
        ]

    schema = "size long, digest binary" + ", shingles array<long>" * keep_sets
    return with_arrow_columns(
        texts, [F.col("text")], compute_shingle_columns, schema
    ).drop("text")


def unique_shingle_counts(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Count the shingles found only in each (`id`, binary `text`) row as `unique`, omitting zero counts.

    Every shingle is shuffled, so each is packed compactly as its bucket, 32 more hash bits and its document id.
    Hash collisions are treated as shared shingles, so counts may be slightly low but never too high.
    Shingles shared by several texts in a slice are deduplicated before the shuffle to limit bucket skew.
    """
    limit_arrow_batch_size(texts.sparkSession)
    num_buckets = max(math.ceil(total_shingles / _SHINGLES_PER_BUCKET), _MIN_BUCKETS)

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch(batch, _SLICE_BYTES):
                yield _bucket_shingles(batch_slice, width, num_buckets)

    bucketed = texts.select("id", "text").mapInArrow(
        bucket_batches, "bucket long, lone binary, owners binary, repeated binary"
    )
    counts = bucketed.groupBy("bucket").applyInArrow(
        _count_unique, "id long, unique long"
    )
    return counts.groupBy("id").agg(F.sum("unique").alias("unique"))


def _bucket_shingles(
    texts: pa.RecordBatch, width: int, num_buckets: int
) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(texts["text"], width)
    doc_ids = np.repeat(texts["id"].to_numpy(), np.diff(offsets))
    bucket_ids = ((shingles >> 32) * num_buckets >> 32).astype(np.int64)
    fingerprints = shingles.astype(np.uint32)
    nonempty_buckets = np.unique(bucket_ids)

    def pack_by_bucket(indices: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
        # Preserve document order within each bucket so the document ids compress well.
        keys = np.sort(bucket_ids[indices] << 32 | indices)
        bucket_offsets = np.append(keys.searchsorted(nonempty_buckets << 32), len(keys))
        return [
            pack(column[keys & 0xFFFFFFFF], bucket_offsets).cast(pa.binary())
            for column in columns
        ]

    unique_indices, duplicate_indices = _find_unique_and_duplicate_indices(shingles)
    columns = [
        nonempty_buckets,
        *pack_by_bucket(unique_indices, fingerprints, doc_ids),
        *pack_by_bucket(duplicate_indices, fingerprints),
    ]
    return pa.record_batch(columns, names=["bucket", "lone", "owners", "repeated"])


def _count_unique(bucket: pa.Table) -> pa.Table:
    candidates, doc_ids, duplicates = (
        unpack_binary_array(bucket[name].combine_chunks())[0].view(dtype)
        for name, dtype in (
            ("lone", np.uint32),
            ("owners", np.int64),
            ("repeated", np.uint32),
        )
    )
    unique_indices, _ = _find_unique_and_duplicate_indices(
        np.concatenate([candidates, duplicates])
    )
    ids, counts = np.unique(
        doc_ids[unique_indices[unique_indices < len(candidates)]], return_counts=True
    )
    return pa.table({"id": ids, "unique": counts})


def _find_unique_and_duplicate_indices(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of values that occur exactly once, and one index for each duplicated value."""
    order = values.argsort()
    is_first = _differs_from_previous(values[order])
    is_last = np.roll(is_first, -1)
    return order[is_first & is_last], order[is_first & ~is_last]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
