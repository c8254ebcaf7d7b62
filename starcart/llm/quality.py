"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Updates use FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
One model per shard of labelled texts is trained in parallel on the executors, and Spark averages the weights.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.llm.batches import (
    SLICE_BYTES,
    split_batch,
    to_offsets,
    to_utf8_bytes,
    with_arrow_columns,
)
from starcart.llm.words import Words, ngram_hashes, mix64

FEATURE_BITS = 20
NGRAM_WIDTHS = (1, 2)

_WEIGHTS_SCHEMA = "feature long, weight double"

# Character classes for word shape features. All other bytes are symbols and map to class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES, 1)
            if byte in members
        )
        for byte in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with L1 and L2 penalties and a per-weight learning rate of `alpha / (beta + norm of past gradients)`."""

    alpha: float = 0.5
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.1
    epochs: int = 4

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        """Return weights fitted to (features, values, label) examples, with one update per example per epoch."""
        linear_terms, grad_sq_sums = np.zeros((2, 1 << FEATURE_BITS))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                prev_sq_sums = grad_sq_sums[features]
                weights = self._leader(linear_terms[features], prev_sq_sums)
                gradient = (_sigmoid(weights @ values) - label) * values
                grad_sq_sums[features] = new_sq_sums = prev_sq_sums + gradient**2
                linear_terms[features] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums))
                    / self.alpha
                    * weights
                )
        return self._leader(linear_terms, grad_sq_sums)

    def _leader(self, linear_terms: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
        return (np.clip(linear_terms, -self.l1, self.l1) - linear_terms) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A sparse model with at most 2 ** FEATURE_BITS non-zero weights, regardless of corpus size."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability of label 1, overwriting any existing column with that name.

        The score depends only on the document's full text and requires no shuffle. Null text is scored
        as an empty string. A model trained on no examples returns 0.5.
        """
        return with_arrow_columns(
            documents,
            [to_utf8_bytes(text_col)],
            partial(_score_texts, self.features, self.weights),
            "score double",
        )


def _score_texts(
    used: np.ndarray, used_weights: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[used] = used_weights
    offsets, features, values = extract_sparse_features(texts)
    return [
        _sigmoid(
            np.add.reduceat(weights[features] * values, offsets[:-1], dtype=np.float64)
        )
    ]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 24_000,
    shard_examples: int = 2_000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a binary classifier on the full texts of `documents`, joined to `labels` on `id_col`.

    At most `max_examples` labelled ids are sampled by hash, and each task trains on about
    `shard_examples` of them. Null ids and labels other than 0 and 1 are dropped. Rows are deduplicated by
    id, keeping the maximum label and minimum text. Other columns are ignored. The model does not depend
    on row order or partitioning.
    """
    labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    labels = (
        labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = documents.select(
        F.col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    sampled_labels = (
        labels.join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
        .toArrow()
    )

    num_shards = max(math.ceil(len(sampled_labels) / shard_examples), 1)
    sampled_labels = sampled_labels.append_column(
        "shard", pa.array(np.arange(len(sampled_labels)) % num_shards)
    )
    examples = texts.join(
        F.broadcast(documents.sparkSession.createDataFrame(sampled_labels)), "id"
    )
    examples = (
        examples.groupBy("shard", "id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(num_shards, "shard")
    )
    shard_weights = examples.groupBy("shard").applyInArrow(
        lambda shard: _fit_shard(optimizer, shard), _WEIGHTS_SCHEMA
    )
    # Sum as decimals so the result does not depend on the order in which shards arrive.
    mean_weight = (F.sum(F.col("weight").cast("decimal(18,9)")) / num_shards).cast(
        "float"
    )
    averaged_weights = (
        shard_weights.groupBy("feature").agg(mean_weight.alias("weight")).toArrow()
    )
    return QualityModel(
        averaged_weights["feature"].to_numpy().astype(np.int32),
        averaged_weights["weight"].to_numpy(),
    )


def _fit_shard(optimizer: FtrlOptimizer, shard: pa.Table) -> pa.Table:
    examples = []
    for batch_slice in split_batch(
        shard.sort_by("id").combine_chunks().to_batches()[0], SLICE_BYTES
    ):
        offsets, features, values = extract_sparse_features(batch_slice["text"])
        examples += zip(
            np.split(features, offsets[1:-1]),
            np.split(values, offsets[1:-1]),
            batch_slice["label"].to_pylist(),
        )
    weights = optimizer.fit(examples)
    nonzero_features = np.flatnonzero(weights)
    return pa.table({"feature": nonzero_features, "weight": weights[nonzero_features]})


def extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a CSR matrix as (row offsets, feature indices, values), with one non-empty row per text.

    Features are n-grams of words and of word shapes, which generalise to unseen words. Each value is the square
    root of the n-gram's relative frequency in the text. The bias and log-length bucket features have value 1.
    """
    words = Words.of(texts)
    word_counts = words.counts()
    hashes = words.hashes()
    rows = np.arange(len(texts))
    ngram_groups = [
        ngram_hashes(tokens, word_counts, width)
        for tokens in (hashes, _word_shape_tokens(words, hashes))
        for width in NGRAM_WIDTHS
    ]
    # The lowest feature indices are reserved for the bias and length buckets.
    num_reserved, num_buckets = 64, 1 << FEATURE_BITS
    packed_keys = [
        text_indices << FEATURE_BITS
        | (num_reserved + ngrams % (num_buckets - num_reserved)).astype(np.int64)
        for ngrams, text_indices in ngram_groups
    ]
    packed_keys += [
        rows << FEATURE_BITS,
        rows << FEATURE_BITS | 1 + np.log2(np.maximum(word_counts, 4)).astype(np.int64),
    ]
    packed_keys, term_counts = np.unique(
        np.concatenate(packed_keys), return_counts=True
    )
    row_indices = packed_keys >> FEATURE_BITS
    features = (packed_keys & num_buckets - 1).astype(np.int32)
    values = np.where(
        features < num_reserved,
        1,
        np.sqrt(term_counts / np.maximum(word_counts, 1)[row_indices]),
    )
    return to_offsets(np.bincount(row_indices)), features, values.astype(np.float32)


def _word_shape_tokens(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its first and last byte classes, and whether it is short or repeats the previous word."""
    text_indices = words.owners()
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    is_short = (words.ends - words.starts <= 3).astype(np.uint64)
    first_class = _CHAR_CLASS_BY_BYTE[words.data[words.starts]]
    last_class = _CHAR_CLASS_BY_BYTE[words.data[words.ends - 1]]
    return mix64(
        1 << 8 | first_class << 5 | last_class << 2 | is_short << 1 | is_repeat
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
