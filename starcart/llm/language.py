"""Language identification with a byte-level bidirectional recurrent network over full texts.

Each text is split into consecutive windows. The network classifies every byte using context from both
directions within its window, and the probabilities are averaged over the text. This lets long and short
texts share the same dense batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.llm.batches import (
    expand_group_indices,
    unpack_binary_array,
    to_utf8_bytes,
    with_arrow_columns,
)
from starcart.llm.recurrent import PADDING, ByteNetwork, train_network
from starcart.llm.spelling import SpellingModel, is_letter, normalize_letters
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 64

# At this batch size, the network's working arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 1536


def has_letter(text_col: str = "text") -> Column:
    """Check whether the text contains a letter in any script. Returns false for null."""
    return F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages with their spelling models and network. `network` is None if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None
    spellings: tuple[SpellingModel, ...] = ()

    def identify(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace `lang_pred` (the most likely language), `score` (its probability) and `fit`.

        `fit` is the fraction of letter bytes in windows that match the spelling model of any trained language.
        A text that mixes trained languages has a high `fit` and a low `score`. A text in an unseen language
        has a low `fit`, although its `score` may be high.

        Results depend only on the full text and require no shuffle. A text that is null or has no letters
        gets `und` with score and fit 0, as does every text if the model has no languages.
        Ties are broken by language name, in ascending order.
        """
        inputs = [to_utf8_bytes(text_col), has_letter(text_col)]
        predict = partial(_predict, self)
        return with_arrow_columns(
            documents, inputs, predict, "lang_pred string, score double, fit double"
        )


def _predict(model: LanguageModel, texts: pa.Array, lettered: pa.Array) -> tuple:
    languages = model.languages
    network = model.network
    if network is None:
        return [UNDETERMINED] * len(texts), *np.zeros((2, len(texts)))
    data, offsets = unpack_binary_array(texts)
    text_indices, window_indices = expand_group_indices(
        -(-np.diff(offsets) // WINDOW_BYTES)
    )
    starts = offsets[text_indices] + window_indices * WINDOW_BYTES
    ends = offsets[text_indices + 1]
    prob_sums, (matched_letters, total_letters) = np.zeros(
        (len(texts), len(languages))
    ), np.zeros((2, len(texts)))
    letters = normalize_letters(data, offsets)
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        byte_probs = network.probabilities(
            _extract_windows(data, starts[batch], ends[batch])
        )
        window_sums = byte_probs.sum(axis=0, dtype=np.float64)
        np.add.at(prob_sums, text_indices[batch], window_sums.T)
        letter_windows = _extract_windows(letters, starts[batch], ends[batch])
        letter_counts = is_letter(letter_windows).sum(axis=0, dtype=np.float64)
        np.add.at(total_letters, text_indices[batch], letter_counts)
        np.add.at(
            matched_letters,
            text_indices[batch],
            letter_counts * _candidate_language_mask(model.spellings, letter_windows),
        )
    means = (
        np.stack([prob_sums.max(axis=1), matched_letters])
        / np.maximum([prob_sums.sum(axis=1), total_letters], 1e-9)
    ).round(5)
    predictions = pa.array(languages).take(prob_sums.argmax(axis=1))
    return pc.if_else(lettered, predictions, UNDETERMINED), *(
        pc.if_else(lettered, mean, 0.0) for mean in means
    )


def _candidate_language_mask(
    spelling_models: tuple[SpellingModel, ...], windows: np.ndarray
) -> np.ndarray:
    matched = np.zeros(windows.shape[1], bool)
    for spelling_model in spelling_models:
        matched[~matched] = spelling_model.admits(windows.compress(~matched, axis=1))
    return matched


def train_language_model(
    documents: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_documents: int = 8_000,
    windows_per_document: int = 16,
    hidden: int = 16,
    updates: int = 300,
) -> LanguageModel:
    """Train a model for the languages in `label_col` on a bounded sample of the texts.

    The sample has at most `max_documents` distinct texts, roughly balanced across languages, with
    `windows_per_document` windows spread over each. Only these windows are collected for training: 8 MB
    with the defaults. Rows with no label or no letters are skipped and other columns are ignored. The
    model does not depend on the order, duplication or partitioning of the sampled rows. When training on
    many languages, increase `hidden` (units per direction) and `updates`.
    """
    sample = _sample_windows(
        documents, text_col, label_col, max_documents, windows_per_document
    )
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    windows = sample["windows"].combine_chunks()
    data, offsets = unpack_binary_array(windows.flatten())
    labels = np.repeat(labels, windows.value_lengths())
    network = train_network(
        _extract_windows(data, offsets[:-1], offsets[1:]), labels, hidden, updates
    )
    letter_windows = _extract_windows(
        normalize_letters(data, offsets), offsets[:-1], offsets[1:]
    )
    text_indices = np.repeat(np.arange(len(windows)), windows.value_lengths())
    language_masks = (labels == language for language in range(len(languages)))
    spelling_models = (
        SpellingModel.learned_from(letter_windows[:, mask], text_indices[mask])
        for mask in language_masks
    )
    return LanguageModel(tuple(languages), network, tuple(spelling_models))


def _sample_windows(
    documents: DataFrame,
    text_col: str,
    label_col: str,
    limit: int,
    windows_per_document: int,
) -> pa.Table:
    label = F.col(label_col).cast("string").alias("label")
    label_counts = materialize(
        documents.groupBy(label).agg(F.count("*").alias("texts"))
    )
    texts = documents.filter(has_letter(text_col)).select(
        label, to_utf8_bytes(text_col).alias("text")
    )

    length = F.length("text")
    window_count = F.least(F.ceil(length / WINDOW_BYTES), F.lit(windows_per_document))
    starts = F.sequence(F.lit(1), length, F.ceil(length / window_count).cast("int"))
    windows = F.transform(
        starts, lambda start: F.substring("text", start, WINDOW_BYTES)
    )
    # Sample keys are about 1 apart within a language, so taking the lowest overall gives a balanced sample.
    sample_key = (F.xxhash64("text", "label") / 2.0**64 + 0.5) * F.col("texts")
    sampled = (
        lookup_join(texts, label_counts, ["label"], "inner")
        .withColumn("draw", sample_key)
        .filter(F.col("draw") <= limit)
    )
    return (
        sampled.select("draw", "label", windows.alias("windows"))
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .toArrow()
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a matrix with one column for the window at each start offset, padded past the end of its text."""
    windows = np.empty((WINDOW_BYTES, len(starts)), np.int16)
    for position, row in enumerate(windows):
        row[:] = data.take(starts + position, mode="clip")
    windows[np.arange(WINDOW_BYTES)[:, None] >= ends - starts] = PADDING
    return windows
