"""Detect license texts and notices in documents using word-level template matching."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.llm.automata import Template, TemplateAutomaton, tokenize_words
from starcart.llm.batches import to_list_array, to_utf8_bytes, with_arrow_columns
from starcart.llm.license_templates import NOTICE_TEMPLATES, PHRASE_TEMPLATES

_MATCH_FIELDS = {
    "label": "string",
    "template": "int",
    "first_word": "long",
    "last_word": "long",
    "fixed_words": "int",
}
# A match with this many literal words scores 0.5.
_CONFIDENT_MATCH_WORDS = 3


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = PHRASE_TEMPLATES + NOTICE_TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Scan each full text for licenses and add or replace `n_words`, `matches`, `labels` and `score`.

    Each match has its template's `label` and index in `templates`, the zero-based `first_word` and `last_word`,
    and `fixed_words`, the number of literal template words matched. The score is 0 without a match and approaches
    1 as the largest `fixed_words` grows. Words are runs of ASCII letters, digits and non-ASCII characters, and
    a null text has none. Rows are scanned independently, without a shuffle.
    """
    automaton = TemplateAutomaton(templates)
    labels = pa.array([label for label, _ in templates], pa.string())

    def scan_batch(texts: pa.Array) -> list:
        words = tokenize_words(texts)
        first_words, template_ids, last_words, fixed_counts = automaton.matches(words)
        match_offsets = first_words.searchsorted(words.offsets)
        text_starts = np.repeat(words.offsets[:-1], np.diff(match_offsets))
        fields = [
            labels.take(template_ids),
            *map(
                pa.array,
                (
                    template_ids,
                    first_words - text_starts,
                    last_words - text_starts,
                    fixed_counts,
                ),
            ),
        ]
        return [
            words.counts(),
            to_list_array(
                pa.StructArray.from_arrays(fields, list(_MATCH_FIELDS)), match_offsets
            ),
        ]

    match_schema = ", ".join(
        f"{name}: {dtype}" for name, dtype in _MATCH_FIELDS.items()
    )
    scanned = with_arrow_columns(
        documents,
        [to_utf8_bytes(text_col)],
        scan_batch,
        f"n_words long, matches array<struct<{match_schema}>>",
    )
    max_fixed_words = F.coalesce(F.array_max("matches.fixed_words"), F.lit(0))
    score = max_fixed_words / (max_fixed_words + _CONFIDENT_MATCH_WORDS)
    return scanned.withColumns({"labels": label_list(F.col("matches")), "score": score})


def label_list(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")
