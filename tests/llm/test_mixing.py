"""Test that sources meet their target sizes using exponentially tilted sampling rates, rounded up or down."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.mixing import (
    cyclic_weights,
    mix_corpus,
    named_weights,
    with_copy_counts,
    word_count,
)
from tests.llm.support import make_df, read_parquet_rows

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def compute_reference_targets(sizes, weight_cycle=(1, 2, 3), max_copies=3):
    """Compute per-source target sizes, redistributing the excess until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(names)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in names if name not in capped
        )
        targets = {name: weights[name] * scale for name in names} | capped
        if not (
            newly_capped := {
                name: max_copies * sizes[name]
                for name in names
                if targets[name] > max_copies * sizes[name]
            }
        ):
            return targets
        capped |= newly_capped


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    counts = {"big": 1500, "B": 400, "é": 300, "few": 5, "mid": 250, None: 200}
    rows = [
        (name, int(rng.lognormvariate(4, 1)))
        for name, count in counts.items()
        for _ in range(count)
    ]
    rows += [("big", 70)] * 1500 + [("blank", 0), ("blank", None), ("mid", -4)]
    return make_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SIZED_DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def decided(skewed):
    return with_copy_counts(skewed, cyclic_weights([1, 2, 3]), F.col("size")).collect()


def test_source_mix_meets_targets(spark, corpus_dir):
    documents = read_parquet_rows(corpus_dir, "documents")
    sizes = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for row in documents
    }
    mixed_df = queries.source_mix(spark, corpus_dir)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    rows_by_source = group_by_source(mixed_df.collect())
    assert {
        row.doc_id: row.size for rows in rows_by_source.values() for row in rows
    } == sizes
    for name, target in compute_reference_targets(
        {name: sum(row.size for row in rows) for name, rows in rows_by_source.items()}
    ).items():
        assert rows_by_source[name][0].target == pytest.approx(target)
        assert sum(row.taken for row in rows_by_source[name]) == pytest.approx(
            target, rel=0.01
        )


def test_rates_meet_targets_with_one_exponential_tilt_per_source(decided):
    rows_by_source = group_by_source(decided)
    targets = compute_reference_targets(
        {name: sum(row.size for row in rows) for name, rows in rows_by_source.items()}
    )
    assert (
        targets["few"] == 3 * rows_by_source["few"][0].source_size
        and targets["blank"] == 0
    )
    for name, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(targets[name])
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            targets[name], abs=0.3
        )
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            targets[name], rel=0.002
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        for row in decided
    )


def test_copy_counts_are_independent_of_partitioning(skewed, decided):
    rerun_df = with_copy_counts(
        skewed.repartition(7), cyclic_weights([1, 2, 3]), F.col("size")
    )
    assert set(rerun_df.collect()) == set(decided)


def test_mix_preserves_input_columns_with_conflicting_names(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "z " * 50_000),
        (3, "off", "v"),
        (4, "a", None),
    ]
    documents_df = make_df(spark, rows, "doc_id long, source string, text string")
    documents_df = documents_df.withColumns(
        dict.fromkeys(["copies", "size", "row", "own", "rule", "col"], F.lit("mine"))
    )
    mixed_df = mix_corpus(
        documents_df,
        named_weights({"a": 1, None: 1}),
        word_count(),
        budget=5,
        max_copies=2,
    )
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter((row.doc_id, row.copies) for row in mixed_df.collect()) == {
        (1, "mine"): 4,
        (None, "mine"): 2,
    }


def test_empty_input_returns_no_rows(skewed):
    assert mix_corpus(skewed.limit(0), cyclic_weights([1]), F.col("size")).isEmpty()
