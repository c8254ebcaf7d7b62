"""Test that subtracting fingerprints recovers the exact paragraph-level diff between two versions."""

import random

import pytest
from pyspark.sql import functions as F

from starcart.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    paragraph_digest,
    with_fingerprint,
)
from tests.llm.support import make_df, collect_sorted, generate_text, make_texts_df

VERSIONS_SCHEMA = "doc_id long, old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def hash_paragraphs(text):
    return {
        paragraph_digest(line.encode())
        for line in (text or "").split("\n")
        if line.strip()
    }


def test_diff_matches_paragraph_set_difference(spark):
    rng = random.Random(10)
    pairs = [
        [make_paragraphs(rng.choices(range(60), k=rng.randrange(50))) for _ in "ab"]
        for _ in range(200)
    ]
    pairs += [
        (None, ""),
        (None, "é"),
        ("a\na", "a"),
        (make_paragraphs(range(20_000)), make_paragraphs(range(15_000, 30_000))),
    ]
    versions = make_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], VERSIONS_SCHEMA
    )
    rows = collect_sorted(
        compare_versions(
            versions.withColumn("change", F.lit("clash")), "old", {"change": "new"}
        )
    )
    for row in rows:
        old = hash_paragraphs(row.old)
        new = hash_paragraphs(row.new)
        assert (row.change.removed, row.change.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.change.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.change.fingerprint) == (old == new)
    assert rows[-2].change.cells == DEFAULT_CELLS and rows[-1].change.cells > 25_000
    assert len({len(row.fingerprint) for row in rows}) == 1


def test_stored_fingerprints_detect_small_edits_in_long_texts(spark):
    texts = [
        make_paragraphs(range(5_000)),
        make_paragraphs(range(2, 5_001)),
        make_paragraphs(range(500)),
    ]
    original, edited, truncated = (
        row.fingerprint
        for row in collect_sorted(with_fingerprint(make_texts_df(spark, texts)))
    )
    pairs = [
        (original, edited),
        (original, original),
        (original, truncated),
        (original, None),
        (original, "?"),
        (original, original[:256]),
        (None, None),
    ]
    versions = make_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], VERSIONS_SCHEMA
    )
    diffs = [
        row.difference
        for row in collect_sorted(compare_fingerprints(versions, "old", "new"))
    ]
    assert (set(diffs[0].removed), set(diffs[0].added)) == (
        hash_paragraphs(make_paragraphs([0, 1])),
        hash_paragraphs(make_paragraphs([5_000])),
    )
    assert [diff.likeness for diff in diffs] == [
        pytest.approx(4_998 / 5_001),
        1,
        *[None] * 5,
    ]
    assert not any(diff.removed or diff.added for diff in diffs[1:])


def test_distinguishes_revised_from_replaced_paragraphs(spark):
    rng = random.Random(11)
    parts = [
        [generate_text(rng, num_words) for num_words in (40, 40, 40, 120)]
        for _ in range(200)
    ]
    # Each text is a single paragraph; the edit rewrites its middle third.
    rows = [
        (doc_id, f"{a} {b} {c}", f"{a} {generate_text(rng, 40)} {c}", replacement)
        for doc_id, (a, b, c, replacement) in enumerate(parts)
    ]
    versions = make_df(spark, rows, f"{VERSIONS_SCHEMA}, other string")
    results = compare_versions(
        versions, "old", {"edit": "new", "swap": "other"}
    ).collect()
    assert all(
        row.edit.likeness == 0 and 0 <= row.edit.resemblance < 1 for row in results
    )
    assert sum(row.edit.revised for row in results) >= 170
    assert sum(row.edit.resemblance for row in results) / 200 == pytest.approx(
        0.8 * 76 / 160, abs=0.05
    )
    assert all(row.swap.revised == row.swap.resemblance == 0 for row in results)


def test_fingerprint_and_text_comparisons_report_same_revisions(spark):
    rng = random.Random(12)
    lines = [generate_text(rng, 200) for _ in range(4)]
    texts = ("\n".join(lines[:3]), "\n".join([lines[0], f"new {lines[1]}", lines[3]]))
    versions = make_df(spark, [(1, *texts), (2, None, " ")], VERSIONS_SCHEMA)
    compared = compare_versions(versions, "old", {"change": "new"}).withColumn(
        "other", F.col("change.fingerprint")
    )
    edited, blank = collect_sorted(
        compare_fingerprints(compared, "fingerprint", "other")
    )
    assert edited.difference == edited.change and blank.difference == blank.change
    assert (edited.change.revised, blank.change.revised, blank.change.resemblance) == (
        1,
        0,
        1,
    )
    assert (edited.change.likeness, edited.change.resemblance) == pytest.approx(
        (1 / 5, 1.8 / 4)
    )


def test_fingerprint_ignores_extra_whitespace_and_paragraph_order(spark):
    texts = [
        "one two\nthree",
        " one \t two\r\n\r\nthree\n",
        "three\none two",
        "one\ntwo three",
        "One two\nthree",
    ]
    fingerprints = [
        row.fingerprint
        for row in collect_sorted(with_fingerprint(make_texts_df(spark, texts)))
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(
        make_df(spark, [], VERSIONS_SCHEMA), "old", {"change": "new"}
    ).isEmpty()
