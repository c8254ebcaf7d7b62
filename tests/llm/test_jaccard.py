"""Test the adaptive prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starcart.llm import jaccard, queries
from starcart.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from starcart.llm.jaccard import JaccardJoin
from tests.llm.support import (
    run_sql,
    make_df,
    collect_sorted,
    generate_text,
    make_texts_df,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def reference_connected_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_near_duplicates(seed, count=250):
    """Repeatedly mutate texts from a small vocabulary so many pairs fall just above and below any threshold."""
    rng = random.Random(seed)
    texts = [rng.choices("abcdefgH", k=rng.randint(3, 70)) for _ in range(12)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                "abcdefgh", k=rng.randrange(3)
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


def test_near_duplicate_groups_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, "documents", NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(0.8, width=2, max_matches=20, verify_cost=10)]
)
def test_components_match_brute_force(spark, join):
    texts = generate_near_duplicates(join.width)
    sets = [shingles(text, join.width) for text in texts]
    component_ids = reference_connected_components(
        len(sets), brute_force_similar_pairs(sets, join.threshold)
    )
    expected = list(zip(range(len(texts)), map(len, sets), component_ids))
    assert (
        list(map(tuple, collect_sorted(join.components(make_texts_df(spark, texts)))))
        == expected
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(0.4, width=3, max_matches=30, verify_cost=1)]
)
def test_finds_all_similar_pairs_of_distinct_sets(spark, join):
    texts = generate_near_duplicates(join.width)
    sets = [shingles(text, join.width) for text in texts]
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    links_df, members_df = join.links(make_texts_df(spark, texts))
    assert [row.representative for row in collect_sorted(members_df)] == representatives
    expected = [
        (a, b)
        for a, b in brute_force_similar_pairs(sets, join.threshold)
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert sorted(links_df.collect()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in expected
    ]


def test_prefixes_extend_only_when_verification_is_expensive(spark):
    def get_required_match_counts(verify_cost):
        _, prefixes_df = JaccardJoin(verify_cost=verify_cost)._index(
            make_texts_df(spark, generate_near_duplicates(1))
        )
        return {
            row[0] for row in prefixes_df.selectExpr("length - shortest + 1").collect()
        }

    assert get_required_match_counts(0) == {1}
    assert len(get_required_match_counts(0.3)) > 2


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = generate_text(random.Random(9), 80)
    candidate_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates_df, prefixes_df):
        candidate_counts.append(
            candidates_df.select("id", "other_id").distinct().count()
        )
        return original_verify(join, candidates_df, prefixes_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    monkeypatch.setattr(jaccard, "_BROADCAST_ROWS", 0)
    deduplicated_df = JaccardJoin().deduplicate(
        make_texts_df(spark, [f"{base_text} page {i}" for i in range(3_000)])
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert sum(candidate_counts) < 6_000


def test_deduplicate_handles_edge_cases(spark):
    long_text = " ".join(map(str, range(60_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "É"),
        (7, "é"),
        (8, long_text),
    ]
    rows += [
        (9, long_text + " end"),
        (10, "twice"),
        (10, "twice"),
        (11, "this"),
        (11, "that"),
        (None, "é"),
        (None, "é"),
    ]
    # These two share three of four shingles, so their similarity is exactly the threshold.
    rows += [(12, "a b c d e f g"), (13, "a b c d e f g h")]
    documents_df = make_df(spark, rows, "doc_id long, text string")
    documents_df = documents_df.withColumns(
        dict.fromkeys(["id", "size", "marked", "component_id"], F.lit("mine"))
    )
    deduplicated_df = JaccardJoin().deduplicate(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        12,
    ]


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(make_texts_df(spark, [])).isEmpty()
