"""Test that multi-index hashing returns the same nearest neighbours as a brute-force search."""

import random

from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.definitions import NEAREST_SIGN_CODES_SQL
from starcart.llm.hamming import nearest_codes, sign_code
from tests.llm.support import run_sql, make_df
from tests.support import assert_same_rows

CODES_SCHEMA = "vec_id long, code binary"


def brute_force_knn(query_codes, codes, k):
    for query_id, query_code in query_codes:
        distances = sorted(
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), vec_id)
            for vec_id, code in codes
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(distances[:k], 1)
        )


def search(spark, query_codes, codes, **options):
    neighbours = nearest_codes(
        make_df(spark, query_codes, CODES_SCHEMA),
        make_df(spark, codes, CODES_SCHEMA),
        **options
    )
    return sorted(map(tuple, neighbours.collect()))


def test_full_recall_on_sample_embeddings(spark, corpus_dir):
    expected = run_sql(corpus_dir, "embeddings", NEAREST_SIGN_CODES_SQL)
    assert_same_rows(queries.nearest_sign_codes(spark, corpus_dir), expected)


def test_skewed_long_codes_match_brute_force_across_shards_and_query_blocks(spark):
    rng = random.Random(2)
    hot_code = rng.getrandbits(128)
    code_factories = [
        lambda: hot_code,
        lambda: hot_code ^ 1 << rng.randrange(128),
        lambda: rng.getrandbits(128),
    ]
    codes = [(i - 50, code_factories[i % 3]().to_bytes(16)) for i in range(450)]
    assert search(spark, codes[::4], codes, k=7, shard_rows=60) == sorted(
        brute_force_knn(codes[::4], codes, 7)
    )


def test_handles_nulls_duplicates_and_maximum_distance(spark):
    codes = [
        (1, b"\xff\xff"),
        (2, b"\x01"),
        (2, b"\x03"),
        (2, b"\x01"),
        (3, None),
        (4, b""),
        (None, b"\0\0"),
    ]
    assert search(spark, [(9, b"\0"), (9, b"\0"), (8, None)], codes) == [
        (9, 1, 2, 1),
        (9, 2, 1, 16),
    ]


def test_empty_codes_or_queries_return_no_neighbours(spark):
    df = make_df(spark, [(1, b"a")], CODES_SCHEMA).withColumns(
        dict.fromkeys(["id", "distance", "shard"], F.lit("x"))
    )
    assert (
        nearest_codes(df, df.limit(0)).isEmpty()
        and nearest_codes(df.limit(0), df).isEmpty()
    )
    assert list(map(tuple, nearest_codes(df, df).collect())) == [(1, 1, 1, 0)]


def test_sign_code_sets_bits_for_positive_components(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -0.0, 3.0],),
        ([],),
        (None,),
    ]
    codes = make_df(spark, vectors, "vector array<float>").select(
        sign_code(F.col("vector"))
    )
    assert [code for (code,) in codes.collect()] == [b"\x86\x80", None, None]
