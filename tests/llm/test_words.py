"""Test that word tokenization and hashing agree with plain Python regardless of batching."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcart.llm.batches import split_batch, to_utf8_bytes, with_arrow_columns
from starcart.llm.shingles import shingle_sets
from starcart.llm.words import Words
from tests.llm.support import collect_sorted, make_texts_df

TEXTS = st.lists(
    st.text(" \n\t\0\xa0aAbÉ", max_size=40).map(str.encode), min_size=1, max_size=6
)


@given(TEXTS)
def test_words_match_split_and_hash_consistently_without_collisions(texts):
    words = Words.of(pa.array([b"skipped", *texts]).slice(1))
    expected = [word for text in texts for word in text.split()]
    assert words.spellings().to_pylist() == expected
    assert words.counts().tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(TEXTS)
def test_shingle_sets_are_independent_of_batching(texts):
    shingles, offsets = shingle_sets(pa.array(texts), 3)
    for text, text_shingles in zip(texts, np.split(shingles, offsets[1:-1])):
        words = text.lower().split()
        assert len(text_shingles) == len(
            {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        )
        assert text_shingles.tolist() == shingle_sets(pa.array([text]), 3)[0].tolist()


def test_split_batch_limits_size_and_preserves_rows():
    batch = pa.array(["x" * size for size in (10, 5000, 0, 300, 300, 300, 1)])
    chunks = list(split_batch(batch, 400))
    assert pa.concat_arrays(chunks) == batch
    assert all(len(chunk) == 1 or chunk.nbytes <= 400 for chunk in chunks)


def test_arrow_columns_overwrite_existing_columns_and_evaluate_once(spark):
    texts_df = make_texts_df(spark, ["ab", None, "c"]).withColumns(
        {"computed": F.lit("mine"), "size": F.lit("old")}
    )
    sized_df = with_arrow_columns(
        texts_df,
        [to_utf8_bytes("text")],
        lambda texts: [list(map(len, texts.to_pylist()))],
        "size long",
        1,
    )
    filtered_df = sized_df.filter("size > 0")
    assert list(map(tuple, collect_sorted(filtered_df))) == [
        (0, "ab", "mine", 2),
        (2, "c", "mine", 1),
    ]
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
