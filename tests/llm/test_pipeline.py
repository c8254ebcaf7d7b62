"""Test that each pipeline stage's output feeds the next. Both clean and low-quality documents are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starcart.llm import pieces
from starcart.sources.scratch import materialize
from tests.llm.support import SYLLABLES, make_df, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
CLEAN = range(60)
JUNK = range(100, 120)
COPIES = range(200, 202)
LETTERLESS = range(300, 303)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    data_dir = tmp_path_factory.mktemp("corpus")
    languages = {doc_id: ("aa", "bb")[doc_id % 2] for doc_id in (*CLEAN, *JUNK)}
    texts = {
        doc_id: generate_text(rng, rng.randint(50, 90), language)
        for doc_id, language in languages.items()
    }
    texts |= {doc_id: texts[doc_id].replace(" ", "### ") for doc_id in JUNK}
    texts |= dict(
        zip((*COPIES, *LETTERLESS), (texts[0], texts[1] + " more", None, "", "123"))
    )
    sources = ("web", "web", "web", "books", None)
    rows = [
        (doc_id, text, languages.get(doc_id), sources[doc_id % 5])
        for doc_id, text in texts.items()
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "row", "size", "copies", "id"], F.lit("mine")
    )
    make_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in languages if doc_id % 4]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, folder, piece_model):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    doc_ids = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert set(doc_ids[1]) == {*CLEAN, *JUNK, *COPIES}
    assert set(doc_ids[2]) == {*CLEAN, *COPIES}
    assert doc_ids[3] == list(CLEAN)
    assert set(doc_ids[4]) < set(CLEAN) and len(doc_ids[4]) > len(set(doc_ids[4]))
    assert all(
        df.dtypes == stage_dfs[0].dtypes and df.subtract(stage_dfs[0]).isEmpty()
        for df in stage_dfs[1:5]
    )
    decoded_df = pieces.decode(stage_dfs[5], piece_model).select(*stage_dfs[4].columns)
    assert sorted(decoded_df.collect()) == sorted(stage_dfs[4].collect())


def test_language_filter_keeps_text_split_evenly_across_three_languages(spark, folder):
    rng = random.Random(13)
    rows = [
        (doc_id, generate_text(rng, 30, language), language, "web")
        for doc_id, language in enumerate([*SYLLABLES] * 5)
    ]
    segments = [
        generate_text(rng, 300, language).encode()[:900].decode(errors="ignore")
        for language in SYLLABLES
    ]
    documents_df = make_df(
        spark, [*rows, (-1, " ".join(segments), None, "web")], DOCUMENTS_SCHEMA
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, documents_df, folder)
    assert {row.doc_id for row in filtered_df.collect()} == set(range(-1, len(rows)))


@pytest.mark.parametrize(
    "learned", [("aa",), ("aa", "bb"), ("bb", "cc"), ("aa", "bb", "cc")], ids="+".join
)
def test_language_filter_drops_unseen_languages_but_keeps_short_and_mixed_texts(
    spark, folder, learned
):
    rng = random.Random(14)
    examples = [
        (generate_text(rng, 30, language), language) for language in learned * 20
    ]
    short_texts = [
        generate_text(rng, num_words, language)
        for language in learned
        for num_words in (1, 2, 5)
    ]
    mixed_text = " ".join(generate_text(rng, 40, language) for language in learned)
    known_language_texts = [
        *short_texts,
        *(f"“{text.upper()}” — 2024 🙂" for text in short_texts),
        mixed_text,
    ]
    unseen_language_texts = [
        generate_text(rng, 40, language)
        for language in SYLLABLES
        if language not in learned
    ]
    unseen_language_texts += [
        "This is how people would write about the weather today." + suffix
        for suffix in ("", " 12" * 200)
    ]
    rows = [
        *examples,
        *((text, None) for text in known_language_texts + unseen_language_texts),
    ]
    documents_df = make_df(
        spark,
        [(doc_id, *row, "web") for doc_id, row in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, documents_df, folder)
    assert {row.text for row in filtered_df.collect()} == {
        *dict(examples),
        *known_language_texts,
    }


def test_empty_corpus_produces_no_tokens(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in encoded_df.columns and encoded_df.isEmpty()
