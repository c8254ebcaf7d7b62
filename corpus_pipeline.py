"""Corpus preprocessing pipeline: language and quality filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.llm import language, mixing, pieces, quality
from starcart.llm.corpus import repartition_if_small, table
from starcart.llm.jaccard import JaccardJoin
from starcart.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, default_piece_model
from starcart.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    Documents that mix several of these languages are kept.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(language.has_letter())
    return _filter_original_rows(
        model.identify(_select_text_and_row(docs)), F.col("fit") >= MIN_LANGUAGE_SCORE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table."""
    model = quality.train_quality_model(docs, table(spark, sf_dir, "labels"))
    return _filter_original_rows(
        model.score(_select_text_and_row(docs)), F.col("score") >= MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return mixing.mix_corpus(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), mixing.word_count()
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing `text` with `token_ids` and `n_tokens`."""
    return pieces.encode(docs, default_piece_model()).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select `text` and the original row as a struct, so score columns cannot overwrite document columns."""
    return repartition_if_small(docs).select("text", F.struct("*").alias("row"))


def _filter_original_rows(scored: DataFrame, condition: Column) -> DataFrame:
    return scored.filter(condition).select("row.*")
