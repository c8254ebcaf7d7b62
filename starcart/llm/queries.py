"""Queries that apply the corpus operators to full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.llm import (
    extraction,
    hamming,
    language,
    licenses,
    mixing,
    pieces,
    quality,
)
from starcart.llm.corpus import in_fold, repartition_if_small, table
from starcart.llm.jaccard import JaccardJoin
from starcart.llm.license_templates import NOTICE_TEMPLATES, PHRASE_TEMPLATES
from starcart.llm.piece_model import PieceModel
from starcart.sources.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.3


def default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece BPE model from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return PieceModel.load(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector among all vectors, by Hamming distance of sign codes."""
    codes = table(spark, data_dir, "embeddings").select(
        "vec_id", hamming.sign_code(F.col("embedding")).alias("code")
    )
    return hamming.nearest_codes(codes.filter(F.col("vec_id") % 100 == 0), codes, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the `held_out` fold (one of five)."""
    documents = _load_document_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = quality.train_quality_model(
        documents, table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return model.score(repartition_if_small(documents)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the corpus word count across sources by cyclic weights and return the words `taken` per document."""
    documents = repartition_if_small(table(spark, data_dir, "documents"))
    word_counts = materialize(
        documents.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    copy_counts = mixing.with_copy_counts(
        word_counts, mixing.cyclic_weights(SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and flag whether they round-trip to the original text."""
    model = default_piece_model(tokenizer_dir)
    return pieces.encode(
        repartition_if_small(_load_document_texts(spark, data_dir)), model, verify=True
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin().components(
        repartition_if_small(_load_document_texts(spark, data_dir))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained without the `held_out` fold (one of four)."""
    held_out = in_fold(2, 4)
    model = language.train_language_model(
        table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.identify(
        repartition_if_small(_load_document_texts(spark, data_dir))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's license labels, with the count and first and last positions of base phrase matches."""
    scanned = licenses.scan_licenses(
        repartition_if_small(_load_document_texts(spark, data_dir)),
        PHRASE_TEMPLATES + NOTICE_TEMPLATES,
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(PHRASE_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        licenses.label_list(base_matches).alias("base_labels"),
        "labels",
        "score",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extraction.extract_articles(
        repartition_if_small(table(spark, data_dir, "pages"))
    )
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _load_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")
