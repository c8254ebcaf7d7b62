"""Test the quality classifier's accuracy, determinism and edge cases. The low-quality text is synthetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.quality import FtrlOptimizer, train_quality_model
from tests.llm.support import (
    make_df,
    collect_sorted,
    generate_text,
    read_parquet_rows,
    make_texts_df,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(text):
    return " ".join(f"{word.upper()}!!" for word in text.split())


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(3)
    texts = [
        (
            generate_text(rng, 60)
            if doc_id % 3
            else make_low_quality_text(generate_text(rng, 60))
        )
        for doc_id in range(150)
    ]
    return make_texts_df(spark, texts), make_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training, shard_examples=50)


def test_held_out_recall_meets_per_class_thresholds(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(corpus_dir, "labels")
    }
    predictions = queries.quality_scores(spark, corpus_dir).collect()
    assert len(predictions) == len(read_parquet_rows(corpus_dir, "documents"))
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_ftrl_matches_published_update_rule():
    optimizer = FtrlOptimizer(alpha=0.3, beta=1.0, l1=0.2, l2=0.5, epochs=6)
    values = [1.0, -2.0, 0.01]
    linear_acc, grad_sq_sums = [0.0] * 3, [0.0] * 3

    def compute_weight(i):
        thresholded = math.copysign(max(abs(linear_acc[i]) - 0.2, 0), linear_acc[i])
        return -thresholded / ((1 + math.sqrt(grad_sq_sums[i])) / 0.3 + 0.5)

    for _ in range(6):
        weights = [compute_weight(i) for i in range(3)]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - 1
        for i, value in enumerate(values):
            new_sq_sum = grad_sq_sums[i] + (error * value) ** 2
            linear_acc[i] += (
                error * value
                - (math.sqrt(new_sq_sum) - math.sqrt(grad_sq_sums[i]))
                / 0.3
                * weights[i]
            )
            grad_sq_sums[i] = new_sq_sum
    fitted_weights = optimizer.fit([(np.arange(3), np.array(values), 1)])
    assert fitted_weights[:3] == pytest.approx(
        [compute_weight(0), compute_weight(1), 0.0]
    )


def test_score_uses_full_text_and_handles_edge_cases(spark, model):
    clean_text = generate_text(random.Random(4), 60)
    texts_df = make_texts_df(
        spark,
        [
            clean_text,
            clean_text,
            make_low_quality_text(clean_text),
            f"{clean_text} {make_low_quality_text(clean_text) * 3000}",
            None,
            "",
            " \n",
        ],
    )
    scores = [
        row.score
        for row in collect_sorted(
            model.score(texts_df.withColumn("score", F.lit("clash")))
        )
    ]
    assert scores[0] == scores[1] > 0.8 and scores[2] < 0.2 and scores[3] < 0.2
    assert 0 < scores[4] == scores[5] == scores[6] < 1


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, training, model
):
    texts_df, labels_df = training
    dirty_labels_df = labels_df.union(labels_df).union(
        make_df(spark, [(None, 1), (1, None), (2, 7), (999, 0)], LABELS_SCHEMA)
    )
    dirty_texts_df = (
        texts_df.union(texts_df).repartition(5).withColumn("label", F.lit(0))
    )
    retrained = train_quality_model(dirty_texts_df, dirty_labels_df, shard_examples=50)
    assert dict(zip(retrained.features, retrained.weights)) == dict(
        zip(model.features, model.weights)
    )


def test_empty_training_set_scores_every_text_one_half(training):
    texts_df, labels_df = training
    empty_model = train_quality_model(texts_df.limit(0), labels_df)
    assert {row.score for row in empty_model.score(texts_df).collect()} == {0.5}
    assert empty_model.score(texts_df.limit(0)).isEmpty()
