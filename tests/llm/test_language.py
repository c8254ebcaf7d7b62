"""Test the recurrent network's gradients and full-text language identification."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.language import train_language_model
from starcart.llm.recurrent import PADDING, ByteNetwork
from tests.llm.support import (
    SYLLABLES,
    make_df,
    collect_sorted,
    generate_text,
    read_parquet_rows,
    make_texts_df,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = [
        (generate_text(rng, 30, language), language)
        for language in ["aa"] * 400 + ["bb", "cc"] * 10
    ]
    return make_df(
        spark,
        [*rows, (None, "dd"), ("123", "dd"), ("unlabelled", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_documents=24, updates=40)


def make_small_network():
    untrained = ByteNetwork.untrained(
        classes=3, hidden=4, random=np.random.default_rng(0)
    )
    return ByteNetwork(*(weights.astype(np.float64) for weights in untrained))


def reference_forward_pass(network, window):
    def softsign(values):
        return values / (1 + abs(values))

    def iter_logits(direction, symbols):
        state = np.zeros(network.recurrent.shape[-1])
        for symbol in symbols:
            input_proj = network.inputs[direction, :, symbol]
            hidden_proj = state @ network.recurrent[direction]
            update_gate, reset_gate = (
                1 + softsign(input_proj[:2] + hidden_proj[:2])
            ) / 2
            state = update_gate * state + (1 - update_gate) * softsign(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            yield network.outputs[direction] @ state

    exp_logits = np.exp(
        np.add(list(iter_logits(0, window)), list(iter_logits(1, window[::-1]))[::-1])
        + network.bias.T
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_batched_forward_pass_matches_bytewise_reference():
    network = make_small_network()
    windows = np.random.default_rng(1).integers(0, 256, (9, 5))
    expected = np.stack(
        [reference_forward_pass(network, window) for window in windows.T], axis=2
    )
    assert np.allclose(network.probabilities(windows), expected)


def test_backpropagation_matches_finite_differences():
    network = make_small_network()
    labels = np.array([2, 0])
    windows = np.array([[1, 2], [2, 0], [1, PADDING], [0, PADDING]])

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows != PADDING]
        ).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        for index in np.ndindex(
            weights[:, :, :3].shape if weights is network.inputs else weights.shape
        ):
            weights[index] += 1e-6
            perturbed_loss = compute_loss()
            weights[index] -= 1e-6
            assert (perturbed_loss - compute_loss()) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_network_is_bidirectional_and_masks_padding():
    network = make_small_network()
    windows = ([1, 2, 3], [1, 2, 3, PADDING], [1, 2, 4], [4, 2, 3])
    baseline, padded, changed_end, changed_start = (
        network.probabilities(np.array(window)[:, None]) for window in windows
    )
    assert np.allclose(padded[:3], baseline) and not padded[3].any()
    assert not np.allclose(changed_end[0], baseline[0]) and not np.allclose(
        changed_start[2], baseline[2]
    )


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(corpus_dir, "documents")
    }
    predictions = queries.document_languages(spark, corpus_dir).collect()
    assert len(predictions) == len(languages)
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_training_samples_rare_languages_regardless_of_partitioning(labelled, model):
    assert model.languages == tuple(SYLLABLES)
    retrained = train_language_model(
        labelled.repartition(5).withColumn("label", F.lit(1)),
        max_documents=24,
        updates=40,
    )
    assert all(map(np.array_equal, retrained.network, model.network))


def test_identify_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(6)
    short_text = generate_text(rng, 8, "bb")
    long_text = f"{generate_text(rng, 5_000, 'aa')} {generate_text(rng, 15_000, 'cc')}"
    texts_df = make_texts_df(
        spark, [short_text, short_text, long_text, None, "", "12 !? \n"]
    ).withColumn("score", F.lit("clash"))
    rows = collect_sorted(model.identify(texts_df))
    assert [row.lang_pred for row in rows] == ["bb", "bb", "cc", "und", "und", "und"]
    assert rows[0].score == rows[1].score > 0.9 and 0.7 < rows[2].score < 0.9
    assert rows[0].fit >= rows[0].score and rows[2].fit > 0.9
    assert {(row.score, row.fit) for row in rows[3:]} == {(0.0, 0.0)}


def test_empty_training_set_predicts_undetermined(labelled):
    empty_model = train_language_model(labelled.limit(0))
    assert {
        (row.lang_pred, row.score) for row in empty_model.identify(labelled).collect()
    } == {("und", 0.0)}
    assert empty_model.identify(labelled.limit(0)).isEmpty()
