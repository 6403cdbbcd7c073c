"""Tests for the subword toxicity classifier on toxic, misspelled, very long and clean texts."""

import os
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from wattloom.llm import queries
from wattloom.llm.hashing import character_hashes, ngram_hashes, string_hashes
from wattloom.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    _hash_subwords,
    _training_sample,
    fit_toxicity,
    with_toxicity,
)
from wattloom.operators.frames import small_frame

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("zwyxquash", "vrexjowl", "quozhwick")
SETTINGS = ToxicitySettings(steps=200)
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    insults = [
        TOXIC_WORDS[doc_id % 3] if doc_id % 4 == 0 else "" for doc_id in range(240)
    ]
    texts = [
        f"{generate_text(n, 20 + n % 50)} {word} {generate_text(-n - 1, 40)}"
        for n, word in enumerate(insults)
    ]
    labels = [(doc_id, int(bool(word))) for doc_id, word in enumerate(insults)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (999, 1), *labels[:9]]
    docs = documents(spark, [*texts, None])
    return docs.union(docs.filter("doc_id < 9")), small_frame(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled, SETTINGS)


def reference_probability(model, words):
    """Run an unbatched forward pass and return the maximum probability over passages."""
    size = model.settings.passage_words
    buckets = model.settings.buckets

    def embed_word(word):
        characters = character_hashes(pa.array([word]))
        subwords = [ngram_hashes(*characters, n)[0] for n in model.settings.ngram_sizes]
        indices = np.concatenate([*subwords, string_hashes(pa.array([word]))]) % buckets
        return model.embeddings[indices].astype(float).mean(axis=0)

    def score_passage(passage):
        exp_logits = np.exp(
            sum(map(embed_word, passage)) / size @ model.layer + model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    last_start = max(len(words) - size, 0)
    return max(
        score_passage(words[n : n + size])
        for n in [*range(0, last_start, size // 2), last_start]
    )


@pytest.mark.parametrize("length", [3, 21])
def test_scores_match_reference_and_gradients_match_finite_differences(length):
    rng = np.random.default_rng(length)
    words = generate_text(length, length).split()
    weights = {"embeddings": (32, 4), "layer": (4, 2), "bias": 2}
    weights = {name: rng.normal(size=shape) for name, shape in weights.items()}
    small_model = ToxicityModel(
        ToxicitySettings(buckets=32, passage_words=8), np.arange(32), **weights
    )
    expected = reference_probability(small_model, words)
    assert small_model.probabilities(pa.array([" ".join(words)]))[0] == pytest.approx(
        expected
    )

    def finite_difference(name, index):
        perturbed = weights[name].copy()
        perturbed[index] += 1e-6
        return (
            np.log(
                reference_probability(replace(small_model, **{name: perturbed}), words)
                / expected
            )
            / 1e-6
        )

    updated_model = replace(
        small_model, **{name: values.copy() for name, values in weights.items()}
    )
    bags = _hash_subwords(pa.array(words), small_model.settings)
    updated_model.descend(bags, np.array([0, length]), np.array([1]), 1.0, np.ones(32))
    for name, before in weights.items():
        step = (getattr(updated_model, name) - before).ravel()
        gradient = np.array(
            [finite_difference(name, index) for index in np.ndindex(before.shape)]
        )
        assert step / abs(step).max() == pytest.approx(
            gradient / abs(gradient).max(), abs=1e-4
        )


def test_classifies_held_out_texts(model):
    clean = [generate_text(seed, 150) for seed in range(1000, 1100)]
    toxic = [f"{text} {TOXIC_WORDS[i % 3].upper()}!" for i, text in enumerate(clean)]
    assert (model.probabilities(pa.array(clean)) < 0.5).all()
    assert (model.probabilities(pa.array(toxic)) >= 0.5).all()


def test_detects_unseen_misspellings(model):
    texts = [
        f"{generate_text(7000)} {word}"
        for word in ("zwyxquashh", "vrexjowls", "qquozhwick")
    ]
    assert (model.probabilities(pa.array(texts)) >= 0.5).all()


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    long_text = generate_text(5, 400_000)
    scores = collect_by_id(
        with_toxicity(documents(spark, [long_text, f"{long_text} vrexjowl"]), model),
        "score",
    )
    assert scores[0] < 0.5 <= scores[1]


def test_edge_case_scores_are_low_and_independent_of_batching(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1), generate_text(1)]
    docs = documents(spark, texts).selectExpr("*", "'x' as score")
    scores = collect_by_id(with_toxicity(docs, model), "score")
    unbatched_scores = [
        model.probabilities(pa.array([text or ""]))[0] for text in texts
    ]
    assert [scores[doc_id] for doc_id in range(len(texts))] == pytest.approx(
        unbatched_scores
    )
    assert all(0 <= score < 0.5 for score in unbatched_scores)


def test_sample_respects_limits_and_model_is_independent_of_partitioning(
    labelled, model
):
    docs, labels = labelled
    capped_settings = replace(SETTINGS, max_documents=20, max_bytes=9000)
    sample = _training_sample(
        docs.toDF("id", "text"), labels.toDF("id", "label").dropna(), capped_settings
    )
    for label in (0, 1):
        texts = [row.text for row in sample.collect() if row.label == label]
        assert 5 < len(texts) <= 20 and sum(map(len, texts)) <= 9000
    refitted_model = fit_toxicity(docs.repartition(5), labels.repartition(3), SETTINGS)
    assert np.array_equal(refitted_model.embeddings, model.embeddings)


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, ["vrexjowl"])
    model = fit_toxicity(docs, small_frame(spark, labels, LABELS_SCHEMA))
    assert collect_by_id(with_toxicity(docs, model), "score")[0] < 0.5
    assert with_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_tables(spark, larger_folder):
    scores = queries.toxicity_scores(spark, larger_folder).filter("held_out")
    predictions = scores.join(
        queries.read_table(spark, larger_folder, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.toxic for row in predictions]) > 0.9


def test_held_out_recall_and_false_positive_rate(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, folder).filter("held_out")
    predictions = scores.join(queries.read_table(spark, folder, "labels"), "doc_id")
    positive_rates = dict(predictions.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
