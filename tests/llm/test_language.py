"""Tests for word-level language identification with n-gram backoff for unknown words."""

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, documents, generate_text, words
from wattloom.llm import queries
from wattloom.llm.language import BACKOFF_ORDER, fit_language_model, with_language
from wattloom.operators.frames import small_frame

LABELLED_SCHEMA = "text string, lang string"
LANGUAGE_SYLLABLES = {
    "north": ["ka", "tur", "sk", "en", "vo"],
    "south": ["li", "ña", "ro", "en", "vo"],
}


def predictions(model, *texts):
    return model.predict(pa.array(texts))[0].tolist()


def test_backs_off_to_ngrams_only_for_unknown_words(spark):
    rows = [
        ("banana bananas bananal ananas", "fruit"),
        ("banan xylo quartz zinc", "stone"),
    ]
    model = fit_language_model(small_frame(spark, rows, LABELLED_SCHEMA))
    assert predictions(model, "banan", "BANANAK") == ["stone", "fruit"]
    assert predictions(model, "wqw", "wsw") == ["stone", "fruit"]


def test_scores_reflect_log_frequencies(spark):
    model = fit_language_model(
        small_frame(spark, [("a a a b", "x"), ("a b b b", "y")], LABELLED_SCHEMA)
    )
    languages, scores = model.predict(pa.array(["a", "a b", "b b b b"]))
    assert languages.tolist() == ["x", "x", "y"]
    assert scores == pytest.approx([3 / 4, 1 / 2, 9 / 10])


def test_scores_match_reference_with_tied_word_counts(spark):
    training = {
        lang: sorted(set(words(1, 300, syllables)))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
    }

    def extract_features(word, size):
        padded = f" {word} " if size > 1 else word
        return (
            [padded[n : n + size] for n in range(len(padded) - size + 1)]
            if size
            else [word]
        )

    @cache
    def get_frequencies(lang, size):
        counts = Counter(
            feature
            for word in training[lang]
            for feature in extract_features(word, size)
        )
        return {feature: count / counts.total() for feature, count in counts.items()}

    def score_word(word):
        for size in BACKOFF_ORDER:
            tables = [get_frequencies(lang, size) for lang in training]
            unseen_prob = min(min(table.values()) for table in tables) / 4
            if known := [
                f
                for f in extract_features(word, size)
                if any(f in table for table in tables)
            ]:
                return [
                    np.log([table.get(f, unseen_prob) for f in known]).mean()
                    for table in tables
                ]
        return [0, 0]

    rows = [(" ".join(vocabulary), lang) for lang, vocabulary in training.items()]
    model = fit_language_model(small_frame(spark, rows, LABELLED_SCHEMA))
    assert len(model.levels[0].gains) == sum(map(len, training.values()))
    for tokens in (words(seed, 5, ["ka", "li", "en", "x", "r"]) for seed in range(40)):
        odds = np.exp(
            np.sum(list(map(score_word, tokens)), axis=0) / np.sqrt(len(tokens))
        )
        [language], [score] = model.predict(pa.array([" ".join(tokens)]))
        assert score == pytest.approx(odds.max() / odds.sum(), rel=1e-5)
        assert odds[list(training).index(language)] == pytest.approx(odds.max())


def test_sampled_model_has_bounded_size_and_classifies_unseen_texts(spark):
    rows = [
        (generate_text(n, 20, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(80)
    ]
    rows += [*rows[:1] * 500, ("zzz " * 1000, "only long")]
    model = fit_language_model(
        small_frame(spark, rows, LABELLED_SCHEMA), sample_bytes=1500
    )
    assert len(model.languages) == 3 and 40 < len(model.levels[0].gains) <= 200
    for lang, syllables in LANGUAGE_SYLLABLES.items():
        assert set(
            predictions(
                model, *(generate_text(n, 12, syllables) for n in range(100, 150))
            )
        ) == {lang}


def test_classifies_hundreds_of_languages_in_small_batches(spark):
    texts = [generate_text(seed, 200) for seed in range(400)]
    docs = documents(spark, texts).selectExpr("*", "string(doc_id) as lang")
    actual = collect_by_id(
        with_language(docs.coalesce(1), fit_language_model(docs)), "lang_pred"
    )
    assert actual == {doc_id: str(doc_id) for doc_id in range(len(texts))}


def test_handles_edge_case_rows(spark):
    rows = [
        ("ka tur", "north"),
        ("ka tur", "north"),
        ("li ro", "south"),
        (None, "x"),
        ("li", None),
    ]
    model = fit_language_model(
        small_frame(spark, [*rows, ("123", "digits")], LABELLED_SCHEMA)
    )
    assert model.languages == ("north", "south")
    texts = [None, "", "12 ?!", "日本語", "ka " * 10 + "li " * 900_000]
    docs = documents(spark, texts).selectExpr("*", "1 as lang_pred", "'x' as score")
    actual = collect_by_id(with_language(docs, model), "lang_pred", "score")
    assert [actual[n] for n in range(5)] == [
        *[("und", 0)] * 3,
        ("north", 0.5),
        ("south", 1),
    ]


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(small_frame(spark, [], LABELLED_SCHEMA))
    assert collect_by_id(
        with_language(documents(spark, ["ka"]), model), "lang_pred"
    ) == {0: "und"}
    assert with_language(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_tables(spark, larger_folder):
    predictions_df = queries.document_languages(spark, larger_folder).filter("held_out")
    eval_df = predictions_df.join(
        queries.read_table(spark, larger_folder, "documents"), "doc_id"
    )
    assert np.mean([row.lang_pred == row.lang for row in eval_df.collect()]) > 0.97
