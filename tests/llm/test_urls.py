"""Tests that URLs are classified by matching rules, falling back to a word-based model."""

import math
from collections import Counter
from itertools import permutations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, documents
from wattloom.llm import queries
from wattloom.llm.segmentation import fit_lexicon, segment_words, word_cost
from wattloom.llm.urls import (
    UNWANTED_TERMS,
    UrlModel,
    fit_url_model,
    classify_urls,
    rule_table,
    segment_urls,
)
from wattloom.operators.frames import small_frame

# All URLs in this file are synthetic.
WORDS = "best casino bonus lucky spins garden tools city library news test"


def make_pages(spark, urls):
    return small_frame(spark, list(enumerate(urls)), "page_id long, url string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(documents(spark, [WORDS] * 100), F.col("text"))


@given(st.text("abc", min_size=1, max_size=8))
def test_segmentation_returns_most_likely_split(letters):
    counts = {"a": 500, "ab": 90, "ba": 4000, "abb": 7, "bab": 2}

    def total_cost(words):
        return sum(word_cost(word, counts, 10_000) for word in words)

    separator_options = product(["", " "], repeat=len(letters))
    splits = [
        "".join(map("".join, zip(letters, seps))).split() for seps in separator_options
    ]
    actual = segment_words(letters, counts, 10_000)
    assert "".join(actual) == letters
    assert total_cost(actual) == pytest.approx(min(map(total_cost, splits)))


def test_lexicon_includes_rare_and_long_words(spark):
    long_word = "überlang" * 5
    similar_word = "überlang" * 4 + "er"
    docs = documents(
        spark, ["The best bonus, 2 best", None, "roads", long_word, similar_word]
    )
    lexicon = fit_lexicon(docs, F.col("text"), required=["casino", "ads", "best"])
    expected = [
        ["the", "best", "casino", "bonus"],
        ["best", "roads"],
        ["the", long_word, "q" * 30],
    ]
    names = small_frame(
        spark, [("".join(words),) for words in expected * 2], "name string"
    )
    assert sorted(row.words for row in lexicon.segment(names).collect()) == sorted(
        expected
    )


def test_classifies_unseen_hosts_by_segmented_words(spark, lexicon):
    train_hosts = [
        "bestcasinobonus",
        "luckycasinospins",
        "bestgardentools",
        "citylibrary",
        "citynews",
    ]
    examples = make_pages(
        spark, [f"http://{name}.test/" for name in train_hosts * 5] + [None]
    )
    unseen_urls = [
        "http://LuckyBonusSpins.test",
        "http://gardennews.test",
        "http://x.test/casino%20bonus",
    ]
    segmented = segment_urls(examples.union(make_pages(spark, unseen_urls)), lexicon)
    model = fit_url_model(examples, segmented, F.col("url").contains("casino"))
    evidence = collect_by_id(model.evidence, "evidence")
    assert evidence["bonus"] == pytest.approx(math.log((6 / 51) / (1 / 61)))
    classified = classify_urls(
        make_pages(spark, unseen_urls), segmented, model, rule_table(spark, {})
    )
    assert collect_by_id(classified, "verdict") == {0: "block", 1: "allow", 2: "block"}


def test_url_parsing_and_rule_matching(spark, lexicon):
    long_host = "a" * 20_000
    expected = {
        "https://WWW.Example.org/es/x?a=/#b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/"),
        "http://É.telecom/de/": ("É.telecom", "/de/", None),
        f"http://{long_host}#/": (long_host, "", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = make_pages(spark, [*expected] * 2).selectExpr(
        "*", "1 as host", "2 as verdict", "3 as words"
    )
    segmented = segment_urls(pages, lexicon)
    rules = rule_table(spark, queries.URL_RULES)
    model = fit_url_model(make_pages(spark, []), segmented, F.lit(True))
    classified = classify_urls(pages, segmented, model, rules).collect()
    assert len(classified) == 2 * len(expected)
    for row in classified:
        assert (row.host, row.path, row.rule) == expected[row.url]
        assert row.verdict == queries.URL_RULES.get(row.rule, "allow")
    assert classify_urls(make_pages(spark, []), segmented, model, rules).isEmpty()


def test_longer_host_breaks_tie_between_equal_length_rules(spark, lexicon):
    pages = make_pages(spark, ["http://a.org/ab"])
    rules = rule_table(spark, {"org/ab": "block", "a.org/": "allow"})
    model = UrlModel(0.0, small_frame(spark, [], "word string, evidence double"))
    classified = classify_urls(pages, segment_urls(pages, lexicon), model, rules)
    assert collect_by_id(classified, "rule") == {0: "a.org/"}


def test_model_trained_from_page_texts_matches_naive_bayes_and_generalizes(
    spark, tmp_path
):
    sites = {
        "bonus lucky spins golden slots best": "Play at our <b>Casino</b>!",
        "garden tools city library news best": "Crossroads, no casinos.",
    }
    crawl = [
        (f"http://{''.join(name)}.test/", f"<p>{vocabulary} test. {text}</p>")
        for vocabulary, text in sites.items()
        for name in permutations(vocabulary.split(), 3)
    ]
    pages = small_frame(spark, crawl, "url string, html string")
    pages.selectExpr("xxhash64(url) as page_id", "*").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    rows = queries.url_verdicts(spark, str(tmp_path)).collect()
    positives, negatives = (
        [r for r in rows if r.unwanted == label and not r.held_out] for label in (1, 0)
    )
    counts = [
        Counter(word for row in group for word in row.words)
        for group in (positives, negatives)
    ]
    train_vocab = counts[0].keys() | counts[1].keys()

    def likelihood(words, counter):
        return math.prod(
            (counter[w] + 1) / (counter.total() + len(train_vocab))
            for w in words
            if w in train_vocab
        )

    for row in rows:
        joint = [
            (len(group) + 1) * likelihood(row.words, c)
            for group, c in zip((positives, negatives), counts)
        ]
        assert row.block_score == pytest.approx(joint[0] / sum(joint), abs=1e-9)
    assert train_vocab.isdisjoint(UNWANTED_TERMS)
    held_out = {(row.unwanted, row.verdict) for row in rows if row.held_out}
    assert held_out == {(True, "block"), (False, "allow")}


def test_model_blocks_only_suspicious_hosts_in_sample_table(spark, larger_folder):
    rows = queries.url_verdicts(spark, larger_folder).filter("rule is null").collect()
    assert {("-" in row.host, row.verdict) for row in rows} == {
        (True, "block"),
        (False, "allow"),
    }
