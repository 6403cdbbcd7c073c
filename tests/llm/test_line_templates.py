"""Tests that only recurring template lines are removed, regardless of their variable fields."""

import math
import random
from collections import Counter, defaultdict

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import LARGE_DATA_CONF, settings
from wattloom.llm import line_templates
from wattloom.llm.line_templates import TemplateSettings, remove_template_lines


def clean_texts(spark, texts, **options):
    result_df = remove_template_lines(
        documents(spark, texts), TemplateSettings(**options)
    )
    return [row.text for row in sorted(result_df.collect())]


def reference_clean_texts(texts, options):
    """Remove template lines in pure Python, assuming no fields need masking."""
    leaves = defaultdict(set)
    for line in "\n".join(texts).split("\n"):
        leaves[len(line.split()), *line.split()[: options.leading_tokens]].add(line)
    templates = {}
    for leaf, lines in leaves.items():
        support = Counter(token for line in lines for token in enumerate(line.split()))
        num_constants = max(
            options.min_constants, math.ceil(leaf[0] * options.constant_percent / 100)
        )
        for line in lines:
            indexed_tokens = list(enumerate(line.split()))
            ranked = sorted(map(support.get, indexed_tokens), reverse=True)
            min_support = (
                ranked[num_constants - 1] if num_constants <= len(ranked) else 1
            )
            template_key = (
                leaf,
                *(token for token in indexed_tokens if support[token] >= min_support),
            )
            templates[line] = template_key if min_support > 1 else line
    doc_freq = Counter(
        t for text in set(texts) for t in set(map(templates.get, text.split("\n")))
    )
    is_rare = {
        line: doc_freq[templates[line]] < options.min_documents for line in templates
    }
    return ["\n".join(filter(is_rare.get, text.split("\n"))) for text in texts]


def test_removes_templates_with_variable_fields_and_words(spark):
    # Synthetic body text wrapped in synthetic boilerplate.
    texts = [
        f"Visitor {n} since 2020-01-0{n} at n{n}@example.org\n{generate_text(n)}\n\n"
        f"Posted by {name} in the  general forum\r\n{n} {n + 1}\nAll rights reserved"
        for n, name in enumerate(words(99, 6))
    ]
    assert clean_texts(spark, texts) == [
        f"{generate_text(n)}\n\n{n} {n + 1}" for n in range(6)
    ]
    assert clean_texts(spark, texts[:4]) == texts[:4]
    assert (
        sum(a == b for a, b in zip(clean_texts(spark, texts, keep_one=True), texts))
        == 1
    )


def test_ignores_duplicate_documents_and_repeats_within_document(spark):
    log = "\n".join(f"Started the worker named {name} again" for name in words(1, 30))
    texts = [
        log,
        *[generate_text(1)] * 9,
        *(f"It was {generate_text(n, 8)}" for n in range(9)),
    ]
    assert clean_texts(spark, texts) == texts


def test_large_leaf_groups_match_reference(spark):
    rng = random.Random(3)

    def make_line():
        return " ".join(
            rng.choices("abcdefg", [40, 9, 5, 3, 2, 1, 1], k=rng.randint(1, 9))
        )

    texts = ["\n".join(make_line() for _ in range(4)) for _ in range(300)]
    with settings(spark, LARGE_DATA_CONF):
        actual = clean_texts(spark, texts)
    assert actual == reference_clean_texts(texts, TemplateSettings())
    assert 0 < sum(map(len, actual)) < sum(map(len, texts))


def test_handles_edge_case_rows_long_text_and_column_name_collisions(spark):
    long_text = "\n".join(f"menu\n{word}" for word in words(1, 30_000))
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "menu", *(f"menu\n{n}" for n in range(3)), long_text]
    )
    docs = docs.selectExpr(
        "*", "1 as text_key", "2 as lines", "3 as doomed", "4 as lines_removed"
    )
    result_df = remove_template_lines(docs.union(docs))
    assert sorted(result_df.columns) == sorted(docs.columns) and result_df.count() == 26
    actual = collect_by_id(
        result_df.select("doc_id", "text", "lines_removed"), "text", "lines_removed"
    )
    assert [actual[n] for n in range(10)] == [
        *((t, 0) for t in EDGE_CASE_TEXTS),
        ("", 1),
        ("0", 1),
    ]
    expected_lines = [line for line in long_text.split("\n") if line != "menu"]
    assert actual[12] == ("\n".join(expected_lines), 60_000 - len(expected_lines))
    assert remove_template_lines(documents(spark, [])).isEmpty()


def test_plans_contain_no_python_udfs(spark, monkeypatch):
    dfs = []
    original_materialize = line_templates.materialize

    def materialize_spy(df, purpose):
        dfs.append(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(line_templates, "materialize", materialize_spy)
    dfs.append(remove_template_lines(documents(spark, ["a"])))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not any(keyword in plans for keyword in ("Python", "Pandas", "Arrow"))
