"""Synthetic text generators and DataFrame helpers for tests."""

import random

from wattloom.operators.frames import small_frame

SYNTHETIC_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "?!",
    "😀 日本語 e\u0301\u00a0ß",
    "a\x00b",
]


def words(seed, count, syllables=SYNTHETIC_SYLLABLES):
    rng = random.Random(seed if seed >= 0 else f"negative {seed}")
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count=60, syllables=SYNTHETIC_SYLLABLES):
    return " ".join(words(seed, count, syllables))


def documents(spark, texts):
    return small_frame(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_by_id(df, *columns):
    """Collect a dict keyed by the first column, with tuple values if several columns are given."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
