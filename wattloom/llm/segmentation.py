"""Word segmentation of concatenated names, using Viterbi search over unigram probabilities.

The lexicon is a table of all words in a corpus. Each name is joined to it to find candidate words.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frequencies import count_words
from wattloom.operators.frames import small_frame, summarize
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialize

# Minimum relative frequency assigned to a required word.
_REQUIRED_WORD_FREQUENCY = 1e-4
_COST_PER_UNKNOWN_LETTER = math.log(10)

# Length of the word prefix used as the join key. The Viterbi search checks longer words in full.
_KEY_PREFIX_LENGTH = 16


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of word counts (`word`, `occurrences`) and the total count."""

    words: DataFrame
    total: float

    def segment(self, names: DataFrame) -> DataFrame:
        """Split each distinct `name` (one or more lower-case letters) into its likeliest `words`."""
        total = self.total

        def segment_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(batch["name"].to_pylist(), batch["counts"].to_pylist())
                segmented = [
                    segment_words(name, dict(counts or ()), total)
                    for name, counts in rows
                ]
                words = pa.array(segmented, pa.list_(pa.string()))
                yield pa.record_batch({"name": batch["name"], "words": words})

        names = materialize(
            names.selectExpr("name", "md5(name) as id").distinct(), "names"
        )
        letters = names.selectExpr("id", "explode(array(split(name, ''))) as letters")
        substrings_expr = f"explode(transform(letters, (_, n) -> slice(letters, n + 1, {_KEY_PREFIX_LENGTH})))"
        substrings = letters.selectExpr("id", f"{substrings_expr} as head")
        keys_expr = "explode(transform(head, (_, n) -> array_join(slice(head, 1, n + 1), ''))) as key"
        keyed_words = self.words.selectExpr(
            "*", f"left(word, {_KEY_PREFIX_LENGTH}) as key"
        )
        candidates = lookup(
            substrings.selectExpr("id", keys_expr).distinct(),
            keyed_words,
            ["key"],
            "inner",
        )
        counts_expr = "map_from_entries(collect_list((word, occurrences)))"
        with_counts = names.join(
            summarize(candidates, ["id"], counts=counts_expr), "id", "left"
        )
        return with_counts.mapInArrow(
            segment_batches, "name string, words array<string>"
        )


def fit_lexicon(docs: DataFrame, text: Column, required: Iterable[str] = ()) -> Lexicon:
    """Build a lexicon of all alphabetic words, applying a frequency floor to `required` words."""
    counts = count_words(docs, text, F.lit("")).filter(F.col("word").rlike(r"^\p{L}+$"))
    words, required = materialize(counts.drop("label"), "lexicon"), sorted(
        set(required)
    )
    is_required = F.col("word").isin(required)
    entries = F.collect_list(F.when(is_required, F.struct("word", "occurrences")))
    total, observed = words.agg(
        F.sum("occurrences"), F.map_from_entries(entries)
    ).first()
    total = max(total or 0, 1 / _REQUIRED_WORD_FREQUENCY)
    boosted = [
        (word, max(observed.get(word, 0), total * _REQUIRED_WORD_FREQUENCY))
        for word in required
    ]
    boosted = small_frame(docs.sparkSession, boosted, "word string, occurrences double")
    return Lexicon(words.filter(~is_required).union(boosted), total)


def word_cost(word: str, counts: Mapping[str, float], total: float) -> float:
    """Return the negative log probability of a word.

    An unknown word has probability `1 / total`, divided by 10 for each letter after the first.
    """
    if word in counts:
        return math.log(total / counts[word])
    return math.log(total) + _COST_PER_UNKNOWN_LETTER * (len(word) - 1)


def segment_words(text: str, counts: Mapping[str, float], total: float) -> list[str]:
    """Split `text` at minimum cost into words of any length. Ties favour a longer last word."""
    lengths = sorted(set(map(len, counts)))
    best = [(0.0, 0)]
    # Extending an unknown word has a constant cost per letter, so only its best start is tracked.
    unknown = math.inf, 0
    for end in range(1, len(text) + 1):
        extended = unknown[0] + _COST_PER_UNKNOWN_LETTER, unknown[1]
        unknown = min(extended, (best[-1][0] + math.log(total), end - 1))
        starts = (
            end - n for n in lengths if n <= end and text[end - n : end] in counts
        )
        known = (
            (best[start][0] + word_cost(text[start:end], counts, total), start)
            for start in starts
        )
        best.append(min([unknown, *known]))
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
