"""Detect and collapse periodic runs (tandem repeats), such as repetition loops in generated text.

A run is a maximal span of words in which words one period apart are identical. Its period is the
smallest for which that holds. Texts are processed without a shuffle, and the cost per word is
logarithmic in the text's length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import with_text_columns
from wattloom.llm.ragged import offsets_of
from wattloom.llm.squares import TandemRepeatDetector
from wattloom.llm.words import Words, split_at_whitespace

_OUTPUT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"
_WORD_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run must span at least `min_words` words and `min_repeats` periods."""

    min_words: int = 24
    min_repeats: float = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run repeats at least twice")


def with_periodic_runs(
    docs: DataFrame, settings: RunSettings = RunSettings(), text: str = "text"
) -> DataFrame:
    """Add `n_words`, the `runs` (start, length, period), and the `collapsed` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap or
    nest, and are sorted by start and then by period. Collapsing drops every word that lies in a run
    after its first period, and joins the remaining words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Duplicate rows are preserved.
    """
    return with_text_columns(
        docs, [text], _OUTPUT_SCHEMA, partial(_find_runs, settings)
    )


def most_repetitive_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are no runs."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)


def _find_runs(settings: RunSettings, texts: pa.StringArray) -> tuple:
    # All texts share one detector. A unique sentinel after each keeps runs from spanning texts.
    words = split_at_whitespace(texts)
    detector = TandemRepeatDetector(settings.min_words)
    sentinels = len(words.vocabulary) + np.arange(len(texts))
    stream = np.insert(words.codes, words.offsets[1:], sentinels)
    for batch_start in range(0, len(stream), _WORD_BATCH_SIZE):
        detector.append(stream[batch_start : batch_start + _WORD_BATCH_SIZE])
    candidates = detector.runs()
    starts, lengths, periods = candidates[
        candidates[:, 1] >= settings.min_repeats * candidates[:, 2]
    ].T

    text_offsets = words.offsets + np.arange(len(texts) + 1)
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [starts - text_offsets[text_indices], lengths, periods],
        ["start", "length", "period"],
    )
    runs_per_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets).astype(np.int32), runs
    )
    collapsed = _remove_word_ranges(
        words, starts - text_indices + periods, starts - text_indices + lengths
    )
    return np.diff(words.offsets), runs_per_text, collapsed


def _remove_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Return the texts with the words in each [start, end) range removed."""
    bincount = partial(np.bincount, minlength=len(words.codes) + 1)
    keep_mask = np.cumsum(bincount(starts) - bincount(ends))[:-1] == 0
    offsets = offsets_of(keep_mask)[words.offsets].astype(np.int32)
    retained_words = pa.ListArray.from_arrays(
        offsets, words.vocabulary.take(words.codes[keep_mask])
    )
    return pc.binary_join(retained_words, " ")
