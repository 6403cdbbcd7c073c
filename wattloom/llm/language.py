"""Language identification that tries whole words first and backs off to character n-grams.

A word seen in any training language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known n-grams, backing off from five
characters to one. Each text is assigned the language with the highest total score over its words.
This is the HeLI method of Jauhiainen, Linden and Jauhiainen (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.batches import TEXT_CHUNK_BYTES, with_text_columns
from wattloom.llm.columns import as_text
from wattloom.llm.frequencies import count_words
from wattloom.llm.hashing import character_hashes, ngram_hashes, string_hashes
from wattloom.llm.ragged import (
    find_sorted,
    list_sums,
    offsets_of,
    parent_indices,
    select_lists,
)
from wattloom.llm.words import lower_case_words
from wattloom.operators.frames import collect_bounded, summarize
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
WHOLE_WORD = 0
BACKOFF_ORDER = (WHOLE_WORD, 5, 4, 3, 2, 1)

# A feature unseen in a language gets this fraction of the rarest known feature's frequency.
_UNSEEN_DISCOUNT = 0.25

# Scoring stores one value per word and language, so use smaller text chunks with more languages.
_LANGUAGES_PER_CHUNK = 16


class _BackoffLevel(NamedTuple):
    """Sparse map from features to their languages and log-frequency gains over unseen features."""

    features: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Languages, in descending order of training word count, and features per backoff level."""

    languages: tuple[str, ...]
    levels: dict[int, _BackoffLevel]

    def predict(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        words = lower_case_words(texts)
        has_letter = _has_letter(words.vocabulary)
        gains = self._word_gains(words.vocabulary, np.flatnonzero(has_letter))
        scores = np.array(
            [list_sums(row[words.codes], words.offsets, np.float64) for row in gains]
        )
        word_counts = list_sums(has_letter[words.codes], words.offsets, np.int64)

        # Words in a text are not independent, so divide by the square root of the word count.
        odds = np.exp(
            (scores - scores.max(axis=0)) / np.sqrt(np.maximum(word_counts, 1))
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=0)]
        return np.where(word_counts, predictions, UNDETERMINED), np.where(
            word_counts, 1 / odds.sum(axis=0), 0.0
        )

    def _word_gains(
        self, vocabulary: pa.StringArray, unscored: np.ndarray
    ) -> np.ndarray:
        gains = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for size, level in self.levels.items():
            features, offsets = _extract_features(vocabulary.take(unscored), size)
            feature_indices = find_sorted(level.features, features)
            word_indices = parent_indices(np.diff(offsets))[feature_indices >= 0]
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            entries, offsets = select_lists(
                level.offsets, feature_indices[feature_indices >= 0]
            )
            word_indices = np.repeat(word_indices, np.diff(offsets))
            flat_indices = (
                level.languages[entries].astype(np.int64) * len(vocabulary)
                + unscored[word_indices]
            )
            np.add.at(
                gains.ravel(),
                flat_indices,
                level.gains[entries] / match_counts[word_indices].astype(np.float32),
            )
            unscored = unscored[match_counts == 0]
        return gains


def fit_language_model(
    docs_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_bytes: int = 32 << 20,
) -> LanguageModel:
    """Fit a model from the unpruned word and n-gram counts of texts with a non-null `language`.

    Model size is bounded by the training sample: whole texts are sampled by hash, up to
    `sample_bytes` split evenly across languages. Each language's shortest text is always included.
    Duplicate texts all contribute to the counts, but count only once towards the byte limit.
    """
    labelled_df = docs_df.select(F.col(language).cast("string"), as_text(text)).toDF(
        "label", "text"
    )
    sample_df = _sample_training_texts(
        labelled_df.filter("label is not null and text != ''"), sample_bytes
    )
    word_counts_df = count_words(sample_df, F.col("text"), F.col("label"))
    partial_counts_df = word_counts_df.mapInArrow(
        _count_features, "label string, size int, feature long, occurrences long"
    )
    counts_df = summarize(
        partial_counts_df, ["label", "size", "feature"], occurrences="sum(occurrences)"
    )
    counts_df = materialize(counts_df, "language-features")

    level_totals = summarize(counts_df, ["label", "size"], total="sum(occurrences)")
    level_totals = collect_bounded(
        level_totals, MAX_LANGUAGES * len(BACKOFF_ORDER), "pairs of language and level"
    )
    totals = {(label, size): total for label, size, total in level_totals}
    languages = sorted(
        {row.label for row in level_totals},
        key=lambda name: (-totals[name, WHOLE_WORD], name),
    )
    if not languages:
        return LanguageModel((), {})
    counts_table = counts_df.toArrow()

    def build_level(size: int) -> _BackoffLevel:
        rows = counts_table.filter(pc.field("size") == size)
        features = rows["feature"].to_numpy().view(np.uint64)
        label_codes = (
            pc.index_in(rows["label"], pa.array(languages)).to_numpy().astype(np.int16)
        )
        language_totals = np.array([totals.get((name, size), 1) for name in languages])
        frequencies = rows["occurrences"].to_numpy() / language_totals[label_codes]
        gains = np.log(frequencies / (_UNSEEN_DISCOUNT * frequencies.min(initial=1)))
        order = np.lexsort((label_codes, features))
        unique_features, entry_counts = np.unique(features, return_counts=True)
        return _BackoffLevel(
            unique_features,
            offsets_of(entry_counts),
            label_codes[order],
            gains[order].astype(np.float32),
        )

    return LanguageModel(
        tuple(languages), {size: build_level(size) for size in BACKOFF_ORDER}
    )


def with_language(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its confidence `score`, from 0 to 1.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no
    languages. Ties are broken by highest training word count, then by language name.
    """
    chunk_bytes = TEXT_CHUNK_BYTES // (1 + len(model.languages) // _LANGUAGES_PER_CHUNK)
    return with_text_columns(
        docs_df, [text], "lang_pred string, score double", model.predict, chunk_bytes
    )


def _sample_training_texts(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    hashed_df = labelled_df.selectExpr(
        "*", "xxhash64(text) as draw", "octet_length(text) as size"
    )
    # Each tier is a hash bucket 1% larger than the previous one, so a few thousand cover any corpus.
    hashed_df = hashed_df.selectExpr("*", "int(100 * log1p(abs(double(draw)))) as tier")
    metadata_df = materialize(hashed_df.drop("text").distinct(), "labelled-texts")
    shortest_df = summarize(
        metadata_df, ["label"], shortest="min(struct(size, draw)).draw"
    )
    bytes_per_language = sample_bytes // max(shortest_df.count(), 1)

    tiers_df = summarize(
        metadata_df.filter(F.col("size") <= bytes_per_language),
        ["label", "tier"],
        size="sum(size)",
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("tier"))
    selected_tiers_df = tiers_df.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= bytes_per_language
    )
    limits_df = shortest_df.join(
        summarize(selected_tiers_df, ["label"], last_tier="max(tier)"), "label", "left"
    )
    joined_df = lookup(
        hashed_df, materialize(limits_df, "sample-limits"), ["label"], "inner"
    )
    return joined_df.filter(
        f"draw = shortest or tier <= last_tier and size <= {bytes_per_language}"
    )


def _has_letter(words: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)


def _extract_features(
    words: pa.StringArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    if size == WHOLE_WORD:
        return string_hashes(words), np.arange(len(words) + 1)
    return ngram_hashes(*character_hashes(words, " " if size > 1 else ""), size)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(_has_letter(batch["word"]))
        for size in BACKOFF_ORDER:
            features, offsets = _extract_features(batch["word"], size)
            table = pa.table(
                batch.drop_columns("word").take(parent_indices(np.diff(offsets)))
            )
            table = table.append_column(
                "size", pa.array(np.full(len(features), size, np.int32))
            )
            table = table.append_column("feature", pa.array(features.view(np.int64)))
            groups = table.group_by(["label", "size", "feature"], use_threads=False)
            counts = groups.aggregate([("occurrences", "sum")])
            yield from counts.rename_columns(
                {"occurrences_sum": "occurrences"}
            ).to_batches()
