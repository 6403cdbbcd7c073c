"""Corpus-wide word counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wattloom.llm.batches import to_string_array, iter_text_chunks
from wattloom.llm.columns import as_text
from wattloom.llm.words import lower_case_words
from wattloom.operators.frames import summarize


def count_words(docs_df: DataFrame, text: Column, label: Column) -> DataFrame:
    """Count lowercased words per label, returning `label`, `word` and `occurrences`.

    Counts are pre-aggregated within each task, so a frequent word is shuffled once per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                words = lower_case_words(to_string_array(batch["text"][chunk]))
                labels = batch["label"][chunk].dictionary_encode("encode")
                label_codes = np.repeat(
                    labels.indices.to_numpy(), np.diff(words.offsets)
                )
                packed_keys, counts = np.unique(
                    words.codes << 32 | label_codes, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "label": labels.dictionary.take(packed_keys & 0xFFFFFFFF),
                        "word": words.vocabulary.take(packed_keys >> 32),
                        "occurrences": counts,
                    }
                )

    texts_df = docs_df.select(
        label.cast("string").alias("label"), as_text(text).alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "label string, word string, occurrences long"
    )
    return summarize(
        partial_counts_df, ["label", "word"], occurrences="sum(occurrences)"
    )
