"""Bag-of-subwords toxicity classifier: averaged n-gram embeddings with a linear softmax layer.

Each word vector is the mean of the word's own embedding and its character n-gram embeddings, so an
unseen misspelling shares most of its embeddings with the correct spelling. Word vectors are
mean-pooled per passage and classified as toxic or clean. Passages cover the whole text, and the
highest passage score is used so that long stretches of clean text cannot dilute toxic content.

The embeddings and linear layer are trained jointly in NumPy, in a single task, on a sample capped
by `ToxicitySettings`. Model size is also bounded, and scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import to_string_array, with_text_columns
from wattloom.llm.columns import as_text
from wattloom.llm.hashing import character_hashes, ngram_hashes, string_hashes
from wattloom.llm.ragged import (
    half_overlapping_windows,
    list_sums,
    offsets_of,
    parent_indices,
    ranges,
    select_lists,
)
from wattloom.llm.words import lower_case_words, split_words_in_batches
from wattloom.operators.frames import summarize, union_all
from wattloom.sources.workspace import materialize

CLEAN, TOXIC = 0, 1

_WORD_BATCH_SIZE = 30_000
_LAYER_RATE, _BIAS_RATE = 0.05, 0.3
_INITIAL_BIAS = (2.0, -2.0)
_MAX_DEVIATIONS = 2.0
_WEIGHT_TYPES = {
    "trained": "int",
    "embeddings": "float",
    "layer": "double",
    "bias": "double",
}


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters.

    Training reads at most `max_documents` complete documents and `max_bytes` of text per class.
    `batch_documents` is the number of (clean, toxic) documents sampled in each of the `steps`.
    """

    max_documents: int = 5_000
    max_bytes: int = 12 << 20
    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    buckets: int = 1 << 20
    dimensions: int = 4
    passage_words: int = 64
    steps: int = 400
    batch_documents: tuple[int, int] = (48, 16)
    learning_rate: float = 300.0
    seed: int = 0


class _Bags(NamedTuple):
    """Embedding bags: ragged lists of embedding row indices and their mean-pooling weights."""

    rows: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def select(self, indices: np.ndarray) -> "_Bags":
        positions, offsets = select_lists(self.offsets, indices)
        return _Bags(self.rows[positions], self.weights[positions], offsets)

    def means(self, embeddings: np.ndarray) -> np.ndarray:
        return list_sums(
            embeddings.take(self.rows, axis=0) * self.weights[:, None], self.offsets
        )

    def restricted(self, trained_buckets: np.ndarray) -> "_Bags":
        """Filter to the sorted `trained_buckets` and reindex from 0. Other rows contribute zero."""
        positions = np.flatnonzero(np.isin(self.rows, trained_buckets, kind="table"))
        rows = np.searchsorted(trained_buckets, self.rows[positions])
        return _Bags(
            rows, self.weights[positions], np.searchsorted(positions, self.offsets)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear layer and embeddings for the `trained` buckets. All other embeddings are zero."""

    settings: ToxicitySettings
    trained: np.ndarray
    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = lower_case_words(texts)
        bags = _hash_subwords(words.vocabulary, self.settings).restricted(self.trained)
        passages = self._worst_passages(bags, words.codes, words.offsets)
        return self._softmax(passages.means(self.embeddings))[:, TOXIC]

    def descend(
        self,
        bags: _Bags,
        offsets: np.ndarray,
        labels: np.ndarray,
        step_size: float,
        rates: np.ndarray,
    ) -> None:
        """Take one gradient descent step on a batch's cross-entropy loss, given one bag per word."""
        passages = self._worst_passages(bags, np.arange(offsets[-1]), offsets)
        hidden = passages.means(self.embeddings)
        logit_grads = (
            (self._softmax(hidden) - np.eye(2)[labels]) * step_size / len(labels)
        )
        scales = passages.weights * rates[passages.rows]
        passage_ids = parent_indices(np.diff(passages.offsets))
        for column, grad in zip(self.embeddings.T, self.layer @ logit_grads.T):
            np.subtract.at(
                column, passages.rows, (grad[passage_ids] * scales).astype(np.float32)
            )
        self.layer[:] -= _LAYER_RATE * hidden.T @ logit_grads
        self.bias[:] -= _BIAS_RATE * logit_grads.sum(axis=0)

    def _worst_passages(
        self, bags: _Bags, codes: np.ndarray, offsets: np.ndarray
    ) -> _Bags:
        """Return the bag for each text's most toxic passage. Short texts are zero-padded.

        The layer is linear, so the margin of a passage is the mean of its words' margins.
        """
        window_size = self.settings.passage_words
        margins = bags.means(self.embeddings) @ (
            self.layer[:, TOXIC] - self.layer[:, CLEAN]
        )
        # Use fixed-point prefix sums so that results don't depend on earlier texts in the batch.
        cumsum = offsets_of(np.rint(margins * 2**16).astype(np.int64)[codes])
        starts, lengths, counts = half_overlapping_windows(offsets, window_size)
        scores = cumsum[starts + lengths] - cumsum[starts]
        first_windows = offsets_of(counts)[:-1]
        maxima = np.flatnonzero(
            scores == np.repeat(np.maximum.reduceat(scores, first_windows), counts)
        )
        argmax = maxima[np.searchsorted(maxima, first_windows)]
        words = bags.select(codes[ranges(starts[argmax], lengths[argmax])])
        return _Bags(
            words.rows,
            words.weights / window_size,
            words.offsets[offsets_of(lengths[argmax])],
        )

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.layer + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents that `labels` marks as toxic (nonzero) or clean (0).

    Null ids and labels are ignored. Ids with conflicting labels count as toxic, and documents are
    deduplicated by id. If either class is missing, the model predicts clean for every text.
    """
    sample_df = _training_sample(
        docs.select(F.col(id_col).alias("id"), as_text(text_col).alias("text")),
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).alias("label")
        ).dropna(),
        settings,
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.concat_batches(batches).sort_by("draw")
            model = train(
                to_string_array(rows["text"]), rows["label"].to_numpy(), settings
            )
            yield pa.record_batch(
                {name: [getattr(model, name).ravel()] for name in _WEIGHT_TYPES}
            )

    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _WEIGHT_TYPES.items()
    )
    params = sample_df.coalesce(1).mapInArrow(fit_partition, schema).toArrow()
    if not params.num_rows:
        return _init_model(settings, np.zeros(0, np.int32))
    buckets, embeddings, layer, bias = (
        column[0].values.to_numpy() for column in params.columns
    )
    weight_matrices = embeddings.reshape(-1, settings.dimensions), layer.reshape(-1, 2)
    return ToxicityModel(settings, buckets, *weight_matrices, bias)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", output: str = "score"
) -> DataFrame:
    """Add an `output` column with the probability that the text is toxic.

    Null texts and texts without words get a low score determined only by the model's bias.
    """
    return with_text_columns(
        docs, [text_col], f"`{output}` double", lambda t: [model.probabilities(t)]
    )


def train(
    texts: pa.StringArray, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Jointly fit the embeddings and linear layer to 0/1 labels by stochastic gradient descent."""
    class_indices = [np.flatnonzero(labels == label) for label in (CLEAN, TOXIC)]
    if not all(map(len, class_indices)):
        return _init_model(settings, np.zeros(0, np.int32))

    words = split_words_in_batches(texts)
    bags = _hash_subwords(words.vocabulary, settings)
    doc_freqs = np.zeros((2, settings.buckets), np.float32)
    for label, codes in zip(labels, np.split(words.codes, words.offsets[1:-1])):
        doc_freqs[label][bags.rows[select_lists(bags.offsets, codes)[0]]] += 1
    confidence = _subword_confidence(doc_freqs, min(map(len, class_indices)))
    model = _init_model(settings, np.flatnonzero(confidence).astype(np.int32))
    bags = bags.restricted(model.trained)

    # Mean pooling divides both a word's gradient and its contribution by the passage length.
    rates = (
        confidence[model.trained] * settings.learning_rate * settings.passage_words**2
    )
    rng = np.random.default_rng(settings.seed)
    for step_size in np.linspace(1, 0, settings.steps, endpoint=False):
        batch = np.concatenate(
            list(map(rng.choice, class_indices, settings.batch_documents))
        )
        positions, offsets = select_lists(words.offsets, batch)
        model.descend(
            bags.select(words.codes[positions]),
            offsets,
            labels[batch],
            step_size,
            rates,
        )
    return model


def _init_model(settings: ToxicitySettings, buckets: np.ndarray) -> ToxicityModel:
    dim = settings.dimensions
    layer = np.random.default_rng(settings.seed).normal(0, 2 / np.sqrt(dim), (dim, 2))
    embeddings = np.zeros((len(buckets), dim), np.float32)
    return ToxicityModel(settings, buckets, embeddings, layer, np.array(_INITIAL_BIAS))


def _subword_confidence(doc_freqs: np.ndarray, minority_class_size: int) -> np.ndarray:
    """Score each subword's class association from 0 to 1, using per-class document frequencies.

    The score scales the subword's learning rate, since a uniform rate would overfit to rare words.
    It measures how far the Wilson lower confidence bound exceeds the class's base rate.
    """
    z_squared = min(_MAX_DEVIATIONS, np.sqrt(minority_class_size).item() / 2) ** 2
    total = np.maximum(doc_freqs.sum(axis=0), 1)
    confidence = np.zeros(doc_freqs.shape[1], np.float32)
    for class_freqs in doc_freqs:
        base_rate = (class_freqs.sum() + 1) / (doc_freqs.sum() + 2)
        margin = np.sqrt(
            z_squared * (class_freqs * (total - class_freqs) / total + z_squared / 4)
        )
        lower_bound = (class_freqs + z_squared / 2 - margin) / (total + z_squared)
        np.maximum(
            confidence, (lower_bound - base_rate) / (1 - base_rate), out=confidence
        )
    return confidence


def _hash_subwords(vocabulary: pa.StringArray, settings: ToxicitySettings) -> _Bags:
    """Hash each word and its character n-grams into a bag of embedding row indices."""
    rows = [np.zeros(0, np.int32)]
    bag_sizes = [np.zeros(0, np.int64)]
    for start in range(0, len(vocabulary), _WORD_BATCH_SIZE):
        words = vocabulary.slice(start, _WORD_BATCH_SIZE)
        char_hashes = character_hashes(words)
        features = [ngram_hashes(*char_hashes, size) for size in settings.ngram_sizes]
        features.append((string_hashes(words), np.arange(len(words) + 1)))
        bag_sizes.append(sum(np.diff(offsets) for _, offsets in features))
        rows.append(np.empty(bag_sizes[-1].sum(), np.int32))
        write_offsets = offsets_of(bag_sizes[-1])[:-1]
        for hashes, offsets in features:
            rows[-1][ranges(write_offsets, np.diff(offsets))] = (
                hashes % settings.buckets
            )
            write_offsets += np.diff(offsets)
    bag_sizes = np.concatenate(bag_sizes)
    weights = np.repeat(1 / bag_sizes.astype(np.float32), bag_sizes)
    return _Bags(np.concatenate(rows), weights, offsets_of(bag_sizes))


def _training_sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample the documents with the lowest id hashes per class, up to the count and byte limits."""
    doc_labels = summarize(
        labels, ["id"], label="max(cast(cast(label as double) != 0 as int))"
    )
    doc_labels = doc_labels.withColumn("draw", F.xxhash64("id") / 2.0**64 + 0.5)
    class_counts = dict(doc_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        # Pre-filter so that the single task computing the top N doesn't get rows from every task.
        fraction = (2 * settings.max_documents + 100) / class_counts.get(label, 1)
        candidates = doc_labels.where(
            (F.col("label") == label) & (F.col("draw") <= fraction)
        )
        return candidates.orderBy("draw").limit(settings.max_documents)

    sampled_ids = F.broadcast(union_all(map(sample_class, (CLEAN, TOXIC))))
    texts = summarize(docs.join(sampled_ids, "id"), ["label", "draw"], text="max(text)")
    sample_df = texts.withColumn("size", F.octet_length("text").cast("long"))
    sample_df = materialize(
        sample_df.where(F.col("size") <= settings.max_bytes), "labelled-sample"
    )

    sizes = sample_df.drop("text").toArrow().to_pandas().sort_values("draw")
    within_limit = sizes[sizes.groupby("label")["size"].cumsum() <= settings.max_bytes]
    cutoffs = (
        within_limit.groupby("label")["draw"]
        .max()
        .reindex([CLEAN, TOXIC], fill_value=-1.0)
    )
    return sample_df.where(F.col("draw") <= F.lit(cutoffs.tolist())[F.col("label")])
