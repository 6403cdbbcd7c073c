"""Ridge Poisson regression by Newton's method, with one distributed scan per step.

Each task computes a partial weighted Gram matrix. Only the sum, a square matrix with one row per
term, is collected to the driver. Input rows are read once into packed batches and never shuffled.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.models.packs import PACK_SCHEMA, pack_arrays, unpack_arrays
from wattloom.models.settings import PoissonSettings
from wattloom.operators.frames import cached, summarize

# Keeps the fitted means positive and their sums finite.
_LOG_MEAN_BOUNDS = math.log(1e-15), 300.0

# Maps log means, labels and weights to the targets and weights of a weighted least squares fit.
_TargetFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


class DesignMatrix(NamedTuple):
    """A design matrix of `width` terms, over rows with a `weight` and a `label` scaled to mean 1.

    `numbers` returns the leading numeric terms for a batch. The remaining terms are one-hot
    indicators: each column in `level_counts` holds a 1-based level index.
    """

    rows: DataFrame
    numbers: Callable[[pa.RecordBatch], list[np.ndarray]]
    level_counts: Mapping[str, int]
    width: int


def fit_poisson_coefficients(
    design: DesignMatrix, settings: PoissonSettings
) -> tuple[np.ndarray, bool]:
    """Return the coefficients and whether the fit converged in fewer than `max_steps` steps.

    The solver is initialized with a linear fit to the log labels. Labels are floored at their mean
    first, so runs of zeros cannot make the initial estimate so low that the first step overshoots.
    """
    with cached(_pack_design_matrix(design)) as packed_df:
        return _solve(packed_df, design.width, settings)


def _pack_design_matrix(design: DesignMatrix) -> DataFrame:
    """Pack each batch into one row, sorted by level and with numeric terms dictionary-encoded.

    Each run of rows with the same levels stores the indices of its active terms, intercept first.
    """
    df, get_numeric_terms, level_counts, width = design
    offsets = np.cumsum([width - sum(level_counts.values()), *level_counts.values()])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = (
                batch[name].to_numpy() + start
                for name, start in zip(level_counts, offsets)
            )
            term_indices = np.array([np.zeros(batch.num_rows), *levels], np.int32)
            order = np.lexsort(term_indices)
            batch, term_indices = batch.take(order), term_indices[:, order]
            run_starts = np.flatnonzero(np.diff(term_indices, prepend=-1).any(axis=0))
            encoded = pa.array(
                np.array(get_numeric_terms(batch), float).ravel()
            ).dictionary_encode()
            values = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(values)))
            labels = batch["label"].to_numpy()
            weights = batch["weight"].to_numpy()
            yield pack_arrays(
                values, codes, labels, weights, run_starts, term_indices[:, run_starts]
            )

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(num_partitions).mapInArrow(pack_batches, PACK_SCHEMA)


def _solve(
    packed_df: DataFrame, width: int, settings: PoissonSettings
) -> tuple[np.ndarray, bool]:
    coefs = np.zeros(width + 1)
    means, covariance = _weighted_moments(packed_df, coefs, _log_labels)
    variances = covariance.diagonal()
    if variances[-1] > 0:
        penalties = settings.ridge * variances[:-1] / math.sqrt(variances[-1])
        coefs = np.nan_to_num(_solve_ridge_step(coefs, means, covariance, penalties))
    penalties = np.full(width, settings.ridge)
    for step in range(1, settings.max_steps + 1):
        delta = _solve_ridge_step(
            coefs, *_weighted_moments(packed_df, coefs, _working_residuals), penalties
        )
        if not np.isfinite(delta).all():
            break
        coefs = coefs + delta
        if np.abs(delta).max() < settings.tolerance:
            return coefs[1:], step < settings.max_steps
    return coefs[1:], False


def _log_labels(
    log_means: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.log(np.maximum(labels, 1)), weights


def _working_residuals(
    log_means: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    fitted_means = np.exp(np.clip(log_means, *_LOG_MEAN_BOUNDS))
    return labels / fitted_means - 1, weights * fitted_means


def _solve_ridge_step(
    coefs: np.ndarray, means: np.ndarray, covariance: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the ridge update to the intercept and coefficients, or NaN for a singular system.

    Solving for the update instead of the new coefficients lets rounding error shrink with the step.
    """
    try:
        delta = np.linalg.solve(
            covariance[:-1, :-1] + np.diag(penalties),
            covariance[:-1, -1] - penalties * coefs[1:],
        )
    except np.linalg.LinAlgError:
        return np.full_like(coefs, np.nan)
    return np.append(means[-1] - means[:-1] @ delta, delta)


def _weighted_moments(
    packed_df: DataFrame, coefs: np.ndarray, target_fn: _TargetFunction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted means and covariance matrix of the terms, with the target last.

    Indicators are never one-hot expanded: their cross products are derived from per-run sums.
    """
    size = len(coefs) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for values, codes, labels, weights, run_starts, term_indices in unpack_arrays(
            batches
        ):
            dense_indices = np.append(
                1 + np.arange(len(codes) // len(labels)), size - 1
            )
            terms = np.empty((len(dense_indices), len(labels)))
            for term, term_codes in zip(terms, codes.reshape(-1, len(labels))):
                term[:] = values.take(term_codes)
            level_effects = np.repeat(
                coefs[term_indices].sum(axis=0), np.diff(run_starts, append=len(labels))
            )
            log_means = level_effects + coefs[dense_indices[:-1]] @ terms[:-1]
            terms[-1], weights = target_fn(log_means, labels, weights)
            weighted_terms = terms * weights
            gram[np.ix_(dense_indices, dense_indices)] += weighted_terms @ terms.T
            run_weights = np.add.reduceat(weights, run_starts)
            run_sums = np.add.reduceat(weighted_terms, run_starts, axis=1)
            for indices in term_indices:
                cross_products = np.array(
                    [np.bincount(indices, sums, size) for sums in run_sums]
                )
                gram[dense_indices] += cross_products
                gram[:, dense_indices] += cross_products.T
                for other_indices in term_indices:
                    np.add.at(gram, (indices, other_indices), run_weights)
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.flat[flat_indices]}
        )

    partial_df = packed_df.mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    sums = summarize(partial_df, ["cell"], product="sum(product)").toArrow()
    upper = np.zeros((size, size))
    upper.flat[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    gram = (upper + np.triu(upper, 1).T) / upper[0, 0]
    means = gram[0, 1:]
    return means, gram[1:, 1:] - np.outer(means, means)
