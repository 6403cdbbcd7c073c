"""pandas functions for the grouped operators, also usable as templates for custom functions."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def fill_short_runs(group: pd.DataFrame, limit: int) -> pd.DataFrame:
    """Forward-fill up to `limit` consecutive null readings and drop rows that are still null.

    Runs once per series and day, so it uses NumPy arrays to minimize pandas overhead.
    """
    readings = group["meter_reading"].to_numpy()
    sort_idx = np.lexsort((readings, group["ts"].to_numpy()))
    return _forward_fill_rows(group, sort_idx, readings[sort_idx], limit)


def fill_short_runs_in_batches(
    batches: Iterator[pd.DataFrame], limit: int
) -> Iterator[pd.DataFrame]:
    """Fill sorted batches like `fill_short_runs`, carrying over at most `limit` readings."""
    readings = np.zeros(0)
    for batch in batches:
        readings = np.append(
            readings[max(len(readings) - limit, 0) :], batch["meter_reading"]
        )
        yield _forward_fill_rows(batch, np.arange(len(batch)), readings, limit)


def _forward_fill_rows(
    pdf: pd.DataFrame, sort_idx: np.ndarray, readings: np.ndarray, limit: int
) -> pd.DataFrame:
    """Forward-fill `pdf`. `readings` holds any prior values, then its own in `sort_idx` order."""
    row_idx = np.arange(len(readings))
    source_idx = np.maximum.accumulate(np.where(np.isnan(readings), -1, row_idx))
    row_idx, source_idx = (
        idx[len(readings) - len(pdf) :] for idx in (row_idx, source_idx)
    )
    valid_mask = (source_idx >= 0) & (row_idx - source_idx <= limit)
    result = pdf.take(sort_idx[valid_mask])
    result["meter_reading"] = readings[source_idx[valid_mask]]
    result["filled"] = (source_idx != row_idx)[valid_mask]
    return result
