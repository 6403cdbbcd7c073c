"""A multiplicative model per meter: Poisson regression with log link on categorical factors.

The likelihood depends on the readings only through each cell's count and total, so they are read
once. The cells are then fitted by iterative proportional scaling: a factor's correction is the
ratio of each of its levels' observed total to its fitted one. Cells and levels stay in tables, so
there may be any number of them.

Plain scaling crawls where factors are nearly confounded, such as a site with a single use. So each
step takes the likeliest combination of the latest corrections, of which there is a fixed number.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.categories import to_category_level
from wattloom.functions.literals import nested_literal
from wattloom.operators.frames import summarize, summarize_each
from wattloom.operators.joins import lookup
from wattloom.plans.model_inputs import filter_usable
from wattloom.sources.workspace import materialize

FACTORS = ("site_id", "primary_use", "hour")

CORRECTION_HISTORY_SIZE = 48
STEP_LENGTHS = [2.0**power for power in range(1, -12, -1)]
MAX_STEPS = 500
TOLERANCE = 1e-10


def poisson_regression(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """The observed and the fitted mean reading of each meter, site, use and hour of the day."""
    rows = filter_usable(readings).distinct().join(buildings, "building_id")
    cells = summarize(
        rows.withColumns(
            {"primary_use": to_category_level("primary_use"), "hour": F.hour("ts")}
        ),
        ["meter", *FACTORS],
        row_count="count(*)",
        observed_mean="avg(meter_reading)",
    )
    return fit_cells(materialize(cells, "cells"), FACTORS)


def fit_cells(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add the maximum-likelihood `fitted_mean` to cells with a `row_count` and `observed_mean`.

    All cells of a level that never consumed anything are fitted as zero.
    """
    totals = cells.selectExpr(
        "*", "row_count * observed_mean as observed", "double(row_count) as fitted"
    )
    level_means = " * ".join(
        f"pow(ratio_{factor}, 1 / {len(factors)})" for factor in factors
    )
    state = _with_marginal_ratios(totals, factors).withColumns(
        {
            "fitted": F.expr(f"fitted * {level_means}"),
            "moves": F.array().cast("array<double>"),
        }
    )
    corrections = ", ".join(f"nvl(ln(ratio_{factor}), 0)" for factor in factors)
    remembered = f"slice(concat(array({corrections}), moves), 1, {CORRECTION_HISTORY_SIZE}) as moves"
    for _ in range(MAX_STEPS):
        state = _with_marginal_ratios(state.select(*totals.columns, "moves"), factors)
        state = materialize(
            state.selectExpr(*totals.columns, remembered), "fitted-cells"
        )
        weights = _newton_weights(state, len(factors))
        if not weights:
            return state.selectExpr(*cells.columns, "fitted / row_count as fitted_mean")
        state = _apply_line_search(state, weights)
    raise RuntimeError(f"the Poisson regression did not converge in {MAX_STEPS} steps")


def _with_marginal_ratios(state: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add, for each factor, the observed total of the cell's level over its fitted total."""
    result = state
    for factor in factors:
        ratio = {f"ratio_{factor}": "try_divide(sum(observed), sum(fitted))"}
        result = lookup(
            result, summarize(state, ["meter", factor], **ratio), ["meter", factor]
        )
    return result


def _newton_weights(state: DataFrame, factor_count: int) -> dict[int, list[float]]:
    """For each meter that misses a margin, the weights of its `moves` in one Newton step."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moves = batch["moves"].flatten().to_numpy().reshape(batch.num_rows, -1)
            meters, observed, fitted = (
                column.to_numpy() for column in batch.columns[:3]
            )
            weighted = np.column_stack([moves * fitted[:, None], observed - fitted])
            for meter in np.unique(meters):
                own = meters == meter
                sums = (moves[own].T @ weighted[own]).ravel()
                gap = np.abs(moves[own, :factor_count]).max()
                yield pa.record_batch({"meter": [meter], "gap": [gap], "sums": [sums]})

    partial = state.select("meter", "observed", "fitted", "moves").mapInArrow(
        moments, "meter int, gap double, sums array<double>"
    )
    entries = partial.selectExpr("meter", "gap", "posexplode(sums) as (entry, part)")
    totals = summarize(
        entries, ["meter", "entry"], gap="max(gap)", total="sum(part)"
    ).toArrow()
    weights = {}
    for meter, rows in totals.sort_by("entry").to_pandas().groupby("meter"):
        if rows["gap"].max() > TOLERANCE:
            system = rows["total"].to_numpy().reshape(int(np.sqrt(len(rows))), -1)
            # The moves overlap, so the system is singular. Least squares picks one of its answers.
            scale = np.sqrt(np.where(system.diagonal() > 0, system.diagonal(), 1))
            curvature = system[:, :-1] / np.outer(scale, scale)
            slope = system[:, -1] / scale
            weights[int(meter)] = (
                np.linalg.lstsq(curvature, slope, 1e-13)[0] / scale
            ).tolist()
    return weights


def _apply_line_search(state: DataFrame, weights: dict[int, list[float]]) -> DataFrame:
    """Follow the weighted moves as far as raises each meter's likelihood most."""
    meter = F.col("meter").cast("string")
    own_weights = nested_literal(weights, "map<string,array<double>>")[meter]
    terms = F.zip_with("moves", own_weights, lambda move, weight: move * weight)
    heading = F.coalesce(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    # Behind a generator, the heading is computed once and not again for every length.
    headed = state.withColumn("heading", F.explode(F.array(heading)))
    gain = "sum(observed * {0}D * heading - fitted * expm1({0}D * heading))"
    gains = {str(length): {"gain": gain.format(length)} for length in STEP_LENGTHS}
    trials = summarize_each(headed.where("fitted > 0"), ["meter"], "length", gains)
    best = summarize(trials, ["meter"], length="max_by(double(length), gain)").collect()
    length = nested_literal(dict(best), "map<string,double>")[meter]
    moved = F.when(
        F.col("fitted") > 0, F.col("fitted") * F.exp(length * F.col("heading"))
    )
    return headed.withColumns(
        {
            "fitted": moved.otherwise(0.0),
            "moves": F.array_prepend("moves", F.col("heading")),
        }
    )
