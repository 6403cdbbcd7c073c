"""Sine/cosine encoding of cyclical features, so the end of a period is adjacent to its start."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.literals import nested_literal
from wattloom.functions.sql import quote_identifier


def sine(column: str, period: float) -> Column:
    """Return sin(2 * pi * value / period), rounded to six decimal places."""
    return _cyclical_encode("sin", column, period)


def cosine(column: str, period: float) -> Column:
    """Return cos(2 * pi * value / period), rounded to six decimal places."""
    return _cyclical_encode("cos", column, period)


def lookup_sine_cosine(column: str, period: float, max_value: int) -> list[Column]:
    """Look up the `sine` and `cosine` of integers from 0 to `max_value` in precomputed arrays."""
    angles = [2 * math.pi * value / period for value in range(max_value + 1)]
    lookup_tables = (
        [round(trig_func(a) * 1e6) / 1e6 for a in angles]
        for trig_func in (math.sin, math.cos)
    )
    return [
        F.get(nested_literal(v, "array<double>"), F.col(quote_identifier(column)))
        for v in lookup_tables
    ]


def _cyclical_encode(function_name: str, column: str, period: float) -> Column:
    # rint stays in floating point, avoiding a decimal allocation per value. Adding 0 normalizes -0.0.
    angle = f"2 * pi() * {quote_identifier(column)} / {float(period)}D"
    return F.expr(f"rint({function_name}({angle}) * 1e6) / 1e6 + 0D")
