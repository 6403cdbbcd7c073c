"""Constants that `F.lit` cannot express well."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Lists and dictionaries as one constant, where `F.lit` would add an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def aggregate_to_literal(frame: DataFrame, aggregate: Column) -> Column:
    """Compute an aggregate now and return it as a constant of the same type.

    The value travels as JSON, since a Python datetime would pick up a time zone on the way back.
    """
    result = frame.agg(aggregate.alias("value"))
    [(text,)] = result.select(
        F.to_json(F.struct("value"), _JSON_TIMESTAMP_OPTIONS)
    ).collect()
    return F.from_json(F.lit(text), result.schema, _JSON_TIMESTAMP_OPTIONS)["value"]
