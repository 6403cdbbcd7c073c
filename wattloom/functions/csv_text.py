"""Strict parsing of CSV text into fields and typed values.

Spark's built-in CSV reader tolerates stray quotes, trims numbers and accepts partial timestamps.
Delivered files need stricter validation, so these parsers return null for malformed input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, TimestampNTZType

from wattloom.functions.sql import quote_identifier, string_literal

# Tokens that represent a missing value in delivered files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+"
_INTEGER_PATTERN = r"[0-9]++(?:\.0)?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_SIGNED_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_FINITE_DECIMAL_PATTERN = r"[+-]?[0-9]{1,308}+(?:\.[0-9]*+)?"

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# Spark datetime pattern letters for each component, from year to fractional second.
_TIME_PART_PATTERNS = ("y", "[MLD]", "[dD]", "[Hk]|[hK].*a|a.*[hK]", "m", "s", "S")
_TIME_ZONE_PATTERN = "[VzOXxZ]"


def split_fields(column: str) -> Column:
    """Split a line into unquoted, untrimmed fields; return null for a stray or unclosed quote."""
    line = quote_identifier(column)
    raw_fields = f"regexp_extract_all({line} || ',', {string_literal(f'({_FIELD_PATTERN}),')}, 1)"
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return F.expr(
        f"""case when not contains({line}, '"') then split({line}, ',')
                 when {_full_match_sql(line, _RECORD_PATTERN)} then transform({raw_fields}, f -> {unquoted}) end"""
    )


def is_missing(column: str) -> Column:
    """Return whether a field is null or one of `MISSING_TOKENS`."""
    return F.expr(_is_missing_sql(quote_identifier(column)))


def infer_narrowest_type(column: str, counted: str = "true") -> Column:
    """Aggregate to the narrowest of 'bigint', 'double' and 'string' that fits every value.

    Only rows matching the SQL predicate `counted` are considered. An integer column with missing
    values is inferred as double, as in tools without nullable integers.
    """
    field = quote_identifier(column)
    type_rank = f"""case when {_full_match_sql(field, _SIGNED_INTEGER_PATTERN)} then 0
                    when {_is_missing_sql(field)} or {_full_match_sql(field, _DECIMAL_PATTERN)} then 1 else 2 end"""
    max_rank = f"coalesce(max({type_rank}) filter (where {counted}), 1)"
    return F.expr(
        f"array({', '.join(map(string_literal, INFERRED_TYPES))})[{max_rank}]"
    )


def validate_time_format(pattern: str) -> None:
    """Raise ValueError if a datetime pattern would silently lose part of a timestamp.

    Rejects patterns with a time zone, a 12-hour clock without an AM/PM marker, or a component
    without all coarser ones, as when `mm` (minutes) is written instead of `MM` (months).
    """
    letters = re.sub("'[^']*'", "", pattern)
    if re.search(_TIME_ZONE_PATTERN, letters):
        raise ValueError(f"times carry no zone, but the format {pattern} has one")
    parts_present = [bool(re.search(part, letters)) for part in _TIME_PART_PATTERNS]
    missing_am_pm = re.search("[hK]", letters) and "a" not in letters
    if (
        not parts_present[0]
        or parts_present != sorted(parts_present, reverse=True)
        or missing_am_pm
    ):
        raise ValueError(
            f"the time format {pattern} leaves out a part that its others depend on"
        )


def parse_field(
    column: str,
    data_type: DataType,
    signed: bool = False,
    time_format: str | None = None,
) -> Column:
    """Parse a field as `data_type`, returning null if it is missing or malformed.

    Integers are digits with an optional ".0" suffix, and may have a sign only if `signed`. Doubles
    must be finite, e.g. 7, +7., -0.5, .5 or 1e3. Timestamps use "yyyy-MM-dd HH:mm:ss", optionally
    with a "T" separator and up to six fractional digits.

    `time_format`, e.g. "dd/MM/yyyy HH:mm", overrides that format. The entire field must match it
    and be a valid timestamp. Omitted components default to zero, and no time zone is applied.
    """
    field = quote_identifier(column)
    value = f"try_cast({field} as {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        is_valid = _full_match_sql(
            field, f"[+-]?{_INTEGER_PATTERN}" if signed else _INTEGER_PATTERN
        )
        value = (
            f"try_cast(substring_index({field}, '.', 1) as {data_type.simpleString()})"
        )
    elif isinstance(data_type, DoubleType):
        # Parsing is expensive, so only numbers that might overflow are parsed a second time.
        is_finite = f"{_full_match_sql(field, _DECIMAL_PATTERN)} and abs({value}) < double('inf')"
        is_valid = f"{_full_match_sql(field, _FINITE_DECIMAL_PATTERN)} or {is_finite}"
    elif isinstance(data_type, TimestampNTZType) and time_format is not None:
        validate_time_format(time_format)
        # Only the timezone-aware parser has a null-on-error variant, so use it just for validation.
        is_valid = (
            f"try_to_timestamp({field}, {string_literal(time_format)}) is not null"
        )
        value = f"to_timestamp_ntz({field}, {string_literal(time_format)})"
    elif isinstance(data_type, TimestampNTZType):
        is_valid = _full_match_sql(field, _TIMESTAMP_PATTERN)
    else:
        is_valid = f"not {_is_missing_sql(field)}"
    return F.expr(f"if({is_valid}, {value}, null)")


def _is_missing_sql(expr: str) -> str:
    return f"coalesce({expr}, '') in ({', '.join(map(string_literal, MISSING_TOKENS))})"


def _full_match_sql(expr: str, pattern: str) -> str:
    anchored = rf"\A(?:{pattern})\z"
    return f"{expr} rlike {string_literal(anchored)}"
