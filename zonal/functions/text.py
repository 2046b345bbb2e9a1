"""Estimate text parsing and tract keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census annotation values that stand in for an estimate ("no estimate",
# "too few samples", ...). They parse as numbers and are kept as numbers;
# callers decide whether to count or exclude them.
NO_ESTIMATE_CODES = (
    -999999999.0,
    -888888888.0,
    -666666666.0,
    -555555555.0,
    -333333333.0,
    -222222222.0,
)

# A decimal numeral, optionally signed, with an optional fraction and an
# optional exponent, possibly surrounded by white space.
DECIMAL_NUMERAL = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"

_INFINITY = float("inf")


def parse_estimate(text: Column | str) -> Column:
    """Text to a finite double; anything that is not a decimal numeral, and
    numerals that overflow, become null. Runs in the JVM, no Python."""
    text = F.col(text) if isinstance(text, str) else text
    numeral = F.regexp_extract(text, DECIMAL_NUMERAL, 1)
    value = numeral.try_cast("double")
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(numeral == "", F.lit(None).cast("double"))
        .when(F.abs(value) == F.lit(_INFINITY), F.lit(None).cast("double"))
        .otherwise(value)
    )


def is_no_estimate(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return value.isin(*[F.lit(v) for v in NO_ESTIMATE_CODES])


def estimate_category(text: Column | str, value: Column | str) -> Column:
    """'null', 'no_estimate', 'number' or 'invalid' for a text and its value."""
    text = F.col(text) if isinstance(text, str) else text
    value = F.col(value) if isinstance(value, str) else value
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(value.isNull(), F.lit("invalid"))
        .when(is_no_estimate(value), F.lit("no_estimate"))
        .otherwise(F.lit("number"))
    )


def null_codes(value: Column | str, codes=()) -> Column:
    """Turn the listed sentinel values into null (empty list: unchanged)."""
    value = F.col(value) if isinstance(value, str) else value
    if not codes:
        return value
    return F.when(value.isin(*[F.lit(float(c)) for c in codes]), F.lit(None).cast("double")).otherwise(value)


def compose_geoid(state="state", county="county", tract="tract") -> Column:
    """state || county || tract as given; null when any part is null."""
    return F.concat(F.col(state), F.col(county), F.col(tract))


def county_pairs_filter(state_col: str, county_col: str, pairs) -> Column:
    """Exact-text match of (state, county) against a list of pairs."""
    cond = F.lit(False)
    for s, c in pairs:
        cond = cond | ((F.col(state_col) == F.lit(s)) & (F.col(county_col) == F.lit(c)))
    return cond
