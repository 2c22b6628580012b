"""Finite-value checks, strict number parsing, decimal formatting and equal-width binning."""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    floor,
    format_string,
    get,
    least,
    left,
    length,
    lit,
    nullif,
    printf,
    regexp_replace,
    repeat,
    rpad,
    sequence,
    substr,
    substring_index,
    transform,
    try_divide,
    when,
)

from modelmill.functions.columns import as_column, bind

# A plain cast would also accept "NaN", "1d", "0x1p3" and tab-padded values. Restricted to these
# characters, it accepts exactly the decimal numbers.
_INTEGER_CHARACTERS = "0123456789+- "
_NUMBER_CHARACTERS = _INTEGER_CHARACTERS + ".eE"

# Any decimal of up to 15 digits round-trips through a double; 17 digits identify any double.
_SAFE_DIGITS = 15
_MAX_DIGITS = 17


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < math.inf


def all_finite(values: Iterable[Column | str]) -> Column:
    """Check whether all values are finite."""
    return reduce(operator.and_, map(is_finite, values))


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Replace null, NaN and infinite values with zero."""
    return finite(value).otherwise(0)


def _try_cast_numeric(text: Column, allowed_chars: str, data_type: str) -> Column:
    # Skip the cast for empty fields: they are common, and a failed cast is slow.
    return when(
        (text != "") & (btrim(text, lit(allowed_chars)) == ""), text.try_cast(data_type)
    )


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit decimal integer with optional space padding; return null if invalid."""
    return _try_cast_numeric(text, _INTEGER_CHARACTERS, "long")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional fraction, exponent and padding; return null if invalid."""
    value = _try_cast_numeric(text, _NUMBER_CHARACTERS, "double")
    # Unlike `finite`, this references the cast once, keeping generated code small for wide records.
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def parse_boolean(text: Column) -> Column:
    """Parse exactly `True` or `False`; return null for any other spelling."""
    return when(text == "True", True).when(text == "False", False)


def plain_decimal(value: Column) -> Column:
    """Format a finite double as the shortest round-trip decimal without an exponent: 0.75, 1.0."""
    text = value.cast("string")
    is_plain = ~text.contains("E") & (length(text) <= _SAFE_DIGITS + 1)
    sign = when(value < 0, "-").otherwise("")
    expanded = bind(_shortest_scientific(F.abs(value)), _expand_scientific_notation)
    return when(is_plain, text).otherwise(concat(sign, expanded))


def _shortest_scientific(value: Column) -> Column:
    def format_scientific(digits: Column) -> Column:
        return printf(format_string("%%.%de", digits - 1), value)

    min_digits = when(value < sys.float_info.min, 1).otherwise(_SAFE_DIGITS)
    candidates = transform(sequence(min_digits, lit(_MAX_DIGITS)), format_scientific)
    return get(F.filter(candidates, lambda text: text.try_cast("double") == value), 0)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_pos = substring_index(scientific, "e", -1).try_cast("int") + 1
    zero = lit("0")
    return (
        when(decimal_pos <= 0, concat(lit("0."), repeat(zero, -decimal_pos), digits))
        .when(
            decimal_pos >= length(digits),
            concat(rpad(digits, decimal_pos, zero), lit(".0")),
        )
        .otherwise(
            concat(left(digits, decimal_pos), lit("."), substr(digits, decimal_pos + 1))
        )
    )


def equal_width_bin(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the bin index within [`low`, `high`], or -1 below the range and `bins` above it."""
    bin_index = least(
        floor(try_divide(bins * (value - low), high - low)), lit(bins - 1)
    )
    return (
        when(value < low, -1)
        .when(value > high, bins)
        .when(value == low, 0)
        .when(value <= high, bin_index)
        .cast("int")
    )
