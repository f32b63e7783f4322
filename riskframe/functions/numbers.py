"""Numeric parsing of untrusted text and null-preserving arithmetic. Bad values never fail a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    floor,
    lit,
    nanvl,
    regexp_extract,
    replace,
    try_divide,
    when,
)

# Spark's built-in cast is too lenient: it also accepts "12d", "0x1p3" and "nan".
_NUMBER_PATTERN = (
    r"(?i)\A\s*+([+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?))\s*+\z"
)

# Fast path: amounts that Spark's much cheaper built-in cast parses correctly.
_PLAIN_AMOUNT_PATTERN = r"\A[$0-9,.-]*+\z"


def parse_double(text: Column) -> Column:
    """Parse decimal notation, scientific notation or infinity as a double, else return null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse an integer ("24", "24.0", "2.4E1"), returning null on invalid input or overflow."""
    decimal_value = regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("decimal(38,18)")
    return coalesce(
        text.try_cast(integer_type),
        when(
            decimal_value == floor(decimal_value), decimal_value.try_cast(integer_type)
        ),
    )


def parse_money(text: Column) -> Column:
    """Parse amounts like "$1,234.50" or "-$5". Invalid input like "(5)" or "USD 5" yields null."""
    cleaned = replace(replace(text, lit("$")), lit(","))
    return when(
        text.rlike(_PLAIN_AMOUNT_PATTERN), cleaned.try_cast("double")
    ).otherwise(parse_double(cleaned))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def finite(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < math.inf, value)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip `value` to the bounds. Null values are preserved and null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def binary_label_or_null(label: Column) -> Column:
    """Return the label if it is 0 or 1, else null."""
    return when(label.isin(0, 1), label)
