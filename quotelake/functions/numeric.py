"""Expressions for parsing and validating numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quotelake.schema import DOUBLE, LONG, TEXT

# Spark's built-in cast is too permissive: it accepts "2d", "0x1p3" and "NaN" as numbers.
_DECIMAL_PATTERN = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_number(text: Column, unsigned_pattern: str, target_type: DataType) -> Column:
    return F.when(
        text.rlike(rf"^ *[+-]?({unsigned_pattern}) *\z"), text.try_cast(target_type)
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer string as bigint, returning null on invalid input or overflow."""
    return _parse_number(text, "[0-9]+", LONG)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent as double, returning null if invalid."""
    return _parse_number(text, _DECIMAL_PATTERN, DOUBLE)


def parse_number(text: Column) -> Column:
    """Parse like ``parse_decimal``, but also accept "inf" and "infinity" (case-insensitive)."""
    return _parse_number(text, f"{_DECIMAL_PATTERN}|(?i:inf|infinity)", DOUBLE)


def parse_brazilian_number(text: Column) -> Column:
    """Parse an amount such as "1.234,50" or "R$ 9.10" as double, returning null if invalid.

    "R$ 1.234" also returns null, since the dot could be a thousands or a decimal separator.
    """
    amount = F.regexp_replace(F.trim(text), r"^R\$ *", "")
    has_decimal_comma = amount.rlike(r"^[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+\z")
    is_ambiguous = amount.rlike(r"^[+-]?[0-9]{1,3}\.[0-9]{3}\z")
    normalized = F.when(has_decimal_comma, F.translate(amount, ",.", ".")).when(
        ~is_ambiguous, amount
    )
    return parse_decimal(normalized)


def lenient_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` from ``source_type`` to ``target_type``, returning null on failure."""
    if source_type == TEXT and target_type == DOUBLE:
        return parse_number(value)
    if source_type == TEXT and target_type == LONG:
        return parse_integer(value)
    return value.try_cast(target_type)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, the lake's only representation of a missing number."""
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def is_positive(value: Column) -> Column:
    """Check that the value is finite and positive, as required for prices and market caps."""
    return (value > 0) & (value < math.inf)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), value)


def non_negative_or_null(value: Column) -> Column:
    """Return the value if it is non-negative, as required for volumes, otherwise null."""
    return F.when(value >= 0, value)
