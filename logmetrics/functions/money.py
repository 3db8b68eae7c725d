"""Prices as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column

# Optional minus, ASCII digits, optionally a point and one or two digits.
PRICE_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
PRICE_TYPE = "decimal(18,2)"


def price_to_decimal(text: Column) -> Column:
    """The exact decimal(18,2) value of a price text, or NULL."""
    return text.try_cast(PRICE_TYPE)


def price_is_valid(text: Column) -> Column:
    """A well-formed price that fits decimal(18,2)."""
    return text.rlike(PRICE_SHAPE) & price_to_decimal(text).isNotNull()
