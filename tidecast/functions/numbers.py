"""Helpers for handling null, NaN and infinite doubles and for parsing numeric strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal with optional sign and exponent, or an infinity. Stricter than Spark's cast,
# which also accepts 'NaN', '2.5d' and hexadecimal floats.
_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?"
_NUMBER_PATTERN = rf"(?i)\A *[+-]?(?:{_DECIMAL}|inf|infinity) *\z"


def is_finite(value: Column | str) -> Column:
    """Check if a value is finite. Null stays null; NaN is false as Spark sorts it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid. Never returns NaN."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``, or 0 if ``base`` is 0, or null if either input is null."""
    return F.when((base == 0) & value.isNotNull(), 0.0).otherwise(
        F.try_divide(value - base, base)
    )
