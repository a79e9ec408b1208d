"""Let bindings for reusing an intermediate value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A separate column does not guarantee this: during predicate pushdown, the optimizer inlines
    the column's expression at every reference, even inside higher-order array functions.
    """
    return F.transform(F.array(value), body)[0]
