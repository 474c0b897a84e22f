"""Helpers that keep the cost of nested array expressions linear in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(F.array(value), lambda x: func(x))[0]


def elements(array: Column, start: Column, count: Column) -> Column:
    """Return ``count`` elements from index ``start``, avoiding the full array copy in ``slice``."""
    return transform(
        array_repeat(start, count), lambda base, offset: array[base + offset]
    )
