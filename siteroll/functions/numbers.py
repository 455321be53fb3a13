"""Parsing of numeric strings. Malformed values become null instead of failing the job.

Spark's casts are too lenient (``1d``, tabs, hexadecimal), so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroll.functions.text import is_full_match

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_BIGINT_LIMIT = 2.0**63


def is_integer(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional sign, ignoring surrounding spaces."""
    return is_full_match(text, _INTEGER_PATTERN)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse the text as an integer, so that ``01``, ``1`` and `` 01`` map to the same code."""
    return F.when(is_integer(text), text.try_cast(data_type))


def whole_amount(value: Column) -> Column:
    """Truncate an amount toward zero. Return null if malformed, non-finite or beyond 64 bits."""
    text = value.cast("string")
    amount = text.try_cast("double")
    return F.when(
        is_full_match(text, _DECIMAL_PATTERN) & (amount < _BIGINT_LIMIT),
        amount.try_cast("bigint"),
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
