"""Helpers for the 14-digit site id (CNPJ): 8-digit company root, 4-digit branch, 2 check digits."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroll.functions.text import is_full_match

CNPJ_LENGTH = 14
ROOT_LENGTH = 8
ACTIVITY_LENGTH = 7


def has_cnpj_format(text: Column) -> Column:
    """Check whether the text is exactly 14 ASCII digits."""
    return is_full_match(text, f"[0-9]{{{CNPJ_LENGTH}}}")


def is_valid_cnpj(text: Column) -> Column:
    """Check whether the text is a well-formed CNPJ with two valid check digits."""
    return (
        has_cnpj_format(text)
        & _is_check_digit_valid(text, CNPJ_LENGTH - 1)
        & _is_check_digit_valid(text, CNPJ_LENGTH)
    )


def restore_zeros(text: Column, length: int = CNPJ_LENGTH) -> Column:
    """Left-pad an id to restore zeros dropped by a spreadsheet. Longer ids are not truncated."""
    return F.when(F.length(text) < length, F.lpad(text, length, "0")).otherwise(text)


def company_root(cnpj: Column) -> Column:
    """Extract the company root from a CNPJ."""
    return cnpj.substr(1, ROOT_LENGTH)


def _digit_at(text: Column, position: int) -> Column:
    return F.ascii(text.substr(position, 1)) - ord("0")


def _is_check_digit_valid(text: Column, position: int) -> Column:
    """Validate the modulo-11 check digit at ``position``. Weights cycle 2 to 9, right to left."""
    weighted = (
        _digit_at(text, position - 1 - i) * (2 + i % 8) for i in range(position - 1)
    )
    # Equivalent to 11 minus the remainder (0 if the remainder is below 2), but uses the sum once.
    return _digit_at(text, position) == reduce(add, weighted) * 10 % 11 % 10
