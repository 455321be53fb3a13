"""Normalization and validation of email addresses and phone numbers for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroll.functions.text import extract_digits, is_full_match


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(email))


def usable_email(email: Column) -> Column:
    """Return the normalized email address, or null if it is invalid.

    A valid address has no spaces and exactly one ``@``, with text on both sides.
    """
    normalized = normalize_email(email)
    return F.when(is_full_match(normalized, "[^@ ]+@[^@ ]+"), normalized)


def usable_phone(area_code: Column, number: Column) -> Column:
    """Return the area code and number as one digit string, or null if either is invalid.

    The area code must have two digits. The number must have eight or nine and not be all zeros.
    """
    area_digits = extract_digits(area_code)
    number_digits = extract_digits(number)
    is_valid = (
        (F.length(area_digits) == 2)
        & F.length(number_digits).between(8, 9)
        & number_digits.rlike("[1-9]")
    )
    return F.when(is_valid, F.concat(area_digits, number_digits))
