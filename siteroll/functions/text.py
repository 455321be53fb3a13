"""Cleaning and decoding of text values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

YES = "Sim"
NO = "Não"

# Accented uppercase letters in Portuguese and Spanish, and their ASCII equivalents.
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def title_case(text: Column, frequent: Iterable[str] = ()) -> Column:
    """Convert text to title case, treating any non-letter as a word boundary.

    For example, ``D'OXA-MIRIM 3A`` becomes ``D'Oxa-Mirim 3A``. ``initcap`` only splits words on
    spaces, so a temporary space is inserted after each non-letter.

    ``frequent`` lists the column's most common values. These take a fast path that gives the same
    result with an equality check instead of two regex replacements.
    """
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    titled = F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
    return F.coalesce(
        *(F.when(text == value, value.title()) for value in frequent), titled
    )


def yes_no(condition: Column) -> Column:
    """Map true to ``Sim``, and false or null to ``Não``."""
    return F.when(condition, YES).otherwise(NO)


def decode_flag(flag: Column) -> Column:
    """Map ``S`` and ``N`` to their yes/no labels, leaving other values unchanged."""
    return F.when(flag == "S", YES).when(flag == "N", NO).otherwise(flag)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_for_matching(text: Column) -> Column:
    """Trim and uppercase text. Blank values become null so that they never match."""
    return null_if_empty(F.upper(F.trim(text)))


def strip_accents(text: Column) -> Column:
    """Remove both precomposed and combining accents from uppercase text."""
    return F.regexp_replace(F.translate(text, _ACCENTED, _UNACCENTED), r"\p{M}", "")


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def split_codes(text: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty values."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit("[^, ](?:[^,]*[^, ])?"), 0)
    )
