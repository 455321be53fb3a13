"""Normalization of personal names, so that spelling variants share the same match key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroll.functions.text import null_if_empty, strip_accents

# Name particles that are often omitted, as in MARIA (DA) SILVA.
_PARTICLES = "DA|DAS|DE|DO|DOS"

# Phonetically equivalent letters, as in SOUZA/SOUSA, NEY/NEI, WALTER/VALTER and KARLA/CARLA.
_VARIANT_LETTERS = "ZYWK"
_CANONICAL_LETTERS = "SIVC"


def name_key(name: Column) -> Column:
    """Build a match key by normalizing case, accents, punctuation, particles and spelling.

    Returns null if the name has no letters.
    """
    normalized = F.translate(
        strip_accents(F.upper(name)), _VARIANT_LETTERS, _CANONICAL_LETTERS
    )
    words = F.regexp_replace(F.replace(normalized, F.lit("'")), r"\P{L}+", " ")
    without_particles = F.regexp_replace(F.trim(words), f" (?:{_PARTICLES})(?= )", "")
    return null_if_empty(
        F.regexp_replace(without_particles, r"(\p{L})\1+|(T)H", "$1$2")
    )


def without_middle_names(key: Column) -> Column:
    """Keep only the first and last words of a ``name_key``."""
    return F.regexp_replace(key, " .* ", " ")


def with_middle_initials(key: Column) -> Column:
    """Abbreviate the middle names of a ``name_key`` to their initials."""
    return F.regexp_replace(key, r"( \S)\S+(?= )", "$1")
