"""Classification of companies by share capital and estimated headcount."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroll.functions.text import YES, yes_no

# Capital bands shown in the dashboards, as (inclusive upper bound in reais, label).
CAPITAL_BANDS = (
    (10_000, "Até R$10 mil"),
    (20_000, "R$10 mil - 20 mil"),
    (30_000, "R$20 mil - 30 mil"),
    (40_000, "R$30 mil - 40 mil"),
    (50_000, "R$40 mil - 50 mil"),
    (100_000, "R$50 mil - 100 mil"),
    (1_000_000, "R$100 mil - R$1 mi"),
    (10_000_000, "R$1 mi - R$10 mi"),
    (100_000_000, "R$10 mi - R$100 mi"),
    (1_000_000_000, "R$100 mi - R$1 bi"),
    (10_000_000_000, "R$1 bi - R$10 bi"),
    (None, "Acima de R$10 bi"),
)
UNKNOWN_CAPITAL = "Não informado"

# Headcount ranges that the reports assume for sole proprietors and for each size class.
SOLE_PROPRIETOR_BAND = "00 (MEI)"
EMPLOYEE_BANDS = {
    "micro empresa": "01 a 09 (Micro Empresa)",
    "pequeno porte": "10 a 49 (Pequeno porte)",
    "demais": "acima de 50 (Demais)",
}

# A sole proprietor's legal name embeds a tax id: any three characters, three digits, any character
# and three more digits. Any Unicode digit matches; "any character" excludes line feeds.
MEI_PATTERN = r"[^\n]{3}\p{Nd}{3}[^\n]\p{Nd}{3}"

Bands = Sequence[tuple[int | None, str]]


def capital_rank(amount: Column, bands: Bands = CAPITAL_BANDS) -> Column:
    """Return the 1-based index of the amount's band. Null amounts rank after the last band."""
    rank = F.when(amount.isNull(), len(bands) + 1)
    for index, (upper_bound, _) in enumerate(bands[:-1], start=1):
        rank = rank.when(amount <= upper_bound, index)
    return rank.otherwise(len(bands))


def capital_label(rank: Column, bands: Bands = CAPITAL_BANDS) -> Column:
    """Return the band label for a ``capital_rank``."""
    return F.element_at(F.lit([*(label for _, label in bands), UNKNOWN_CAPITAL]), rank)


def mei_guess(legal_name: Column, pattern: str = MEI_PATTERN) -> Column:
    """Return ``Sim`` if the legal name matches the sole proprietor pattern, else ``Não``."""
    return yes_no(legal_name.rlike(pattern))


def employee_range(mei: Column, size_class: Column) -> Column:
    """Return the assumed headcount range. Sole proprietor status overrides the size class."""
    band = F.when(mei == YES, SOLE_PROPRIETOR_BAND)
    normalized_size = F.lower(size_class)
    for name, label in EMPLOYEE_BANDS.items():
        band = band.when(normalized_size == name, label)
    return band


def best_headcount(observed: Column, assumed_range: Column) -> Column:
    """Return the observed headcount (including zero) as a string, or the assumed range if null."""
    return F.coalesce(observed.cast("string"), assumed_range)
