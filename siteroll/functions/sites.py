"""Site attributes derived from raw columns. All jobs share these definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroll.functions.dates import parse_date
from siteroll.functions.numbers import parse_integer

# The active status label used in reports, and therefore in snapshots.
ACTIVE_LABEL = "Ativa"


def is_active() -> Column:
    """Check whether ``situacao`` is ``ativa``, ignoring case. Null or padded values give false."""
    return F.lower("situacao").eqNullSafe("ativa")


def is_listed_as_active() -> Column:
    """Check whether the status in a previous report exactly matches the active label."""
    return F.col("situacao").eqNullSafe(ACTIVE_LABEL)


def is_head_office() -> Column:
    """Check whether ``matriz_filial`` is ``matriz``, ignoring case."""
    return F.lower("matriz_filial").eqNullSafe("matriz")


def opening_date() -> Column:
    """Return the site's opening date, or null if it cannot be parsed."""
    return parse_date(F.col("data_inicio_ativ"))


def reason_code() -> Column:
    """Return the site's status reason code as an integer, or null if it cannot be parsed."""
    return parse_integer(F.col("motivo_situacao"))


def division() -> Column:
    """Return the main activity's division: the first two characters of its CNAE code."""
    return F.substring("cnae_fiscal", 1, 2)
