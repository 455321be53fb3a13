"""Date parsing and formatting, and reporting windows for opening dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroll.functions.text import is_full_match
from siteroll.period import WINDOW_DAY

_DATE_PATTERN = "(?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2}|[0-9]{4})"


def parse_date(value: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` or ``yyyyMMdd`` date, returning null if it is invalid."""
    text = value.cast("string")
    hyphenated = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    iso_text = F.when(F.length(text) == 8, hyphenated).otherwise(text)
    return F.when(is_full_match(text, _DATE_PATTERN), iso_text.try_cast("date"))


def format_day(day: Column) -> Column:
    """Format a date for reports, such as ``15-08-2024``."""
    return F.date_format(day, "dd-MM-yyyy")


def month_label(day: Column) -> Column:
    """The English month name and the year, such as ``October-2024``."""
    return F.date_format(day, "MMMM-yyyy")


def first_run_month(opened: Column) -> Column:
    """Return the start date of the earliest run month whose window contains the opening date."""
    return _month_start_after(
        opened, F.when(F.dayofmonth(opened) <= WINDOW_DAY, 1).otherwise(2)
    )


def run_months(opened: Column) -> Column:
    """Return the start dates of all run months whose window contains the opening date.

    A date on the window boundary belongs to two run months.
    """
    latest = _month_start_after(
        opened, F.when(F.dayofmonth(opened) < WINDOW_DAY, 1).otherwise(2)
    )
    return F.array_distinct(F.array(first_run_month(opened), latest))


def opening_window(run_month: Column) -> tuple[Column, Column]:
    """Return the inclusive range of opening dates that a run month reports as new."""
    return (
        F.date_add(_month_start_after(run_month, -2), WINDOW_DAY - 1),
        F.date_add(_month_start_after(run_month, -1), WINDOW_DAY - 1),
    )


def _month_start_after(day: Column, months: Column | int) -> Column:
    return F.add_months(F.trunc(day, "month"), months)
