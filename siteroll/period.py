"""The reporting calendar. Jobs take dates as arguments and never read the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Default dates of the registry snapshot, used unless a job overrides them.
DEFAULT_RUN_DATE = date(2024, 10, 20)
DEFAULT_EXTRACT_DATE = date(2024, 10, 12)

# Day of the month on which one opening window ends and the next begins. Both windows include it.
WINDOW_DAY = 15

# File names use English month names regardless of the system locale.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


@dataclass(frozen=True, order=True)
class RunMonth:
    """The month of a run, which determines its file names and opening window."""

    year: int
    month: int

    @classmethod
    def of(cls, day: date) -> RunMonth:
        """Return the month containing ``day``."""
        return cls(day.year, day.month)

    def shifted(self, months: int) -> RunMonth:
        """Return this month offset by ``months``, which may be negative."""
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return RunMonth(year, month + 1)

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def key(self) -> str:
        """The sortable key used in directory names, such as ``2024-10``."""
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def label(self) -> str:
        """The form used in workbook names, such as ``October-2024``."""
        return f"{MONTH_NAMES[self.month - 1]}-{self.year}"

    @property
    def opening_window(self) -> tuple[date, date]:
        """The inclusive range of opening dates that this run reports as new."""
        return (
            self.shifted(-2).first_day.replace(day=WINDOW_DAY),
            self.shifted(-1).first_day.replace(day=WINDOW_DAY),
        )
