"""Reporting periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

FISCAL_YEAR_FIRST_MONTH = 7


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"A period must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def fiscal_year(cls, year: int) -> Period:
        """Return the fiscal year that starts in the given calendar year."""
        return cls.fiscal_years(year, year)

    @classmethod
    def fiscal_years(cls, first_year: int, last_year: int) -> Period:
        """Return the period covering fiscal years ``first_year`` through ``last_year``."""
        month = FISCAL_YEAR_FIRST_MONTH
        return cls(date(first_year, month, 1), date(last_year + 1, month, 1))

    @property
    def history_cutoff(self) -> date:
        """The default lookback cutoff for reports: the last 1 January before the period starts."""
        return date((self.start - timedelta(days=1)).year, 1, 1)
