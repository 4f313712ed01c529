"""Date ranges covered by queries."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column

# Lookback windows, in days, for the wait-time and shared-ride queries.
WAIT_DAYS = 30
SHARED_RIDE_DAYS = 90

# Sentinel value in a month column for the rollup across all months.
ALL_MONTHS = "all"


def _first_day(month: str) -> date:
    return date.fromisoformat(f"{month}-01")


def _month(day: date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


def date_of(as_of: date) -> date:
    """Truncate ``as_of`` to a date. Queries never depend on the time of day."""
    return as_of.date() if isinstance(as_of, datetime) else as_of


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A period must end after it starts, not run from {self.start} to {self.end}"
            )

    @classmethod
    def of_months(cls, first_month: str, last_month: str) -> "Period":
        """Return the period from ``first_month`` through ``last_month``, both given as ``YYYY-MM``."""
        return cls(
            _first_day(first_month),
            (_first_day(last_month) + timedelta(days=31)).replace(day=1),
        )

    @classmethod
    def months_reaching_back(cls, last_month: str, days: int) -> "Period":
        """Return the whole months covering ``last_month`` and a lookback of ``days`` days from its start."""
        return cls.of_months(
            cls.days_before(_first_day(last_month), days).first_month, last_month
        )

    @classmethod
    def days_before(cls, as_of: date, days: int) -> "Period":
        """Return the ``days`` full days before the date of ``as_of``."""
        return cls(date_of(as_of) - timedelta(days=days), date_of(as_of))

    @classmethod
    def month_before(cls, as_of: date) -> "Period":
        """Return the last complete calendar month before ``as_of``."""
        end = date_of(as_of).replace(day=1)
        return cls((end - timedelta(days=1)).replace(day=1), end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def midpoint(self) -> date:
        """The first day of the second half, which is one day longer if the day count is odd."""
        return self.start + timedelta(days=self.days // 2)

    @property
    def first_month(self) -> str:
        return _month(self.start)

    @property
    def last_month(self) -> str:
        return _month(self.last_day)

    @property
    def months(self) -> list[str]:
        """The ``YYYY-MM`` months that overlap the period."""
        first_index, last_index = (
            day.year * 12 + day.month - 1 for day in (self.start, self.last_day)
        )
        return [
            _month(date(index // 12, index % 12 + 1, 1))
            for index in range(first_index, last_index + 1)
        ]

    def months_among(self, months: list[str]) -> list[str]:
        """Filter ``months`` to those that overlap the period."""
        return [
            month for month in months if self.first_month <= month <= self.last_month
        ]

    def holds(self, date_col: Column) -> Column:
        """Check whether ``date_col`` falls within the period."""
        return (date_col >= self.start) & (date_col < self.end)


# The default reporting window, and the first as-of date on which it is complete.
REPORTING_WINDOW = Period(date(2024, 9, 1), date(2025, 1, 1))
DEFAULT_AS_OF = REPORTING_WINDOW.end
