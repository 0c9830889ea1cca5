"""The date range processed by a run."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from scoreloom.errors import ConfigError

ISO_DATE = "%Y-%m-%d"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def resolve_date(day: date | str | None) -> date:
    """Resolve a date or ISO date string to a date, defaulting to today in UTC if None."""
    if day is None:
        return utc_now().date()
    if isinstance(day, date):
        return day
    try:
        return datetime.strptime(day, ISO_DATE).date()
    except ValueError as error:
        raise ConfigError(f"invalid date {day!r}; expected YYYY-MM-DD") from error


@dataclass(frozen=True, order=True)
class DateWindow:
    """An inclusive date range from `min_date` to `max_date`."""

    min_date: date
    max_date: date

    @classmethod
    def ending(cls, base_date: date | str | None, length_days: int) -> Self:
        """Return the window that ends on `base_date` and spans `length_days + 1` days, including both bounds."""
        max_date = resolve_date(base_date)
        return cls(max_date - timedelta(days=length_days), max_date)

    @classmethod
    def covering(cls, windows: Iterable[Self]) -> Self:
        """Return the smallest window that contains all the given windows."""
        windows = list(windows)
        return cls(
            min(window.min_date for window in windows),
            max(window.max_date for window in windows),
        )

    @property
    def length_days(self) -> int:
        return (self.max_date - self.min_date).days

    def previous(self) -> Self:
        """Return the window of the same length that ends the day before this one starts."""
        return self.ending(self.min_date - timedelta(days=1), self.length_days)

    def days(self, step: int = 1) -> list[date]:
        return [
            self.min_date + timedelta(days=offset)
            for offset in range(0, self.length_days + 1, step)
        ]

    def bounds(self, date_format: str = ISO_DATE) -> tuple[str, str]:
        """Return the start and end dates as strings in the given `strftime` format."""
        return self.min_date.strftime(date_format), self.max_date.strftime(date_format)
