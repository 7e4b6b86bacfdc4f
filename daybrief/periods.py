"""Date ranges of whole calendar days."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col


def report_day(as_of: date) -> date:
    """Return the reporting date for a run on ``as_of``: the last complete day."""
    return as_of - timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` through ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A period cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def before(cls, as_of: date, days: int) -> Self:
        """Return the last ``days`` complete days before ``as_of`` (exclusive)."""
        return cls(as_of - timedelta(days=days), report_day(as_of))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        return [self.first + timedelta(days=offset) for offset in range(len(self))]

    def whole_weeks(self) -> Self:
        """Return the period trimmed to complete Monday-to-Sunday weeks."""
        monday = self.first + timedelta(days=-self.first.weekday() % 7)
        sunday = self.last - timedelta(days=self.last.isoweekday() % 7)
        return type(self)(monday, sunday)

    def covers(self, date_col: str = "event_date") -> Column:
        """Return a predicate for dates in the period. Its bounds are literals, enabling file and partition pruning."""
        return col(date_col).between(self.first, self.last)
