"""Helpers for months, reporting periods and durations, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, lit, trunc, year

from tallyhouse.functions import cells

SECONDS_PER_DAY = 86_400


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def month_index(month: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(month) * 12 + F.month(month)


def days_to_next_month(date_col: Column | str, month: Column | str) -> Column:
    """Return the number of calendar days from ``date_col`` to the first day after ``month``."""
    return datediff(add_months(month, 1), date_col)


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds between two timestamp columns, negative if ``end`` precedes ``start``."""
    return (col(end) - col(start)).cast("decimal(20, 6)")


def days_between(start: str, end: str) -> Column:
    """Return the fractional days between two timestamp columns."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a timestamp without time zone."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def is_time_from(name: str, day: date) -> Column:
    """Check whether a string column holds a valid timestamp on or after ``day``. Never evaluates to null.

    Valid timestamp strings sort chronologically, so the bound is applied to the raw column. This
    enables predicate pushdown and data skipping in the Parquet scan.
    """
    return (cells.raw(name) >= day.isoformat()) & cells.date_of_time(name).isNotNull()


def is_time_before(name: str, day: date) -> Column:
    """Like :func:`is_time_from`, but for valid timestamps before ``day``."""
    return (cells.raw(name) < day.isoformat()) & cells.date_of_time(name).isNotNull()


@dataclass(frozen=True)
class Period:
    """A reporting period of ``days`` full days ending on ``as_of``, inclusive."""

    as_of: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"A period needs at least one day, not {self.days}.")

    @property
    def start(self) -> date:
        return self.as_of - timedelta(days=self.days - 1)

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the period."""
        return self.as_of + timedelta(days=1)

    def with_previous(self) -> "Period":
        """Return a period spanning this one and the preceding period of equal length."""
        return Period(self.as_of, 2 * self.days)

    def holds(self, name: str) -> Column:
        """Check whether a timestamp column falls within the period."""
        return (col(name) >= start_of_day(self.start)) & (
            col(name) < start_of_day(self.end)
        )

    def holds_text(self, name: str) -> Column:
        """Check whether a string column holds a valid timestamp within the period."""
        return (cells.raw(name) < self.end.isoformat()) & is_time_from(name, self.start)
