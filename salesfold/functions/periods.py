"""Report periods as date literals.

Order dates are whole days while the report's "now" (``as_of``) has a time of
day.  A bound that is a moment in time becomes the first whole day on or after
it (``ceil_day``): a trailing window of N days therefore keeps
``ceil(as_of - N days) <= date < ceil(as_of)``.  Bounds are computed on the
driver as plain dates, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = "%Y-%m-%d"


def ceil_day(t: dt.datetime) -> dt.date:
    """The date of ``t`` if it is midnight, else the next date."""
    if t.time() == dt.time(0):
        return t.date()
    return t.date() + dt.timedelta(days=1)


def parse_day(value) -> dt.date:
    """A date from a ``date``, ``datetime`` (its day) or ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.datetime.strptime(value.strip(), ISO_DAY).date()
    raise ValueError(f"not a date: {value!r}")


def day_or_days_ago(value, as_of) -> dt.date:
    """A date as :func:`parse_day` reads it, or a whole number N for N days before ``as_of``'s date."""
    if type(value) is int or (isinstance(value, str) and value.strip().isdigit()):
        return parse_moment(as_of).date() - dt.timedelta(days=int(value))
    return parse_day(value)


def parse_moment(value) -> dt.datetime:
    """A naive datetime from a ``datetime``, ``date`` (midnight) or ISO text."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time(0))
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value.strip()).replace(tzinfo=None)
    raise ValueError(f"not a timestamp: {value!r}")


@dataclass(frozen=True)
class DayRange:
    """Half-open range of days ``start <= date < stop``; ``None`` means unbounded."""

    start: dt.date | None
    stop: dt.date | None

    def test(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (c >= F.lit(self.start))
        if self.stop is not None:
            cond = cond & (c < F.lit(self.stop))
        return cond

    @property
    def last(self) -> dt.date | None:
        return None if self.stop is None else self.stop - dt.timedelta(days=1)


ALL_HISTORY = DayRange(None, None)


def trailing_days(as_of, days: int) -> DayRange:
    """The last ``days`` days before ``as_of``: ``ceil(as_of - days) <= date < ceil(as_of)``."""
    t = parse_moment(as_of)
    return DayRange(ceil_day(t - dt.timedelta(days=int(days))), ceil_day(t))


def inclusive_range(date_from, date_to) -> DayRange:
    """``date_from <= date <= date_to``."""
    a, b = parse_day(date_from), parse_day(date_to)
    return DayRange(a, b + dt.timedelta(days=1))


def report_period(as_of=None, period_days=None, date_from=None, date_to=None,
                  default_days: int | None = None) -> DayRange:
    """The period of a report.

    ``date_from`` with ``date_to`` (both inclusive; dates, or days before ``as_of``'s
    date) wins over ``period_days``.
    Half a range is an error.  Without either, ``default_days`` applies when
    given, else all history.
    """
    if (date_from is None) != (date_to is None):
        raise ValueError("date_from and date_to must be given together")
    if date_from is not None:
        return inclusive_range(day_or_days_ago(date_from, as_of), day_or_days_ago(date_to, as_of))
    days = period_days if period_days is not None else default_days
    if days is None:
        return ALL_HISTORY
    if as_of is None:
        raise ValueError("a trailing period needs as_of")
    return trailing_days(as_of, int(days))


def since(start_date, as_of=None) -> DayRange:
    """Lower bound only.

    ``start_date`` is a date (``YYYY-MM-DD``), a number N meaning N days before
    ``as_of``, or ``"year_start"``: 1 January of ``as_of``'s year at ``as_of``'s
    time of day.  Moments are rounded up to whole days, so ``"year_start"`` with
    an ``as_of`` that is not midnight starts on 2 January.
    """
    if start_date is None:
        return ALL_HISTORY
    if isinstance(start_date, bool):
        raise ValueError(f"not a start date: {start_date!r}")
    if isinstance(start_date, (int, float)) or (isinstance(start_date, str) and start_date.strip().isdigit()):
        t = parse_moment(as_of)
        return DayRange(ceil_day(t - dt.timedelta(days=int(start_date))), None)
    if isinstance(start_date, str) and start_date.strip() == "year_start":
        t = parse_moment(as_of)
        return DayRange(ceil_day(t.replace(month=1, day=1)), None)
    return DayRange(parse_day(start_date), None)


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
