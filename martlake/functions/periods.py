"""Calendar periods of UTC instants, as dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """The UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(ts)


def week_of(ts: Column) -> Column:
    """The Sunday on or before the UTC date of an instant."""
    d = F.to_date(ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_of(ts: Column) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(F.to_date(ts), "month")


GRAINS = {"date": day_of, "week": week_of, "month": month_of}
