"""Calendar helpers.

Report parameters (a day, a month, an ``as of`` date) are turned into
half-open timestamp ranges on the Python side, so the filter Spark sees is a
plain range on ``order_date`` that Catalyst can push into the Parquet scan.
Wrapping the column in ``to_date`` or ``date_format`` instead would hide the
range from the scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_day(day: str | dt.date) -> dt.date:
    """A ``yyyy-MM-dd`` string or a date, as a date."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day)[:10])


def parse_month(month: str | dt.date) -> dt.date:
    """A ``yyyy-MM`` (or any date in the month), as the month's first day."""
    if isinstance(month, dt.date):
        return month.replace(day=1)
    text = str(month)
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text[:10]).replace(day=1)


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day ``months`` calendar months earlier, clamped to month end.

    31 March minus one month is 28 (or 29) February.
    """
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (no session time zone involved)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def orders_between(orders: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Orders from ``start`` up to, but not including, ``end`` (if given).

    Layouts that carry ``order_day`` or ``order_month`` are filtered on these
    too: Parquet keeps no usable bounds for the time stamp, but it does for
    dates, and a month is a partition that is then not read at all.
    """
    found = orders.filter(F.col("order_date") >= ntz_literal(start))
    if end:
        found = found.filter(F.col("order_date") < ntz_literal(end))
    for column, first in (("order_day", start), ("order_month", start.replace(day=1))):
        if column in orders.columns:
            found = found.filter(F.col(column) >= F.lit(first))
            if end:
                found = found.filter(F.col(column) < F.lit(end))
    return found


def orders_on(orders: DataFrame, day: str | dt.date) -> DataFrame:
    """Orders of one calendar day."""
    start = parse_day(day)
    return orders_between(orders, start, start + dt.timedelta(days=1))


def orders_in(orders: DataFrame, month: str | dt.date) -> DataFrame:
    """Orders of one calendar month."""
    start = parse_month(month)
    return orders_between(orders, start, months_before(start, -1))
