"""Calendar expressions: month bounds, banking-day rolls, payday, labels.

All are Column expressions evaluated by Spark, never Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col_of

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
"""Full English day names, Monday first (Spark's ``weekday`` numbering)."""

PAYDAY_OF_MONTH = 25
"""Salary day: the 25th, moved back to Friday when it falls on a weekend."""


def month_start(d) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(col_of(d), "month")


def month_end(d) -> Column:
    """Last day of the date's calendar month."""
    return F.last_day(col_of(d))


def days_in_month(d) -> Column:
    """Number of days (28 to 31) in the date's calendar month."""
    return F.dayofmonth(F.last_day(col_of(d)))


def weekday_name(d) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(col_of(d), "EEEE")


def iso_label(d) -> Column:
    """Date as ``yyyy-MM-dd`` text."""
    return F.date_format(col_of(d), "yyyy-MM-dd")


def month_label(d) -> Column:
    """'Month Year' text, for example ``March 2025``."""
    return F.date_format(col_of(d), "MMMM yyyy")


def roll_forward(d) -> Column:
    """Move a Saturday or Sunday to the following Monday; weekdays are unchanged."""
    c = col_of(d)
    wd = F.weekday(c)  # Monday = 0 ... Sunday = 6
    return F.when(wd >= 5, F.date_add(c, (F.lit(7) - wd).cast("int"))).otherwise(c)


def roll_backward(d) -> Column:
    """Move a Saturday or Sunday to the Friday before; weekdays are unchanged."""
    c = col_of(d)
    wd = F.weekday(c)
    return F.when(wd >= 5, F.date_sub(c, (wd - F.lit(4)).cast("int"))).otherwise(c)


def business_day(d, direction: str = "forward") -> Column:
    """Roll a weekend day to a working day in the given direction."""
    if direction == "forward":
        return roll_forward(d)
    if direction == "backward":
        return roll_backward(d)
    raise ValueError(f"direction must be 'forward' or 'backward', not {direction!r}")


def value_date(posted, delay_days) -> Column:
    """Settlement day: posting day plus a delay, rolled forward off a weekend."""
    return roll_forward(F.date_add(col_of(posted), col_of(delay_days).cast("int")))


def next_payday(anchor) -> Column:
    """The payday on or after the anchor's day in the month sense.

    The 25th of the anchor's month when the anchor is on or before it, else the
    25th of the next month; a weekend payday then moves back to Friday. The
    comparison is made before the roll, so the payday can lie one or two days
    before the anchor.
    """
    a = col_of(anchor)
    this_25th = F.date_add(F.trunc(a, "month"), PAYDAY_OF_MONTH - 1)
    nominal = F.when(F.dayofmonth(a) <= PAYDAY_OF_MONTH, this_25th).otherwise(F.add_months(this_25th, 1))
    return roll_backward(nominal)


def trailing_window_start(anchor, months: int) -> Column:
    """First day of the month ``months - 1`` months before the anchor's month."""
    return F.add_months(F.trunc(col_of(anchor), "month"), 1 - months)
