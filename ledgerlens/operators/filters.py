"""Row filters of the dashboard view: date range, currency, month, trailing months.

All are plain predicates on columns, so Spark pushes them into the Parquet scan
(and prunes month partitions of a month-partitioned table).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ._scope import ACCOUNT, join_scope


def debits(df: DataFrame) -> DataFrame:
    """Rows with ``amount < 0``; zero amounts are neither debits nor credits."""
    return df.where(F.col("amount") < 0)


def credits(df: DataFrame) -> DataFrame:
    """Rows with ``amount > 0``."""
    return df.where(F.col("amount") > 0)


def filter_date_range(df: DataFrame, start: dt.date | None = None, end: dt.date | None = None, column: str = "posted_date") -> DataFrame:
    """Rows between two days inclusive; one day given means that day only, none means all."""
    if start is None and end is None:
        return df
    a = start if start is not None else end
    b = end if end is not None else start
    lo, hi = min(a, b), max(a, b)
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def filter_currency(df: DataFrame, currency: str | None = None) -> DataFrame:
    """Rows whose currency label equals ``currency`` exactly; all rows when it is None."""
    return df if currency is None else df.where(F.col("currency") == currency)


def filter_month(df: DataFrame, year: int, month: int, column: str = "posted_date") -> DataFrame:
    """Rows of one calendar month, as a day range so the predicate reaches the scan."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return df.where((F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(nxt)))


def attach_anchor(df: DataFrame, by: Sequence[str] = ACCOUNT, name: str = "anchor") -> DataFrame:
    """Every row with its scope's anchor, the latest posting day of the scope."""
    anchor = df.groupBy(*by).agg(F.max("posted_date").alias(name))
    return join_scope(df, anchor, by)


def trailing_months(df: DataFrame, months: int, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Rows in the ``months`` whole calendar months that end with the anchor's month."""
    with_anchor = attach_anchor(df, by, "__anchor")
    start: Column = dates.trailing_window_start("__anchor", months)
    end: Column = F.add_months(F.trunc("__anchor", "month"), 1)
    return with_anchor.where((F.col("posted_date") >= start) & (F.col("posted_date") < end)).drop("__anchor")


def fill_calendar(daily: DataFrame, value: str, by: Sequence[str] = ACCOUNT, day: str = "day") -> DataFrame:
    """A per-scope day series from its first to its last day, gaps filled with 0."""
    bounds = daily.groupBy(*by).agg(F.min(day).alias("__a"), F.max(day).alias("__b"))
    spine = bounds.select(*by, F.explode(F.sequence("__a", "__b")).alias(day))
    filled = spine.join(daily, [*by, day], "left")
    return filled.withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast(daily.schema[value].dataType))
