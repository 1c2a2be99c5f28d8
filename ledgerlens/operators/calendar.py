"""Calendar and label tables: months of the ledger and currency options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.money import currency_symbol
from ._scope import ACCOUNT


def posting_months(df: DataFrame) -> DataFrame:
    return df.select(dates.month_start("posted_date").alias("month")).distinct()


def date_labels(df: DataFrame) -> DataFrame:
    """For each posting month: first day, its ISO text and its 'Month Year' label."""
    return posting_months(df).select(
        "month", dates.iso_label("month").alias("iso_label"), dates.month_label("month").alias("month_label")
    )


DATE_LABELS_SQL = """
SELECT DISTINCT date_trunc('month', posted_date)::DATE AS month,
       strftime(date_trunc('month', posted_date), '%Y-%m-%d') AS iso_label,
       strftime(date_trunc('month', posted_date), '%B %Y') AS month_label
FROM txn_ledger
"""


def month_bounds(df: DataFrame) -> DataFrame:
    """For each posting month: first day, last day and number of days."""
    return posting_months(df).select(
        F.col("month").alias("month_start"),
        dates.month_end("month").alias("month_end"),
        dates.days_in_month("month").alias("days_in_month"),
    )


MONTH_BOUNDS_SQL = """
SELECT DISTINCT date_trunc('month', posted_date)::DATE AS month_start, last_day(posted_date) AS month_end,
       day(last_day(posted_date))::INTEGER AS days_in_month
FROM txn_ledger
"""


def currency_options(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Sorted distinct currency labels of each scope with their display symbols."""
    d = df.where(F.col("currency").isNotNull()).select(*by, "currency").distinct()
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("currency")
    return d.select(
        *by, F.row_number().over(w).cast("int").alias("position"), "currency", currency_symbol("currency").alias("symbol")
    )


CURRENCY_OPTIONS_SQL = """
WITH d AS (SELECT DISTINCT user_id, currency FROM txn_ledger WHERE currency IS NOT NULL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY currency) AS position, currency,
       CASE currency WHEN 'GBP' THEN '£' WHEN 'USD' THEN '$' WHEN 'EUR' THEN '€' ELSE currency END AS symbol
FROM d
"""
