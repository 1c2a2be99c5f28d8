"""How monthly figures changed after they were first reported, as late lines arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.money import income_total, spend_total
from ..schema import MONEY_SUM
from ._scope import ACCOUNT


def monthly_revisions(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Income, spend and net of each month as known at the end of every month in which lines for it arrived.

    ``known_in`` is the month of arrival, ``new_rows`` the lines that it brought,
    ``net_change`` what they did to the net; null for the first report. Lines are
    added up by both months first, so the running sums pass over a few rows per
    month, however many lines an account has.
    """
    arrived = dates.month_start(F.col("loaded_at").cast("date")).alias("known_in")
    brought = df.groupBy(*by, dates.month_start("posted_date").alias("month"), arrived).agg(
        F.count(F.lit(1)).alias("new_rows"), income_total().alias("income"), spend_total().alias("spend")
    )
    reports = Window.partitionBy(*by, "month").orderBy("known_in")
    so_far = reports.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = brought.withColumns({c: F.sum(c).over(so_far).cast(MONEY_SUM) for c in ("income", "spend")})
    known = known.withColumn("net", (F.col("income") - F.col("spend")).cast(MONEY_SUM))
    return known.withColumn("net_change", (F.col("net") - F.lag("net").over(reports)).cast(MONEY_SUM))


MONTHLY_REVISIONS_SQL = """
WITH k AS (SELECT DISTINCT user_id, date_trunc('month', posted_date)::DATE AS month, date_trunc('month', loaded_at)::DATE AS known_in
           FROM txn_ledger),
r AS (
  SELECT k.*, count(*) FILTER (WHERE date_trunc('month', t.loaded_at)::DATE = k.known_in) AS new_rows,
         sum(greatest(t.amount, 0)) AS income, sum(greatest(-t.amount, 0)) AS spend
  FROM k JOIN txn_ledger t ON t.user_id = k.user_id AND date_trunc('month', t.posted_date)::DATE = k.month
       AND date_trunc('month', t.loaded_at)::DATE <= k.known_in
  GROUP BY k.user_id, k.month, k.known_in)
SELECT *, income - spend AS net,
       income - spend - lag(income - spend) OVER (PARTITION BY user_id, month ORDER BY known_in) AS net_change
FROM r
"""
