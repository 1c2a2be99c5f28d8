"""Account-register checks: activity per registered account and card usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import spend_total

LEDGER_END = dt.date(2025, 12, 31)
"""Default reference day for idle time: the end of the ledger's span."""


def account_activity(accounts: DataFrame, df: DataFrame, as_of: dt.date = LEDGER_END) -> DataFrame:
    """Per registered account: ledger rows, first and last posting, idle days, closed."""
    act = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("posted_date").alias("first_posted"), F.max("posted_date").alias("last_posted")
    )
    j = accounts.select("user_id", "closed_on").join(act, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "first_posted",
        "last_posted",
        F.datediff(F.lit(as_of), "last_posted").cast("int").alias("idle_days"),
        F.col("closed_on").isNotNull().alias("is_closed"),
    )


ACCOUNT_ACTIVITY_SQL = """
SELECT a.user_id, count(t.user_id) AS rows, min(t.posted_date) AS first_posted, max(t.posted_date) AS last_posted,
       (DATE '2025-12-31' - max(t.posted_date))::INTEGER AS idle_days, a.closed_on IS NOT NULL AS is_closed
FROM accounts a LEFT JOIN txn_ledger t ON t.user_id = a.user_id
GROUP BY a.user_id, a.closed_on
"""


def card_usage_check(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows and spend per (account, card), flagging cards not registered to the account."""
    usage = df.groupBy("user_id", "card_last4").agg(F.count(F.lit(1)).alias("rows"), spend_total().alias("spend"))
    cards = accounts.select("user_id", F.col("cards").alias("__cards"))
    j = usage.join(cards, "user_id", "left")
    registered = F.coalesce(F.array_contains("__cards", F.col("card_last4")), F.lit(False))
    return j.select("user_id", "card_last4", "rows", "spend", registered.alias("registered"))


CARD_USAGE_CHECK_SQL = """
WITH u AS (
  SELECT user_id, card_last4, count(*) AS rows, coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS spend
  FROM txn_ledger GROUP BY 1, 2)
SELECT u.user_id, u.card_last4, u.rows, u.spend,
       coalesce(list_contains(a.cards, u.card_last4), false) AND u.card_last4 IS NOT NULL AS registered
FROM u LEFT JOIN accounts a USING (user_id)
"""


UNREGISTERED = "unregistered"
"""Segment label of ledger accounts missing from the register."""


def segment_monthly_summary(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account segment and month: active accounts, rows, spend, income and net.

    The ledger is aggregated per (account, month) before it meets the register,
    so the join sees one row per account-month, not one per line. Accounts absent
    from the register form the ``unregistered`` segment.
    """
    per = df.groupBy("user_id", F.trunc("posted_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("__rows"),
        spend_total().alias("__spend"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).alias("__income"),
    )
    seg = accounts.select("user_id", "segment")
    j = per.join(seg, "user_id", "left").withColumn("segment", F.coalesce("segment", F.lit(UNREGISTERED)))
    g = j.groupBy("segment", "month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("__rows").alias("rows"),
        F.sum("__spend").cast("decimal(28,2)").alias("spend"),
        F.sum("__income").cast("decimal(28,2)").alias("income"),
    )
    return g.withColumn("net", (F.col("income") - F.col("spend")).cast("decimal(28,2)"))


SEGMENT_MONTHLY_SUMMARY_SQL = """
SELECT coalesce(a.segment, 'unregistered') AS segment, date_trunc('month', t.posted_date)::DATE AS month,
       count(DISTINCT t.user_id) AS accounts, count(*) AS rows,
       coalesce(sum(CASE WHEN t.amount < 0 THEN -t.amount END), 0) AS spend,
       coalesce(sum(CASE WHEN t.amount > 0 THEN t.amount END), 0) AS income,
       coalesce(sum(CASE WHEN t.amount > 0 THEN t.amount END), 0)
         - coalesce(sum(CASE WHEN t.amount < 0 THEN -t.amount END), 0) AS net
FROM txn_ledger t LEFT JOIN accounts a USING (user_id) GROUP BY 1, 2
"""
