"""Recurring payments month by month: was each series paid, missed, doubled or repriced, and how did it stand?

A series' status at a month's end needs the median gap of all payments so far.
Gaps are whole days, so equal gaps of a month are counted once: a series becomes
a short list of (gap, month, count), whose length depends on the calendar and
not on the number of payments, and every month's median is read from the counts
up to it. No payment is sorted or compared again for a later month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .recurring import EXTRA_FACTOR, MISSED_FACTOR, SERIES, series_payments


def _total(entries: Column, count: str) -> Column:
    return F.aggregate(entries, F.lit(0).cast("long"), lambda a, e: a + e[count])


def _gap_at(gaps: Column, place: Column) -> Column:
    """The gap at a 0-based place of all gaps; ``gaps`` lists distinct (gap, month) with counts, smallest gap first."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("gap"))

    def step(acc: Column, e: Column) -> Column:
        found = F.when(acc["gap"].isNull() & (acc["seen"] + e["n"] > place), e["gap_days"]).otherwise(acc["gap"])
        return F.struct((acc["seen"] + e["n"]).alias("seen"), found.alias("gap"))

    return F.aggregate(gaps, start, step)["gap"]


def recurring_series_history(df: DataFrame, missed: float = MISSED_FACTOR, extra: float = EXTRA_FACTOR) -> DataFrame:
    """Per series and calendar month, from its first payment to the account's latest posting.

    ``payments`` and ``paid_amount`` belong to the month. ``is_repriced``: a
    payment of the month differs in size from the one just before it in the
    series. ``status`` is the one of
    :func:`~ledgerlens.operators.recurring.recurring_payments`, judged on the
    month's last day (in the latest month, on the latest posting day) from the
    payments up to then.
    """
    size = -F.col("amount")
    repriced = F.coalesce(size != F.col("previous_amount"), F.lit(False))
    counted = (
        series_payments(df, tie=size)
        .groupBy(*SERIES, F.trunc("posted_date", "month").alias("month"), "gap_days")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(size).alias("paid"),
            F.bool_or(repriced).alias("repriced"),
            F.max("posted_date").alias("last"),
        )
    )
    entry = F.struct("gap_days", "month", "n", "paid", "repriced", "last")
    series = counted.groupBy(*SERIES).agg(F.sort_array(F.collect_list(entry)).alias("entries"), F.min("month").alias("first"))
    anchor = df.groupBy("user_id").agg(F.max("posted_date").alias("anchor"))
    months = F.explode(F.sequence("first", F.trunc("anchor", "month"), F.expr("interval 1 month")))
    rows = series.join(anchor, "user_id").select(*SERIES, "entries", "anchor", months.alias("month"))

    month = F.col("month")
    rows = rows.withColumns(
        {
            "so_far": F.filter("entries", lambda e: e["month"] <= month),
            "of_month": F.filter("entries", lambda e: e["month"] == month),
            "day": F.least(F.last_day("month"), "anchor"),
        }
    ).withColumn("gaps", F.filter("so_far", lambda e: e["gap_days"].isNotNull()))
    n = _total(F.col("gaps"), "n")
    middle = (_gap_at(F.col("gaps"), F.floor((n - 1) / 2)) + _gap_at(F.col("gaps"), F.floor(n / 2))) / 2
    rows = rows.withColumns(
        {
            "interval": middle.cast("double"),
            "since": F.datediff("day", F.array_max(F.transform("so_far", lambda e: e["last"]))),
            "payments": _total(F.col("of_month"), "n"),
        }
    )
    paid = F.aggregate("of_month", F.lit(0).cast("decimal(28,2)"), lambda a, e: (a + e["paid"]).cast("decimal(28,2)"))
    status = (
        F.when(F.col("interval").isNull() | (F.col("interval") == 0), "on_track")
        .when(F.col("since") > F.lit(missed) * F.col("interval"), "missed")
        .when(F.col("since") < F.lit(extra) * F.col("interval"), "extra")
        .otherwise("on_track")
    )
    return rows.select(
        *SERIES,
        "month",
        "payments",
        paid.alias("paid_amount"),
        (F.col("payments") == 0).alias("is_missed"),
        (F.col("payments") > 1).alias("is_doubled"),
        F.exists("of_month", lambda e: e["repriced"]).alias("is_repriced"),
        status.alias("status"),
    )


RECURRING_SERIES_HISTORY_SQL = """
WITH p AS (
  SELECT user_id, recurring_id, posted_date, -amount AS size,
         posted_date - lag(posted_date) OVER w AS gap, -amount <> lag(-amount) OVER w AS repriced
  FROM txn_ledger WHERE amount < 0 AND recurring_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, recurring_id
               ORDER BY posted_date, txn_id, batch_id NULLS FIRST, -amount)),
a AS (SELECT user_id, max(posted_date) AS anchor FROM txn_ledger GROUP BY 1),
f AS (SELECT user_id, recurring_id, min(date_trunc('month', posted_date)) AS first FROM p GROUP BY 1, 2),
m AS (
  SELECT user_id, recurring_id, anchor, unnest(generate_series(first, date_trunc('month', anchor), INTERVAL 1 MONTH))::DATE AS month
  FROM f JOIN a USING (user_id)),
d AS (SELECT *, least(last_day(month), anchor) AS day FROM m),
s AS (
  SELECT d.user_id, d.recurring_id, d.month, d.day,
         count(*) FILTER (WHERE p.posted_date >= d.month) AS payments,
         coalesce(sum(p.size) FILTER (WHERE p.posted_date >= d.month), 0) AS paid_amount,
         coalesce(bool_or(p.repriced) FILTER (WHERE p.posted_date >= d.month), false) AS is_repriced,
         median(p.gap) AS iv, d.day - max(p.posted_date) AS since
  FROM d JOIN p ON p.user_id = d.user_id AND p.recurring_id = d.recurring_id AND p.posted_date <= d.day
  GROUP BY d.user_id, d.recurring_id, d.month, d.day)
SELECT user_id, recurring_id, month, payments, paid_amount, payments = 0 AS is_missed, payments > 1 AS is_doubled,
       is_repriced,
       CASE WHEN iv IS NULL OR iv = 0 THEN 'on_track' WHEN since > 1.6 * iv THEN 'missed'
            WHEN since < 0.6 * iv THEN 'extra' ELSE 'on_track' END AS status
FROM s
"""
