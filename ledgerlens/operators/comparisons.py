"""Month-over-month comparisons and the dashboard's date presets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import spend_total
from ..schema import MONEY_SUM
from ._scope import ACCOUNT, join_scope, scope_window
from .kpis import monthly_balance


def month_over_month_calendar(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend in the anchor's month against the calendar month before it.

    State is up, down or flat by the sign of the change when the previous month
    had spend; otherwise ``new activity`` when this month has spend, else
    ``no spend``.
    """
    anchor = df.groupBy(*by).agg(F.trunc(F.max("posted_date"), "month").alias("month"))
    rows = join_scope(df.select(*by, "posted_date", "amount"), anchor, by).where(
        F.col("posted_date") >= F.add_months("month", -1)
    )
    cur = F.col("posted_date") >= F.col("month")
    agg = rows.groupBy(*by, "month").agg(
        spend_total(F.when(cur, F.col("amount"))).alias("current_spend"),
        spend_total(F.when(~cur, F.col("amount"))).alias("previous_spend"),
    )
    change = (F.col("current_spend") - F.col("previous_spend")).cast(MONEY_SUM)
    prev_pos = F.col("previous_spend") > 0
    state = (
        F.when(prev_pos & (F.col("change") > 0), "up")
        .when(prev_pos & (F.col("change") < 0), "down")
        .when(prev_pos, "flat")
        .when(F.col("current_spend") > 0, "new activity")
        .otherwise("no spend")
    )
    return agg.withColumn("change", change).select(
        *by,
        "month",
        "current_spend",
        "previous_spend",
        "change",
        F.when(prev_pos, F.col("change").cast("double") / F.col("previous_spend").cast("double") * 100.0).alias("pct_change"),
        state.alias("state"),
    )


MONTH_OVER_MONTH_CALENDAR_SQL = """
WITH a AS (SELECT user_id, date_trunc('month', max(posted_date))::DATE AS month FROM txn_ledger GROUP BY 1),
s AS (
  SELECT a.user_id, a.month,
    coalesce(sum(-t.amount) FILTER (WHERE t.amount < 0 AND t.posted_date >= a.month), 0) AS cur,
    coalesce(sum(-t.amount) FILTER (WHERE t.amount < 0 AND t.posted_date < a.month
                                     AND t.posted_date >= (a.month - INTERVAL 1 MONTH)::DATE), 0) AS prev
  FROM a JOIN txn_ledger t USING (user_id) GROUP BY 1, 2)
SELECT user_id, month, cur AS current_spend, prev AS previous_spend, cur - prev AS change,
       CASE WHEN prev > 0 THEN (cur - prev)::DOUBLE / prev::DOUBLE * 100 END AS pct_change,
       CASE WHEN prev > 0 AND cur > prev THEN 'up' WHEN prev > 0 AND cur < prev THEN 'down'
            WHEN prev > 0 THEN 'flat' WHEN cur > 0 THEN 'new activity' ELSE 'no spend' END AS state
FROM s
"""


def month_over_month_observed(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Compare the last two months that have rows (gap months are skipped)."""
    mb = monthly_balance(df, by)
    w = scope_window(by).orderBy(F.col("month").desc())
    last_two = mb.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= 2)
    cur = last_two.where(F.col("__r") == 1).select(*by, "month", F.col("spend").alias("__cs"), F.col("net").alias("__cn"))
    prev = last_two.where(F.col("__r") == 2).select(
        *by, F.col("month").alias("previous_month"), F.col("spend").alias("__ps"), F.col("net").alias("__pn")
    )
    j = join_scope(cur, prev, by)
    diff = F.col("__cs") - F.col("__ps")
    direction = F.when((F.col("__ps") > 0) & (diff > 0), "up").when((F.col("__ps") > 0) & (diff < 0), "down")
    return j.select(
        *by,
        "month",
        "previous_month",
        (F.col("__ps") - F.col("__cs")).cast(MONEY_SUM).alias("saving"),
        (F.col("__cn") - F.col("__pn")).cast(MONEY_SUM).alias("net_change"),
        direction.alias("direction"),
        F.when(direction.isNotNull(), F.abs(diff).cast("double") / F.col("__ps").cast("double") * 100.0).alias("pct"),
    )


MONTH_OVER_MONTH_OBSERVED_SQL = """
WITH m AS (
  SELECT user_id, date_trunc('month', posted_date)::DATE AS month,
         coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS spend,
         coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0)
           - coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS net
  FROM txn_ledger GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month DESC) AS rn FROM m),
j AS (
  SELECT c.user_id, c.month, p.month AS previous_month, c.spend AS cs, p.spend AS ps, c.net AS cn, p.net AS pn
  FROM r c JOIN r p ON c.user_id = p.user_id AND c.rn = 1 AND p.rn = 2)
SELECT user_id, month, previous_month, ps - cs AS saving, cn - pn AS net_change,
       CASE WHEN ps > 0 AND cs > ps THEN 'up' WHEN ps > 0 AND cs < ps THEN 'down' END AS direction,
       CASE WHEN ps > 0 AND cs <> ps THEN abs(cs - ps)::DOUBLE / ps::DOUBLE * 100 END AS pct
FROM j
"""

PRESETS = ("this_month", "last_month", "year_to_date", "all_time")


def date_presets(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """The date range of each dashboard preset, from the scope's first and last day.

    Raw ranges: this month (first of the last day's month to the last day), last
    month (the previous calendar month cut to the data), year to date and all
    time. Each range is then put in order and clamped to the data's bounds.
    """
    b = df.groupBy(*by).agg(F.min("posted_date").alias("__min"), F.max("posted_date").alias("__max"))
    mn, mx = F.col("__min"), F.col("__max")
    prev_first = F.add_months(F.trunc(mx, "month"), -1)
    prev_last = F.date_sub(F.trunc(mx, "month"), 1)
    raw = F.array(
        F.struct(F.lit("this_month").alias("preset"), F.trunc(mx, "month").alias("s"), mx.alias("e")),
        F.struct(F.lit("last_month").alias("preset"), F.greatest(mn, prev_first).alias("s"), F.least(mx, prev_last).alias("e")),
        F.struct(F.lit("year_to_date").alias("preset"), F.trunc(mx, "year").alias("s"), mx.alias("e")),
        F.struct(F.lit("all_time").alias("preset"), mn.alias("s"), mx.alias("e")),
    )
    x = b.select(*by, "__min", "__max", F.explode(raw).alias("__p"))
    s, e = F.col("__p.s"), F.col("__p.e")
    lo, hi = F.least(s, e), F.greatest(s, e)
    return x.select(
        *by,
        F.col("__p.preset").alias("preset"),
        F.greatest(lo, mn).alias("start_date"),
        F.least(hi, mx).alias("end_date"),
    )


DATE_PRESETS_SQL = """
WITH b AS (SELECT user_id, min(posted_date) AS mn, max(posted_date) AS mx FROM txn_ledger GROUP BY 1),
r AS (
  SELECT user_id, mn, mx, 'this_month' AS preset, date_trunc('month', mx)::DATE AS s, mx AS e FROM b
  UNION ALL SELECT user_id, mn, mx, 'last_month',
    greatest(mn, (date_trunc('month', mx) - INTERVAL 1 MONTH)::DATE),
    least(mx, (date_trunc('month', mx) - INTERVAL 1 DAY)::DATE) FROM b
  UNION ALL SELECT user_id, mn, mx, 'year_to_date', date_trunc('year', mx)::DATE, mx FROM b
  UNION ALL SELECT user_id, mn, mx, 'all_time', mn, mx FROM b)
SELECT user_id, preset, greatest(least(s, e), mn) AS start_date, least(greatest(s, e), mx) AS end_date FROM r
"""


