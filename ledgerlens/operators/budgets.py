"""Budgets that past months suggest, and the day on which spending passed them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..schema import MONEY_SUM
from ._scope import ACCOUNT, join_scope


def budget_alerts(df: DataFrame, by: Sequence[str] = ACCOUNT, months: int = 3) -> DataFrame:
    """Per scope, month and category with a debit: the budget, the spend, and when it passed the budget.

    The budget is the category's mean monthly spend over the ``months`` calendar
    months before, so it starts that many months after the scope's first row.
    ``passed_on`` is null for spend within the budget, and ``overspend`` 0.
    Spend is added up by day first; windows pass over days and months only.
    """
    named = df.where((F.col("amount") < 0) & F.col("category").isNotNull())
    days = named.groupBy(*by, "category", "posted_date").agg(F.sum(-F.col("amount")).cast(MONEY_SUM).alias("spent"))
    days = days.withColumn("month", dates.month_start("posted_date"))
    so_far = Window.partitionBy(*by, "category", "month").orderBy("posted_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("so_far", F.sum("spent").over(so_far))
    # A month's days as one short list, so that its budget can be held against each of them.
    monthly = days.groupBy(*by, "category", "month").agg(
        F.max("so_far").cast(MONEY_SUM).alias("spend"),
        F.sort_array(F.collect_list(F.struct("posted_date", "so_far"))).alias("days"),
    )
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy(*by, "category").orderBy(number).rangeBetween(-months, -1)
    monthly = monthly.withColumn("before", F.coalesce(F.sum("spend").over(before), F.lit(0)))
    first = df.groupBy(*by).agg(F.add_months(dates.month_start(F.min("posted_date")), months).alias("first"))
    judged = join_scope(monthly, first, by).where(F.col("month") >= F.col("first"))
    passed = F.get(F.filter("days", lambda d: d["so_far"] * months > F.col("before")), F.lit(0))["posted_date"]
    budget = F.col("before").cast("double") / months
    over = (F.col("spend") * months - F.col("before")).cast("double") / months
    return judged.select(
        *by,
        "month",
        "category",
        budget.alias("budget"),
        "spend",
        passed.alias("passed_on"),
        F.when(passed.isNotNull(), over).otherwise(0.0).alias("overspend"),
    )


BUDGET_ALERTS_SQL = """
WITH d AS (
  SELECT user_id, category, posted_date, date_trunc('month', posted_date)::DATE AS month, -amount AS size
  FROM txn_ledger WHERE amount < 0 AND category IS NOT NULL),
m AS (SELECT user_id, category, month, sum(size) AS spend FROM d GROUP BY ALL),
f AS (SELECT user_id, date_trunc('month', min(posted_date)) + INTERVAL 3 MONTH AS first FROM txn_ledger GROUP BY 1),
b AS (
  SELECT m.*, coalesce((SELECT sum(p.spend) FROM m p WHERE p.user_id = m.user_id AND p.category = m.category
                        AND p.month < m.month AND p.month >= m.month - INTERVAL 3 MONTH), 0) AS before
  FROM m JOIN f USING (user_id) WHERE m.month >= f.first),
c AS (SELECT *, sum(size) OVER (PARTITION BY user_id, category, month ORDER BY posted_date) AS so_far FROM d),
p AS (SELECT b.user_id, b.category, b.month, min(c.posted_date) AS passed_on
      FROM b JOIN c USING (user_id, category, month) WHERE 3 * c.so_far > b.before GROUP BY ALL)
SELECT user_id, month, category, before::DOUBLE / 3 AS budget, spend, passed_on,
       CASE WHEN passed_on IS NULL THEN 0.0 ELSE (3 * spend - before)::DOUBLE / 3 END AS overspend
FROM b LEFT JOIN p USING (user_id, category, month)
"""
