"""Look ahead on an account's balance, and back on how far the month-end projection was off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.money import money_total
from ..schema import MONEY_SUM
from ..sources.sinks import store_table
from ._scope import ordered_running
from .balances import LATEST_BALANCE_SQL, latest_balance
from .recurring import RECURRING_PAYMENTS_SQL, series_figures


def balance_forecast(df: DataFrame) -> DataFrame:
    """Per account and day after its latest row, to the end of the next month: payments due and the balance to expect.

    Recurring payments, in and out, fall due again after each typical interval
    with their last amount; missed series and those without an interval don't.
    Everyday spending goes on at the daily rate of the latest month's debits
    that belong to no series. The balance is null where none was reported.
    """
    # Credits become series of their own beside the debits', so that one scan finds both.
    sign = F.when(F.col("amount") > 0, "+").otherwise("-")
    series = series_figures(
        df.withColumns({"recurring_id": F.concat(sign, "recurring_id"), "amount": -F.abs("amount")})
    ).where((F.col("status") != "missed") & (F.col("expected_interval_days") > 0))
    last = latest_balance(df).select("user_id", F.col("last_posted_date").alias("anchor"), "latest_balance")
    last = last.withColumn("until", F.last_day(F.add_months("anchor", 1)))
    interval, paid = F.col("expected_interval_days"), F.col("last_paid_date")
    # No series is more than 1.6 intervals late, so few due days lie before the anchor.
    times = F.sequence(F.lit(1), F.ceil(F.datediff("until", paid) / interval).cast("int") + 1)
    due = (
        series.join(last.select("user_id", "anchor", "until"), "user_id")
        .withColumn("times", F.explode(times))
        .withColumn("date", F.date_add(paid, F.floor(F.col("times") * interval + 0.5).cast("int")))
        .where((F.col("date") > F.col("anchor")) & (F.col("date") <= F.col("until")))
    )
    amount = F.col("last_amount").cast(MONEY_SUM)
    income = F.substring("recurring_id", 1, 1) == "+"
    due = due.groupBy("user_id", "date").agg(
        money_total(F.when(~income, amount)).alias("bills"), money_total(F.when(income, amount)).alias("income")
    )
    monthly = df.where((F.col("amount") < 0) & F.col("recurring_id").isNull()).groupBy(
        "user_id", dates.month_start("posted_date").alias("month")
    )
    everyday = monthly.agg(money_total(-F.col("amount")).alias("everyday"))
    start = last.withColumn("month", dates.month_start("anchor")).join(everyday, ["user_id", "month"], "left")
    days = start.withColumn("date", F.explode(F.sequence(F.date_add("anchor", 1), F.col("until"))))
    filled = days.join(due, ["user_id", "date"], "left").fillna(0, ["bills", "income", "everyday"])
    so_far = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    scheduled = F.sum(F.col("income") - F.col("bills")).over(so_far)
    spent = F.col("everyday").cast("double") / F.dayofmonth("anchor") * F.datediff("date", "anchor")
    balance = (F.col("latest_balance") + scheduled).cast("double") - spent
    return filled.select("user_id", "date", "bills", "income", balance.alias("expected_balance"))


BALANCE_FORECAST_SQL = f"""
WITH debit_series AS ({RECURRING_PAYMENTS_SQL}),
credit_series AS ({RECURRING_PAYMENTS_SQL.replace("FROM txn_ledger WHERE amount < 0", "FROM (SELECT * REPLACE (-amount AS amount) FROM txn_ledger) WHERE amount < 0")}),
last AS (
  SELECT user_id, last_posted_date AS anchor, latest_balance,
         (date_trunc('month', last_posted_date) + INTERVAL 2 MONTH - INTERVAL 1 DAY)::DATE AS until
  FROM ({LATEST_BALANCE_SQL})),
series AS (SELECT *, 1 AS bill FROM debit_series UNION ALL SELECT *, 0 FROM credit_series),
due AS (
  SELECT user_id, last_paid_date + floor(k * expected_interval_days + 0.5)::INTEGER AS date, bill, last_amount
  FROM series, generate_series(1, 400) AS g(k) WHERE status <> 'missed' AND expected_interval_days > 0),
sums AS (
  SELECT user_id, date, sum(last_amount) FILTER (WHERE bill = 1) AS bills, sum(last_amount) FILTER (WHERE bill = 0) AS income
  FROM due GROUP BY 1, 2),
rate AS (
  SELECT user_id, sum(-amount)::DOUBLE / any_value(day(anchor)) AS rate FROM txn_ledger JOIN last USING (user_id)
  WHERE amount < 0 AND recurring_id IS NULL AND posted_date >= date_trunc('month', anchor) GROUP BY 1),
days AS (SELECT *, unnest(generate_series(anchor + 1, until, INTERVAL 1 DAY))::DATE AS date FROM last)
SELECT user_id, date, coalesce(bills, 0) AS bills, coalesce(income, 0) AS income,
       latest_balance + sum(coalesce(income, 0) - coalesce(bills, 0) - coalesce(rate, 0))
                        OVER (PARTITION BY user_id ORDER BY date) AS expected_balance
FROM days LEFT JOIN sums USING (user_id, date) LEFT JOIN rate USING (user_id)
"""


def projection_backtest(df: DataFrame) -> DataFrame:
    """Per day of the month: how far spend projected on that day was from the whole month's, over all accounts.

    Judged are each account's months with spend, but for its first two and its
    last. The projection extends the spend so far at its daily rate. Errors are
    shares of the month's spend; ``better_share`` says how often the projection
    was nearer than the spend of the month before.

    All accounts' errors of a day are one group, so medians come from counts of
    equal errors that add up in chunks. The counts are written once to the shared folder.
    """
    month = dates.month_start("posted_date")
    # The empty first day gives every month a figure from its start.
    entries = F.array(
        F.struct(F.dayofmonth("posted_date").alias("day"), (-F.col("amount")).cast(MONEY_SUM).alias("spent")),
        F.struct(F.lit(1).alias("day"), F.lit(0).cast(MONEY_SUM).alias("spent")),
    )
    days = (
        df.where(F.col("amount") < 0)
        .select("user_id", month.alias("month"), F.inline(entries))
        .groupBy("user_id", "month", "day")
        .agg(F.sum("spent").cast(MONEY_SUM).alias("spent"))
    )
    whole = Window.partitionBy("user_id", "month")
    in_order = whole.orderBy("day")
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("user_id").orderBy(number).rangeBetween(-1, -1)
    length = F.dayofmonth(F.last_day("month"))
    figures = days.withColumns(
        {
            "before": F.coalesce(F.sum("spent").over(before), F.lit(0)).cast(MONEY_SUM),
            "actual": F.sum("spent").over(whole).cast(MONEY_SUM),
            "so_far": F.sum("spent").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM),
            "next": F.coalesce(F.lead("day").over(in_order), length),
        }
    )
    span = df.groupBy("user_id").agg(F.min("posted_date").alias("first"), F.max("posted_date").alias("last"))
    judged = figures.join(span, "user_id").where(
        (F.col("month") >= F.add_months(dates.month_start("first"), 2)) & (F.col("month") < dates.month_start("last"))
    )
    # A day's figure holds until the next day with spend; the month's last day is not judged.
    judged = judged.where(F.col("day") < F.col("next")).withColumn(
        "day", F.explode(F.sequence("day", F.col("next") - 1))
    )
    off = F.col("so_far") * length - F.col("actual") * F.col("day")
    error = off.cast("double") / (F.col("actual") * F.col("day")).cast("double")
    better = F.abs(off) < F.abs(F.col("before") - F.col("actual")) * F.col("day")
    errors = F.array(
        *(F.struct(F.lit(size).alias("size"), e.alias("error")) for size, e in ((True, F.abs(error)), (False, error)))
    )
    same = (
        judged.select("day", better.cast("long").alias("better"), F.inline(errors))
        .groupBy("day", "size", "error")
        .agg(F.count(F.lit(1)).alias("same"), F.sum("better").alias("better"))
    )
    same, by = store_table(same, "projection_errors"), ["day", "size"]
    chunks = [("__c_error", F.floor(F.col("error") * 1000))]
    running = ordered_running(same, by=by, chunks=chunks, order=[F.col("error").asc()], totals={"upto": F.col("same")})
    totals = same.groupBy(*by).agg(F.sum("same").alias("all"), F.sum("better").alias("better"))
    # The middle two are the first errors that at least half, and over half, of all don't exceed.
    low = F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("error")))
    high = F.min(F.when(F.col("upto") * 2 > F.col("all"), F.col("error")))
    medians = running.drop("better").join(totals, by).groupBy(*by, "all", "better").agg(((low + high) / 2).alias("median"))
    return medians.groupBy("day").agg(
        F.max("all").alias("account_months"),
        F.max(F.when(F.col("size"), F.col("median"))).alias("median_abs_error"),
        F.max(F.when(~F.col("size"), F.col("median"))).alias("median_error"),
        F.max(F.col("better") / F.col("all")).alias("better_share"),
    )


PROJECTION_BACKTEST_SQL = """
WITH d AS (
  SELECT user_id, posted_date, date_trunc('month', posted_date)::DATE AS month, -amount AS size FROM txn_ledger WHERE amount < 0),
m AS (SELECT user_id, month, sum(size) AS actual, day(last_day(month)) AS len FROM d GROUP BY 1, 2),
b AS (SELECT user_id, date_trunc('month', min(posted_date)) + INTERVAL 2 MONTH AS first,
             date_trunc('month', max(posted_date)) AS last FROM txn_ledger GROUP BY 1),
j AS (
  SELECT m.*, coalesce(p.actual, 0) AS before, unnest(generate_series(1, m.len - 1)) AS day
  FROM m JOIN b USING (user_id) LEFT JOIN m p ON p.user_id = m.user_id AND p.month = m.month - INTERVAL 1 MONTH
  WHERE m.month >= b.first AND m.month < b.last),
s AS (
  SELECT j.user_id, j.month, j.day, any_value(j.actual) AS actual, any_value(before) AS before, any_value(len) AS len,
         coalesce(sum(size) FILTER (WHERE day(posted_date) <= j.day), 0) AS so_far
  FROM j JOIN d USING (user_id, month) GROUP BY 1, 2, 3)
SELECT day::INTEGER AS day, count(*) AS account_months,
       median(abs(so_far * len - actual * day)::DOUBLE / (actual * day)::DOUBLE) AS median_abs_error,
       median((so_far * len - actual * day)::DOUBLE / (actual * day)::DOUBLE) AS median_error,
       avg((abs(so_far * len - actual * day) < abs(before - actual) * day)::INTEGER) AS better_share
FROM s GROUP BY 1
"""
