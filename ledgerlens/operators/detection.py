"""Find recurring payments by their timing and size, for ledgers that don't mark them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import merchant_key

PAIR = ["user_id", "merchant_key"]


def detect_recurring(df: DataFrame, least_days: int = 4) -> DataFrame:
    """Accounts' payments to a merchant that come at regular times with a regular size.

    A pair of account and merchant counts from ``least_days`` payment days on,
    if three quarters of the gaps between them are 0.6 to 1.6 times the median
    gap, and three quarters of its debits 0.8 to 1.2 times the median debit.
    Spellings of a merchant that differ in case, padding or accent form are one.
    Existing series keys only serve for ``labelled_share``, the share of debits that have one.

    Bounds are compared in whole days and cents. Equal debits are counted first,
    so a busy pair is as large as its distinct days and sizes.
    """
    debits = df.where(F.col("amount") < 0)
    merged = debits.groupBy("user_id", "merchant_name", "posted_date", "amount").agg(
        F.count(F.lit(1)).alias("n"), F.count("recurring_id").alias("labelled")
    )
    cents = (-F.col("amount") * 100).cast("long")
    keyed = merged.select(
        "user_id", merchant_key("merchant_name").alias("merchant_key"), "posted_date", cents.alias("cents"), "n", "labelled"
    )

    days = keyed.select(*PAIR, "posted_date").distinct()
    gap = F.datediff("posted_date", F.lag("posted_date").over(Window.partitionBy(*PAIR).orderBy("posted_date")))
    timing = days.withColumn("gap", gap).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("payment_days"),
        F.median("gap").alias("interval_days"),
        F.max("posted_date").alias("last_paid_date"),
        F.collect_list("gap").alias("gaps"),  # one for each calendar day at most
    )
    # Twice the median is whole, so ten times the bounds are too.
    twice = (F.col("interval_days") * 2).cast("long")
    regular = F.size(F.filter("gaps", lambda g: (g * 20 >= twice * 6) & (g * 20 <= twice * 16)))
    timing = timing.where((F.col("payment_days") >= least_days) & (regular * 4 >= F.size("gaps") * 3)).drop("gaps")

    sizes = keyed.groupBy(*PAIR, "cents").agg(F.sum("n").alias("n"), F.sum("labelled").alias("labelled"))
    typical = sizes.groupBy(*PAIR).agg((F.percentile("cents", F.lit(0.5), F.col("n")) * 2).cast("long").alias("twice_cents"))
    near = (F.col("cents") * 20 >= F.col("twice_cents") * 8) & (F.col("cents") * 20 <= F.col("twice_cents") * 12)
    found = (
        sizes.join(timing.join(typical, PAIR), PAIR)
        .groupBy(*PAIR, "payment_days", "interval_days", "twice_cents", "last_paid_date")
        .agg(F.sum("n").alias("n"), F.sum(F.when(near, F.col("n")).otherwise(0)).alias("near"), F.sum("labelled").alias("labelled"))
        .where(F.col("near") * 4 >= F.col("n") * 3)
    )
    return found.select(
        *PAIR,
        "payment_days",
        "interval_days",
        (F.col("twice_cents") / 200).alias("typical_amount"),
        "last_paid_date",
        (F.col("labelled") / F.col("n")).alias("labelled_share"),
    )


DETECT_RECURRING_SQL = r"""
WITH d AS (
  SELECT user_id, lower(nfc_normalize(trim(merchant_name, E' \t\n\r\x0b\x0c'))) AS merchant_key, posted_date,
         -amount AS size, recurring_id FROM txn_ledger WHERE amount < 0),
g AS (
  SELECT *, posted_date - lag(posted_date) OVER (PARTITION BY user_id, merchant_key ORDER BY posted_date) AS gap
  FROM (SELECT DISTINCT user_id, merchant_key, posted_date FROM d)),
t AS (SELECT user_id, merchant_key, count(*) AS payment_days, median(gap)::DOUBLE AS interval_days,
             max(posted_date) AS last_paid_date FROM g GROUP BY 1, 2 HAVING count(*) >= 4),
r AS (
  SELECT user_id, merchant_key FROM g JOIN t USING (user_id, merchant_key) WHERE gap IS NOT NULL GROUP BY 1, 2
  HAVING 4 * count(*) FILTER (WHERE 10 * gap BETWEEN 6 * interval_days AND 16 * interval_days) >= 3 * count(*)),
m AS (SELECT user_id, merchant_key, median((size * 100)::BIGINT) AS cents, count(recurring_id) / count(*) AS labelled_share
      FROM d GROUP BY 1, 2),
a AS (
  SELECT user_id, merchant_key FROM d JOIN m USING (user_id, merchant_key) GROUP BY 1, 2
  HAVING 4 * count(*) FILTER (WHERE 10 * (size * 100)::BIGINT BETWEEN 8 * cents AND 12 * cents) >= 3 * count(*))
SELECT user_id, merchant_key, payment_days, interval_days, cents / 100 AS typical_amount, last_paid_date, labelled_share
FROM t JOIN r USING (user_id, merchant_key) JOIN m USING (user_id, merchant_key) JOIN a USING (user_id, merchant_key)
"""
