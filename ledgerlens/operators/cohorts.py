"""Compare accounts with the others of their segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ._scope import null_safe_join, ordered_running

COHORT = ["segment", "month", "category"]


def cohort_comparison(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's monthly spend in a category against that of its segment's accounts.

    ``peers`` counts the accounts with spend there, the account itself included;
    ``peer_median`` is their exact median and ``share_below`` the share of them
    that spent less. Accounts missing from the register take no part.

    A segment may hold most accounts, so its spends are never sorted in one
    task: equal spends are counted, and the counts add up in chunks of ten
    pounds.
    """
    spend = (
        df.where((F.col("amount") < 0) & F.col("category").isNotNull())
        .groupBy("user_id", dates.month_start("posted_date").alias("month"), "category")
        .agg(F.sum(-F.col("amount")).cast("decimal(28,2)").alias("spend"))
    )
    own = spend.join(accounts.select("user_id", "segment"), "user_id")
    sizes = own.groupBy(*COHORT, "spend").agg(F.count(F.lit(1)).alias("__same"))
    chunks = [("__c_spend", F.floor(F.col("spend") / 10))]
    running = ordered_running(sizes, by=COHORT, chunks=chunks, order=[F.col("spend").asc()], totals={"__upto": F.col("__same")})
    peers = sizes.groupBy(*COHORT).agg(F.sum("__same").alias("peers"))
    placed = null_safe_join(running, peers, COHORT)
    # The middle two are the first spends that at least half, and over half, of the peers don't exceed.
    low = F.min(F.when(F.col("__upto") * 2 >= F.col("peers"), F.col("spend")))
    high = F.min(F.when(F.col("__upto") * 2 > F.col("peers"), F.col("spend")))
    medians = placed.groupBy(*COHORT).agg(((low + high).cast("double") / 2).alias("peer_median"))
    below = (F.col("__upto") - F.col("__same")) / F.col("peers")
    ranks = placed.select(*COHORT, "spend", "peers", below.cast("double").alias("share_below"))
    out = null_safe_join(null_safe_join(own, ranks, [*COHORT, "spend"]), medians, COHORT)
    return out.select("user_id", "segment", "month", "category", "spend", "peers", "peer_median", "share_below")


COHORT_COMPARISON_SQL = """
WITH s AS (
  SELECT user_id, date_trunc('month', posted_date)::DATE AS month, category, sum(-amount) AS spend
  FROM txn_ledger WHERE amount < 0 AND category IS NOT NULL GROUP BY 1, 2, 3),
o AS (SELECT s.*, a.segment FROM s JOIN accounts a USING (user_id))
SELECT user_id, segment, month, category, spend, count(*) OVER c AS peers,
       median(spend::DOUBLE) OVER c AS peer_median,
       (rank() OVER (PARTITION BY segment, month, category ORDER BY spend) - 1) / count(*) OVER c AS share_below
FROM o WINDOW c AS (PARTITION BY segment, month, category)
"""
