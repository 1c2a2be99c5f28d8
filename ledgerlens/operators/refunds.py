"""Match refunds to the purchases they pay back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import merchant_key

REFUND_NOTE = "Refund for "
"""How the notes of a refund begin; the merchant's name follows."""


def match_refunds(df: DataFrame, *, first_day: int = 7, last_day: int = 20, least_percent: int = 40) -> DataFrame:
    """Every refund row with the purchase it most likely pays back.

    Candidates are debits of the same account and merchant, posted ``first_day``
    to ``last_day`` days before, of which the refund is at least
    ``least_percent`` and at most all. The latest wins, then the smallest id,
    then the largest size. A refund without candidates keeps its row, with nulls.

    Purchases are first summed up by day and size, and lie in one slot of as
    many days as the search is long. A refund looks into the two slots that its
    search touches, so the join is on equal keys and a busy merchant's history
    is spread by time.
    """
    slot_days = last_day - first_day + 1
    day = F.unix_date("posted_date")
    refund = ["user_id", "refund_txn_id", "refund_date", "merchant_name", "refund_amount"]
    refunds = (
        df.where((F.col("amount") > 0) & F.col("notes").startswith(REFUND_NOTE))
        .groupBy(
            "user_id",
            F.col("txn_id").alias("refund_txn_id"),
            F.col("posted_date").alias("refund_date"),
            F.substring("notes", len(REFUND_NOTE) + 1, 1 << 30).alias("merchant_name"),
            F.col("amount").alias("refund_amount"),
        )
        .agg(F.count(F.lit(1)).cast("int").alias("__copies"))
    )
    searched = F.unix_date("refund_date")
    slots = F.sequence(F.floor((searched - last_day) / slot_days), F.floor((searched - first_day) / slot_days))
    refunds = refunds.withColumns({"__merchant": merchant_key("merchant_name"), "__slot": F.explode_outer(slots)})
    purchases = (
        df.where(F.col("amount") < 0)
        .groupBy(
            F.col("user_id").alias("__user"),
            merchant_key("merchant_name").alias("__seller"),
            F.col("posted_date").alias("__day"),
            (-F.col("amount")).alias("__size"),
            F.floor(day / slot_days).alias("__period"),
        )
        .agg(F.count(F.lit(1)).alias("__rows"), F.min("txn_id").alias("__id"))
    )
    fits = (
        (F.col("user_id") == F.col("__user"))
        & (F.col("__merchant") == F.col("__seller"))
        & (F.col("__slot") == F.col("__period"))
        & F.datediff("refund_date", "__day").between(first_day, last_day)
        & (F.col("refund_amount") <= F.col("__size"))
        & (F.col("refund_amount") * 100 >= F.col("__size") * least_percent)
    )
    rank = F.struct(-F.unix_date("__day"), F.col("__id").isNull(), F.col("__id"), -F.col("__size"))
    best = F.min_by(F.struct("__id", "__day", "__size"), F.when(F.col("__day").isNotNull(), rank))
    found = (
        refunds.join(purchases, fits, "left")
        .groupBy(*refund, "__copies")
        .agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("candidates"), best.alias("__best"))
    )
    return found.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(
        *refund,
        "candidates",
        F.col("__best.__id").alias("purchase_txn_id"),
        F.col("__best.__day").alias("purchase_date"),
        F.col("__best.__size").cast("decimal(18,2)").alias("purchase_amount"),
        (F.col("refund_amount").cast("double") / F.col("__best.__size").cast("double")).alias("refunded_share"),
    )


MATCH_REFUNDS_SQL = r"""
WITH l AS (
  SELECT *, row_number() OVER () AS n,
         lower(nfc_normalize(trim(CASE WHEN amount > 0 THEN substr(notes, 12) ELSE merchant_name END,
                                  ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS k
  FROM txn_ledger),
r AS (SELECT * FROM l WHERE amount > 0 AND starts_with(notes, 'Refund for ')),
m AS (
  SELECT r.n, r.user_id, r.txn_id AS refund_txn_id, r.posted_date AS refund_date, substr(r.notes, 12) AS merchant_name,
         r.amount AS refund_amount, count(p.n) OVER (PARTITION BY r.n) AS candidates,
         p.txn_id AS purchase_txn_id, p.posted_date AS purchase_date, -p.amount AS purchase_amount,
         r.amount::DOUBLE / (-p.amount)::DOUBLE AS refunded_share,
         row_number() OVER (PARTITION BY r.n ORDER BY p.posted_date DESC, p.txn_id, p.amount) AS rk
  FROM r LEFT JOIN l p ON p.amount < 0 AND p.user_id = r.user_id AND p.k = r.k
    AND r.posted_date - p.posted_date BETWEEN 7 AND 20 AND r.amount <= -p.amount AND r.amount * 100 >= -p.amount * 40)
SELECT * EXCLUDE (n, rk) FROM m WHERE rk = 1
"""
