"""Check card use against the days that each card was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USE = ["user_id", "card_last4", "posted_date"]


def card_use_by_date(df: DataFrame, register: DataFrame) -> DataFrame:
    """Ledger rows whose card was not valid for the account on the posting day, with the reason.

    A registration is valid from its issue to its cancellation, both days
    included; one cancelled before its issue doesn't count. ``reason`` is
    ``unregistered``, ``before_issue`` (all cards with these digits came later)
    or ``lapsed``, then with the last valid day. Rows without an account or a
    posting day match no registration.

    Registrations meet each (account, card, day) once, however many rows share
    it, and several registrations never multiply a row.
    """
    used = df.where(F.col("card_last4").isNotNull()).select("user_id", "txn_id", "card_last4", "posted_date", "amount")
    valid = register.where(F.col("cancelled_on").isNull() | (F.col("cancelled_on") >= F.col("issued_on")))
    valid = valid.select("user_id", "card_last4", "issued_on", "cancelled_on")
    day = F.col("posted_date")
    covers = (F.col("issued_on") <= day) & (F.col("cancelled_on").isNull() | (F.col("cancelled_on") >= day))
    judged = (
        used.select(*USE)
        .distinct()
        .join(valid, ["user_id", "card_last4"])
        .groupBy(*USE)
        .agg(
            F.max(covers).alias("__covered"),
            F.min("issued_on").alias("__issued"),
            F.max(F.when(F.col("cancelled_on") < day, F.col("cancelled_on"))).alias("last_valid_on"),
        )
    )
    reason = F.when(F.col("__issued").isNull(), "unregistered").when(F.col("__issued") > day, "before_issue").otherwise("lapsed")
    uncovered = used.join(judged, USE, "left").where(~F.coalesce("__covered", F.lit(False)))
    return uncovered.select("user_id", "txn_id", "card_last4", "posted_date", "amount", reason.alias("reason"), "last_valid_on")


CARD_USE_BY_DATE_SQL = """
WITH r AS (SELECT * FROM card_register WHERE cancelled_on IS NULL OR cancelled_on >= issued_on),
l AS (SELECT *, row_number() OVER () AS n FROM txn_ledger WHERE card_last4 IS NOT NULL),
j AS (
  SELECT l.n, l.user_id, l.txn_id, l.card_last4, l.posted_date, l.amount, count(r.issued_on) AS cards,
         min(r.issued_on) AS issued, max(r.cancelled_on) FILTER (WHERE r.cancelled_on < l.posted_date) AS last_valid_on,
         coalesce(bool_or(l.posted_date BETWEEN r.issued_on AND coalesce(r.cancelled_on, l.posted_date)), false) AS covered
  FROM l LEFT JOIN r ON r.user_id = l.user_id AND r.card_last4 = l.card_last4 GROUP BY ALL)
SELECT user_id, txn_id, card_last4, posted_date, amount,
       CASE WHEN cards = 0 THEN 'unregistered' WHEN issued > posted_date THEN 'before_issue' ELSE 'lapsed' END AS reason,
       last_valid_on
FROM j WHERE NOT covered
"""
