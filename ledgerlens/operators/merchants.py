"""Merchant matching against the catalogue, tolerant of case, padding and accents.

Names are normalised once per *distinct* ledger name (trimmed, NFC, lower case),
which is a small table next to the ledger; the mapping is then joined back to
the rows on the exact stored name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import money_total
from ..functions.text import merchant_key

CATALOGUE_ATTRIBUTES = ("mcc", "category", "subcategory", "channel", "flow", "recurring")


def catalogue_by_key(catalogue: DataFrame) -> DataFrame:
    """The catalogue keyed by normalised name; one entry per key (smallest name wins)."""
    keyed = catalogue.withColumn("merchant_key", merchant_key("merchant_name"))
    first = F.min_by(F.struct(*[F.col(c) for c in CATALOGUE_ATTRIBUTES]), F.col("merchant_name")).alias("__a")
    return keyed.groupBy("merchant_key").agg(first).select(
        "merchant_key", F.lit(True).alias("matched"), *[F.col(f"__a.{c}").alias(f"cat_{c}") for c in CATALOGUE_ATTRIBUTES]
    )


def name_matches(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each distinct ledger merchant name with its key and catalogue attributes."""
    names = df.select("merchant_name").distinct().withColumn("merchant_key", merchant_key("merchant_name"))
    return names.join(catalogue_by_key(catalogue), "merchant_key", "left").withColumn(
        "matched", F.coalesce("matched", F.lit(False))
    )


def attach_merchant(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every ledger row with the catalogue's details of its merchant (null when none)."""
    m = name_matches(df, catalogue)
    return df.join(m, "merchant_name", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def unknown_merchants(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ledger merchants missing from the catalogue, summarised by normalised name.

    Rows are first aggregated per (exact name, account), so the name mapping and
    the distinct-account count work on that aggregate, not on raw rows.
    """
    per_name_user = df.groupBy("merchant_name", "user_id").agg(
        F.count(F.lit(1)).alias("__rows"),
        money_total(F.when(F.col("amount") < 0, -F.col("amount"))).alias("__spend"),
        F.min("posted_date").alias("__first"),
        F.max("posted_date").alias("__last"),
    )
    m = name_matches(df, catalogue).where(~F.col("matched")).select("merchant_name", "merchant_key")
    j = per_name_user.join(m, "merchant_name")
    return j.groupBy("merchant_key").agg(
        F.sum("__rows").alias("rows"),
        F.count_distinct("user_id").alias("accounts"),
        money_total("__spend").alias("spend"),
        F.min("__first").alias("first_seen"),
        F.max("__last").alias("last_seen"),
    )


_KEYS_SQL = """
WITH ck AS (
  SELECT lower(nfc_normalize(trim(merchant_name))) AS k, arg_min(mcc, merchant_name) AS mcc,
         arg_min(category, merchant_name) AS category, arg_min(subcategory, merchant_name) AS subcategory,
         arg_min(channel, merchant_name) AS channel, arg_min(flow, merchant_name) AS flow,
         arg_min(recurring, merchant_name) AS recurring
  FROM merchant_catalogue GROUP BY 1)
"""

ATTACH_MERCHANT_SQL = (
    _KEYS_SQL
    + """
SELECT t.txn_id, t.user_id, t.posted_date, t.merchant_name, ck.k IS NOT NULL AS matched, ck.mcc AS cat_mcc,
       ck.category AS cat_category, ck.subcategory AS cat_subcategory, ck.channel AS cat_channel,
       ck.flow AS cat_flow, ck.recurring AS cat_recurring
FROM txn_ledger t LEFT JOIN ck ON ck.k = lower(nfc_normalize(trim(t.merchant_name)))
"""
)

UNKNOWN_MERCHANTS_SQL = (
    _KEYS_SQL
    + """
SELECT lower(nfc_normalize(trim(t.merchant_name))) AS merchant_key, count(*) AS rows,
       count(DISTINCT t.user_id) AS accounts, coalesce(sum(CASE WHEN t.amount < 0 THEN -t.amount END), 0) AS spend,
       min(t.posted_date) AS first_seen, max(t.posted_date) AS last_seen
FROM txn_ledger t LEFT JOIN ck ON ck.k = lower(nfc_normalize(trim(t.merchant_name)))
WHERE ck.k IS NULL GROUP BY 1
"""
)
