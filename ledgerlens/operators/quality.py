"""Data-quality operators over the delivered ledger.

Deduplication, duplicate-id diagnosis, per-batch rule counts, settlement-day
checks and arrival lateness. All are aggregates; groups of copies collapse in
the map-side partial aggregate, so a huge group of copies is never one task's
whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..schema import DELIVERY_COLUMNS, LEDGER_COLUMNS
from ._scope import null_safe_join

KNOWN_CURRENCIES = ("GBP", "EUR", "USD")
LATE_AFTER_DAYS = 4
"""A line is late when it arrives more than this many days after posting."""


def dedupe_ledger(df: DataFrame) -> DataFrame:
    """One row per distinct 17-column ledger record (nulls equal, text exact).

    The delivery columns come from the earliest-loaded copy, the smallest batch
    on a tie.
    """
    first = F.min(F.struct("loaded_at", "batch_id")).alias("__first")
    g = df.groupBy(*LEDGER_COLUMNS).agg(first)
    return g.select(*LEDGER_COLUMNS, F.col("__first.batch_id").alias("batch_id"), F.col("__first.loaded_at").alias("loaded_at"))


DEDUPE_LEDGER_SQL = """
SELECT txn_id, posted_date, value_date, merchant_name, mcc, category, subcategory, amount, currency, balance_after,
       channel, location_city, location_country, card_last4, user_id, recurring_id, notes,
       arg_min(batch_id, (loaded_at, batch_id)) AS batch_id, min(loaded_at) AS loaded_at
FROM txn_ledger
GROUP BY ALL
"""


def merge_new_lines(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Lines of ``batch`` whose 17-column record is not yet in ``existing``.

    Appending these to a deduplicated table is an upsert on the ledger record: a
    redelivered line adds no row. Copies inside the batch are collapsed first.
    """
    fresh = dedupe_ledger(batch)
    return null_safe_join(fresh, existing.select(*LEDGER_COLUMNS), LEDGER_COLUMNS, "left_anti")


def duplicate_txn_ids(df: DataFrame) -> DataFrame:
    """Transaction ids on more than one row and how their copies differ.

    ``conflicting`` when copies differ in a ledger column, else ``redelivered``
    when they differ in batch or load time, else ``exact``. Only ids seen more
    than once are examined in detail (a semi-join on the repeated ids).
    """
    repeated = df.groupBy("txn_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = df.join(repeated.select("txn_id"), "txn_id", "left_semi")
    detail = rows.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("balance_after").alias("balances"),
        F.count_distinct(F.struct(*LEDGER_COLUMNS)).alias("__records"),
        F.count_distinct(F.struct(*LEDGER_COLUMNS, *DELIVERY_COLUMNS)).alias("__deliveries"),
    )
    kind = (
        F.when(F.col("__records") > 1, "conflicting")
        .when(F.col("__deliveries") > 1, "redelivered")
        .otherwise("exact")
    )
    return detail.select("txn_id", "copies", "batches", "balances", kind.alias("kind"))


DUPLICATE_TXN_IDS_SQL = """
WITH r AS (SELECT * FROM txn_ledger WHERE txn_id IN (SELECT txn_id FROM txn_ledger GROUP BY 1 HAVING count(*) > 1))
SELECT txn_id, count(*) AS copies, count(DISTINCT batch_id) AS batches, count(DISTINCT balance_after) AS balances,
  CASE WHEN count(DISTINCT (posted_date, value_date, merchant_name, mcc, category, subcategory, amount, currency,
                            balance_after, channel, location_city, location_country, card_last4, user_id,
                            recurring_id, notes)) > 1 THEN 'conflicting'
       WHEN count(DISTINCT (posted_date, value_date, merchant_name, mcc, category, subcategory, amount, currency,
                            balance_after, channel, location_city, location_country, card_last4, user_id,
                            recurring_id, notes, batch_id, loaded_at)) > 1 THEN 'redelivered'
       ELSE 'exact' END AS kind
FROM r GROUP BY txn_id
"""


def lag_days():
    """Days from posting to the calendar day the line was loaded."""
    return F.datediff(F.to_date("loaded_at"), "posted_date")


def ledger_quality_checks(df: DataFrame, catalogue: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counts of rule violations per delivery batch.

    Lines are first counted per (batch, account, merchant); only those counts meet
    the catalogue and the account register, so the joins see aggregate rows.
    """
    wd = F.weekday("value_date")
    per = df.groupBy("batch_id", "user_id", "merchant_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value_date") < F.col("posted_date")).alias("value_before_posted"),
        F.count_if(wd >= 5).alias("weekend_value"),
        F.count_if(F.col("amount") < 0).alias("__neg"),
        F.count_if(F.col("amount") > 0).alias("__pos"),
        F.count_if(F.col("category").isNull()).alias("null_category"),
        F.count_if(~F.coalesce(F.col("currency").isin(list(KNOWN_CURRENCIES)), F.lit(False))).alias("unknown_currency"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
        F.count_if(lag_days() > LATE_AFTER_DAYS).alias("late_rows"),
    )
    cat = catalogue.select("merchant_name", F.col("flow").alias("__flow"))
    known = accounts.select(F.col("user_id").alias("__known")).distinct()
    j = per.join(cat, "merchant_name", "left").join(known, F.col("user_id") == F.col("__known"), "left")
    mismatch = F.when(F.col("__flow") == "credit", F.col("__neg")).when(F.col("__flow") == "debit", F.col("__pos")).otherwise(0)
    counts = ["value_before_posted", "weekend_value", "null_category", "unknown_currency", "zero_amount", "late_rows"]
    return j.groupBy("batch_id").agg(
        F.sum("rows").alias("rows"),
        *[F.sum(c).alias(c) for c in counts[:2]],
        F.sum(mismatch).cast("long").alias("sign_mismatch"),
        *[F.sum(c).alias(c) for c in counts[2:4]],
        F.sum(F.when(F.col("__known").isNull(), F.col("rows")).otherwise(0)).cast("long").alias("orphan_user"),
        *[F.sum(c).alias(c) for c in counts[4:]],
    )


LEDGER_QUALITY_CHECKS_SQL = """
SELECT t.batch_id, count(*) AS rows,
  count(*) FILTER (WHERE t.value_date < t.posted_date) AS value_before_posted,
  count(*) FILTER (WHERE isodow(t.value_date) >= 6) AS weekend_value,
  count(*) FILTER (WHERE (t.amount < 0 AND c.flow = 'credit') OR (t.amount > 0 AND c.flow = 'debit')) AS sign_mismatch,
  count(*) FILTER (WHERE t.category IS NULL) AS null_category,
  count(*) FILTER (WHERE t.currency IS NULL OR t.currency NOT IN ('GBP', 'EUR', 'USD')) AS unknown_currency,
  count(*) FILTER (WHERE a.user_id IS NULL) AS orphan_user,
  count(*) FILTER (WHERE t.amount = 0) AS zero_amount,
  count(*) FILTER (WHERE t.loaded_at::DATE - t.posted_date > 4) AS late_rows
FROM txn_ledger t LEFT JOIN merchant_catalogue c ON c.merchant_name = t.merchant_name
LEFT JOIN accounts a ON a.user_id = t.user_id
GROUP BY t.batch_id
"""

SETTLEMENT_DELAYS = (0, 1, 2)
"""Days a settlement may follow posting (before the weekend roll)."""


def value_date_check(df: DataFrame, delays=SETTLEMENT_DELAYS, instant_channel: str = "Credit") -> DataFrame:
    """Rows whose settlement day cannot follow from the posting day by the rule.

    Allowed: posting day plus a delay in ``delays`` (only 0 on the
    ``instant_channel``), rolled forward to Monday off a weekend.
    """
    allowed = None
    for k in delays:
        ok = F.col("value_date") == dates.value_date("posted_date", F.lit(k))
        if k != 0:
            ok = ok & ~F.coalesce(F.col("channel") == instant_channel, F.lit(False))
        allowed = ok if allowed is None else (allowed | ok)
    return df.where(~F.coalesce(allowed, F.lit(False))).select(
        "txn_id", "user_id", "posted_date", "value_date", "channel",
        F.datediff("value_date", "posted_date").cast("int").alias("lag_days"),
    )


VALUE_DATE_CHECK_SQL = """
WITH c AS (
  SELECT *,
    CASE isodow(posted_date) WHEN 6 THEN posted_date + 2 WHEN 7 THEN posted_date + 1 ELSE posted_date END AS k0,
    CASE isodow(posted_date + 1) WHEN 6 THEN posted_date + 3 WHEN 7 THEN posted_date + 2 ELSE posted_date + 1 END AS k1,
    CASE isodow(posted_date + 2) WHEN 6 THEN posted_date + 4 WHEN 7 THEN posted_date + 3 ELSE posted_date + 2 END AS k2
  FROM txn_ledger)
SELECT txn_id, user_id, posted_date, value_date, channel, (value_date - posted_date)::INTEGER AS lag_days
FROM c
WHERE NOT (value_date = k0 OR (coalesce(channel <> 'Credit', true) AND (value_date = k1 OR value_date = k2)))
"""


def late_arrivals(df: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per posting month: rows, rows that arrived late and the largest lag in days."""
    lag = lag_days()
    return df.groupBy(dates.month_start("posted_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


LATE_ARRIVALS_SQL = """
SELECT date_trunc('month', posted_date)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at::DATE - posted_date > 4) AS late_rows,
       max(loaded_at::DATE - posted_date)::INTEGER AS max_lag_days
FROM txn_ledger GROUP BY 1
"""
