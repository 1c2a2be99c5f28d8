"""Ledger extracts: ordered heads, stratified samples and recent-month selection.

Sampling is repeatable without ``rand``: every draw is ranked by a seeded hash
of the row, so the same seed gives the same rows under any partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import DEFAULT_OPENING_BALANCE, LEDGER_COLUMNS, LEDGER_ORDER_SQL, MONEY, ledger_order
from ._scope import ACCOUNT, scope_window


def ledger_head(df: DataFrame, n: int = 200, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """The first ``n`` rows of each scope in ledger order, numbered 1 to ``n``.

    The filter on ``row_number`` lets Spark keep only the top ``n`` of each
    partition before the shuffle, so a busy account sends at most ``n`` rows per
    map task.
    """
    w = scope_window(by).orderBy(*ledger_order(present=df.columns))
    return df.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)


LEDGER_HEAD_SQL = f"""
SELECT * EXCLUDE (batch_id, loaded_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {LEDGER_ORDER_SQL}) AS position
  FROM txn_ledger) WHERE position <= 200
"""


def stratified_sample(
    df: DataFrame,
    target: int,
    *,
    seed: int = 7,
    by: Sequence[str] = (),
    strata: str = "category",
    first_copy: int = 1,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Exactly ``target`` rows per scope with every stratum represented.

    * Each row gets a seeded hash of its content; every non-null stratum's
      lowest-hash row is its representative, and representatives are drawn first
      (all of them when there are at most ``target`` strata).
    * The rest are drawn without replacement in hash order.
    * Only when a scope has fewer than ``target`` rows are rows repeated, cycling
      through the drawn rows; draws are numbered by ``copy`` from ``first_copy``.

    The hash, then the row's own columns, settle every tie, so the same seed draws the
    same rows under any partitioning (identical rows are interchangeable). The
    draw is a per-scope top-k, which Spark pre-selects in each partition before
    its shuffle. Output rows equal input rows in ``columns`` plus ``copy``.
    """
    cols = list(columns or df.columns)
    items = df.select(*cols).withColumn("__h", F.xxhash64(F.lit(seed), *cols))
    ties = [F.col(c).asc_nulls_first() for c in cols]
    within = Window.partitionBy(*by, strata).orderBy(F.col("__h").asc(), *ties)
    # No draw takes more than ``target`` rows of a stratum; exactly one of them represents it.
    ranked = items.withColumn("__s", F.row_number().over(within)).where(F.col("__s") <= target)
    flagged = ranked.withColumn("__is_rep", (F.col("__s") == 1) & F.col(strata).isNotNull())
    w = scope_window(by).orderBy(F.col("__is_rep").desc(), F.col("__h").asc(), *ties)
    drawn = flagged.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= target)
    # Pad by cycling through the drawn rows when the scope had fewer than target.
    k = F.count(F.lit(1)).over(scope_window(by))
    padded = drawn.withColumn("__k", k).withColumn(
        "__c", F.explode(F.sequence(F.lit(0), F.floor((F.lit(target) - F.col("__r")) / F.col("__k")).cast("int")))
    )
    return padded.select(*cols, (F.col("__c") + F.lit(first_copy)).cast("int").alias("copy"))


def select_recent_months(
    df: DataFrame, as_of: dt.date, by: Sequence[str] = ACCOUNT, search_months: int = 2
) -> DataFrame:
    """The current and previous extract months of each scope.

    When the scope has rows in both the month of ``as_of`` and the month before,
    those are used; otherwise the two latest months with rows within
    ``search_months`` of ``as_of``'s month, when at least two exist.
    """
    base = F.trunc(F.lit(as_of), "month")
    months = (
        df.select(*by, F.trunc("posted_date", "month").alias("month"))
        .where(
            (F.col("month") >= F.add_months(base, -search_months)) & (F.col("month") <= F.add_months(base, search_months))
        )
        .distinct()
    )
    w = scope_window(by)
    flagged = months.withColumns(
        {
            "__both": (
                F.max(F.when(F.col("month") == base, 1).otherwise(0)).over(w)
                + F.max(F.when(F.col("month") == F.add_months(base, -1), 1).otherwise(0)).over(w)
            )
            == 2,
            "__n": F.count(F.lit(1)).over(w),
        }
    )
    direct = flagged.where(F.col("__both") & ((F.col("month") == base) | (F.col("month") == F.add_months(base, -1)))).select(
        *by, F.when(F.col("month") == base, "current").otherwise("previous").alias("role"), "month"
    )
    fallback = (
        flagged.where(~F.col("__both") & (F.col("__n") >= 2))
        .withColumn("__r", F.row_number().over(w.orderBy(F.col("month").desc())))
        .where(F.col("__r") <= 2)
        .select(*by, F.when(F.col("__r") == 1, "current").otherwise("previous").alias("role"), "month")
    )
    return direct.unionByName(fallback)


SELECT_RECENT_MONTHS_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, date_trunc('month', posted_date)::DATE AS month FROM txn_ledger
  WHERE posted_date >= DATE '2025-10-01' AND posted_date < DATE '2026-03-01'),
f AS (
  SELECT *, bool_or(month = DATE '2025-12-01') OVER (PARTITION BY user_id)
            AND bool_or(month = DATE '2025-11-01') OVER (PARTITION BY user_id) AS has_both,
         count(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id ORDER BY month DESC) AS r FROM m)
SELECT user_id, CASE WHEN month = DATE '2025-12-01' THEN 'current' ELSE 'previous' END AS role, month
FROM f WHERE has_both AND month IN (DATE '2025-12-01', DATE '2025-11-01')
UNION ALL
SELECT user_id, CASE WHEN r = 1 THEN 'current' ELSE 'previous' END, month FROM f WHERE NOT has_both AND n >= 2 AND r <= 2
"""


def two_month_extract(
    df: DataFrame,
    as_of: dt.date,
    *,
    rows_per_month: int = 100,
    seed: int = 7,
    opening: str = DEFAULT_OPENING_BALANCE,
) -> DataFrame:
    """Per account, a stratified sample of each of its two latest months, rebalanced.

    Months are ``as_of``'s month and the one before, each where the account has
    rows. Each account-month gives exactly ``rows_per_month`` rows (copies are
    numbered from 0 for the first draw). ``balance_after`` is recomputed as the
    opening balance plus the running sum over the account's extract in order
    (posted_date, txn_id, copy).
    """
    base = F.trunc(F.lit(as_of), "month")
    rows = df.select(*LEDGER_COLUMNS).withColumn("__month", F.trunc("posted_date", "month"))
    rows = rows.where((F.col("__month") == base) | (F.col("__month") == F.add_months(base, -1)))
    sample = stratified_sample(
        rows, rows_per_month, seed=seed, by=["user_id", "__month"], first_copy=0, columns=[*LEDGER_COLUMNS, "__month"]
    )
    w = Window.partitionBy("user_id").orderBy("posted_date", "txn_id", "copy").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balanced = sample.withColumn("balance_after", (F.lit(opening).cast(MONEY) + F.sum("amount").over(w)).cast(MONEY))
    return balanced.select(*LEDGER_COLUMNS, "copy")


def union_ledgers(*frames: DataFrame) -> DataFrame:
    """Append ledgers by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def exclude_rows(pool: DataFrame, picked: DataFrame) -> DataFrame:
    """Rows of ``pool`` that were not picked; of equal rows, as many remain as were not."""
    return pool.exceptAll(picked.select(*pool.columns))
