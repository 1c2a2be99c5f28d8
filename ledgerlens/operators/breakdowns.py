"""Spend breakdowns and top-k lists: by category, merchant, channel and window.

Each breakdown aggregates debits per (scope, value) first, so the ranking window
only sees the small aggregate, never raw rows. Shares use the scope's whole
spend, including debits whose value is null, taken before the top-k cut. Ties
rank by the value's text in byte order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.money import debit_size, money_total, share
from ._scope import ACCOUNT, join_scope, scope_window

TRAILING_WINDOWS = (("current_month", 1), ("last_3_months", 3), ("last_6_months", 6), ("last_12_months", 12))
"""Trailing windows of whole calendar months ending with the anchor's month."""


def _ranked(agg: DataFrame, part: Sequence[str], name: str, amount: str = "amount") -> DataFrame:
    """Add ``share`` of the partition's total and ``rank`` (amount desc, name asc)."""
    w_total = Window.partitionBy(*part) if part else Window.partitionBy()
    w_rank = w_total.orderBy(F.col(amount).desc(), F.col(name).asc())
    with_share = agg.withColumn("share", share(amount, F.sum(amount).over(w_total)))
    kept = with_share.where(F.col(name).isNotNull())
    return kept.withColumn("rank", F.row_number().over(w_rank))


def top_breakdown(df: DataFrame, column: str | Column, *, k: int | None = 5, by: Sequence[str] = ACCOUNT, name: str = "name") -> DataFrame:
    """Top ``k`` values of a column by spend, with share of all spend (``k=None``: all)."""
    value = F.col(column) if isinstance(column, str) else column
    agg = (
        df.where(F.col("amount") < 0)
        .groupBy(*by, value.alias(name))
        .agg(money_total(-F.col("amount")).alias("amount"))
    )
    ranked = _ranked(agg, by, name)
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


TOP_BREAKDOWN_CHANNEL_SQL = """
WITH a AS (
  SELECT user_id, channel, sum(-amount) AS amount FROM txn_ledger WHERE amount < 0 GROUP BY 1, 2),
s AS (
  SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY user_id)::DOUBLE AS share FROM a),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, channel) AS rank
  FROM s WHERE channel IS NOT NULL)
SELECT user_id, rank, channel, amount, share FROM r WHERE rank <= 5
"""


def category_spend(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend and share of spend for every category, ranked largest first."""
    return top_breakdown(df, "category", k=None, by=by, name="category").select(
        *by, "category", "amount", "share", "rank"
    )


CATEGORY_SPEND_SQL = """
WITH a AS (
  SELECT user_id, category, sum(-amount) AS amount FROM txn_ledger WHERE amount < 0 GROUP BY 1, 2),
s AS (SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY user_id)::DOUBLE AS share FROM a)
SELECT user_id, category, amount, share,
       row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, category) AS rank
FROM s WHERE category IS NOT NULL
"""


def top_windows(df: DataFrame, column: str, *, k: int = 5, by: Sequence[str] = ACCOUNT, windows=TRAILING_WINDOWS) -> DataFrame:
    """Top ``k`` values of ``column`` by spend in each trailing window of the anchor.

    Spend is aggregated once per (scope, month, value); each monthly row is then
    copied into the windows that contain its month, and ranked per window. The
    anchor's month is the latest month with any row of the scope.
    """
    monthly = df.groupBy(*by, dates.month_start("posted_date").alias("month"), F.col(column).alias("name")).agg(
        F.sum(debit_size()).alias("amount")
    )
    anchor_month = F.max("month").over(scope_window(by))
    spec = F.array(*[F.struct(F.lit(w).alias("window"), F.lit(n).alias("months")) for w, n in windows])
    exploded = (
        monthly.withColumn("__anchor_month", anchor_month)
        .where(F.col("amount").isNotNull())
        .withColumn("__w", F.explode(spec))
        .where(F.col("month") >= F.add_months("__anchor_month", 1 - F.col("__w.months")))
        .groupBy(*by, F.col("__w.window").alias("window"), "name")
        .agg(money_total("amount").alias("amount"))
    )
    ranked = _ranked(exploded, [*by, "window"], "name")
    return ranked.where(F.col("rank") <= k).select(*by, "window", "rank", "name", "amount", "share")


def _top_windows_sql(column: str) -> str:
    return f"""
WITH anc AS (SELECT user_id, date_trunc('month', max(posted_date))::DATE AS am FROM txn_ledger GROUP BY 1),
w(wname, n) AS (VALUES ('current_month', 1), ('last_3_months', 3), ('last_6_months', 6), ('last_12_months', 12)),
a AS (
  SELECT t.user_id, w.wname AS "window", t.{column} AS name, sum(-t.amount) AS amount
  FROM txn_ledger t JOIN anc USING (user_id) CROSS JOIN w
  WHERE t.amount < 0 AND t.posted_date >= (anc.am - to_months(w.n - 1))::DATE
    AND t.posted_date <= (anc.am + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE
  GROUP BY 1, 2, 3),
s AS (SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY user_id, "window")::DOUBLE AS share FROM a),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, "window" ORDER BY amount DESC, name) AS rank
  FROM s WHERE name IS NOT NULL)
SELECT user_id, "window", rank, name, amount, share FROM r WHERE rank <= 5
"""


TOP_CATEGORIES_WINDOWS_SQL = _top_windows_sql("category")
TOP_MERCHANTS_WINDOWS_SQL = _top_windows_sql("merchant_name")


def category_merchants(df: DataFrame, *, k: int = 8, by: Sequence[str] = ACCOUNT, category: str | None = None) -> DataFrame:
    """Top ``k`` merchants of each category by spend, with share of the category.

    ``category`` narrows the result to one category (the drill-down view).
    """
    debits = df.where((F.col("amount") < 0) & F.col("category").isNotNull())
    if category is not None:
        debits = debits.where(F.col("category") == category)
    agg = debits.groupBy(*by, "category", "merchant_name").agg(money_total(-F.col("amount")).alias("amount"))
    ranked = _ranked(agg, [*by, "category"], "merchant_name")
    return ranked.where(F.col("rank") <= k).select(*by, "category", "rank", "merchant_name", "amount", "share")


CATEGORY_MERCHANTS_SQL = """
WITH a AS (
  SELECT user_id, category, merchant_name, sum(-amount) AS amount
  FROM txn_ledger WHERE amount < 0 AND category IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY user_id, category)::DOUBLE AS share,
         row_number() OVER (PARTITION BY user_id, category ORDER BY amount DESC, merchant_name) AS rank
  FROM a)
SELECT user_id, category, rank, merchant_name, amount, share FROM r WHERE rank <= 8
"""


def _month_flags(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Spend per (scope, month, value) with the anchor's month and whether it has a debit."""
    monthly = df.groupBy(*by, dates.month_start("posted_date").alias("month"), F.col(column).alias("name")).agg(
        F.sum(debit_size()).alias("amount")
    )
    w = scope_window(by)
    monthly = monthly.withColumn("__anchor_month", F.max("month").over(w))
    has_current = F.max(F.when((F.col("month") == F.col("__anchor_month")) & F.col("amount").isNotNull(), 1)).over(w)
    return monthly.withColumn("__has_current", F.coalesce(has_current, F.lit(0)) == 1).where(
        F.col("amount").isNotNull()
    )


def current_month_categories(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Category spend and share in the anchor's month, or over all time without one.

    When the scope has a debit in its anchor's calendar month the period is
    ``current_month``, else ``all_time`` and every debit counts.
    """
    flagged = _month_flags(df, by, "category")
    in_period = flagged.where(~F.col("__has_current") | (F.col("month") == F.col("__anchor_month")))
    agg = in_period.groupBy(*by, "__has_current", F.col("name").alias("category")).agg(
        money_total("amount").alias("amount")
    )
    ranked = _ranked(agg, by, "category")
    return ranked.select(
        *by,
        F.when(F.col("__has_current"), "current_month").otherwise("all_time").alias("period"),
        "category",
        "amount",
        "share",
        "rank",
    )


CURRENT_MONTH_CATEGORIES_SQL = """
WITH anc AS (SELECT user_id, date_trunc('month', max(posted_date))::DATE AS am FROM txn_ledger GROUP BY 1),
flag AS (
  SELECT anc.user_id, anc.am,
         EXISTS (SELECT 1 FROM txn_ledger t WHERE t.user_id = anc.user_id AND t.amount < 0
                 AND date_trunc('month', t.posted_date)::DATE = anc.am) AS cur
  FROM anc),
d AS (
  SELECT t.user_id, f.cur, t.category, -t.amount AS sz FROM txn_ledger t JOIN flag f USING (user_id)
  WHERE t.amount < 0 AND (NOT f.cur OR date_trunc('month', t.posted_date)::DATE = f.am)),
a AS (SELECT user_id, cur, category, sum(sz) AS amount FROM d GROUP BY 1, 2, 3),
s AS (SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY user_id)::DOUBLE AS share FROM a)
SELECT user_id, CASE WHEN cur THEN 'current_month' ELSE 'all_time' END AS period, category, amount, share,
       row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, category) AS rank
FROM s WHERE category IS NOT NULL
"""


def headline_leaders(df: DataFrame, by: Sequence[str] = ACCOUNT, max_series: int = 10) -> DataFrame:
    """Per-scope headline: focus category, this month's top merchant, recurring count.

    The focus category is the first row of :func:`current_month_categories`; the
    top merchant is the largest merchant by spend in the anchor's month (null when
    that month has no debit); the series count is the number of distinct series
    keys among debits, capped at the ``max_series`` the dashboard lists.
    """
    scopes = df.groupBy(*by).agg(
        F.least(F.count_distinct(F.when(F.col("amount") < 0, F.col("recurring_id"))), F.lit(max_series))
        .cast("int")
        .alias("recurring_series")
    )
    focus = current_month_categories(df, by).where(F.col("rank") == 1).select(*by, F.col("category").alias("focus_category"))
    merchants = _month_flags(df, by, "merchant_name").where(F.col("month") == F.col("__anchor_month"))
    agg = merchants.groupBy(*by, "name").agg(money_total("amount").alias("amount"))
    top = (
        _ranked(agg, by, "name")
        .where(F.col("rank") == 1)
        .select(
            *by,
            F.col("name").alias("top_merchant"),
            F.col("amount").alias("top_merchant_amount"),
            F.col("share").alias("top_merchant_share"),
        )
    )
    out = join_scope(scopes, focus, by, "left")
    out = join_scope(out, top, by, "left")
    return out.select(*by, "focus_category", "top_merchant", "top_merchant_amount", "top_merchant_share", "recurring_series")


HEADLINE_LEADERS_SQL = """
WITH anc AS (SELECT user_id, date_trunc('month', max(posted_date))::DATE AS am FROM txn_ledger GROUP BY 1),
flag AS (
  SELECT anc.user_id, anc.am,
         EXISTS (SELECT 1 FROM txn_ledger t WHERE t.user_id = anc.user_id AND t.amount < 0
                 AND date_trunc('month', t.posted_date)::DATE = anc.am) AS cur
  FROM anc),
d AS (
  SELECT t.user_id, t.category, -t.amount AS sz FROM txn_ledger t JOIN flag f USING (user_id)
  WHERE t.amount < 0 AND (NOT f.cur OR date_trunc('month', t.posted_date)::DATE = f.am)),
ca AS (SELECT user_id, category, sum(sz) AS amount FROM d WHERE category IS NOT NULL GROUP BY 1, 2),
cmc AS (
  SELECT user_id, category,
         row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, category) AS rk FROM ca),
mm AS (
  SELECT t.user_id, t.merchant_name, sum(-t.amount) AS amount FROM txn_ledger t JOIN anc USING (user_id)
  WHERE t.amount < 0 AND date_trunc('month', t.posted_date)::DATE = anc.am GROUP BY 1, 2),
mt AS (
  SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY user_id)::DOUBLE AS share,
         row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, merchant_name) AS rk FROM mm),
rs AS (
  SELECT user_id, least(count(DISTINCT CASE WHEN amount < 0 THEN recurring_id END), 10) AS recurring_series
  FROM txn_ledger GROUP BY 1)
SELECT rs.user_id, cmc.category AS focus_category, mt.merchant_name AS top_merchant,
       mt.amount AS top_merchant_amount, mt.share AS top_merchant_share, rs.recurring_series
FROM rs LEFT JOIN cmc ON cmc.user_id = rs.user_id AND cmc.rk = 1
LEFT JOIN mt ON mt.user_id = rs.user_id AND mt.rk = 1
"""


def merchant_monthly_leaders(df: DataFrame, *, k: int = 10) -> DataFrame:
    """Across all accounts, the ``k`` merchants with most spend in each month.

    The month's whole spend is a separate aggregate joined back, so the ranking
    window keeps only the per-partition top ``k`` before its shuffle.
    """
    debits = df.where(F.col("amount") < 0).withColumn("month", dates.month_start("posted_date"))
    agg = debits.groupBy("month", "merchant_name").agg(
        money_total(-F.col("amount")).alias("spend"), F.count_distinct("user_id").alias("accounts")
    )
    totals = debits.groupBy("month").agg(money_total(-F.col("amount")).alias("__total"))
    w = Window.partitionBy("month").orderBy(F.col("spend").desc(), F.col("merchant_name").asc())
    top = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "month").select(
        "month", "rank", "merchant_name", "spend", share("spend", "__total").alias("share"), "accounts"
    )


MERCHANT_MONTHLY_LEADERS_SQL = """
WITH a AS (
  SELECT date_trunc('month', posted_date)::DATE AS month, merchant_name, sum(-amount) AS spend,
         count(DISTINCT user_id) AS accounts
  FROM txn_ledger WHERE amount < 0 GROUP BY 1, 2),
r AS (
  SELECT *, spend::DOUBLE / sum(spend) OVER (PARTITION BY month)::DOUBLE AS share,
         row_number() OVER (PARTITION BY month ORDER BY spend DESC, merchant_name) AS rank FROM a)
SELECT month, rank, merchant_name, spend, share, accounts FROM r WHERE rank <= 10
"""
