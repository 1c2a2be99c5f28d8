"""Cash-flow KPIs: bounds, summary, monthly balances and spend splits.

Every operator is a hash aggregate per scope (Spark combines map-side, so a busy
account never lands whole in one task). Debits are ``amount < 0``, credits
``amount > 0``; spend is the sum of |amount| over debits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.money import (
    debit_size,
    format_money,
    income_total,
    money_ratio_half_up,
    money_total,
    ratio_half_up,
    share,
    spend_total,
)
from ..schema import MONEY_SUM
from ._scope import ACCOUNT, join_scope, scope_window
from .features import is_essential, is_fixed, raw_essential, raw_fixed


def ledger_bounds(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Row count, first posting day, anchor (latest posting day) and inclusive span."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("posted_date").alias("first_date"),
        F.max("posted_date").alias("anchor"),
    ).withColumn("day_span", (F.datediff("anchor", "first_date") + 1).cast("int"))


LEDGER_BOUNDS_SQL = """
SELECT user_id, count(*) AS rows, min(posted_date) AS first_date, max(posted_date) AS anchor,
       (max(posted_date) - min(posted_date) + 1)::INTEGER AS day_span
FROM txn_ledger GROUP BY user_id
"""


def _summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    agg = df.groupBy(*by).agg(
        spend_total().alias("total_spend"),
        income_total().alias("total_income"),
        F.min("posted_date").alias("__first"),
        F.max("posted_date").alias("__last"),
        F.count_if(F.col("amount") < 0).alias("__debits"),
        F.count_if((F.col("amount") < 0) & F.col("recurring_id").isNotNull()).alias("__rec"),
    )
    span = F.datediff("__last", "__first") + 1
    return agg.select(
        *by,
        "total_spend",
        "total_income",
        (F.col("total_income") - F.col("total_spend")).cast(MONEY_SUM).alias("net_cashflow"),
        F.coalesce(money_ratio_half_up("total_spend", span, 2), F.lit(0.0)).alias("avg_daily_spend"),
        F.coalesce(ratio_half_up(F.col("__rec") * 100, "__debits", 2), F.lit(0.0)).alias("recurring_share_pct"),
    )


def summary_kpis(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend, income, net, average daily spend and recurring share of debit rows.

    Average daily spend divides by the inclusive span from first to latest posting
    day; the recurring share counts debit rows that carry a series key. Both
    ratios are rounded half up to 2 dp in exact integer arithmetic.
    """
    return _summary(df, by)


SUMMARY_KPIS_SQL = """
WITH a AS (
  SELECT user_id,
         coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS total_spend,
         coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS total_income,
         (max(posted_date) - min(posted_date) + 1) AS span,
         count(*) FILTER (WHERE amount < 0) AS debits,
         count(*) FILTER (WHERE amount < 0 AND recurring_id IS NOT NULL) AS rec
  FROM txn_ledger GROUP BY user_id)
SELECT user_id, total_spend, total_income, total_income - total_spend AS net_cashflow,
       ((2 * (total_spend * 100)::HUGEINT + span) // (2 * span)) / 100.0 AS avg_daily_spend,
       CASE WHEN debits = 0 THEN 0.0 ELSE ((20000 * rec + debits) // (2 * debits)) / 100.0 END
         AS recurring_share_pct
FROM a
"""


def dashboard_summary(df: DataFrame, by: Sequence[str] = ACCOUNT, currency: str = "GBP") -> DataFrame:
    """Summary figures of the dashboard's year-to-date view in one currency.

    Per scope, rows from 1 January of the anchor's year to the anchor are kept,
    then rows whose currency label is exactly ``currency``; the summary is taken
    over what is left, its day span running from the first to the last kept day.
    """
    anchor = df.groupBy(*by).agg(F.max("posted_date").alias("__anchor"))
    kept = join_scope(df, anchor, by).where(
        (F.col("posted_date") >= F.trunc("__anchor", "year"))
        & (F.col("posted_date") <= F.col("__anchor"))
        & (F.col("currency") == currency)
    )
    return _summary(kept, by)


DASHBOARD_SUMMARY_SQL = """
WITH anc AS (SELECT user_id, max(posted_date) AS anchor FROM txn_ledger GROUP BY user_id),
k AS (
  SELECT t.* FROM txn_ledger t JOIN anc USING (user_id)
  WHERE t.posted_date >= date_trunc('year', anc.anchor)::DATE AND t.posted_date <= anc.anchor
    AND t.currency = 'GBP'),
a AS (
  SELECT user_id,
         coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS total_spend,
         coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS total_income,
         (max(posted_date) - min(posted_date) + 1) AS span,
         count(*) FILTER (WHERE amount < 0) AS debits,
         count(*) FILTER (WHERE amount < 0 AND recurring_id IS NOT NULL) AS rec
  FROM k GROUP BY user_id)
SELECT user_id, total_spend, total_income, total_income - total_spend AS net_cashflow,
       ((2 * (total_spend * 100)::HUGEINT + span) // (2 * span)) / 100.0 AS avg_daily_spend,
       CASE WHEN debits = 0 THEN 0.0 ELSE ((20000 * rec + debits) // (2 * debits)) / 100.0 END
         AS recurring_share_pct
FROM a
"""


def monthly_balance(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Income, spend and net per scope and observed calendar month."""
    return (
        df.groupBy(*by, dates.month_start("posted_date").alias("month"))
        .agg(income_total().alias("income"), spend_total().alias("spend"))
        .withColumn("net", (F.col("income") - F.col("spend")).cast(MONEY_SUM))
    )


MONTHLY_BALANCE_SQL = """
SELECT user_id, date_trunc('month', posted_date)::DATE AS month,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS income,
       coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS spend,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0)
         - coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS net
FROM txn_ledger GROUP BY 1, 2
"""


def monthly_spend(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend per scope in each calendar month that has a debit."""
    return (
        df.where(F.col("amount") < 0)
        .groupBy(*by, dates.month_start("posted_date").alias("month"))
        .agg(money_total(debit_size()).alias("spend"))
    )


MONTHLY_SPEND_SQL = """
SELECT user_id, date_trunc('month', posted_date)::DATE AS month, sum(-amount) AS spend
FROM txn_ledger WHERE amount < 0 GROUP BY 1, 2
"""


def monthly_net_flow(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Monthly balance as three long-form series: Income, Spend (negated) and Net."""
    mb = monthly_balance(df, by).withColumn("neg_spend", (-F.col("spend")).cast(MONEY_SUM))
    return mb.unpivot(
        [*by, "month"],
        [F.col("income").alias("Income"), F.col("neg_spend").alias("Spend"), F.col("net").alias("Net")],
        "series",
        "value",
    )


MONTHLY_NET_FLOW_SQL = """
WITH m AS (
  SELECT user_id, date_trunc('month', posted_date)::DATE AS month,
         coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS income,
         coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS spend
  FROM txn_ledger GROUP BY 1, 2)
SELECT user_id, month, 'Income' AS series, income AS value FROM m
UNION ALL SELECT user_id, month, 'Spend', -spend FROM m
UNION ALL SELECT user_id, month, 'Net', income - spend FROM m
"""


def _split(df: DataFrame, keys: list, names: list[str], fixed, essential) -> DataFrame:
    agg = (
        df.where(F.col("amount") < 0)
        .groupBy(*keys)
        .agg(
            money_total(-F.col("amount")).alias("__spend"),
            money_total(F.when(fixed, -F.col("amount"))).alias("fixed"),
            money_total(F.when(essential, -F.col("amount"))).alias("essentials"),
        )
    )
    return agg.select(
        *names,
        "fixed",
        (F.col("__spend") - F.col("fixed")).cast(MONEY_SUM).alias("variable"),
        "essentials",
        (F.col("__spend") - F.col("essentials")).cast(MONEY_SUM).alias("discretionary"),
        "__spend",
    )


def spend_split(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend split into fixed / variable and essential / discretionary per scope.

    Fixed debits carry a series key or fall in a fixed-cost category; essential
    debits are in an essential category or (category, subcategory) pair. The
    variable and discretionary parts are the remainders of spend.
    """
    return _split(df, list(by), list(by), is_fixed(), is_essential()).drop("__spend")


_SPLIT_CTE = """
WITH d AS (
  SELECT *, -amount AS sz,
    (recurring_id IS NOT NULL OR coalesce(category IN ('Housing','Utilities','Bills','Wellness'), false)) AS fx,
    coalesce(category IN ('Housing','Utilities','Bills','Groceries','Transport')
      OR (category = 'Food & Drink' AND subcategory = 'Delivery')
      OR (category = 'Food & Drink' AND subcategory = 'Supermarket')
      OR (category = 'Wellness' AND subcategory = 'Gym'), false) AS es
  FROM txn_ledger WHERE amount < 0)
"""

SPEND_SPLIT_SQL = (
    _SPLIT_CTE
    + """
SELECT user_id, coalesce(sum(sz) FILTER (WHERE fx), 0) AS fixed,
       sum(sz) - coalesce(sum(sz) FILTER (WHERE fx), 0) AS variable,
       coalesce(sum(sz) FILTER (WHERE es), 0) AS essentials,
       sum(sz) - coalesce(sum(sz) FILTER (WHERE es), 0) AS discretionary
FROM d GROUP BY user_id
"""
)


def monthly_spend_split(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """The spend split per scope and calendar month with a debit."""
    keys = [*by, dates.month_start("posted_date").alias("month")]
    return _split(df, keys, [*by, "month"], is_fixed(), is_essential()).drop("__spend")


MONTHLY_SPEND_SPLIT_SQL = (
    _SPLIT_CTE
    + """
SELECT user_id, date_trunc('month', posted_date)::DATE AS month,
       coalesce(sum(sz) FILTER (WHERE fx), 0) AS fixed,
       sum(sz) - coalesce(sum(sz) FILTER (WHERE fx), 0) AS variable,
       coalesce(sum(sz) FILTER (WHERE es), 0) AS essentials,
       sum(sz) - coalesce(sum(sz) FILTER (WHERE es), 0) AS discretionary
FROM d GROUP BY 1, 2
"""
)


def spend_split_pct(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Each spend-split part as a percent of spend (0 when spend is 0)."""
    s = _split(df, list(by), list(by), is_fixed(), is_essential())

    def pct(c):
        return F.coalesce(F.try_divide(F.col(c).cast("double") * 100.0, F.col("__spend").cast("double")), F.lit(0.0))

    return s.select(
        *by,
        pct("fixed").alias("fixed_pct"),
        pct("variable").alias("variable_pct"),
        pct("essentials").alias("essentials_pct"),
        pct("discretionary").alias("discretionary_pct"),
    )


SPEND_SPLIT_PCT_SQL = (
    _SPLIT_CTE
    + """
, s AS (
  SELECT user_id, sum(sz) AS spend, coalesce(sum(sz) FILTER (WHERE fx), 0) AS fixed,
         coalesce(sum(sz) FILTER (WHERE es), 0) AS essentials FROM d GROUP BY user_id)
SELECT user_id,
  CASE WHEN spend = 0 THEN 0.0 ELSE 100.0 * fixed::DOUBLE / spend::DOUBLE END AS fixed_pct,
  CASE WHEN spend = 0 THEN 0.0 ELSE 100.0 * (spend - fixed)::DOUBLE / spend::DOUBLE END AS variable_pct,
  CASE WHEN spend = 0 THEN 0.0 ELSE 100.0 * essentials::DOUBLE / spend::DOUBLE END AS essentials_pct,
  CASE WHEN spend = 0 THEN 0.0 ELSE 100.0 * (spend - essentials)::DOUBLE / spend::DOUBLE END
    AS discretionary_pct
FROM s
"""
)


def default_features_raw(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """The spend split under the rules used when a ledger arrives without enrichment.

    Without derived columns, fixed means scheduled and not a credit and essential
    means scheduled; this deliberately differs from :func:`spend_split`.
    """
    return _split(df, list(by), list(by), raw_fixed(), raw_essential()).drop("__spend")


DEFAULT_FEATURES_RAW_SQL = """
SELECT user_id,
  coalesce(sum(-amount) FILTER (WHERE recurring_id IS NOT NULL), 0) AS fixed,
  sum(-amount) - coalesce(sum(-amount) FILTER (WHERE recurring_id IS NOT NULL), 0) AS variable,
  coalesce(sum(-amount) FILTER (WHERE recurring_id IS NOT NULL), 0) AS essentials,
  sum(-amount) - coalesce(sum(-amount) FILTER (WHERE recurring_id IS NOT NULL), 0) AS discretionary
FROM txn_ledger WHERE amount < 0 GROUP BY user_id
"""


def _breakdown_by(df: DataFrame, column, name: str, by: Sequence[str]) -> DataFrame:
    """Spend, debit count and share of the scope's spend per value of ``column``."""
    agg = (
        df.where(F.col("amount") < 0)
        .groupBy(*by, (F.col(column) if isinstance(column, str) else column).alias(name))
        .agg(money_total(-F.col("amount")).alias("spend"), F.count(F.lit(1)).alias("debits"))
    )
    return agg.withColumn("share", share("spend", F.sum("spend").over(scope_window(by))))


def spend_by_currency(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend, debit count and share of spend per original currency label.

    Amounts are already in the base currency; the label only says how the
    purchase was made.
    """
    return _breakdown_by(df, "currency", "currency", by).select(*by, "currency", "spend", "debits", "share")


SPEND_BY_CURRENCY_SQL = """
SELECT user_id, currency, sum(-amount) AS spend, count(*) AS debits,
       sum(-amount)::DOUBLE / sum(sum(-amount)) OVER (PARTITION BY user_id)::DOUBLE AS share
FROM txn_ledger WHERE amount < 0 GROUP BY user_id, currency
"""


def weekday_spend_profile(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Spend and debit count per day of the week, with share of the scope's spend."""
    return _breakdown_by(df, dates.weekday_name("posted_date"), "weekday", by).select(
        *by, "weekday", "debits", "spend", "share"
    )


WEEKDAY_SPEND_PROFILE_SQL = """
SELECT user_id, dayname(posted_date) AS weekday, count(*) AS debits, sum(-amount) AS spend,
       sum(-amount)::DOUBLE / sum(sum(-amount)) OVER (PARTITION BY user_id)::DOUBLE AS share
FROM txn_ledger WHERE amount < 0 GROUP BY 1, 2
"""


def money_texts(df: DataFrame, by: Sequence[str] = ACCOUNT, symbol: str = "£") -> DataFrame:
    """Total spend, income and net of each scope written as money text."""
    agg = df.groupBy(*by).agg(spend_total().alias("s"), income_total().alias("i"))
    return agg.select(
        *by,
        format_money("s", symbol).alias("spend_text"),
        format_money("i", symbol).alias("income_text"),
        format_money(F.col("i") - F.col("s"), symbol).alias("net_text"),
    )


FORMAT_MONEY_SQL = """
WITH a AS (
  SELECT user_id, coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS s,
         coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS i
  FROM txn_ledger GROUP BY user_id)
SELECT user_id,
  '£' || CASE WHEN s < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(s)) AS spend_text,
  '£' || CASE WHEN i < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(i)) AS income_text,
  '£' || CASE WHEN i - s < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(i - s)) AS net_text
FROM a
"""

