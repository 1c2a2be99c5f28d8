"""Jobs for daily series, balances, projections and month comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import balances, comparisons, daily
from ..session import job_dir
from ..sources.tables import read_accounts, read_ledger


def daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_spend(read_ledger(spark, tables_dir))


def peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.peak_days(read_ledger(spark, tables_dir))


def month_to_date_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.month_to_date_projection(read_ledger(spark, tables_dir))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.running_balance(read_ledger(spark, tables_dir))


def latest_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.latest_balance(read_ledger(spark, tables_dir))


def cash_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.cash_projection(read_ledger(spark, tables_dir))


def payday_countdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.payday_countdown(read_ledger(spark, tables_dir))


def balance_reconciliation(spark: SparkSession, tables_dir: str, review_dir: str | None = None) -> DataFrame:
    """Reconcile reported balances; mismatching rows go to a review table.

    The review table (every mismatching row with its arrival position, expected
    and reported balance) is written as Parquet under ``review_dir``, by default a
    fresh folder under the session's shared folder. The per-account summary reads
    the mismatches back from it, so the ordered scan runs once.
    """
    out = review_dir or job_dir(spark, "balance_review")
    ledger = read_ledger(spark, tables_dir)
    rec = balances.reconcile_balances(ledger, read_accounts(spark, tables_dir))
    rec.where("is_mismatch").drop("is_mismatch").write.parquet(out)
    return balances.balance_reconciliation_summary(ledger, spark.read.parquet(out))


def month_over_month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.month_over_month_calendar(read_ledger(spark, tables_dir))


def month_over_month_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.month_over_month_observed(read_ledger(spark, tables_dir))


def date_presets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.date_presets(read_ledger(spark, tables_dir))
