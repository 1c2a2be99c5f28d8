"""Jobs that look ahead and find patterns the ledger doesn't mark: forecasts, unmarked series, groups of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import detection, forecast
from ..operators import spending_groups as groups
from ..sources.tables import read_accounts, read_ledger


def balance_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.balance_forecast(read_ledger(spark, tables_dir))


def projection_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.projection_backtest(read_ledger(spark, tables_dir))


def detect_recurring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection.detect_recurring(read_ledger(spark, tables_dir))


def spending_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.spending_groups(read_ledger(spark, tables_dir), read_accounts(spark, tables_dir))
