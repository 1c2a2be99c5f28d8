"""Jobs for spend breakdowns and top-k lists of every account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import breakdowns
from ..sources.tables import read_ledger


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.category_spend(read_ledger(spark, tables_dir))


def top_breakdown_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five payment channels of each account by spend over all time."""
    top = breakdowns.top_breakdown(read_ledger(spark, tables_dir), "channel", k=5, name="channel")
    return top.select("user_id", "rank", "channel", "amount", "share")


def top_categories_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.top_windows(read_ledger(spark, tables_dir), "category")


def top_merchants_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.top_windows(read_ledger(spark, tables_dir), "merchant_name")


def category_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.category_merchants(read_ledger(spark, tables_dir))


def current_month_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.current_month_categories(read_ledger(spark, tables_dir))


def headline_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.headline_leaders(read_ledger(spark, tables_dir))


def merchant_monthly_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.merchant_monthly_leaders(read_ledger(spark, tables_dir))
