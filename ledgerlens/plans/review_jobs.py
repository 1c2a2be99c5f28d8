"""Jobs that clean the ledger and review it against registers and export files: refunds, cards, peers, lost lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import budgets, cards, cleaning, cohorts, reconcile, refunds, revisions
from ..sources import staging
from ..sources.tables import read_accounts, read_card_register, read_catalogue, read_ledger


def clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_ledger(read_ledger(spark, tables_dir), read_catalogue(spark, tables_dir))


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.match_refunds(read_ledger(spark, tables_dir))


def card_use_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_use_by_date(read_ledger(spark, tables_dir), read_card_register(spark, tables_dir))


def cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_comparison(read_ledger(spark, tables_dir), read_accounts(spark, tables_dir))


def reconcile_exports(spark: SparkSession, tables_dir: str, exports_dir: str) -> DataFrame:
    """Read the CSV export files under ``exports_dir`` and look every valid line up in the ledger."""
    validated = staging.validate_lines(staging.read_numbered_exports(spark, exports_dir))
    lines = staging.typed_lines(validated, ids=("line_id", "source_file"))
    return reconcile.reconcile_lines(lines, read_ledger(spark, tables_dir))


def monthly_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.monthly_revisions(read_ledger(spark, tables_dir))


def budget_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budgets.budget_alerts(read_ledger(spark, tables_dir))
