"""Readers for the ledger tables stored as Parquet under one folder.

The folder holds ``txn_ledger``, ``ledger_staging``, ``accounts``,
``card_register`` and ``merchant_catalogue`` (one Parquet dataset each). Readers only declare the scan;
Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ..schema import LEDGER_COLUMNS, LEDGER_SCHEMA

LEDGER = "txn_ledger"
STAGING = "ledger_staging"
ACCOUNTS = "accounts"
CARD_REGISTER = "card_register"
CATALOGUE = "merchant_catalogue"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered ledger: 17 ledger columns plus ``batch_id`` and ``loaded_at``."""
    return read_table(spark, tables_dir, LEDGER)


def read_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines, every ledger field still text."""
    return read_table(spark, tables_dir, STAGING)


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account register."""
    return read_table(spark, tables_dir, ACCOUNTS)


def read_card_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cards of every account, each with its day of issue and of cancellation."""
    return read_table(spark, tables_dir, CARD_REGISTER)


def read_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant dimension."""
    return read_table(spark, tables_dir, CATALOGUE)


def ledger_from_records(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """A ledger DataFrame from mappings of column name to value (missing keys are null)."""
    rows = [tuple(r.get(c) for c in LEDGER_COLUMNS) for r in records]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV ledger with ISO dates; an empty field is null.

    The schema is explicit, so codes such as ``mcc`` and ``card_last4`` stay text.
    """
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
