"""Raw export lines: read CSV exports as text, validate, type, quarantine.

Export files are read with an explicit all-text schema (no inference). Each line
is validated by column expressions; valid lines are cast to the ledger types and
invalid ones keep their text with the first rule they break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LEDGER_COLUMNS, LEDGER_TYPES, MONEY, STAGING_SCHEMA

CURRENCIES = ("GBP", "EUR", "USD")
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
AMOUNT_TEXT = r"^-?\d+(\.\d{1,2})?$"


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV export files with every ledger field as text.

    ``source_file`` is the file path and ``line_id`` a content id of the line (a
    SHA-256 of the file and all its fields, absent ones marked), stable across
    reruns, so a line that appears twice in a file is one line delivered twice.
    """
    text_schema = ", ".join(f"`{c}` STRING" for c in LEDGER_COLUMNS)
    raw = spark.read.schema(text_schema).option("header", True).option("multiLine", True).csv(path)
    named = raw.select(F.input_file_name().alias("source_file"), *LEDGER_COLUMNS)
    content = F.to_json(F.struct("source_file", *LEDGER_COLUMNS), {"ignoreNullFields": "false"})
    return named.select(F.sha2(content, 256).alias("line_id"), "source_file", *LEDGER_COLUMNS)


def read_numbered_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV export files whose lines carry a ``line_id`` before the ledger fields.

    Each file lies in a folder ``source_file=<name>`` under ``path``. Quotes are
    doubled inside quoted fields, which may hold commas and line breaks.
    """
    reader = spark.read.schema(STAGING_SCHEMA).options(header=True, multiLine=True, quote='"', escape='"')
    return reader.csv(path).select(*STAGING_SCHEMA.names)


WHITE_SPACE = " \t\n\r\x0b\x0c"
"""Characters trimmed from both ends of every text field."""


def clean_text(c: str) -> Column:
    """Trim surrounding white space; an empty result is null."""
    t = F.btrim(F.col(c), F.lit(WHITE_SPACE))
    return F.when(t == "", F.lit(None)).otherwise(t)


def _is_date(c: Column) -> Column:
    return c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def _is_money(c: str) -> Column:
    """Plain money text that the ledger's money type can hold."""
    return F.coalesce(F.col(c).rlike(AMOUNT_TEXT) & F.col(c).try_cast(MONEY).isNotNull(), F.lit(False))


def validate_lines(staging: DataFrame) -> DataFrame:
    """Distinct export lines, trimmed, with ``reason`` (null for a valid line).

    A line id delivered twice counts once (its copies are identical). Rules, in
    the order their failure is reported: not a repeated header; txn_id and
    user_id present; both dates real ``yyyy-MM-dd`` days; amount (and balance when
    present) an optional minus, digits and up to two decimals, within the range of
    the money type; currency, upper
    cased, one of GBP, EUR, USD.
    """
    lines = staging.dropDuplicates(["line_id"])
    trimmed = lines.select("line_id", "source_file", *[clean_text(c).alias(c) for c in LEDGER_COLUMNS])
    cur = F.upper(F.col("currency"))
    reason = (
        F.when(F.coalesce(F.col("txn_id") == "txn_id", F.lit(False)), "repeated header")
        .when(F.col("txn_id").isNull(), "missing txn_id")
        .when(F.col("user_id").isNull(), "missing user_id")
        .when(~F.coalesce(_is_date(F.col("posted_date")), F.lit(False)), "bad posted_date")
        .when(~F.coalesce(_is_date(F.col("value_date")), F.lit(False)), "bad value_date")
        .when(~_is_money("amount"), "bad amount")
        .when(F.col("balance_after").isNotNull() & ~_is_money("balance_after"), "bad balance_after")
        .when(~F.coalesce(cur.isin(list(CURRENCIES)), F.lit(False)), "bad currency")
    )
    return trimmed.withColumn("reason", reason)


def typed_lines(validated: DataFrame, ids: Sequence[str] = ("line_id",)) -> DataFrame:
    """Valid lines with the ledger types and the columns ``ids``; text fields keep case and Unicode."""
    ok = validated.where(F.col("reason").isNull())
    cols = []
    for c in LEDGER_COLUMNS:
        t = LEDGER_TYPES[c]
        if c in ("posted_date", "value_date"):
            cols.append(F.to_date(c, "yyyy-MM-dd").alias(c))
        elif c in ("amount", "balance_after"):
            cols.append(F.col(c).try_cast(MONEY).alias(c))
        elif c == "currency":
            cols.append(F.upper(c).alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return ok.select(*ids, *cols)


def rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("line_id", "source_file", "reason", *LEDGER_COLUMNS)


def rejects_by_file(validated: DataFrame) -> DataFrame:
    """Per export file: distinct lines, valid lines and rejected lines."""
    return validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


_VALID_SQL = r"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM ledger_staging),
t AS (
  SELECT line_id, source_file,
    nullif(trim(txn_id), '') AS txn_id, nullif(trim(posted_date), '') AS posted_date,
    nullif(trim(value_date), '') AS value_date, nullif(trim(merchant_name), '') AS merchant_name,
    nullif(trim(mcc), '') AS mcc, nullif(trim(category), '') AS category,
    nullif(trim(subcategory), '') AS subcategory, nullif(trim(amount), '') AS amount,
    nullif(trim(currency), '') AS currency, nullif(trim(balance_after), '') AS balance_after,
    nullif(trim(channel), '') AS channel, nullif(trim(location_city), '') AS location_city,
    nullif(trim(location_country), '') AS location_country, nullif(trim(card_last4), '') AS card_last4,
    nullif(trim(user_id), '') AS user_id, nullif(trim(recurring_id), '') AS recurring_id,
    nullif(trim(notes), '') AS notes
  FROM l),
v AS (
  SELECT *, coalesce(txn_id <> 'txn_id', true) AND txn_id IS NOT NULL AND user_id IS NOT NULL
    AND coalesce(regexp_full_match(posted_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(posted_date, '%Y-%m-%d') IS NOT NULL, false)
    AND coalesce(regexp_full_match(value_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(value_date, '%Y-%m-%d') IS NOT NULL, false)
    AND coalesce(regexp_full_match(amount, '-?\d+(\.\d{1,2})?'), false)
    AND (balance_after IS NULL OR regexp_full_match(balance_after, '-?\d+(\.\d{1,2})?'))
    AND coalesce(upper(currency) IN ('GBP', 'EUR', 'USD'), false) AS ok
  FROM t)
"""

INGEST_LEDGER_CSV_SQL = (
    _VALID_SQL
    + """
SELECT line_id, txn_id, posted_date::DATE AS posted_date, value_date::DATE AS value_date, merchant_name, mcc,
       category, subcategory, amount::DECIMAL(18,2) AS amount, upper(currency) AS currency,
       balance_after::DECIMAL(18,2) AS balance_after, channel, location_city, location_country, card_last4, user_id,
       recurring_id, notes
FROM v WHERE ok
"""
)

STAGING_REJECTS_BY_FILE_SQL = (
    _VALID_SQL
    + """
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS rejected
FROM v GROUP BY source_file
"""
)

