"""Jobs for data quality, ingestion of export lines and merchant matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from ..functions import dates
from ..operators import accounts as acct
from ..operators import approx, calendar, merchants, quality
from ..schema import DELIVERY_COLUMNS, LEDGER_COLUMNS
from ..session import job_dir
from ..sources import months, staging
from ..sources.sinks import append_new, read_if_exists
from ..sources.tables import read_accounts, read_catalogue, read_ledger, read_staging


def dedupe_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated ledger (by posting month) and return it.

    A new table is loaded in two steps: the lines that arrived before the latest
    month of delivery, then that month's, merged as later batches are. Into a
    table that exists only lines as recent as its latest are merged. A
    redelivered line adds no row.
    """
    out = out_dir or job_dir(spark, "deduped_ledger")
    ledger = read_ledger(spark, tables_dir)
    arrived = F.col("loaded_at").cast("string")
    stored = read_if_exists(spark, out, schema=months.STORED_SCHEMA)
    since = stored.agg(F.max(arrived)).first()[0] if stored is not None else None
    if since is None:
        latest = ledger.agg(F.max(arrived)).first()[0] or ""
        since = latest[:7]
        months.merge_batch(ledger.where(F.coalesce(arrived < since, F.lit(True))), out)
    months.merge_batch(ledger.where(arrived >= since), out)
    return months.read_months(spark, out).select(*LEDGER_COLUMNS, *DELIVERY_COLUMNS)


def duplicate_txn_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_txn_ids(read_ledger(spark, tables_dir))


def ledger_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ledger_quality_checks(
        read_ledger(spark, tables_dir), read_catalogue(spark, tables_dir), read_accounts(spark, tables_dir)
    )


def value_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.value_date_check(read_ledger(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(read_ledger(spark, tables_dir))


def ingest_ledger_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse export lines into the typed ledger table and a quarantine table.

    Valid lines are appended to ``<out>/ledger`` partitioned by posting month and
    rejected lines to ``<out>/quarantine`` with their reason; both appends skip
    line ids already stored, so rerunning on the same files adds no rows.
    """
    out = out_dir or job_dir(spark, "ingest")
    validated = staging.validate_lines(read_staging(spark, tables_dir))
    typed = staging.typed_lines(validated).withColumn("month", dates.month_start("posted_date"))
    append_new(spark, typed, f"{out}/ledger", ["line_id"], partition_by=["month"])
    append_new(spark, staging.rejected_lines(validated), f"{out}/quarantine", ["line_id"])
    return spark.read.schema(typed.schema).parquet(f"{out}/ledger").select("line_id", *LEDGER_COLUMNS)


def staging_rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.rejects_by_file(staging.validate_lines(read_staging(spark, tables_dir)))


def attach_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = merchants.attach_merchant(read_ledger(spark, tables_dir), read_catalogue(spark, tables_dir))
    return j.select(
        "txn_id", "user_id", "posted_date", "merchant_name", "matched",
        *[f"cat_{c}" for c in merchants.CATALOGUE_ATTRIBUTES],
    )


def unknown_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.unknown_merchants(read_ledger(spark, tables_dir), read_catalogue(spark, tables_dir))


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acct.account_activity(read_accounts(spark, tables_dir), read_ledger(spark, tables_dir))


def card_usage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acct.card_usage_check(read_ledger(spark, tables_dir), read_accounts(spark, tables_dir))


def date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.date_labels(read_ledger(spark, tables_dir))


def month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.month_bounds(read_ledger(spark, tables_dir))


def currency_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.currency_options(read_ledger(spark, tables_dir))


def approx_distinct_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_merchants(read_ledger(spark, tables_dir))


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles(read_ledger(spark, tables_dir))




def segment_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acct.segment_monthly_summary(read_ledger(spark, tables_dir), read_accounts(spark, tables_dir))
