"""Jobs that produce extracts and exports: enriched table, CSV files, samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, sampling
from ..schema import DELIVERY_COLUMNS, LEDGER_COLUMNS, LEDGER_ORDER_SQL, ledger_order
from ..session import job_dir
from ..sources.sinks import clustered, write_csv
from ..sources.tables import read_ledger

EXTRACT_AS_OF = dt.date(2025, 12, 31)
"""Reference day of the recent-month extract: the last day of the ledger's span."""
SAMPLE_SEED = 7

ENRICHED_COLUMNS = LEDGER_COLUMNS + DELIVERY_COLUMNS + [
    "month", "weekday", "day", "merchant", "is_recurring", "is_credit", "abs_amount", "is_fixed_spend",
    "is_essential", "spend_rhythm", "spend_necessity", "monthly_net_amount", "category_month_share",
]


def enrich_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched ledger partitioned by posting month and return it.

    Rows are brought together by month before they get the columns that need only the row.
    """
    out = out_dir or job_dir(spark, "enriched_ledger")
    enriched = features.row_features(clustered(features.monthly_figures(read_ledger(spark, tables_dir)), ["month"]))
    enriched.write.partitionBy("month").parquet(out)
    return spark.read.schema(enriched.schema).parquet(out).select(*ENRICHED_COLUMNS)


def export_view_csv(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 3, 31),
    currency: str = "EUR",
    out_dir: str | None = None,
) -> DataFrame:
    """Export the enriched ledger cut to a date range and one currency as CSV.

    Enrichment runs over the whole ledger first, so the monthly columns describe
    whole account-months; the range and currency filters apply afterwards.
    """
    out = out_dir or job_dir(spark, "view_export")
    enriched = features.enrich(read_ledger(spark, tables_dir))
    view = enriched.where(F.col("posted_date").between(F.lit(start), F.lit(end)) & (F.col("currency") == currency))
    write_csv(view.select(*ENRICHED_COLUMNS), out)
    return view.select(
        "txn_id", "posted_date", "user_id", "merchant_name", "category", "amount", "currency",
        "spend_necessity", "monthly_net_amount", "category_month_share",
    )


def write_ledger_csv(spark: SparkSession, tables_dir: str, sample_rows: int = 200, out_dir: str | None = None) -> DataFrame:
    """Write the whole ledger and its first ``sample_rows`` rows as two CSV datasets.

    The full dataset is range-sorted in ledger order (part files follow that
    order); the sample is a top-k of the same order. Returns the sample.
    """
    out = out_dir or job_dir(spark, "ledger_csv")
    ledger = read_ledger(spark, tables_dir)
    write_csv(ledger.orderBy(*ledger_order(present=ledger.columns)).select(*LEDGER_COLUMNS), f"{out}/full")
    head = ledger.orderBy(*ledger_order(present=ledger.columns)).limit(sample_rows)
    w = sampling.scope_window(()).orderBy(*ledger_order(present=ledger.columns))
    sample = head.withColumn("position", F.row_number().over(w).cast("int")).select(*LEDGER_COLUMNS, "position")
    write_csv(sample.orderBy("position").drop("position"), f"{out}/sample", single_file=True)
    return sample


def ledger_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.ledger_head(read_ledger(spark, tables_dir)).select(*LEDGER_COLUMNS, "position")


def stratified_sample(spark: SparkSession, tables_dir: str, target: int = 1000, seed: int = SAMPLE_SEED) -> DataFrame:
    return sampling.stratified_sample(read_ledger(spark, tables_dir), target, seed=seed)


def select_recent_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.select_recent_months(read_ledger(spark, tables_dir), EXTRACT_AS_OF)


def two_month_extract(spark: SparkSession, tables_dir: str, seed: int = SAMPLE_SEED, out_dir: str | None = None) -> DataFrame:
    """Per account, 100 stratified rows from each of its two latest months.

    The rows are stored with their types under ``<out>/rows``, from which the CSV
    export under ``<out>/csv`` is written and which the job returns: text with line
    breaks stays one row.
    """
    out = out_dir or job_dir(spark, "two_month_extract")
    extract = sampling.two_month_extract(read_ledger(spark, tables_dir), EXTRACT_AS_OF, seed=seed)
    extract.write.parquet(f"{out}/rows")
    rows = spark.read.schema(extract.schema).parquet(f"{out}/rows")
    write_csv(rows.orderBy("user_id", "posted_date", "txn_id", "copy"), f"{out}/csv")
    return rows


WRITE_LEDGER_CSV_SQL = f"""
SELECT * EXCLUDE (batch_id, loaded_at) FROM (
  SELECT *, row_number() OVER (ORDER BY {LEDGER_ORDER_SQL}) AS position FROM txn_ledger) WHERE position <= 200
"""

EXPORT_VIEW_CSV_SQL = (
    "SELECT txn_id, posted_date, user_id, merchant_name, category, amount, currency, spend_necessity, "
    "monthly_net_amount, category_month_share FROM ("
    + features.ENRICH_LEDGER_SQL
    + ") WHERE posted_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND currency = 'EUR'"
)
