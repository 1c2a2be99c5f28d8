"""A ledger stored by posting month, so that a job reads only the months it asks for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.dates import month_start
from ..operators._scope import null_safe_join
from ..operators.filters import filter_date_range
from ..operators.quality import dedupe_ledger, merge_new_lines
from ..schema import DELIVERED_SCHEMA
from .sinks import clustered, read_if_exists

STORED_SCHEMA = StructType([*DELIVERED_SCHEMA, StructField("month", DateType())])


def append_months(df: DataFrame, path: str) -> None:
    """Add ledger lines to the table at ``path``, each to the folder of its posting month."""
    lines = df.withColumn("month", month_start("posted_date"))
    clustered(lines, ["month"]).write.mode("append").partitionBy("month").parquet(path)


def read_months(spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Stored lines posted from ``start`` to ``end``, both included; one day given means that day, none means all.

    Only the folders of the months between the two are read.
    """
    table = spark.read.schema(STORED_SCHEMA).parquet(path)
    days = [d for d in (start, end) if d is not None]
    if days:
        table = table.where(F.col("month").between(F.lit(min(days).replace(day=1)), F.lit(max(days))))
    return filter_date_range(table, start, end).drop("month")


def merge_batch(batch: DataFrame, path: str) -> None:
    """Add the records of a delivery that the table at ``path`` lacks; redelivered lines add nothing.

    Only the months that the batch touches are read, and of those only rows with
    a transaction id of the batch are compared in full.
    """
    spark = batch.sparkSession
    table = read_if_exists(spark, path, schema=STORED_SCHEMA)
    if table is None:
        fresh = dedupe_ledger(batch)
    else:
        months = [r[0] for r in batch.select(month_start("posted_date")).distinct().collect()]
        touched = table.where(F.col("month").isin([m for m in months if m]) | (F.col("month").isNull() & F.lit(None in months)))
        held = null_safe_join(touched.drop("month"), batch.select("txn_id").distinct(), ["txn_id"], "left_semi")
        fresh = merge_new_lines(held, batch)
    append_months(fresh, path)
