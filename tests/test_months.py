"""A ledger stored by month: later batches are merged, and reads touch only the months asked for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.filters import filter_date_range
from ledgerlens.operators.quality import dedupe_ledger
from ledgerlens.plans import quality_jobs
from ledgerlens.sources.months import append_months, merge_batch, read_months
from ledgerlens.sources.tables import read_ledger


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_later_batches_add_only_new_records(spark, tables_dir, tmp_path):
    ledger, path = read_ledger(spark, tables_dir), str(tmp_path / "ledger")
    cut = [0, 20240601, 20250101, 20250701, 10**9]
    for a, b in zip(cut[:-1], cut[1:], strict=True):
        merge_batch(ledger.where(F.col("batch_id").between(a, b - 1)), path)
    once = dedupe_ledger(ledger)
    assert same(read_months(spark, path).select(once.columns), once)
    # The last batch comes again, with one record that is new.
    again = ledger.where("batch_id >= 20250701")
    changed = again.limit(1).withColumn("notes", F.lit("made up for the test"))
    merge_batch(again.union(changed), path)
    assert same(read_months(spark, path).select(once.columns), once.union(changed.select(once.columns)))


def test_a_second_run_adds_what_arrived_since(spark, tables_dir, tmp_path):
    ledger = read_ledger(spark, tables_dir)
    (tmp_path / "early").mkdir()
    ledger.where("batch_id < 20250601").write.parquet(str(tmp_path / "early" / "txn_ledger.parquet"))
    out = str(tmp_path / "out")
    quality_jobs.dedupe_ledger(spark, str(tmp_path / "early"), out)
    found = quality_jobs.dedupe_ledger(spark, tables_dir, out)
    assert same(found, dedupe_ledger(ledger).select(found.columns))
    assert found.count() == quality_jobs.dedupe_ledger(spark, tables_dir, out).count()


def test_only_the_months_asked_for_are_read(spark, tables_dir, tmp_path):
    ledger, path = read_ledger(spark, tables_dir), str(tmp_path / "ledger")
    append_months(ledger, path)
    start, end = dt.date(2025, 3, 20), dt.date(2025, 4, 2)
    found = read_months(spark, path, start, end)
    assert same(found.select(ledger.columns), filter_date_range(ledger, start, end))
    files = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in files
    found.write.format("noop").mode("overwrite").save()
    day = read_months(spark, path, start)
    assert {r[0].rsplit("month=", 1)[1][:7] for r in day.select(F.input_file_name()).distinct().collect()} == {"2025-03"}
