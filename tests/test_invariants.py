"""Scope and partitioning invariants: pooled equals per-account on one account; repartitioning changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlens.operators._scope import ledger_chunks, ordered_running
from ledgerlens.schema import ledger_order, ledger_order_key
from ledgerlens.sources.tables import read_ledger


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


@pytest.mark.parametrize("busy_rows", [0, 30, 10**6])
def test_ordered_scan_is_the_same_however_accounts_are_cut(spark, tables_dir, busy_rows):
    df = read_ledger(spark, tables_dir).where("user_id < 'user_0000004'").drop("notes")
    order, key = ledger_order(present=df.columns), ledger_order_key(present=df.columns)
    cut = ordered_running(
        df,
        by=["user_id"],
        chunks=ledger_chunks(),
        order=order,
        value=F.col("amount"),
        previous={"before": F.col("amount")},
        order_key=key,
        busy_rows=busy_rows,
    )
    w = Window.partitionBy("user_id").orderBy(*order)
    plain = df.select(
        "user_id",
        F.row_number().over(w).alias("position"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        F.lag("amount").over(w).alias("before"),
    )
    found = cut.select(*plain.columns)
    assert found.count() > 100
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
