from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import kpis


def _ledger(spark, rows):
    from ledgerlens.schema import DELIVERED_SCHEMA, LEDGER_COLUMNS

    full = []
    for r in rows:
        base = {c: None for c in LEDGER_COLUMNS + ["batch_id", "loaded_at"]}
        base.update(r)
        full.append(tuple(base[c] for c in LEDGER_COLUMNS + ["batch_id", "loaded_at"]))
    return spark.createDataFrame(full, DELIVERED_SCHEMA)


def test_summary_rounding_and_empty_debits(spark):
    d = dt.date(2024, 1, 1)
    df = _ledger(
        spark,
        [
            {"txn_id": "a", "user_id": "u1", "posted_date": d, "amount": Decimal("-10.00"), "recurring_id": "r"},
            {"txn_id": "b", "user_id": "u1", "posted_date": d + dt.timedelta(days=2), "amount": Decimal("-0.01")},
            {"txn_id": "c", "user_id": "u1", "posted_date": d, "amount": Decimal("-0.01")},
            {"txn_id": "d", "user_id": "u2", "posted_date": d, "amount": Decimal("5.00")},
            {"txn_id": "e", "user_id": "u2", "posted_date": d, "amount": Decimal("0.00")},
        ],
    )
    out = {r.user_id: r for r in kpis.summary_kpis(df).collect()}
    # 10.02 over 3 days is 3.34; one of three debit rows recurs: 33.33%
    assert out["u1"].avg_daily_spend == pytest.approx(3.34)
    assert out["u1"].recurring_share_pct == pytest.approx(33.33)
    assert out["u2"].total_spend == Decimal("0.00")
    assert out["u2"].recurring_share_pct == 0.0
    assert out["u2"].net_cashflow == Decimal("5.00")


def test_pooled_scope_equals_single_account(spark, tables_dir_01):
    from ledgerlens.sources.tables import read_ledger

    ledger = read_ledger(spark, tables_dir_01)
    one = ledger.where("user_id = 'user_0000001'")
    pooled = kpis.summary_kpis(one, by=()).collect()[0]
    per = [r for r in kpis.summary_kpis(ledger).collect() if r.user_id == "user_0000001"][0]
    assert pooled.total_spend == per.total_spend
    assert pooled.avg_daily_spend == per.avg_daily_spend
