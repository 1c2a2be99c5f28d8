from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import filters
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.sinks import write_csv
from ledgerlens.sources.tables import ledger_from_records, read_ledger, read_ledger_csv

D = dt.date


def _ledger(spark):
    # Made-up rows for the test.
    recs = [
        {"txn_id": "a", "user_id": "u", "posted_date": D(2024, 1, 31), "amount": Decimal("-5.00"), "currency": "GBP"},
        {"txn_id": "b", "user_id": "u", "posted_date": D(2024, 2, 1), "amount": Decimal("-7.00"), "currency": "EUR"},
        {"txn_id": "c", "user_id": "u", "posted_date": D(2024, 3, 15), "amount": Decimal("9.00"), "currency": "GBP", "recurring_id": "r"},
        {"txn_id": "d", "user_id": "v", "posted_date": D(2024, 1, 2), "amount": Decimal("0.00"), "currency": "GBP"},
    ]
    return ledger_from_records(spark, recs)


def test_filters(spark):
    df = _ledger(spark)
    assert {r.txn_id for r in filters.debits(df).collect()} == {"a", "b"}
    assert {r.txn_id for r in filters.credits(df).collect()} == {"c"}
    assert {r.txn_id for r in filters.filter_date_range(df, D(2024, 2, 1)).collect()} == {"b"}
    assert {r.txn_id for r in filters.filter_date_range(df, D(2024, 3, 31), D(2024, 1, 31)).collect()} == {"a", "b", "c"}
    assert filters.filter_date_range(df).count() == 4
    assert {r.txn_id for r in filters.filter_currency(df, "EUR").collect()} == {"b"}
    assert {r.txn_id for r in filters.filter_month(df, 2024, 1).collect()} == {"a", "d"}
    assert {r.txn_id for r in filters.trailing_months(df, 2).collect()} == {"b", "c", "d"}
    anchors = {r.txn_id: r.anchor for r in filters.attach_anchor(df).collect()}
    assert anchors["a"] == D(2024, 3, 15) and anchors["d"] == D(2024, 1, 2)


def test_fill_calendar(spark):
    daily = spark.createDataFrame([("u", D(2024, 1, 1), Decimal("1.00")), ("u", D(2024, 1, 4), Decimal("2.00"))], "user_id string, day date, spend decimal(28,2)")
    out = sorted((r.day.day, r.spend) for r in filters.fill_calendar(daily, "spend").collect())
    assert out == [(1, Decimal("1.00")), (2, Decimal("0.00")), (3, Decimal("0.00")), (4, Decimal("2.00"))]


def test_ledger_csv_round_trip(spark, tables_dir, tmp_path):
    ledger = read_ledger(spark, tables_dir).select(*LEDGER_COLUMNS)
    write_csv(ledger, str(tmp_path / "l"))
    back = read_ledger_csv(spark, str(tmp_path / "l"))
    norm = lambda d: d.na.fill("", [c for c, t in d.dtypes if t == "string"])
    assert back.count() == ledger.count()
    assert norm(back).exceptAll(norm(ledger)).count() == 0
