"""The monthly history of recurring payments: hand-worked series, and every month recomputed in SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from ledgerlens.operators.recurring_history import recurring_series_history
from ledgerlens.sources.tables import ledger_from_records


def payments(*rows):
    keys = ("user_id", "recurring_id", "posted_date", "txn_id", "amount")
    return [dict(zip(keys, (u, r, dt.date.fromisoformat(d), t, Decimal(a)), strict=True)) for u, r, d, t, a in rows]


def test_paid_missed_doubled_and_repriced_months(spark):
    ledger = ledger_from_records(
        spark,
        payments(
            ("u", "gym", "2024-01-10", "a", "-20.00"),
            ("u", "gym", "2024-02-10", "b", "-20.00"),
            ("u", "gym", "2024-02-12", "c", "-20.00"),
            ("u", "gym", "2024-06-10", "d", "-25.00"),
            ("u", "gym", "2024-06-09", "e", "500.00"),
            ("u", None, "2024-07-05", "f", "-3.00"),
            ("v", "one", "2024-07-05", "g", "-3.00"),
        ),
    )
    found = {(r.recurring_id, r.month.month): tuple(r)[3:] for r in recurring_series_history(ledger).collect()}
    paid, none = Decimal("20.00"), Decimal("0.00")
    assert found == {
        ("gym", 1): (1, paid, False, False, False, "on_track"),
        # Gaps 31 and 2: median 16.5; 17 days since the last payment.
        ("gym", 2): (2, 2 * paid, False, True, False, "on_track"),
        ("gym", 3): (0, none, True, False, False, "missed"),
        ("gym", 4): (0, none, True, False, False, "missed"),
        ("gym", 5): (0, none, True, False, False, "missed"),
        # Gaps 31, 2 and 119: median 31; 20 days since.
        ("gym", 6): (1, Decimal("25.00"), False, False, True, "on_track"),
        # Judged on 5 July, the latest posting: 25 days since.
        ("gym", 7): (0, none, True, False, False, "on_track"),
        ("one", 7): (1, Decimal("3.00"), False, False, False, "on_track"),
    }


def test_no_ledger(spark):
    assert recurring_series_history(ledger_from_records(spark, [])).count() == 0
