from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest

from ledgerlens.operators._scope import arrival_chunks, ordered_running
from ledgerlens.schema import DELIVERED_SCHEMA, LEDGER_COLUMNS
from ledgerlens.streaming import feed

# Made-up delivery lines for the tests: (batch, user, txn, posted day, merchant, amount).
BATCHES = {
    20240105: [
        ("u1", "a1", 1, "Shop", "-10.00"),
        ("u1", "a2", 2, "Shop", "-10.00"),
        ("u1", "a3", 3, "Shop", "-10.00"),
        ("u2", "b1", 2, "Cafe", "-4.50"),
        ("u1", "a4", 4, "Pay", "1000.00"),
    ],
    20240106: [
        ("u1", "a5", 5, "Shop", "-10.00"),
        ("u1", "a6", 5, "Shop", "-100.00"),
        ("u2", "b2", 6, "Cafe", "-4.50"),
    ],
    20240120: [
        # A late line posted before everything already loaded for u1.
        ("u1", "a0", 1, "Shop", "-10.00"),
        ("u2", "b3", 19, "Cafe", "-5.00"),
    ],
}


def _rows(batch, lines):
    out = []
    loaded = dt.datetime.strptime(str(batch), "%Y%m%d") + dt.timedelta(hours=1)
    for i, (user, txn, day, merchant, amount) in enumerate(lines):
        rec = {c: None for c in LEDGER_COLUMNS}
        rec.update(
            txn_id=txn, user_id=user, posted_date=dt.date(2024, 1, day), value_date=dt.date(2024, 1, day),
            merchant_name=merchant, amount=Decimal(amount), currency="GBP",
        )
        out.append(tuple(rec[c] for c in LEDGER_COLUMNS) + (batch, loaded + dt.timedelta(minutes=i)))
    return out


def _deliver(spark, landing, batch, order):
    df = spark.createDataFrame(_rows(batch, BATCHES[batch]), DELIVERED_SCHEMA).drop("batch_id")
    path = f"{landing}/batch_id={batch}"
    df.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        t = time.time() - 1000 + order
        os.utime(os.path.join(path, f), (t, t))


def _all(spark):
    rows = [r for b in BATCHES for r in _rows(b, BATCHES[b])]
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


@pytest.fixture()
def dirs(tmp_path):
    return {k: str(tmp_path / k) for k in ("landing", "table", "ckpt")}


def _two_runs(spark, dirs, job, **kw):
    """Deliver two batches, run, deliver the late batch, run again on the same checkpoint."""
    _deliver(spark, dirs["landing"], 20240105, 0)
    _deliver(spark, dirs["landing"], 20240106, 1)
    job(spark, dirs["landing"], dirs["table"], dirs["ckpt"], files_per_trigger=1, **kw)
    _deliver(spark, dirs["landing"], 20240120, 2)
    job(spark, dirs["landing"], dirs["table"], dirs["ckpt"], files_per_trigger=1, **kw)
    return job(spark, dirs["landing"], dirs["table"], dirs["ckpt"], files_per_trigger=1, **kw)


def test_load_resumes_without_loss_or_repeats(spark, dirs):
    out = _two_runs(spark, dirs, feed.load_ledger)
    want = _all(spark)
    assert out.count() == want.count() == 10
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_load_does_not_sort_lines_by_month(spark, dirs, monkeypatch):
    """A partitioned write planned while the stream runs has no sort, and one planned afterwards has."""
    spark.sql("CREATE TABLE lines_by_month (txn_id STRING, month INT) USING parquet PARTITIONED BY (month)")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO lines_by_month SELECT string(id), int(id % 3) FROM range(9)").first()[0]
    plans, run = [], feed._run
    monkeypatch.setattr(feed, "_run", lambda *args: (plans.append(plan()), run(*args)))
    _deliver(spark, dirs["landing"], 20240105, 0)
    assert feed.load_ledger(spark, dirs["landing"], dirs["table"], dirs["ckpt"]).count() == 5
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert "Sort" in plan()
    spark.sql("DROP TABLE lines_by_month")


def test_daily_spend_counts_late_lines(spark, dirs):
    out = {(r.user_id, r.posted_date.day): (r.spend, r.debits) for r in _two_runs(spark, dirs, feed.daily_spend).collect()}
    assert out[("u1", 1)] == (Decimal("20.00"), 2)
    assert out[("u1", 5)] == (Decimal("110.00"), 2)
    assert ("u1", 4) not in out
    assert out[("u2", 19)] == (Decimal("5.00"), 1)


def test_monthly_upsert_applies_each_batch_once(spark, dirs):
    out = _two_runs(spark, dirs, feed.monthly_balance_upsert).collect()
    got = {r.user_id: (r.income, r.spend, r.net) for r in out}
    assert got["u1"] == (Decimal("1000.00"), Decimal("150.00"), Decimal("850.00"))
    assert got["u2"] == (Decimal("0.00"), Decimal("14.00"), Decimal("-14.00"))


def test_newest_balances_need_no_shuffle_of_the_log(spark):
    """Made-up revisions: epoch 1 revises u1 from position 2, epoch 2 from position 3."""
    log = [("u1", p, e, f"{p}-{e}") for e, first, last in ((0, 1, 3), (1, 2, 4), (2, 3, 5)) for p in range(first, last + 1)]
    log += [("u2", 1, 1, "1-1")]
    newest = feed.newest_tails(spark.createDataFrame(log, "user_id string, position long, epoch int, txn_id string"))
    assert sorted((r.user_id, r.txn_id) for r in newest.collect()) == [("u1", "1-0"), ("u1", "2-1"), ("u1", "3-2"), ("u1", "4-2"), ("u1", "5-2"), ("u2", "1-1")]
    assert "Exchange hashpartitioning" not in newest._jdf.queryExecution().executedPlan().toString()


def test_running_sums_include_rows_that_tie(spark):
    rows = [("a", dt.datetime(2024, 1, 1, 0, m), v) for m, v in ((0, 1), (1, 2), (1, 4), (2, 8))]
    df = spark.createDataFrame(rows, "user_id string, loaded_at timestamp_ntz, v long")
    for busy in (0, 10):
        out = ordered_running(df, by=["user_id"], chunks=arrival_chunks(), order=[df.loaded_at.asc()], value=df.v, busy_rows=busy, peers=True)
        assert sorted((r.v, r.running_total) for r in out.collect()) == [(1, 1), (2, 7), (4, 7), (8, 15)]


def test_merchant_alerts_use_history_up_to_each_line(spark, dirs):
    out = _two_runs(spark, dirs, feed.merchant_alerts, threshold=1.5).collect()
    # u1 at Shop after a6 (100 among five 10s): mean 28, sd 40.25 -> z 1.79
    hits = {r.txn_id: r.z_score for r in out}
    assert set(hits) == {"a6"}
    assert hits["a6"] == pytest.approx((100 - 28) / (6480 / 4) ** 0.5, rel=1e-9)
