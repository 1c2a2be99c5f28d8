"""Forecasts, unmarked series and spending groups: against SQL, and on small ledgers made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.detection import DETECT_RECURRING_SQL, detect_recurring
from ledgerlens.operators.forecast import BALANCE_FORECAST_SQL, PROJECTION_BACKTEST_SQL, balance_forecast, projection_backtest
from ledgerlens.operators.spending_groups import spending_groups
from ledgerlens.plans import outlook_jobs as J
from ledgerlens.sources.tables import ledger_from_records, read_accounts, read_ledger
from oracle import assert_same_rows

CASES = [
    (J.balance_forecast, BALANCE_FORECAST_SQL),
    (J.projection_backtest, PROJECTION_BACKTEST_SQL),
    (J.detect_recurring, DETECT_RECURRING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, tables_dir_01, odd_dir, job, sql):
    for folder in (tables_dir_01, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def row(day, amount, user="u", **more):
    return dict(user_id=user, txn_id=day, posted_date=dt.date.fromisoformat(day), amount=D(amount), **{"merchant_name": "Shop"} | more)


def test_forecast_repeats_what_is_on_time(spark):
    rent = [row(d, a, recurring_id="rent") for d, a in (("2024-01-01", "-90"), ("2024-01-11", "-100"))]
    wages = [row(d, "70", recurring_id="rent") for d in ("2023-12-20", "2024-01-04")]
    lapsed = [row(d, "-5", recurring_id="gym") for d in ("2023-12-01", "2023-12-08")]
    ledger = ledger_from_records(spark, [*rent, *wages, *lapsed, row("2024-01-12", "-24", balance_after=D("1000"))])
    found = {r.date: r for r in balance_forecast(ledger).collect()}
    assert min(found) == dt.date(2024, 1, 13) and max(found) == dt.date(2024, 2, 29) and len(found) == 48
    assert [d.isoformat()[5:] for d, r in sorted(found.items()) if r.bills] == ["01-21", "01-31", "02-10", "02-20"]
    assert [d.isoformat()[5:] for d, r in sorted(found.items()) if r.income] == ["01-19", "02-03", "02-18"]
    assert found[dt.date(2024, 1, 21)].expected_balance == pytest.approx(1000 + 70 - 100 - 9 * 2)


def test_backtest_of_one_month(spark):
    days = [("2024-01-31", "-1"), ("2024-02-10", "-30"), ("2024-03-02", "-31"), ("2024-03-31", "-31"), ("2024-04-01", "5")]
    found = {r.day: tuple(r)[1:] for r in projection_backtest(ledger_from_records(spark, [row(*d) for d in days])).collect()}
    assert sorted(found) == list(range(1, 31))
    assert found[1] == (1, 1.0, -1.0, 0.0)  # nothing spent yet; 30 in February is nearer to 62
    assert found[2] == (1, pytest.approx(6.75), pytest.approx(6.75), 0.0)
    assert found[30] == (1, pytest.approx(29 / 60), pytest.approx(-29 / 60), 1.0)


def test_unmarked_series_need_regular_time_and_size(spark):
    def paid(merchant, days, amounts):
        return [row(f"2024-01-{d:02}", a, merchant_name=merchant) for d, a in zip(days, amounts, strict=True)]

    rows = [
        *paid(" Café", (1, 8), ("-10", "-9")),
        *paid("CAFÉ", (15, 22), ("-12", "-99")),  # one size in four may differ
        *paid("Few", (1, 8, 15), ("-1",) * 3),
        *paid("Wild", (1, 8, 15, 22), ("-1", "-2", "-4", "-8")),
        *paid("Late", (1, 2, 3, 13, 31), ("-1",) * 5),
    ]
    found = [tuple(r) for r in detect_recurring(ledger_from_records(spark, rows)).collect()]
    assert found == [("u", "café", 4, 7.0, 11.0, dt.date(2024, 1, 22), 0.0)]


def test_groups_are_settled_and_keep_when_rows_move(spark, tables_dir_01, odd_dir):
    for folder in (tables_dir_01, odd_dir):
        ledger, accounts = read_ledger(spark, folder), read_accounts(spark, folder)
        found = {r.user_id: r for r in spending_groups(ledger, accounts).collect()}
        again = spending_groups(ledger.orderBy(F.desc("amount")).repartition(7), accounts)
        assert {r.user_id: r for r in again.collect()} == found
        spend = ledger.where("amount < 0 AND category IS NOT NULL").groupBy("user_id").pivot("category").agg(-F.sum("amount"))
        mixes = spend.fillna(0).toPandas().set_index("user_id").astype(float)
        mixes = mixes.loc[mixes.index.intersection([r.user_id for r in accounts.select("user_id").collect()])]
        mixes = mixes.div(mixes.sum(axis=1), axis=0)
        assert set(found) == set(mixes.index)
        group = np.array([found[u].group_id for u in mixes.index])
        centres = mixes.groupby(group).mean()
        far = np.linalg.norm(mixes.to_numpy()[:, None] - centres.to_numpy()[None], axis=2)
        own = far[np.arange(len(group)), group - 1]
        assert (own <= far.min(axis=1) + 1e-6).all() and own == pytest.approx([found[u].distance for u in mixes.index], abs=1e-6)
        sizes = np.bincount(group)[1:]
        assert len(sizes) == min(5, len(mixes.drop_duplicates())) and (np.diff(sizes) <= 0).all() and sizes.min() > 0
        top = (centres - mixes.mean()).idxmax(axis=1)
        assert all(r.top_category == top[r.group_id] and r.group_size == sizes[r.group_id - 1] for r in found.values())


def test_few_mixes_and_none(spark):
    accounts = spark.createDataFrame([(u,) for u in "abc"], "user_id string")
    rows = [row("2024-01-01", a, user=u, category=c) for u, a, c in (("a", "-1", "X"), ("b", "-9", "X"), ("c", "-2", "Y"), ("z", "-2", "Y"))]
    found = {r.user_id: tuple(r)[1:] for r in spending_groups(ledger_from_records(spark, rows), accounts).collect()}
    assert found == {"a": (1, 2, 0.0, "X"), "b": (1, 2, 0.0, "X"), "c": (2, 1, 0.0, "Y")}
    assert spending_groups(ledger_from_records(spark, rows).limit(0), accounts).count() == 0
