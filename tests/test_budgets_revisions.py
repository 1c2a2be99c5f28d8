"""Budgets and revised monthly figures: hand-worked ledgers, and the given tables in SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.operators.budgets import BUDGET_ALERTS_SQL, budget_alerts
from ledgerlens.operators.revisions import MONTHLY_REVISIONS_SQL, monthly_revisions
from ledgerlens.plans import review_jobs
from ledgerlens.sources.tables import ledger_from_records
from oracle import assert_same_rows

CASES = [(review_jobs.budget_alerts, BUDGET_ALERTS_SQL), (review_jobs.monthly_revisions, MONTHLY_REVISIONS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["budgets", "revisions"])
def test_against_sql(spark, tables_dir_01, odd_dir, job, sql):
    for folder in (tables_dir_01, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_budget_is_passed_only_beyond_it(spark):
    spends = [("2024-01-31", "10", "Food"), ("2024-03-05", "20", "Food"), ("2024-04-01", "4", "Food"), ("2024-04-09", "6", "Food")]
    spends += [("2024-05-02", "10", "Food"), ("2024-05-03", "0.01", "Food"), ("2024-05-20", "1", "Food"), ("2024-05-20", "7", "Bills")]
    rows = [dict(user_id="u", txn_id=d, posted_date=dt.date.fromisoformat(d), amount=-D(a), category=c) for d, a, c in spends]
    found = {(r.month.month, r.category): tuple(r)[3:] for r in budget_alerts(ledger_from_records(spark, rows)).collect()}
    assert found == {
        (4, "Food"): (10.0, D("10.00"), None, 0.0),
        (5, "Food"): (10.0, D("11.01"), dt.date(2024, 5, 3), pytest.approx(1.01)),
        (5, "Bills"): (0.0, D("7.00"), dt.date(2024, 5, 20), 7.0),
    }


def test_late_lines_revise_their_month(spark):
    day = dt.date(2024, 1, 31)
    rows = [("u", day, D("-5"), dt.datetime(2024, 1, 31, 23, 59)), ("u", day, D("9"), dt.datetime(2024, 3, 1)), ("u", day, D("0"), dt.datetime(2024, 3, 2))]
    ledger = spark.createDataFrame(rows, "user_id string, posted_date date, amount decimal(18,2), loaded_at timestamp_ntz")
    found = [tuple(r)[2:] for r in monthly_revisions(ledger).orderBy("known_in").collect()]
    assert found == [
        (dt.date(2024, 1, 1), 1, D("0.00"), D("5.00"), D("-5.00"), None),
        (dt.date(2024, 3, 1), 2, D("9.00"), D("5.00"), D("4.00"), D("9.00")),
    ]
