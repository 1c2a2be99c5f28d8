from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.functions import dates
from ledgerlens.operators import comparisons as C


def _df(spark, rows, schema="user_id string, txn_id string, posted_date date, amount decimal(18,2), balance_after decimal(18,2), batch_id bigint"):
    return spark.createDataFrame(rows, schema)


def test_last_month_on_one_month(spark):
    df = _df(spark, [("u", "a", dt.date(2024, 3, 5), Decimal("-1"), None, 1), ("u", "b", dt.date(2024, 3, 20), Decimal("-1"), None, 1)])
    p = {r.preset: r for r in C.date_presets(df).collect()}
    assert (p["last_month"].start_date, p["last_month"].end_date) == (dt.date(2024, 3, 5), dt.date(2024, 3, 5))


def test_missing_month_comparisons(spark):
    df = _df(spark, [("u", "a", dt.date(2024, 1, 10), Decimal("-100"), None, 1), ("u", "b", dt.date(2024, 3, 10), Decimal("-150"), None, 1)])
    obs = C.month_over_month_observed(df).collect()[0]
    assert obs.direction == "up" and obs.pct == pytest.approx(50.0)
    cal = C.month_over_month_calendar(df).collect()[0]
    assert cal.state == "new activity"


def test_business_day_rolls(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 16),), (dt.date(2024, 3, 17),), (dt.date(2024, 3, 18),)], "d date")
    got = df.select(dates.roll_forward("d").alias("f"), dates.roll_backward("d").alias("b")).collect()
    assert [r.f for r in got] == [dt.date(2024, 3, 18)] * 3
    assert [r.b for r in got] == [dt.date(2024, 3, 15), dt.date(2024, 3, 15), dt.date(2024, 3, 18)]
