from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import dates, money, text
from ledgerlens.operators import sampling
from ledgerlens.schema import LEDGER_COLUMNS, conform_ledger


def test_money_text_and_symbols(spark):
    df = spark.createDataFrame(
        [(Decimal("-1234.50"), "GBP"), (Decimal("0"), "USD"), (Decimal("1000000"), "EUR"), (Decimal("0.05"), "GBX")],
        "v decimal(18,2), c string",
    )
    got = df.select(money.format_money("v").alias("t"), money.currency_symbol("c").alias("s")).collect()
    assert [r.t for r in got] == ["£-1,234.50", "£0.00", "£1,000,000.00", "£0.05"]
    assert [r.s for r in got] == ["£", "$", "€", "GBX"]


def test_exact_half_up_ratios(spark):
    df = spark.createDataFrame([(1, 8, 1005, 100), (1, 3, 1, 0), (-1, 8, 2, 3)], "a long, b long, c long, d long")
    got = df.select(
        money.ratio_half_up("a", "b", 2).alias("r"),
        money.safe_ratio("c", "d").alias("s"),
        money.round_half_up(F.lit(1.005), 2).alias("h"),
    ).collect()
    assert got[0].r == pytest.approx(0.13) and got[1].r == pytest.approx(0.33) and got[2].r == pytest.approx(-0.13)
    assert got[1].s == 0.0 and got[0].s == pytest.approx(10.05)
    assert got[0].h == pytest.approx(1.01)


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 10),), (dt.date(2023, 2, 10),), (dt.date(2024, 3, 16),)], "d date")
    got = df.select(
        dates.month_start("d").alias("a"), dates.month_end("d").alias("b"), dates.days_in_month("d").alias("n"),
        dates.month_label("d").alias("l"), dates.weekday_name("d").alias("w"),
        dates.business_day("d", "backward").alias("bb"), dates.value_date("d", F.lit(0)).alias("vd"),
    ).collect()
    assert got[0].n == 29 and got[1].n == 28 and got[0].b == dt.date(2024, 2, 29)
    assert got[0].l == "February 2024" and got[0].w == "Saturday"
    assert got[2].bb == dt.date(2024, 3, 15) and got[2].vd == dt.date(2024, 3, 18)
    with pytest.raises(ValueError):
        dates.business_day("d", "sideways")


def test_recurring_key_and_name_key(spark):
    df = spark.createDataFrame([("Tunebox", "user_0000001", "  CAFÉ Noir ")], "m string, u string, n string")
    r = df.select(text.recurring_key("m", "u").alias("k"), text.merchant_key("n").alias("n")).collect()[0]
    import hashlib

    assert r.k == "rec_" + hashlib.sha1(b"Tunebox:user_0000001").hexdigest()[:10]
    assert r.n == "café noir"


def test_conform_union_exclude(spark):
    # Made-up rows for the test.
    a = spark.createDataFrame([("t1", "2024-01-02", "-5.5", "u")], "txn_id string, posted_date string, amount string, user_id string")
    c = conform_ledger(a, keep_delivery=False)
    assert c.columns == LEDGER_COLUMNS
    r = c.collect()[0]
    assert r.posted_date == dt.date(2024, 1, 2) and r.amount == Decimal("-5.50") and r.notes is None
    both = sampling.union_ledgers(c, c)
    assert both.count() == 2
    assert sampling.exclude_rows(both, c).count() == 1
    assert sampling.exclude_rows(c, both).count() == 0


def test_sample_keeps_every_stratum_beside_repeated_rows(spark):
    # Made-up rows: one stratum holds twenty equal rows.
    rows = [("X", 1)] * 20 + [("Y", 2), ("Z", 3)]
    df = spark.createDataFrame(rows, "category string, n int")
    for seed in range(5):
        drawn = sampling.stratified_sample(df, 5, seed=seed).collect()
        assert len(drawn) == 5 and {r.category for r in drawn} == {"X", "Y", "Z"}


def test_merchant_key_trims_all_white_space(spark):
    df = spark.createDataFrame([("\t Tesco \n",)], "m string")
    assert df.select(text.merchant_key("m")).first()[0] == "tesco"


def test_money_ratio_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.25"), 2), (Decimal("-0.25"), 2), (Decimal("10.02"), 3), (Decimal("1.00"), 0)], "m decimal(28,2), d int")
    got = [r.v for r in df.select(money.money_ratio_half_up("m", "d").alias("v")).collect()]
    assert got[0] == pytest.approx(0.13) and got[1] == pytest.approx(-0.13)
    assert got[2] == pytest.approx(3.34) and got[3] is None
