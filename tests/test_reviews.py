"""Cleaning, refunds, card days and peers: against SQL, and on small ledgers made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators.cards import CARD_USE_BY_DATE_SQL, card_use_by_date
from ledgerlens.operators.cleaning import CLEAN_LEDGER_SQL, clean_ledger
from ledgerlens.operators.cohorts import COHORT_COMPARISON_SQL, cohort_comparison
from ledgerlens.operators.refunds import MATCH_REFUNDS_SQL, match_refunds
from ledgerlens.plans import review_jobs as J
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_TYPES
from oracle import assert_same_rows

CASES = [
    (J.clean_ledger, CLEAN_LEDGER_SQL),
    (J.match_refunds, MATCH_REFUNDS_SQL),
    (J.card_use_by_date, CARD_USE_BY_DATE_SQL),
    (J.cohort_comparison, COHORT_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, tables_dir_01, odd_dir, job, sql):
    for d in (tables_dir_01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def ledger(spark, *rows):
    """A ledger of the given rows; columns not named are null."""
    columns = [*LEDGER_COLUMNS, "batch_id", "loaded_at"]
    schema = ", ".join(f"{c} {LEDGER_TYPES[c] if isinstance(LEDGER_TYPES[c], str) else LEDGER_TYPES[c].simpleString()}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def row(txn_id, day, amount, merchant="Shop", user="u", **more):
    return dict(txn_id=txn_id, posted_date=dt.date(2024, 1, day), amount=Decimal(amount), merchant_name=merchant, user_id=user, **more)


def test_refund_takes_the_latest_purchase_in_reach(spark):
    refund = row("r", 28, "50.00", notes="Refund for  SHOP", merchant="x")
    df = ledger(
        spark,
        *(refund, refund, row("r2", 28, "5.00", notes="Refund for Nobody"), row("a", 8, "-50.00"), row("b", 21, "-125.00")),
        *(row("c", 21, "-125.01"), row("d", 22, "-50.00"), row("e", 7, "-50.00"), row("f", 21, "-50.00", user="v")),
        *(row("b", 21, "-60.00"), row("g", 20, "-49.99")),
    )
    found = sorted(match_refunds(df).collect(), key=lambda r: r.refund_txn_id)
    assert len(found) == 3 and found[0] == found[1]
    assert found[0][5:9] == (3, "b", dt.date(2024, 1, 21), Decimal("125.00")) and found[0].refunded_share == pytest.approx(0.4)
    assert found[2][5:] == (0, None, None, None, None)


def test_card_days(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 32)]
    cards = [("u", "1111", days[9], days[11]), ("u", "1111", days[19], None), ("u", "2222", days[9], days[4])]
    register = spark.createDataFrame(cards, "user_id string, card_last4 string, issued_on date, cancelled_on date")
    rows = [row(str(d), d, "-1.00", card_last4="1111") for d in (9, 10, 12, 13, 20, 31)]
    df = ledger(spark, *rows, row("x", 5, "-1.00", card_last4="2222"), row("y", 5, "-1.00"))
    found = {r.txn_id: (r.reason, r.last_valid_on) for r in card_use_by_date(df, register).collect()}
    assert found == {"9": ("before_issue", None), "13": ("lapsed", days[11]), "x": ("unregistered", None)}


def test_peers_of_a_segment(spark):
    accounts = spark.createDataFrame([(u, "s") for u in "abcd"] + [("e", "t")], "user_id string, segment string")
    sizes = {"a": "-10.00", "b": "-20.00", "c": "-20.00", "d": "-45.00", "e": "-7.00", "stranger": "-1.00"}
    df = ledger(spark, *(row(u, 3, x, user=u, category="Food") for u, x in sizes.items()))
    found = {r.user_id: (r.peers, r.peer_median, r.share_below) for r in cohort_comparison(df, accounts).collect()}
    assert found == {"a": (4, 20.0, 0.0), "b": (4, 20.0, 0.25), "c": (4, 20.0, 0.25), "d": (4, 20.0, 0.75), "e": (1, 7.0, 0.0)}


def test_cleaning_unites_spellings_and_repeats(spark):
    catalogue = spark.createDataFrame([("Café", "58", "Food", None)], "merchant_name string, mcc string, category string, subcategory string")
    late, early = dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 1)
    df = ledger(
        spark,
        *(row("1", 1, "-1.00", " café", loaded_at=late, batch_id=1), row("1", 1, "-1.00", "CAFÉ", "u", mcc="58", loaded_at=early, batch_id=2)),
        *(row("2", 1, "-1.00", "corner", category="B"), row("3", 1, "-1.00", "Corner ", category="A"), row("4", 1, "-1.00", "corner")),
    )
    cleaned = clean_ledger(df, catalogue)
    found = {r.txn_id: r for r in cleaned.collect()}
    assert cleaned.count() == 4 and {r.merchant_name for r in found.values()} == {"Café", "corner"}
    assert (found["1"].mcc, found["1"].category, found["1"].batch_id, found["1"].loaded_at) == ("58", "Food", 2, early)
    assert [found[i].category for i in "234"] == ["B", "A", "A"]
    assert sorted(clean_ledger(cleaned, catalogue).collect(), key=str) == sorted(cleaned.collect(), key=str)
