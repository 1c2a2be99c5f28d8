from __future__ import annotations

import pytest

from ledgerlens.operators import accounts as A
from ledgerlens.operators import calendar as C
from ledgerlens.operators import merchants as M
from ledgerlens.operators import quality as Q
from ledgerlens.plans import quality_jobs as J
from ledgerlens.sources import staging as S
from oracle import assert_same_rows, duck_rows

CASES = [
    (J.dedupe_ledger, Q.DEDUPE_LEDGER_SQL),
    (J.duplicate_txn_ids, Q.DUPLICATE_TXN_IDS_SQL),
    (J.ledger_quality_checks, Q.LEDGER_QUALITY_CHECKS_SQL),
    (J.value_date_check, Q.VALUE_DATE_CHECK_SQL),
    (J.late_arrivals, Q.LATE_ARRIVALS_SQL),
    (J.ingest_ledger_csv, S.INGEST_LEDGER_CSV_SQL),
    (J.staging_rejects_by_file, S.STAGING_REJECTS_BY_FILE_SQL),
    (J.attach_merchant, M.ATTACH_MERCHANT_SQL),
    (J.unknown_merchants, M.UNKNOWN_MERCHANTS_SQL),
    (J.account_activity, A.ACCOUNT_ACTIVITY_SQL),
    (J.card_usage_check, A.CARD_USAGE_CHECK_SQL),
    (J.segment_monthly_summary, A.SEGMENT_MONTHLY_SUMMARY_SQL),
    (J.date_labels, C.DATE_LABELS_SQL),
    (J.month_bounds, C.MONTH_BOUNDS_SQL),
    (J.currency_options, C.CURRENCY_OPTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, tables_dir_01, odd_dir, job, sql):
    for d in (tables_dir_01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_ingest_rerun_adds_nothing(spark, tables_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = J.ingest_ledger_csv(spark, tables_dir, out).count()
    again = J.ingest_ledger_csv(spark, tables_dir, out).count()
    assert first == again > 0
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.where("reason IS NULL").count() == 0


def test_dedupe_merge_is_idempotent(spark, tables_dir):
    from ledgerlens.sources.tables import read_ledger

    ledger = read_ledger(spark, tables_dir)
    deduped = Q.dedupe_ledger(ledger)
    assert Q.merge_new_lines(deduped, ledger).count() == 0


def test_approx_distinct_within_five_percent(spark, tables_dir_01):
    got = {(r.user_id, r.month): r for r in J.approx_distinct_merchants(spark, tables_dir_01).collect()}
    _, exact = duck_rows(
        tables_dir_01,
        "SELECT user_id, date_trunc('month', posted_date)::DATE, count(*), count(DISTINCT merchant_name) "
        "FROM txn_ledger WHERE amount < 0 GROUP BY 1, 2",
    )
    assert len(got) == len(exact)
    for user, month, debits, n in exact:
        r = got[(user, month)]
        assert r.debits == debits
        assert abs(r.approx_merchants - n) <= max(0.05 * n, 0.5)


def test_approx_quantiles_within_rank_error(spark, tables_dir_01):
    got = {r.category: r for r in J.approx_spend_quantiles(spark, tables_dir_01).collect()}
    _, sizes = duck_rows(
        tables_dir_01,
        "SELECT category, list(-amount ORDER BY -amount) FROM txn_ledger WHERE amount < 0 AND category IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(sizes)
    for cat, vals in sizes:
        n = len(vals)
        tol = max(1, n // 100)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = -(-int(q * n * 1000) // 1000)
            v = getattr(got[cat], col)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
