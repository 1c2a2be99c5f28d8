from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import sampling as S
from ledgerlens.plans import extract_jobs as J
from ledgerlens.plans import quality_jobs
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.tables import read_ledger
from oracle import assert_same_rows, duck_rows


def test_ledger_head_matches_sql(spark, tables_dir_01, odd_dir):
    # Rows tying on every ledger-order key are interchangeable, so positions are
    # checked separately from the rows.
    for d in (tables_dir_01, odd_dir):
        head = J.ledger_head(spark, d)
        assert_same_rows(head, d, S.LEDGER_HEAD_SQL, columns=LEDGER_COLUMNS)
        per = {}
        for r in head.select("user_id", "position").collect():
            per.setdefault(r.user_id, []).append(r.position)
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())


def test_select_recent_months_matches_sql(spark, tables_dir_01, odd_dir):
    for d in (tables_dir_01, odd_dir):
        assert_same_rows(J.select_recent_months(spark, d), d, S.SELECT_RECENT_MONTHS_SQL)


def test_stratified_sample_properties(spark, tables_dir_01, odd_dir):
    for d in (tables_dir_01, odd_dir):
        ledger = read_ledger(spark, d)
        a = S.stratified_sample(ledger, 1000, seed=11)
        rows = a.collect()
        assert len(rows) == 1000
        cats = {r.category for r in ledger.select("category").distinct().collect()} - {None}
        assert cats <= {r.category for r in rows}
        assert {r.copy for r in rows} == {1}
        src = ledger.exceptAll(ledger.limit(0))
        assert a.drop("copy").exceptAll(src).count() == 0
        b = S.stratified_sample(ledger.repartition(7, "merchant_name"), 1000, seed=11)
        assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_stratified_sample_pads_small_ledger(spark):
    # Three made-up rows in two categories.
    df = spark.createDataFrame(
        [("a", "X", Decimal("-1")), ("b", "Y", Decimal("-2")), ("c", "X", Decimal("-3"))],
        "txn_id string, category string, amount decimal(18,2)",
    )
    rows = S.stratified_sample(df, 10, seed=1).collect()
    assert len(rows) == 10
    by_id = {}
    for r in rows:
        by_id.setdefault(r.txn_id, set()).add(r.copy)
    assert set(by_id) == {"a", "b", "c"}
    assert sorted(len(v) for v in by_id.values()) == [3, 3, 4]
    assert S.stratified_sample(df.limit(0), 10).count() == 0


def test_two_month_extract(spark, tables_dir_01, tmp_path):
    ext = J.two_month_extract(spark, tables_dir_01, out_dir=str(tmp_path / "x")).collect()
    per = {}
    for r in ext:
        per.setdefault((r.user_id, r.posted_date.replace(day=1)), []).append(r)
    _, months = duck_rows(
        tables_dir_01,
        "SELECT user_id, date_trunc('month', posted_date)::DATE, count(*), list(DISTINCT category) FILTER (WHERE category IS NOT NULL) "
        "FROM txn_ledger WHERE posted_date >= DATE '2025-11-01' AND posted_date <= DATE '2025-12-31' GROUP BY 1, 2",
    )
    assert len(per) == len(months)
    for user, month, n, cats in months:
        got = per[(user, month)]
        assert len(got) == 100
        assert set(cats) <= {r.category for r in got}
        assert (min(r.copy for r in got) == 0) and (n >= 100) == (max(r.copy for r in got) == 0)
    by_user = {}
    for r in ext:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: (r.posted_date, r.txn_id, r.copy))
        bal = Decimal("2500.00")
        for r in rows:
            bal += r.amount
        assert rows[-1].balance_after == bal


def test_write_ledger_csv_round_trip(spark, tables_dir, tmp_path):
    from ledgerlens.schema import LEDGER_SCHEMA

    out = str(tmp_path / "csv")
    sample = J.write_ledger_csv(spark, tables_dir, out_dir=out)
    assert [r.position for r in sample.orderBy("position").collect()] == list(range(1, 201))
    full = spark.read.schema(LEDGER_SCHEMA).option("header", True).option("multiLine", True).csv(f"{out}/full")
    ledger = read_ledger(spark, tables_dir).select(*LEDGER_COLUMNS)
    norm = lambda df: df.na.fill("", [c for c in LEDGER_COLUMNS if dict(df.dtypes)[c] == "string"])
    assert norm(full).exceptAll(norm(ledger)).count() == 0 and full.count() == ledger.count()
    back = spark.read.schema(LEDGER_SCHEMA).option("header", True).option("multiLine", True).csv(f"{out}/sample").collect()
    assert [r.txn_id for r in back] == [r.txn_id for r in sample.orderBy("position").collect()]


def test_enrich_and_export(spark, tables_dir, tmp_path):
    enriched = J.enrich_ledger(spark, tables_dir, out_dir=str(tmp_path / "e"))
    assert enriched.count() == read_ledger(spark, tables_dir).count()
    view = J.export_view_csv(spark, tables_dir, out_dir=str(tmp_path / "v"))
    assert view.where("currency <> 'EUR' OR posted_date < DATE '2025-01-01' OR posted_date > DATE '2025-03-31'").count() == 0
    csv = spark.read.option("header", True).csv(str(tmp_path / "v"))
    assert csv.count() == view.count() and "category_month_share" in csv.columns


def test_write_ledger_csv_and_export_match_sql(spark, tables_dir_01, tmp_path):
    assert_same_rows(J.write_ledger_csv(spark, tables_dir_01, out_dir=str(tmp_path / "w")), tables_dir_01, J.WRITE_LEDGER_CSV_SQL)
    assert_same_rows(J.export_view_csv(spark, tables_dir_01, out_dir=str(tmp_path / "x")), tables_dir_01, J.EXPORT_VIEW_CSV_SQL)


def test_text_with_line_breaks_stays_one_row(spark, tables_dir, tmp_path):
    ledger = read_ledger(spark, tables_dir).withColumn("notes", F.lit("first line\nsecond line"))
    ledger.write.parquet(str(tmp_path / "txn_ledger.parquet"))
    rows = J.two_month_extract(spark, str(tmp_path))
    assert rows.count() == J.two_month_extract(spark, tables_dir).count() > 0
    assert rows.where("user_id IS NULL OR notes <> 'first line\\nsecond line'").isEmpty()


def test_ledger_without_rows(spark, tables_dir, tmp_path):
    read_ledger(spark, tables_dir).limit(0).write.parquet(str(tmp_path / "txn_ledger.parquet"))
    assert J.enrich_ledger(spark, str(tmp_path)).isEmpty()
    assert quality_jobs.dedupe_ledger(spark, str(tmp_path)).isEmpty()
