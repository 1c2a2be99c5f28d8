from __future__ import annotations

import pytest

from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources import staging
from ledgerlens.sources.sinks import append_new, read_if_exists

HEADER = ",".join(LEDGER_COLUMNS)


def _line(**kw):
    base = {c: "" for c in LEDGER_COLUMNS}
    base.update(txn_id="t1", posted_date="2024-03-01", value_date="2024-03-01", merchant_name="Shop", mcc="0042",
                amount="-12.50", currency="gbp", user_id="u1", card_last4="0007")
    base.update(kw)
    return ",".join(base[c] for c in LEDGER_COLUMNS)


def test_read_and_validate_export_files(spark, tmp_path):
    # Made-up export lines for the test: one good, one padded, one bad date,
    # one repeated header, and one line delivered twice.
    lines = [
        HEADER,
        _line(),
        _line(txn_id="t2", merchant_name="  Padded Shop "),
        _line(txn_id="t3", posted_date="2024-02-31"),
        HEADER,
        _line(txn_id="t4", amount="(3.00)"),
        _line(txn_id="t5"),
        _line(txn_id="t5"),
    ]
    path = tmp_path / "exports"
    path.mkdir()
    (path / "ledger_2024-03-02.csv").write_text("\n".join(lines) + "\n")
    raw = staging.read_export_csv(spark, str(path))
    assert raw.count() == 7
    assert dict(raw.dtypes)["mcc"] == "string"
    v = staging.validate_lines(raw)
    reasons = {r.txn_id: r.reason for r in v.collect()}
    assert reasons["t1"] is None and reasons["t2"] is None and reasons["t5"] is None
    assert reasons["t3"] == "bad posted_date"
    assert reasons["t4"] == "bad amount"
    assert reasons["txn_id"] == "repeated header"
    typed = {r.txn_id: r for r in staging.typed_lines(v).collect()}
    assert set(typed) == {"t1", "t2", "t5"}
    assert typed["t2"].merchant_name == "Padded Shop"
    assert typed["t1"].currency == "GBP" and typed["t1"].mcc == "0042" and typed["t1"].card_last4 == "0007"
    assert str(typed["t1"].amount) == "-12.50"
    per_file = staging.rejects_by_file(v).collect()
    assert len(per_file) == 1 and per_file[0].lines == 6 and per_file[0].valid == 3 and per_file[0].rejected == 3


def test_lines_that_the_ledger_cannot_hold(spark, tmp_path):
    # Made-up lines: an amount beyond the money type, and two lines that differ
    # only in the field that holds "Cash".
    lines = [HEADER, _line(txn_id="t1", amount="12345678901234567890"), _line(category="Cash"), _line(subcategory="Cash")]
    (tmp_path / "export.csv").write_text("\n".join(lines) + "\n")
    checked = staging.validate_lines(staging.read_export_csv(spark, str(tmp_path / "export.csv")))
    assert sorted(str(r.reason) for r in checked.collect()) == ["None", "None", "bad amount"]
    assert staging.typed_lines(checked).count() == 2


def test_append_to_a_table_without_rows(spark, tmp_path):
    table, rows = str(tmp_path / "table"), spark.range(3).selectExpr("id", "id % 2 AS part")
    for batch in (rows.where("id < 0"), rows, rows):
        append_new(spark, batch, table, ["id"], partition_by=["part"])
    assert spark.read.schema(rows.schema).parquet(table).count() == 3
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_exists(spark, str(tmp_path / "broken"))
    assert read_if_exists(spark, str(tmp_path / "missing")) is None
