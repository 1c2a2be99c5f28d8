from __future__ import annotations

import datetime as dt
import json
import uuid
from decimal import Decimal

from ledgerlens.plans import labels, narrative
from ledgerlens.sources.tables import ledger_from_records, read_ledger
from oracle import assert_same_rows


def test_snapshot_matches_sql(spark, tables_dir_01, odd_dir):
    for d in (tables_dir_01, odd_dir):
        assert_same_rows(narrative.kpi_snapshot_job(spark, d), d, narrative.KPI_SNAPSHOT_SQL)


def test_highlights_and_prompts(spark, tables_dir_01):
    hl = {r.user_id: r.highlights for r in narrative.highlights_text_job(spark, tables_dir_01).collect()}
    n_users = read_ledger(spark, tables_dir_01).select("user_id").distinct().count()
    assert len(hl) == n_users
    assert all(t.startswith("Highlights — ") and "Recurring payments are" in t for t in hl.values())
    prompts = narrative.review_prompts_job(spark, tables_dir_01).collect()
    for p in prompts:
        snap = json.loads(p.prompt[len(narrative.PROMPT_INTRO):])
        assert set(snap) >= {"period_label", "spend", "income", "top_category", "mom_direction"}


def test_narrate_falls_back_and_uses_model(spark, tables_dir):
    ledger = read_ledger(spark, tables_dir)
    fallback = narrative.narrate(ledger).collect()
    assert all(r.source == "fallback" and r.reason == "no model configured" for r in fallback)
    assert all(r.summary.startswith("Highlights") for r in fallback)

    # A stand-in model client made up for the test: it fails, stays silent or replies by the last digit of spend.
    def stand_in(prompt):
        spend = json.loads(prompt[len(narrative.PROMPT_INTRO) :])["spend"]
        if f"{spend:.2f}"[-1] == "0":
            raise TimeoutError("no answer")
        return "  " if f"{spend:.2f}"[-1] in "1234" else f" Spent {spend:.2f}. "

    found = narrative.narrate(ledger, stand_in, model="stub")
    spend = {r.user_id: str(r.spend) for r in narrative.kpi_snapshot(ledger).collect()}
    rows = found.collect()
    assert len(rows) == len(fallback) and {r.model for r in rows} == {"stub"}
    for r in rows:
        last = spend[r.user_id][-1]
        if last in "01234":
            reason = "LLM call failed: TimeoutError: no answer" if last == "0" else "Empty LLM response"
            assert (r.source, r.reason, r.reply) == ("fallback", reason, None) and r.summary.startswith("Highlights")
        else:
            assert (r.source, r.reason, r.reply, r.summary) == ("ai", None, *[f"Spent {spend[r.user_id]}."] * 2)


def test_stored_replies_are_not_asked_for_again(spark, tmp_path):
    asked = tmp_path / "asked"
    asked.mkdir()

    # A stand-in model client made up for the test: it notes each call in a file and fails for prompts with "fail".
    def noting(prompt):
        (asked / f"{prompt}-{uuid.uuid4().hex}").touch()
        if "fail" in prompt:
            raise ValueError(prompt)
        return prompt.upper()

    def answers(*prompts):
        table = spark.createDataFrame([(p,) for p in prompts], "prompt string")
        found = narrative.answer_prompts(table, noting, str(tmp_path / "replies"))
        found.count()
        return {r.prompt: (r.reply, r.is_reused) for r in found.collect()}

    assert answers("a", "b", "a", "fail") == {"a": ("A", False), "b": ("B", False), "fail": (None, False)}
    assert answers("b", "c", "fail") == {"b": ("B", True), "c": ("C", False), "fail": (None, False)}
    assert sorted(f.name.split("-")[0] for f in asked.iterdir()) == ["a", "b", "c", "fail", "fail"]


def _ledger(spark, rows):
    """A small ledger made up for a test; fields that a row leaves out are null."""
    return ledger_from_records(spark, [dict(txn_id=f"t{i}", user_id="u", currency="GBP") | r for i, r in enumerate(rows)])


def test_recurring_badges(spark):
    def series(key, *amounts, user="u", day=dt.date(2025, 1, 1), step=30):
        return [
            dict(user_id=user, recurring_id=key, merchant_name="Gym", amount=Decimal(a), posted_date=day + dt.timedelta(step * i))
            for i, a in enumerate(amounts)
        ]

    rows = series("rise", "-10.00", "-15.00") + series("same", "-0.10", "-0.10", "-0.10")
    rows += series("fall", *["-1000.00"] * 3, "-999.99", step=20) + series("stopped", "-1234.50", "-1234.50", step=10)
    rows += [dict(posted_date=dt.date(2025, 3, 5), amount=Decimal("1.00"))]
    got = {r.recurring_id: r for r in labels.recurring_badges(_ledger(spark, rows)).collect()}
    assert (got["rise"].avg_text, got["rise"].last_text, got["rise"].delta_text) == ("£12.50", "£15.00", "£2.50")
    assert got["rise"].change == "▲ +20.0%" and got["rise"].status_label == "✅ On track"
    assert got["same"].change == "● +0.0%" and got["same"].delta_text == "£0.00"
    assert got["fall"].change == "▼ -0.0%" and got["fall"].delta_text == "£-0.01"
    assert got["same"].status_label == "➕ Extra"
    assert got["stopped"].avg_text == "£1,234.50" and got["stopped"].status_label == "⚠️ Missed"


def test_snapshot_category_and_flat_month(spark):
    feb, mar = dt.date(2025, 2, 3), dt.date(2025, 3, 3)
    rows = [
        dict(posted_date=feb, amount=Decimal("-30.00"), category="Travel", merchant_name="Rail"),
        dict(posted_date=feb, amount=Decimal("-10.00"), category="Cash", merchant_name="Bank"),
        dict(posted_date=mar, amount=Decimal("-40.00"), merchant_name="Shop"),
    ]
    ledger = _ledger(spark, rows)
    snap = narrative.kpi_snapshot(ledger).first()
    assert (snap.top_category, snap.top_category_pct, snap.mom_direction) == ("Travel", 37.5, None)
    assert "Spend matched the month before." in narrative.highlights_text(ledger).first().highlights


def test_change_labels(spark, tables_dir_01):
    rows = labels.change_labels_job(spark, tables_dir_01).collect()
    assert rows
    for r in rows:
        assert r.badge in ("▲", "▼", "●")
        assert r.pct_text == "—" or r.pct_text.endswith("%")
        assert r.change_text.startswith(("+£", "£"))
