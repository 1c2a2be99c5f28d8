"""Display labels for month changes and unusual purchases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import cents, format_money, ratio_half_up, round_half_up
from ..operators import comparisons, outliers, recurring
from ..operators._scope import ACCOUNT, join_scope
from ..sources.tables import read_ledger

DASH = "—"
"""Shown where a figure is undefined."""
BADGES = {"up": "▲", "down": "▼"}
"""Arrow badges of a change; anything else shows a dot (●)."""
STATE_LABELS = {"up": "Up", "down": "Down", "flat": "Flat", "new activity": "New activity", "no spend": "No spend"}

STATUS_LABELS = {"on_track": "✅ On track", "missed": "⚠️ Missed", "extra": "➕ Extra"}
"""Labels of a recurring payment's status; any other status shows an en dash."""


def percent_text(x, digits: int = 1) -> Column:
    """Signed percent text with ``digits`` decimals (half up), or a dash."""
    v = round_half_up(x, digits)
    sign = F.when(v > 0, "+").otherwise("")
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(sign, F.regexp_replace(F.format_number(v, digits), ",", ""), F.lit("%")))


def signed_money_text(x, symbol: str = "£") -> Column:
    """Money text with an explicit + for increases (``+£12.30``, ``£-5.00``)."""
    return F.when(F.col(x) > 0, F.concat(F.lit("+"), format_money(x, symbol))).otherwise(format_money(x, symbol))


def z_text(z) -> Column:
    """z-score text at 2 decimals (``z 2.67``), or a dash."""
    v = round_half_up(z, 2)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(F.lit("z "), F.format_number(v, 2)))


def change_labels(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Per scope: labels of the calendar month change and of the top anomaly."""
    mom = comparisons.month_over_month_calendar(df, by)
    badge = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in BADGES.items() for x in kv]), F.col("state")), F.lit("●"))
    state = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in STATE_LABELS.items() for x in kv]), F.col("state")), F.lit(DASH)
    )
    labels = mom.select(
        *by,
        "month",
        signed_money_text("change").alias("change_text"),
        percent_text("pct_change").alias("pct_text"),
        badge.alias("badge"),
        state.alias("state_label"),
    )
    top = outliers.anomalies(df, by, k=1).select(*by, z_text("z_score").alias("__z"))
    return join_scope(labels, top, by, "left").select(
        *by, "month", "change_text", "pct_text", "badge", "state_label", F.coalesce("__z", F.lit(DASH)).alias("top_anomaly_z")
    )


def recurring_badges(df: DataFrame) -> DataFrame:
    """Per recurring series: money texts, change badge with percent, and status label.

    Figures are rounded once, half away from zero, from exact sums of cents. Signs
    and arrows follow the value before rounding, so a tiny fall shows ``▼ -0.0%``.
    """
    series = recurring.series_figures(df)
    paid, last = cents("total"), cents(F.col("last_amount").cast("decimal(18,2)"))
    change = last * F.col("payments") - paid
    minus = F.when(change < 0, "-").otherwise("")
    size = F.abs(ratio_half_up(change, F.col("payments") * 100)).cast("decimal(38,2)")
    percent = F.abs(ratio_half_up(change * 100, paid, 1)).cast("decimal(38,1)").cast("string")
    arrow = F.when(change > 0, BADGES["up"]).when(change < 0, BADGES["down"]).otherwise("●")
    status = F.element_at(F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv]), F.col("status"))
    return series.select(
        "user_id",
        "recurring_id",
        "merchant",
        format_money(ratio_half_up(paid, F.col("payments") * 100)).alias("avg_text"),
        format_money("last_amount").alias("last_text"),
        F.concat(F.lit("£"), minus, F.format_number(size, 2)).alias("delta_text"),
        F.concat(arrow, F.lit(" "), F.when(change < 0, "-").otherwise("+"), percent, F.lit("%")).alias("change"),
        F.coalesce(status, F.lit("–")).alias("status_label"),
        "last_paid_date",
    )


def recurring_badges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recurring_badges(read_ledger(spark, tables_dir))


def change_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_labels(read_ledger(spark, tables_dir))
