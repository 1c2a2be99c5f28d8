"""Month-in-review narrative per account: snapshot, prompt, highlights, summary.

The snapshot and the rule-based highlights are pure DataFrame expressions. The
model-written summary runs a caller-supplied text generator with
``mapInPandas`` over the distinct prompts only, then joins the replies back and
falls back to the highlights where there is no reply.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import dates
from ..functions.money import format_money, round_half_up, share
from ..operators import breakdowns, comparisons, kpis
from ..operators._scope import ACCOUNT, join_scope
from ..session import job_dir
from ..sources.sinks import read_if_exists, store_table
from ..sources.tables import read_ledger

PROMPT_INTRO = (
    "Write a short, friendly month-in-review for a bank customer from the figures below. "
    "Mention spending against income, the biggest category and merchant, and the change "
    "from the previous month. Use two or three sentences and no lists. Figures (JSON): "
)
"""Instruction text that precedes the snapshot in a review prompt."""


def top_category(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Per scope, the named category with the most spend in the anchor's month, else over all time.

    ``top_category_pct`` is its share of all spend of that period. Scopes whose
    debits never name a category have no row with a category.
    """
    spent = df.where(F.col("amount") < 0).groupBy(*by, dates.month_start("posted_date").alias("month"), "category")
    anchor = df.groupBy(*by).agg(dates.month_start(F.max("posted_date")).alias("anchor_month"))
    months = join_scope(spent.agg(F.sum(-F.col("amount")).alias("spend")), anchor, by)
    latest = F.when(F.col("month") == F.col("anchor_month"), F.col("spend"))
    totals = months.groupBy(*by, "category").agg(F.sum(latest).alias("latest"), F.sum("spend").alias("ever"))

    def leader(period: str) -> Column:
        named = F.col("category").isNotNull() & (F.col(period) > 0)
        return F.min(F.when(named, F.struct((-F.col(period)).alias("order"), "category"))).alias(f"{period}_leader")

    periods = ("latest", "ever")
    best = totals.groupBy(*by).agg(*[leader(p) for p in periods], *[F.sum(p).alias(f"{p}_total") for p in periods])
    pct = [share(-F.col(f"{p}_leader.order"), f"{p}_total") * 100.0 for p in periods]
    return best.select(
        *by,
        F.coalesce("latest_leader.category", "ever_leader.category").alias("top_category"),
        F.coalesce(*pct).alias("top_category_pct"),
    )


def kpi_snapshot(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """The compact per-scope figures a month-in-review text is built from.

    Totals span the whole input while the label names the anchor's month; the
    top category is taken in the anchor's month (all time when no debit there names one);
    the month change compares the last two months that have rows.
    """
    return _snapshot(df, by).drop("saving")


def _snapshot(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The snapshot with ``saving``, the fall in spend on the month before: 0 in a flat month."""
    summary = kpis.summary_kpis(df, by)
    anchor = df.groupBy(*by).agg(dates.month_label(F.max("posted_date")).alias("period_label"))
    cat = top_category(df, by)
    head = breakdowns.headline_leaders(df, by).select(*by, "top_merchant")
    mom = comparisons.month_over_month_observed(df, by).select(
        *by, F.col("direction").alias("mom_direction"), F.col("pct").alias("mom_pct"), "saving"
    )
    out = join_scope(anchor, summary, by)
    for part in (cat, head, mom):
        out = join_scope(out, part, by, "left")
    return out.select(
        *by,
        "period_label",
        F.col("total_spend").alias("spend"),
        F.col("total_income").alias("income"),
        "top_category",
        "top_category_pct",
        "top_merchant",
        "recurring_share_pct",
        "mom_direction",
        "mom_pct",
        "saving",
    )


def snapshot_json(snapshot: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """The snapshot of each scope as one JSON object (nulls kept)."""
    fields = [c for c in snapshot.columns if c not in by]
    body = F.struct(*[F.col(c).cast("double").alias(c) if c in ("spend", "income") else F.col(c) for c in fields])
    return snapshot.select(*by, F.to_json(body, {"ignoreNullFields": "false"}).alias("snapshot_json"))


def review_prompts(df: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """A month-in-review prompt per scope: fixed instructions plus the snapshot JSON.

    The prompt carries only aggregate figures, never transaction rows.
    """
    return _prompts(_snapshot(df, by), by)


def _prompts(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    snap = snapshot_json(facts.drop("saving"), by)
    return snap.select(*by, F.concat(F.lit(PROMPT_INTRO), F.col("snapshot_json")).alias("prompt"))


def highlights_text(df: DataFrame, by: Sequence[str] = ACCOUNT, symbol: str = "£") -> DataFrame:
    """A rule-based highlights paragraph per scope.

    Row count and date range, totals, then (when known) the change against the
    previous observed month, the top category and merchant, and finally the share
    of debit rows that are recurring payments. Clauses without data are skipped.
    """
    return _highlights(kpis.ledger_bounds(df, by), _snapshot(df, by), by, symbol)


def _highlights(bounds: DataFrame, facts: DataFrame, by: Sequence[str], symbol: str = "£") -> DataFrame:
    j = join_scope(bounds, facts, by)
    moved = F.concat(F.format_number(round_half_up("mom_pct", 1), 1), F.lit("% on the month before."))
    change = (
        F.when(F.col("mom_direction") == "up", F.concat(F.lit("↑ Spend rose "), moved))
        .when(F.col("mom_direction") == "down", F.concat(F.lit("↓ Spend fell "), moved))
        .when(F.col("saving") == 0, F.lit("→ Spend matched the month before."))
    )
    text = F.concat_ws(
        " ",
        F.concat(
            F.lit("Highlights — "),
            F.col("rows").cast("string"),
            F.lit(" transactions from "),
            dates.iso_label("first_date"),
            F.lit(" to "),
            dates.iso_label("anchor"),
            F.lit("."),
        ),
        F.concat(
            F.lit("Spend "),
            format_money("spend", symbol),
            F.lit(", income "),
            format_money("income", symbol),
            F.lit(", net "),
            format_money(F.col("income") - F.col("spend"), symbol),
            F.lit("."),
        ),
        change,
        F.when(
            F.col("top_category").isNotNull(),
            F.concat(
                F.lit("Top category: "),
                F.col("top_category"),
                F.lit(" ("),
                F.format_number(round_half_up("top_category_pct", 1), 1),
                F.lit("% of spend)."),
            ),
        ),
        F.when(F.col("top_merchant").isNotNull(), F.concat(F.lit("Top merchant: "), F.col("top_merchant"), F.lit("."))),
        F.concat(
            F.lit("Recurring payments are "),
            F.format_number(F.col("recurring_share_pct"), 2),
            F.lit("% of debit transactions."),
        ),
    )
    return j.select(*by, text.alias("highlights"))


TextGenerator = Callable[[str], str]
"""A model client: prompt text in, reply text out (raise on failure)."""

REPLY_SCHEMA = "prompt string, reply string, reason string"


def _ask(generate: TextGenerator) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def answer(prompt: str) -> tuple[str | None, str | None]:
        try:
            reply = (generate(prompt) or "").strip()
        except Exception as exc:  # whatever a client raises, the account gets its highlights
            return None, f"LLM call failed: {type(exc).__name__}: {exc}"
        return (reply, None) if reply else (None, "Empty LLM response")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = pd.DataFrame([answer(p) for p in pdf["prompt"]], columns=["reply", "reason"], dtype="object")
            yield pd.concat([pdf["prompt"].reset_index(drop=True), answers], axis=1)

    return run


def answer_prompts(prompts: DataFrame, generate: TextGenerator, replies_dir: str) -> DataFrame:
    """The reply to every distinct prompt, from the store at ``replies_dir`` or else from ``generate``.

    Each call adds one folder of new replies to the store, complete or not at
    all, and reads it back: using the result again asks nothing again, and a
    later call asks only for prompts without a reply, failed ones included.
    A task lost before its replies are written asks its own prompts again.

    Returns ``prompt``, ``reply``, ``reason`` (why there is no reply) and
    ``is_reused`` (the store had the reply before this call).
    """
    spark = prompts.sparkSession
    store = read_if_exists(spark, replies_dir, schema=T.StructType.fromDDL(f"{REPLY_SCHEMA}, run string"))
    wanted = prompts.select("prompt").distinct()
    known = None
    if store is not None:
        # One reply per prompt, also where two calls at the same time asked for it.
        replies = store.where("reply IS NOT NULL").groupBy("prompt").agg(F.min_by("reply", "run").alias("reply"))
        known = wanted.join(replies, "prompt").withColumn("reason", F.lit(None).cast("string"))
        known = store_table(known.withColumn("is_reused", F.lit(True)), "known_replies")
        wanted = wanted.join(known, "prompt", "left_anti")
    path = f"{replies_dir}/run={uuid.uuid4().hex}"
    wanted.mapInPandas(_ask(generate), REPLY_SCHEMA).write.parquet(path)
    fresh = spark.read.schema(REPLY_SCHEMA).parquet(path).withColumn("is_reused", F.lit(False))
    return fresh if known is None else known.unionByName(fresh)


def narrate(
    df: DataFrame,
    generate: TextGenerator | None = None,
    *,
    model: str | None = None,
    by: Sequence[str] = ACCOUNT,
    replies_dir: str | None = None,
) -> DataFrame:
    """A short written summary per scope, from a model when one is given.

    The snapshot is computed once, for prompts and highlights alike. Distinct
    prompts go through ``generate`` as in :func:`answer_prompts`, with a store of
    this call's own unless ``replies_dir`` names one. Without a generator, after
    a failed call or for an empty reply, the summary is :func:`highlights_text`.
    ``source`` says which it is (``ai`` or ``fallback``), ``reason`` why there
    is no ``reply``; ``model`` is the name given.
    """
    facts = store_table(_snapshot(df, by), "snapshot")
    texts = join_scope(_prompts(facts, by), _highlights(kpis.ledger_bounds(df, by), facts, by), by)
    if generate is None:
        none = F.lit(None).cast("string")
        answered = texts.withColumns({"reply": none, "reason": F.lit("no model configured")})
    else:
        replies = answer_prompts(texts, generate, replies_dir or job_dir(df.sparkSession, "replies"))
        answered = texts.join(replies, "prompt")
    return answered.select(
        *by,
        F.coalesce("reply", "highlights").alias("summary"),
        F.when(F.col("reply").isNotNull(), "ai").otherwise("fallback").alias("source"),
        "reason",
        F.lit(model).cast("string").alias("model"),
        "reply",
    )


def refresh_summaries(df: DataFrame, generate: TextGenerator, replies_dir: str, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Each scope's written summary after a delivery, asking only for prompts never answered before.

    Scopes whose snapshot did not change have the prompt of the last refresh, so
    their summary comes from the store. Returns ``summary`` (null without a
    reply) and ``is_reused``.
    """
    prompts = store_table(review_prompts(df, by), "prompts")
    replies = answer_prompts(prompts, generate, replies_dir)
    return prompts.join(replies, "prompt").select(*by, F.col("reply").alias("summary"), "is_reused")


def kpi_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_snapshot(read_ledger(spark, tables_dir))


def review_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_prompts(read_ledger(spark, tables_dir))


def highlights_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highlights_text(read_ledger(spark, tables_dir))


def narrate_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries with no model configured: every account gets its highlights text."""
    return narrate(read_ledger(spark, tables_dir))


KPI_SNAPSHOT_SQL = """
WITH anc AS (SELECT user_id, max(posted_date) AS anchor, date_trunc('month', max(posted_date))::DATE AS am
             FROM txn_ledger GROUP BY 1),
s AS (
  SELECT user_id, coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS spend,
         coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS income,
         count(*) FILTER (WHERE amount < 0) AS debits,
         count(*) FILTER (WHERE amount < 0 AND recurring_id IS NOT NULL) AS rec
  FROM txn_ledger GROUP BY 1),
flag AS (
  SELECT anc.user_id, anc.am, EXISTS (SELECT 1 FROM txn_ledger t WHERE t.user_id = anc.user_id AND t.amount < 0 AND t.category IS NOT NULL
         AND date_trunc('month', t.posted_date)::DATE = anc.am) AS cur FROM anc),
d AS (
  SELECT t.user_id, t.category, -t.amount AS sz FROM txn_ledger t JOIN flag f USING (user_id)
  WHERE t.amount < 0 AND (NOT f.cur OR date_trunc('month', t.posted_date)::DATE = f.am)),
ca AS (SELECT user_id, category, sum(sz) AS amount, sum(sum(sz)) OVER (PARTITION BY user_id) AS whole
       FROM d GROUP BY 1, 2),
tc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, category) AS rk
       FROM ca WHERE category IS NOT NULL) WHERE rk = 1),
mm AS (
  SELECT t.user_id, t.merchant_name, sum(-t.amount) AS amount FROM txn_ledger t JOIN anc USING (user_id)
  WHERE t.amount < 0 AND date_trunc('month', t.posted_date)::DATE = anc.am GROUP BY 1, 2),
tm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, merchant_name) AS rk
       FROM mm) WHERE rk = 1),
m AS (
  SELECT user_id, date_trunc('month', posted_date)::DATE AS month,
         coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS spend FROM txn_ledger GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month DESC) AS rn FROM m),
mo AS (
  SELECT c.user_id,
         CASE WHEN p.spend > 0 AND c.spend > p.spend THEN 'up' WHEN p.spend > 0 AND c.spend < p.spend THEN 'down' END
           AS mom_direction,
         CASE WHEN p.spend > 0 AND c.spend <> p.spend THEN abs(c.spend - p.spend)::DOUBLE / p.spend::DOUBLE * 100 END
           AS mom_pct
  FROM r c JOIN r p ON c.user_id = p.user_id AND c.rn = 1 AND p.rn = 2)
SELECT anc.user_id, strftime(anc.anchor, '%B %Y') AS period_label, s.spend, s.income,
       tc.category AS top_category, tc.amount::DOUBLE / tc.whole::DOUBLE * 100 AS top_category_pct,
       tm.merchant_name AS top_merchant,
       CASE WHEN s.debits = 0 THEN 0.0 ELSE ((20000 * s.rec + s.debits) // (2 * s.debits)) / 100.0 END
         AS recurring_share_pct,
       mo.mom_direction, mo.mom_pct
FROM anc JOIN s USING (user_id) LEFT JOIN tc USING (user_id) LEFT JOIN tm USING (user_id) LEFT JOIN mo USING (user_id)
"""
