"""Structured Streaming jobs over a landing folder of ledger delivery files.

The bank drops one folder per delivery batch (``batch_id=<yyyymmdd>/``) into a
landing folder. Spark's file source picks up new files in arrival order and
every job keeps its progress in a checkpoint folder, so a stopped job resumes
after its last committed micro-batch. Lines may arrive up to months after
posting; nothing is dropped as late (there is no watermark cut-off), because the
results are keyed by posting day or month and all of them stay correct.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import dates
from ..operators._scope import arrival_chunks, ledger_chunks, ordered_running
from ..schema import BALANCE_COLUMNS, DELIVERED_SCHEMA, DELIVERY_COLUMNS, LEDGER_COLUMNS, MONEY, MONEY_SUM, ledger_order
from ..sources.sinks import read_if_exists, store_table, unsorted_writes

DEFAULT_FILES_PER_TRIGGER = 64
"""Delivery files taken per micro-batch (one file per batch in a daily feed)."""


def read_feed(spark: SparkSession, landing_dir: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """The landing folder as a stream of delivered ledger lines, oldest file first."""
    stream = (
        spark.readStream.schema(DELIVERED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )
    return stream.select(*LEDGER_COLUMNS, *DELIVERY_COLUMNS)


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def load_ledger(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Append every delivered line to the ledger table exactly once.

    The file sink commits each micro-batch atomically in its log; on restart the
    checkpoint replays the one uncommitted batch, and readers of the table see
    only committed files. The table is partitioned by posting month; large
    deliveries are not sorted for that, so they need not fit in memory.
    """
    stream = read_feed(spark, landing_dir, **kw).withColumn("month", dates.month_start("posted_date"))
    writer = stream.writeStream.format("parquet").option("path", table_dir).partitionBy("month").outputMode("append")
    with unsorted_writes(spark):
        _run(writer, checkpoint_dir)
    return spark.read.parquet(table_dir).select(*LEDGER_COLUMNS, *DELIVERY_COLUMNS)


def _committed(spark: SparkSession, path: str) -> dict[int, str]:
    """Epoch number -> folder of its committed attempt under ``path``.

    Commits are rows of the small ``<path>/_commits`` table, appended after an
    attempt's files are complete; one row per epoch is read to the driver.
    """
    log = read_if_exists(spark, f"{path}/_commits")
    if log is None:
        return {}
    firsts = log.groupBy("epoch").agg(F.min("attempt").alias("attempt")).collect()
    return {int(r.epoch): f"{path}/epoch={r.epoch}/attempt={r.attempt}" for r in firsts}


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write one micro-batch's output for ``epoch`` as a new attempt, never replacing files.

    The attempt folder is written first and its commit recorded after. A replayed
    epoch writes another attempt with the same content; readers take one committed
    attempt of each epoch and ignore unfinished ones, so each batch counts once.
    """
    spark = df.sparkSession
    attempt = f"a{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/epoch={epoch}/attempt={attempt}")
    commit = spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string")
    commit.coalesce(1).write.mode("append").parquet(f"{path}/_commits")


def _read_epochs(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame | None:
    """All committed epochs (one attempt each) as one DataFrame with an ``epoch`` column."""
    paths = [p for e, p in sorted(_committed(spark, path).items()) if upto is None or e <= upto]
    if not paths:
        return None
    return spark.read.option("basePath", path).parquet(*paths).drop("attempt")


def daily_spend(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Per account and posting day: spend and debit count, updated as lines arrive.

    A streaming aggregation keeps the running totals in the state store; each
    micro-batch emits the keys it changed, written to an epoch folder of a change
    log. The current table is the latest change per key.
    """
    debits = read_feed(spark, landing_dir, **kw).where(F.col("amount") < 0)
    agg = debits.groupBy("user_id", "posted_date").agg(
        F.sum(-F.col("amount")).cast(MONEY_SUM).alias("spend"), F.count(F.lit(1)).alias("debits")
    )
    _run(
        agg.writeStream.outputMode("update").foreachBatch(lambda b, e: _write_epoch(b, table_dir, e)),
        checkpoint_dir,
    )
    return latest_changes(spark, table_dir, ["user_id", "posted_date"], ["spend", "debits"])


def latest_changes(spark: SparkSession, table_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest value of every key in an epoch change log."""
    log = _read_epochs(spark, table_dir)
    if log is None:
        raise ValueError(f"no committed output under {table_dir}")
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def monthly_balance_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Merge each delivery batch into a stored per-account monthly balance table.

    Every micro-batch is aggregated by (account, month) and added to the previous
    snapshot, giving the snapshot of that epoch, committed in the epoch's
    commit table. A replayed epoch recomputes from the snapshot before it (or finds
    its own snapshot committed), so each batch is applied exactly once.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        add = batch.groupBy("user_id", dates.month_start("posted_date").alias("month")).agg(
            F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("income"),
            F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("spend"),
        )
        prev = _latest_snapshot(batch.sparkSession, table_dir, before=epoch)
        merged = add if prev is None else prev.select("user_id", "month", "income", "spend").unionByName(add)
        state = merged.groupBy("user_id", "month").agg(
            F.sum("income").cast(MONEY_SUM).alias("income"), F.sum("spend").cast(MONEY_SUM).alias("spend")
        )
        _write_epoch(state.withColumn("net", (F.col("income") - F.col("spend")).cast(MONEY_SUM)), table_dir, epoch)

    stream = read_feed(spark, landing_dir, **kw).select("user_id", "posted_date", "amount")
    _run(stream.writeStream.foreachBatch(merge), checkpoint_dir)
    snap = _latest_snapshot(spark, table_dir)
    if snap is None:
        schema = "user_id string, month date, income decimal(28,2), spend decimal(28,2), net decimal(28,2)"
        return spark.createDataFrame([], schema)
    return snap.select("user_id", "month", "income", "spend", "net")


def _latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest committed snapshot, or the newest one before epoch ``before``."""
    epochs = {e: p for e, p in _committed(spark, table_dir).items() if before is None or e < before}
    if not epochs:
        return None
    return spark.read.parquet(epochs[max(epochs)])


def running_balance(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    opening: str = "2500.00",
    **kw,
) -> DataFrame:
    """Balance after every ledger row, revised as late lines land between earlier ones.

    Each micro-batch lands its lines in ``<table>/landed`` (one epoch folder per
    micro-batch) and recomputes, for the accounts it touched, every row from the
    earliest posting day it brought: rows before that day keep their place, so
    their count and sum are the offset of the revised tail. Revised rows go to
    ``<table>/revisions/epoch=N``; the current balance of a position is its
    newest revision. Only columns that can change a balance or its place are landed.
    """
    landed_dir = f"{table_dir}/landed"
    rev_dir = f"{table_dir}/revisions"

    def revise(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        _write_epoch(batch.select(*BALANCE_COLUMNS), landed_dir, epoch)
        landed = _read_epochs(s, landed_dir, upto=epoch).select("epoch", *BALANCE_COLUMNS)
        # Tables of one row per account are stored before they are joined: Spark then knows
        # their size and need not shuffle the rows for them.
        start = landed.where(F.col("epoch") == epoch).groupBy("user_id").agg(F.min("posted_date").alias("__from"))
        landed = landed.drop("epoch")
        rows = landed.join(store_table(start, "revised_accounts"), "user_id")
        before = rows.where(F.col("posted_date") < F.col("__from")).groupBy("user_id").agg(
            F.count(F.lit(1)).alias("__n0"), F.sum("amount").alias("__s0")
        )
        tail = rows.where(F.col("posted_date") >= F.col("__from")).drop("__from")
        scanned = ordered_running(
            tail, by=["user_id"], chunks=ledger_chunks(), order=ledger_order(present=tail.columns), value=F.col("amount")
        )
        revised = scanned.join(store_table(before, "kept_balances"), "user_id", "left").select(
            "user_id",
            (F.coalesce("__n0", F.lit(0)) + F.col("position")).cast("long").alias("position"),
            "txn_id",
            "posted_date",
            "amount",
            (F.lit(opening).cast(MONEY) + F.coalesce("__s0", F.lit(0)) + F.col("running_total"))
            .cast(MONEY_SUM)
            .alias("running_balance"),
        )
        _write_epoch(revised, rev_dir, epoch)

    stream = read_feed(spark, landing_dir, **kw)
    _run(stream.writeStream.foreachBatch(revise), checkpoint_dir)
    log = _read_epochs(spark, rev_dir)
    if log is None:
        raise ValueError(f"no committed output under {rev_dir}")
    return newest_tails(log).select("user_id", "position", "txn_id", "posted_date", "amount", "running_balance")


def newest_tails(log: DataFrame) -> DataFrame:
    """The newest row of every account and position, where each epoch revises an account from one position to its end.

    A row is out of date once a later epoch began at or before its position. One
    small row per account and epoch tells, so the log itself is not grouped; these
    rows are stored first, for Spark to know how few they are.
    """
    starts = log.groupBy("user_id", "epoch").agg(F.min("position").alias("__start"))
    later = Window.partitionBy("user_id").orderBy("epoch").rowsBetween(1, Window.unboundedFollowing)
    ends = starts.select("user_id", "epoch", F.min("__start").over(later).alias("__end"))
    current = F.col("__end").isNull() | (F.col("position") < F.col("__end"))
    return log.join(store_table(ends, "revision_ends"), ["user_id", "epoch"]).where(current).drop("__end")


def merchant_alerts(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, threshold: float = 2.5, **kw
) -> DataFrame:
    """Flag each arriving debit that is unusual against its earlier-arrived peers.

    A debit's z-score uses every debit of the same account and merchant loaded at
    or before it, itself included. The history of a pair is kept as additive exact
    sums of the amounts in cents (count, sum, sum of squares) in a per-epoch
    snapshot under ``<table>/stats``. Each micro-batch puts the previous snapshot
    before its debits, as one entry per pair without a loading time, and takes
    running sums in load order with the chunked ordered scan (by load minute, so a
    busy pair is spread over many tasks). Debits loaded at the same instant are each
    other's history. Alerts go to ``<table>/alerts``, then the next snapshot is
    written. All amounts equal exactly
    when n * sum of squares = sum squared, which leaves the score undefined. A
    replayed epoch recomputes from the snapshot before it, so alerts are written
    once. Lines must arrive in load order, as delivery batches do.
    """
    stats_dir = f"{table_dir}/stats"
    alerts_dir = f"{table_dir}/alerts"
    keys = ["user_id", "merchant_name"]
    big = T.DecimalType(38, 0)

    def score(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        cents = (-F.col("amount") * 100).cast("long")
        x = F.col("cents").cast(big)
        debits = batch.where(F.col("amount") < 0).select(*keys, "txn_id", "loaded_at", cents.alias("cents"))
        debits = debits.select("*", F.lit(1).cast("long").alias("n"), x.alias("s1"), (x * x).cast(big).alias("s2"))
        prev = _latest_snapshot(s, stats_dir, before=epoch)
        history = debits if prev is None else debits.unionByName(prev, allowMissingColumns=True)
        running = ordered_running(
            history,
            by=keys,
            chunks=arrival_chunks(),
            order=[F.col("loaded_at").asc_nulls_first()],
            totals={"n": F.col("n"), "s1": F.col("s1"), "s2": F.col("s2")},
            peers=True,
        ).where("cents is not null")
        n, s1, s2 = F.col("n"), F.col("s1").cast(big), F.col("s2").cast(big)
        # z = (n*x - S1) / (n * sd), sd^2 = (n*S2 - S1^2) / (n*(n-1)); numerators exact.
        spread = (n.cast(big) * s2 - s1 * s1).cast(big)
        sd = F.sqrt(spread.cast("double") / (n.cast("double") * (n - 1).cast("double")))
        z = F.when((n >= 2) & (spread != 0), (n.cast(big) * x - s1).cast("double") / (n.cast("double") * sd))
        hits = running.select(*keys, "txn_id", "loaded_at", "cents", z.alias("z_score")).where(F.abs("z_score") >= threshold)
        _write_epoch(hits, alerts_dir, epoch)
        nxt = history.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum("s1").cast(big).alias("s1"), F.sum("s2").cast(big).alias("s2")
        )
        _write_epoch(nxt, stats_dir, epoch)

    stream = read_feed(spark, landing_dir, **kw).select(*keys, "txn_id", "loaded_at", "amount")
    _run(stream.writeStream.foreachBatch(score), checkpoint_dir)
    schema = "user_id string, merchant_name string, txn_id string, loaded_at timestamp_ntz, cents long, z_score double"
    stored = _read_epochs(spark, alerts_dir) or spark.createDataFrame([], schema)
    return stored.select(
        "user_id", "txn_id", "merchant_name", "loaded_at", (F.col("cents") / 100).cast(MONEY).alias("abs_amount"), "z_score"
    )
