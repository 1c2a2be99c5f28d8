"""Scope keys and skew-safe ordered scans shared by the operators.

A *scope* is the list of columns results are computed per; the default is one
account, ``("user_id",)``. An empty scope pools the whole ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT = ("user_id",)

BUSY_ROWS = 1_000_000
"""A scope with more rows than this is spread over many tasks by ordered scans."""

MOST_BUSY = 10_000
"""Busy scopes that an ordered scan spreads, largest first."""


def scope_window(by: Sequence[str]):
    """Window partitioned by the scope (the whole table when the scope is empty)."""
    return Window.partitionBy(*by) if by else Window.partitionBy()


def join_scope(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-scope values onto rows.

    With an empty scope ``right`` is a single aggregate row, so the join is a
    one-row broadcast.
    """
    if by:
        return left.join(right, list(by), how)
    return left.crossJoin(F.broadcast(right))


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null; keeps one copy of each key."""
    r = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in cols],
        *[c for c in right.columns if c not in cols],
    )
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"__r_{c}" for c in cols])


def ordered_running(
    df: DataFrame,
    *,
    by: Sequence[str],
    chunks: Sequence[tuple[str, Column]],
    order: Sequence[Column],
    value: Column | None = None,
    position_col: str = "position",
    total_col: str = "running_total",
    totals: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
    order_key: Column | None = None,
    busy_rows: int = BUSY_ROWS,
    peers: bool = False,
) -> DataFrame:
    """Row position, running sums and values of the row before, in a total order within each scope.

    An ordinary scope is one window partition. A *busy* scope, one of more than
    ``busy_rows`` rows, would make one task a straggler. Its rows are cut into
    ordered *chunks*: expressions, never null, that are non-decreasing along
    ``order`` (for the ledger order, the posting day and a prefix of the
    transaction id). Each chunk is a window partition of its own and gets what
    the chunks before it add up to. Only busy scopes are aggregated by chunk, so
    the chunk table stays small beside the rows.

    ``totals`` names several running sums at once (name -> value); otherwise
    ``value`` gives one, named ``total_col``. ``previous`` names values taken
    from the row before, null on a scope's first row; it needs ``order_key``, one
    value that sorts as ``order`` does. With ``peers`` a row's sums include the
    rows that tie with it in ``order``; these must share its chunk.
    """
    sums = totals if totals is not None else {total_col: value if value is not None else F.lit(0)}
    vals = {f"__v{i}": c for i, c in enumerate(sums.values())}
    before = {f"__b{i}": c for i, c in enumerate((previous or {}).values())}
    scope_keys = {f"__scope{i}": _scope_key(c) for i, c in enumerate(by)}
    keys = [*scope_keys, *[name for name, _ in chunks]]
    rows = df.withColumns({**scope_keys, **vals, **before})
    if by:
        sizes = rows.groupBy(*scope_keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > busy_rows)
        # At most MOST_BUSY rows; a scope past them has less than that share of all rows, so it fits a task.
        busy = sizes.orderBy(F.col("__n").desc()).limit(MOST_BUSY).select(*scope_keys, F.lit(True).alias("__busy"))
        rows = rows.join(F.broadcast(busy), list(scope_keys), "left")
    else:
        rows = rows.withColumn("__busy", F.lit(True))
    rows = rows.withColumns({name: F.when(F.col("__busy"), c) for name, c in chunks})

    last = [F.max_by(F.struct(*before), order_key).alias("__last")] if before else []
    per_chunk = rows.where("__busy").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(v).alias(f"__t{v}") for v in vals], *last
    )
    w_scope = Window.partitionBy(*scope_keys).orderBy(*[F.col(name).asc() for name, _ in chunks])
    w_before = w_scope.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        *keys,
        F.sum("__n").over(w_before).alias("__n0"),
        *[F.sum(f"__t{v}").over(w_before).alias(f"__o{v}") for v in vals],
        *([F.lag("__last").over(w_scope).alias("__last")] if before else []),
    )
    joined = rows.join(offsets, keys, "left")
    w_rows = Window.partitionBy(*keys).orderBy(*order)
    w_cum = (w_rows.rangeBetween if peers else w_rows.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    new = {position_col: F.coalesce("__n0", F.lit(0)) + F.row_number().over(w_rows)}
    for name, v in zip(sums, vals):
        new[name] = F.coalesce(f"__o{v}", F.lit(0)) + F.coalesce(F.sum(v).over(w_cum), F.lit(0))
    for name, v in zip(previous or {}, before):
        new[name] = F.when(F.row_number().over(w_rows) > 1, F.lag(v).over(w_rows)).otherwise(F.col("__last")[v])
    helpers = [*vals, *before, "__n0", "__busy", *[f"__o{v}" for v in vals], *(["__last"] if before else []), *keys]
    return joined.withColumns(new).drop(*helpers)


def _scope_key(c: str) -> Column:
    """A non-null text that equals for two rows exactly when ``c`` is null-safe equal."""
    col = F.col(c)
    return F.concat(F.when(col.isNull(), F.lit("0")).otherwise(F.lit("1")), F.coalesce(col.cast("string"), F.lit("")))


def ledger_chunks() -> list[tuple[str, Column]]:
    """Chunks of the ledger order: posting day, then the first two characters of the id.

    A character prefix of a text orders the same way as the text, so the chunks are
    non-decreasing in ledger order and spread a busy day over many tasks.
    """
    return [
        ("__c_day", F.coalesce(F.col("posted_date"), F.lit("0001-01-01").cast("date"))),
        ("__c_id", F.coalesce(F.substring(F.col("txn_id"), 1, 2), F.lit(""))),
    ]


def arrival_chunks() -> list[tuple[str, Column]]:
    """Chunks of the arrival order: the minute of loading, as text, so that no clock change reorders it."""
    return [("__c_minute", F.coalesce(F.substring(F.col("loaded_at").cast("string"), 1, 16), F.lit("")))]
