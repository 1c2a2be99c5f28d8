"""Compare export lines with the ledger: which are there, which were altered, which are missing.

Lines and ledger rows of one transaction are never paired. Each is taken apart
into *cells* (transaction, column, value), and a line's cell is looked up among
the distinct cells of the ledger, by a digest of 16 bytes that covers all three.
One more cell stands for the whole row. So a
transaction id that many rows share costs as many look-ups as it has different
values, and they spread over the cluster by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import LEDGER_COLUMNS, LEDGER_TYPES
from ..sources.staging import clean_text

WHOLE_ROW = -1


def _cells(df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """One row per ledger column of each row, and one for all columns together, by number and digest.

    ``ids`` but for the first are on the whole row's cell only.
    """

    def digest(column: Column, value: Column) -> Column:
        text = F.concat_ws(",", column.cast("string"), F.length("txn_id").cast("string"), "txn_id", value)
        return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)

    values = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in LEDGER_COLUMNS]
    texts = df.select(*dict.fromkeys([*ids, "txn_id"]), F.array(*values).alias("values"))
    row = F.concat_ws(",", F.transform("values", lambda v: F.sha2(v, 256)))
    whole = F.struct(F.lit(WHOLE_ROW).alias("column"), digest(F.lit(WHOLE_ROW), row).alias("cell"))
    single = F.transform("values", lambda v, i: F.struct(i.alias("column"), digest(i, v).alias("cell")))
    cells = texts.select(*ids, F.inline(F.concat(F.array(whole), single)))
    return cells.withColumns({c: F.when(F.col("column") == WHOLE_ROW, F.col(c)) for c in ids[1:]})


def reconcile_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tell for every export line whether the ledger holds it.

    ``lines`` has a ``line_id`` without repeats, ``source_file`` and the typed
    ledger columns; ``txn_id`` is never null. The ledger's texts are trimmed as
    the lines' are. Returns ``line_id``, ``source_file``, ``txn_id``, ``status``
    (``present`` if a ledger row equals the line in all ledger columns,
    ``altered`` if there are only others with its transaction id, else
    ``missing``) and, for altered lines, ``altered_columns``: the columns whose
    value no ledger row of that transaction has, separated by commas; empty if
    each value occurs on some row.
    """
    texts = [c for c in LEDGER_COLUMNS if isinstance(LEDGER_TYPES[c], T.StringType)]
    trimmed = ledger.select(*LEDGER_COLUMNS).withColumns({c: clean_text(c) for c in texts})
    rows = trimmed.join(lines.select("txn_id").distinct(), "txn_id", "left_semi")
    held = _cells(rows).select("cell").distinct().withColumn("held", F.lit(True))
    ids = ["line_id", "source_file", "txn_id"]
    looked_up = _cells(lines, ids).join(held, "cell", "left").withColumn("held", F.coalesce("held", F.lit(False)))
    unknown = F.array_sort(F.collect_list(F.when(~F.col("held") & (F.col("column") != WHOLE_ROW), F.col("column"))))
    found = looked_up.groupBy("line_id").agg(
        *[F.max(c).alias(c) for c in ids[1:]],
        F.bool_or(F.col("held") & (F.col("column") == WHOLE_ROW)).alias("whole"),
        F.bool_or(F.col("held")).alias("known"),
        unknown.alias("unknown"),
    )
    names = F.array(*[F.lit(c) for c in LEDGER_COLUMNS])
    status = F.when(F.col("whole"), "present").when(F.col("known"), "altered").otherwise("missing")
    altered = F.concat_ws(",", F.transform("unknown", lambda i: names[i]))
    return found.withColumn("status", status).select(
        *ids, "status", F.when(F.col("status") == "altered", altered).alias("altered_columns")
    )
