"""Make the raw ledger ready for analysis: one spelling per merchant, gaps filled, repeats removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE, merchant_key, nfc
from ..schema import DELIVERY_COLUMNS, LEDGER_COLUMNS

FILLED = ("mcc", "category", "subcategory")
"""Columns that take the merchant's value where a row has none."""


def merchant_values(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each merchant name as stored: its one spelling, and its usual code and categories.

    The catalogue decides, then the most frequent value in the ledger, ties to
    the smallest. The ledger is counted by distinct values first, so what follows
    grows with the merchants, not with the rows.
    """
    columns = ("merchant_name", *FILLED)
    spelling = nfc(F.btrim("merchant_name", F.lit(WHITE_SPACE)))
    known = catalogue.groupBy(merchant_key("merchant_name").alias("__key")).agg(
        F.min_by(F.struct(spelling.alias("merchant_name"), *FILLED), F.col("merchant_name")).alias("__known")
    )
    counted = df.where("merchant_name IS NOT NULL").groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    counted = counted.withColumns({"__key": merchant_key("merchant_name"), "__spelling": spelling})
    values = [F.struct(F.lit(c).alias("column"), F.col("__spelling" if c == "merchant_name" else c).alias("value")) for c in columns]
    usual = (
        counted.select("__key", "__n", F.explode(F.array(*values)).alias("__v"))
        .where("__v.value IS NOT NULL")
        .groupBy("__key", F.col("__v.column").alias("__column"), F.col("__v.value").alias("__value"))
        .agg(F.sum("__n").alias("__n"))
        .groupBy("__key")
        .agg(
            *(
                F.min_by("__value", F.when(F.col("__column") == c, F.struct(-F.col("__n"), F.col("__value")))).alias(f"__usual_{c}")
                for c in columns
            )
        )
    )
    names = counted.select("merchant_name", "__key").distinct()
    chosen = [F.coalesce(F.col(f"__known.{c}"), F.col(f"__usual_{c}")).alias(f"__new_{c}") for c in columns]
    return names.join(usual, "__key").join(known, "__key", "left").select("merchant_name", *chosen)


def clean_ledger(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The ledger with one spelling per merchant, missing codes and categories filled, and repeats removed.

    Rows equal in all ledger columns after that are one row, with the delivery
    columns of the copy loaded first. Rows that share only their id all stay.
    Cleaning a clean ledger changes nothing.
    """
    new = {c: F.coalesce(F.col(c), F.col(f"__new_{c}")) for c in FILLED} | {"merchant_name": F.col("__new_merchant_name")}
    filled = df.join(merchant_values(df, catalogue), "merchant_name", "left").withColumns(new)
    first = F.min(F.struct("loaded_at", "batch_id")).alias("__first")
    rows = filled.groupBy(*LEDGER_COLUMNS).agg(first)
    return rows.select(*LEDGER_COLUMNS, *(F.col(f"__first.{c}").alias(c) for c in DELIVERY_COLUMNS))


_KEY = "nfc_normalize(trim(merchant_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"


def _usual(column: str) -> str:
    return f"""(
  SELECT k, {column} AS v FROM l WHERE {column} IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, {column}) = 1)"""


CLEAN_LEDGER_SQL = f"""
WITH l AS (SELECT *, {_KEY} AS s, lower({_KEY}) AS k FROM txn_ledger),
c AS (
  SELECT *, {_KEY} AS s, lower({_KEY}) AS k FROM merchant_catalogue
  QUALIFY row_number() OVER (PARTITION BY lower({_KEY}) ORDER BY merchant_name) = 1),
f AS (
  SELECT l.* EXCLUDE (s, k) REPLACE (
    coalesce(c.s, us.v) AS merchant_name, coalesce(l.mcc, c.mcc, um.v) AS mcc,
    coalesce(l.category, c.category, uc.v) AS category, coalesce(l.subcategory, c.subcategory, ub.v) AS subcategory)
  FROM l LEFT JOIN c ON c.k = l.k LEFT JOIN {_usual("s")} us ON us.k = l.k LEFT JOIN {_usual("mcc")} um ON um.k = l.k
    LEFT JOIN {_usual("category")} uc ON uc.k = l.k LEFT JOIN {_usual("subcategory")} ub ON ub.k = l.k)
SELECT {", ".join(LEDGER_COLUMNS)}, batch_id, loaded_at FROM f
QUALIFY row_number() OVER (PARTITION BY {", ".join(LEDGER_COLUMNS)} ORDER BY loaded_at, batch_id) = 1
"""
