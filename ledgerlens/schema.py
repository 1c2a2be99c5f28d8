"""Ledger data model: column lists, Spark schemas and the canonical ledger order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
"""Type of a single amount or balance."""

MONEY_SUM = T.DecimalType(28, 2)
"""Type of a sum of amounts (Spark widens a decimal(18,2) sum to this)."""

LEDGER_COLUMNS = [
    "txn_id",
    "posted_date",
    "value_date",
    "merchant_name",
    "mcc",
    "category",
    "subcategory",
    "amount",
    "currency",
    "balance_after",
    "channel",
    "location_city",
    "location_country",
    "card_last4",
    "user_id",
    "recurring_id",
    "notes",
]
"""The 17 columns of a ledger line, in file order."""

DELIVERY_COLUMNS = ["batch_id", "loaded_at"]
"""Columns a delivered ledger line carries in addition to the 17 ledger columns."""

LEDGER_TYPES = {
    "txn_id": T.StringType(),
    "posted_date": T.DateType(),
    "value_date": T.DateType(),
    "merchant_name": T.StringType(),
    "mcc": T.StringType(),
    "category": T.StringType(),
    "subcategory": T.StringType(),
    "amount": MONEY,
    "currency": T.StringType(),
    "balance_after": MONEY,
    "channel": T.StringType(),
    "location_city": T.StringType(),
    "location_country": T.StringType(),
    "card_last4": T.StringType(),
    "user_id": T.StringType(),
    "recurring_id": T.StringType(),
    "notes": T.StringType(),
    "batch_id": T.LongType(),
    "loaded_at": T.TimestampNTZType(),
}

LEDGER_SCHEMA = T.StructType([T.StructField(c, LEDGER_TYPES[c], True) for c in LEDGER_COLUMNS])
DELIVERED_SCHEMA = T.StructType(
    [T.StructField(c, LEDGER_TYPES[c], True) for c in LEDGER_COLUMNS + DELIVERY_COLUMNS]
)

STAGING_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType(), True), T.StructField("source_file", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in LEDGER_COLUMNS]
)
"""Raw export lines: every ledger field still text."""

ACCOUNT_COLUMNS = [
    "user_id",
    "holder_name",
    "opened_on",
    "closed_on",
    "opening_balance",
    "base_currency",
    "segment",
    "cards",
]

CATALOGUE_COLUMNS = [
    "merchant_name",
    "mcc",
    "category",
    "subcategory",
    "channel",
    "city",
    "country",
    "min_amount",
    "max_amount",
    "flow",
    "recurring",
    "currency_options",
]

DEFAULT_OPENING_BALANCE = "2500.00"
"""Opening balance used when an account has none on record."""


ORDER_KEYS = ["posted_date", "txn_id", "batch_id", "balance_after"]
"""The ledger order within an account: posting day, id, batch, reported balance."""

TIE_BREAK_COLUMNS = [c for c in LEDGER_COLUMNS if c not in ORDER_KEYS] + ["loaded_at"]
"""Columns that settle ties of the ledger order, so every engine numbers rows alike.

Rows equal in the four order keys are interchangeable copies; ordering them by
their remaining columns makes positions repeatable without changing any total.
"""

BALANCE_COLUMNS = ["user_id", *ORDER_KEYS, *TIE_BREAK_COLUMNS[: TIE_BREAK_COLUMNS.index("amount") + 1]]
"""What running balances need: rows that tie up to the amount have the same balances in any order."""

LEDGER_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in ORDER_KEYS + TIE_BREAK_COLUMNS)
"""The ledger order as SQL ``ORDER BY`` text."""

LEDGER_ORDER_DESC_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in ORDER_KEYS + TIE_BREAK_COLUMNS)


def ledger_order(*, descending: bool = False, present: list[str] | None = None) -> list[Column]:
    """Sort keys of the ledger order within an account (nulls sort first).

    ``present`` limits the keys to the columns a DataFrame has: a ledger from records
    or a CSV file has no delivery columns.
    """
    cols = [c for c in ORDER_KEYS + TIE_BREAK_COLUMNS if present is None or c in present]
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def ledger_order_key(present: list[str] | None = None) -> Column:
    """A struct whose natural ordering is the ledger order (nulls sort first)."""
    cols = [c for c in ORDER_KEYS + TIE_BREAK_COLUMNS if present is None or c in present]
    return F.struct(*[F.col(c) for c in cols])


def conform_ledger(df, *, keep_delivery: bool = True):
    """Cast a ledger-like DataFrame to the ledger schema and fix the column order.

    Missing delivery columns are kept out; extra columns are dropped.
    """
    cols = LEDGER_COLUMNS + (DELIVERY_COLUMNS if keep_delivery else [])
    present = set(df.columns)
    return df.select(
        [
            (F.col(c) if c in present else F.lit(None)).cast(LEDGER_TYPES[c]).alias(c)
            for c in cols
            if c in present or c not in DELIVERY_COLUMNS
        ]
    )
