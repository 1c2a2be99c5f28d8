"""Money expressions: debit/credit splits, exact rounding, ratios and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import MONEY_SUM
from ._util import col_of

CURRENCY_SYMBOLS = {"GBP": "£", "USD": "$", "EUR": "€"}
"""Display symbols of the three currency labels; any other code shows as itself."""


def is_debit(amount="amount") -> Column:
    return col_of(amount) < 0


def is_credit(amount="amount") -> Column:
    return col_of(amount) > 0


def debit_size(amount="amount") -> Column:
    """|amount| for a debit, else null (so sums and counts skip non-debits)."""
    a = col_of(amount)
    return F.when(a < 0, -a)


def credit_amount(amount="amount") -> Column:
    a = col_of(amount)
    return F.when(a > 0, a)


def money_total(c) -> Column:
    """Sum of a money column, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY_SUM)


def spend_total(amount="amount") -> Column:
    """Aggregate: sum of |amount| over debits, 0 when none."""
    return money_total(debit_size(amount))


def income_total(amount="amount") -> Column:
    """Aggregate: sum of credit amounts, 0 when none."""
    return money_total(credit_amount(amount))


def cents(money) -> Column:
    """Exact integer number of hundredths in a 2-dp decimal."""
    return (col_of(money) * 100).cast("long")


def _half_up_units(num: Column, den: Column, factor: int) -> Column:
    """floor(|num| * factor / |den| + 1/2) in exact integer arithmetic, signed."""
    a = F.abs(num).cast("long") * (2 * factor) + F.abs(den).cast("long")
    b = F.abs(den).cast("long") * 2
    # a - (a mod b) is an exact multiple of b, so the decimal quotient is exact.
    units = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return sign * units


def ratio_half_up(numerator, denominator, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals.

    Both inputs are integers (counts or cents). The rounding is exact integer
    arithmetic; the result is a double. Null when the denominator is 0 or null.
    """
    n = col_of(numerator).cast("long")
    d = col_of(denominator).cast("long")
    factor = 10**scale
    return F.when(d == 0, F.lit(None)).otherwise(_half_up_units(n, d, factor) / F.lit(float(factor)))


def money_ratio_half_up(money_num, int_den, scale: int = 2) -> Column:
    """A 2-dp money amount divided by an integer, rounded half up, as a double."""
    if scale < 2:
        raise ValueError("scale must be at least 2")
    n = cents(money_num)
    d = col_of(int_den).cast("long") * 100
    factor = 10**scale
    return F.when(d == 0, F.lit(None)).otherwise(_half_up_units(n, d, factor) / F.lit(float(factor)))


def round_half_up(x, scale: int = 2) -> Column:
    """Round a double half away from zero, as decimal text would round it.

    The value goes through its shortest decimal text form, so 1.005 rounds to 1.01.
    """
    c = col_of(x)
    as_dec = c.cast("string").cast("decimal(38,18)")
    return F.round(as_dec, scale).cast("double")


def share(part, whole) -> Column:
    """part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(col_of(part).cast("double"), col_of(whole).cast("double"))


def safe_ratio(part, whole) -> Column:
    """part / whole as a double; 0 when whole is 0 or null."""
    return F.coalesce(share(part, whole), F.lit(0.0))


def currency_symbol(code) -> Column:
    """£, $ or € for GBP, USD, EUR; any other code shows as itself."""
    c = col_of(code)
    symbols = F.create_map(*[F.lit(x) for kv in CURRENCY_SYMBOLS.items() for x in kv])
    return F.coalesce(F.element_at(symbols, c), c)


def format_money(value, symbol: str | Column = "£") -> Column:
    """Symbol, then the signed number with thousands commas and two decimals.

    Rounds half up; the minus sign sits after the symbol (``£-1,234.50``).
    """
    v = col_of(value).cast("decimal(38,2)")
    sym = symbol if isinstance(symbol, Column) else F.lit(symbol)
    body = F.format_number(F.abs(v), 2)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sym, sign, body)
