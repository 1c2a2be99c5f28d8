"""Text expressions: merchant-name normalisation and series keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col_of

WHITE_SPACE = " \t\n\r\x0b\x0c"
"""Characters trimmed from both ends of a merchant name."""

NFC_CLASS = "com.ibm.icu.text.Normalizer"
"""ICU, which Spark ships for its collations, provides the NFC composition."""


def nfc(c) -> Column:
    """Unicode NFC normal form (composed accents), evaluated in the JVM.

    Spark SQL has no normaliser of its own, so this calls ICU's static
    ``Normalizer.compose(text, false)`` through ``reflect``. Pure-ASCII text, the
    common case, is already in NFC and is returned as is.
    """
    x = col_of(c)
    composed = F.reflect(F.lit(NFC_CLASS), F.lit("compose"), x, F.lit(False))
    return F.when(x.isNull() | x.rlike("^[\\x00-\\x7F]*$"), x).otherwise(composed)


def merchant_key(c) -> Column:
    """Matching key of a merchant name: trimmed, NFC-normalised, lower case."""
    return F.lower(nfc(F.btrim(col_of(c), F.lit(WHITE_SPACE))))


def recurring_key(merchant, user) -> Column:
    """Series key of a scheduled payment.

    ``rec_`` followed by the first 10 lower-case hex digits of the SHA-1 digest of
    the UTF-8 text ``merchant + ':' + user``.
    """
    digest = F.sha1(F.concat(col_of(merchant), F.lit(":"), col_of(user)))
    return F.concat(F.lit("rec_"), F.substring(digest, 1, 10))
