r"""Write conversations as training text that a parser reads back exactly.

A turn is ``<s>[INST] role [/INST] text </s>``. Text that holds such control
strings itself would read back as other turns; it gets a backslash after their
first character. A control string that already has backslashes there gets one
more, so taking one away restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST] ", " </s>"
_BARE = r"</?s>|\[/?INST\]"
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``.

    The grammar is regular: a turn ends at the first :data:`CLOSE`, its role at
    the first :data:`MIDDLE`. A control string is a token wherever it stands, as
    a tokenizer reads it, so it ends the role or text that it interrupts.
    """

    def read(part: Column) -> Column:
        return unescape(F.split(part, _BARE, 2)[0])

    def turn(piece: Column) -> Column:
        split = F.instr(piece, MIDDLE)
        role = F.substring(piece, F.lit(len(OPEN) + 1), split - len(OPEN) - 1)
        text = F.substring(piece, split + len(MIDDLE), F.length(piece))
        return F.struct(read(role).alias("role"), read(text).alias("text"))

    pieces = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def _render(turns: Column, change: object) -> Column:
    written = F.transform(
        turns, lambda t: F.concat(F.lit(OPEN), change(t["role"]), F.lit(MIDDLE), change(t["text"]), F.lit(CLOSE))
    )
    return F.array_join(written, "")


def format_conversations(conversations: DataFrame, *, trained_role: str = "assistant") -> DataFrame:
    """Each conversation's turns as one text, checked by reading it back.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns
    stand by ``turn``, nulls first; equal ones by role, then text. Null roles
    and texts count as empty. A conversation is written plainly and parsed; if
    the turns that come back differ from its own, it is written again with
    conflicting text escaped. If even that differs, the job fails.

    Returns ``conv_id``, ``formatted``, ``escaped`` and ``trained``: for each
    turn whether the loss counts its text, as it does for ``trained_role``.
    A conversation is one value, so it has to fit in one task's memory.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    turns = turns.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    plain = turns.withColumn("plain", _render(F.col("turns"), lambda c: c))
    same = parse(F.col("plain")) == F.col("turns")
    written = plain.withColumn("escaped", ~same).withColumn(
        "formatted", F.when(F.col("escaped"), _render(F.col("turns"), escape)).otherwise(F.col("plain"))
    )
    lost = F.col("escaped") & (parse(F.col("formatted")) != F.col("turns"))
    message = F.concat(F.lit("conversation doesn't read back: "), F.col("conv_id").cast("string"))
    checked = F.when(lost, F.raise_error(message)).otherwise(F.col("formatted"))
    trained = F.transform("turns", lambda t: t["role"] == trained_role)
    return written.select("conv_id", checked.cast("string").alias("formatted"), "escaped", trained.alias("trained"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Size and digest of each formatted conversation's turns and of the text under its loss, as read back."""
    read = formatted.select("conv_id", "formatted", "trained", parse(F.col("formatted")).alias("turns"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t, i: F.get("trained", i)), lambda t: t["text"]), "")
    read = read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), turns.alias("all"), loss.alias("loss"), "formatted")
    return read.select(
        *("conv_id", "n_turns", F.sha2("all", 256).alias("turns_sha256")),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
