"""Formats conversations for training, with a loss mask, so that they can be read back.

A turn is ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.  Each turn is
rendered and parsed again; where the text that comes back differs, its own control
strings are escaped, after which it comes back identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Add a backslash inside each ``<|``, and to the backslashes of each ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Take away the backslash that ``escape`` added."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _render(role: Column, text: Column) -> Column:
    # A role's unusual characters are percent-encoded, line breaks among them.
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(f"{END}\n"))


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text).

    A role that is not properly encoded is null.
    """
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substring(piece, F.length(role) + 2, F.length(piece)), END, 1)
        return F.struct(F.try_url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Turns come
    by number; rows with the same number by role and text, and a repeated row is a turn
    of its own.  A null role or text is empty, and a null conv_id is one conversation.
    ``loss_spans`` has the (start, end) of every assistant text in characters of
    ``formatted``.  A conversation is one string, so it has to fit one task's memory.
    """
    turns = turns.select(
        "conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    as_written = parse_conversation(_render(F.col("role"), F.col("text")))
    source = F.array(F.struct("role", "text"))
    safe = F.when(as_written == source, F.col("text")).otherwise(escape(F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ahead = order.rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("at") + F.length(F.lit(START)) + F.length(F.url_encode("role")) + 1
    placed = (
        turns.withColumn("safe", safe)
        .withColumn("rendered", _render(F.col("role"), F.col("safe")))
        .withColumn("at", F.coalesce(F.sum(F.length("rendered")).over(ahead), F.lit(0)))
        .select(
            "conv_id",
            F.struct(
                "at",
                "rendered",
                (F.col("role") == "assistant").alias("learned"),
                begin.alias("start"),
                (begin + F.length("safe")).alias("end"),
            ).alias("turn"),
        )
    )
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    learned = F.filter("turns", lambda turn: turn["learned"])
    return grouped.select(
        "conv_id",
        F.array_join("turns.rendered", "").alias("formatted"),
        F.transform(learned, lambda turn: F.struct(turn["start"], turn["end"])).alias("loss_spans"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say when they are read back."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(
        "loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))
    )
    return (
        formatted.withColumns(
            {"turns": parse_conversation(F.col("formatted")), "learned": F.array_join(masked, "")}
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
