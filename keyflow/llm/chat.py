"""Turn conversations into training examples: one for each assistant reply, with all earlier turns as context.

A formatted turn is ``<|turn|>ROLE<|text|>TEXT<|end|>``.  Inside roles and
texts a backslash is doubled and ``<|`` becomes ``<\\|``, so that no text can
imitate a marker and reading back restores it exactly.

Each example holds the whole formatted text up to and including its reply,
and the span of characters that a model is trained on: the reply's text, and
nothing of the context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a marker; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def expand_replies(turns: DataFrame) -> DataFrame:
    """One training example for each assistant turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Returns ``conv_id``, ``example`` (1, 2, ... within the
    conversation), ``formatted``, ``loss_start`` and ``loss_chars`` (the
    trainable span in code points, from 0) and ``last``.

    Turns are ordered by ``turn``, nulls first, and ties by role and text;
    repeated rows are repeated turns.  Null roles and texts are empty, and
    rows without a ``conv_id`` form one conversation.  A conversation that
    doesn't end in an assistant turn gets a last example with all its turns
    and nothing to train on.  A conversation must fit in one row, as its last
    example holds all of it; examples are made one at a time.
    """
    formatted = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END))
    ordered = (turns.groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                   formatted.alias("formatted")))).alias("turns")))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == n))
    examples = ordered.select("conv_id", "turns", F.posexplode(ends).alias("at", "end"))
    reply = F.get("turns", F.col("end") - 1)
    trained = reply["role"] == "assistant"
    length = F.when(trained, F.length(escape(reply["text"]))).otherwise(0)
    text = F.array_join(F.transform(F.slice("turns", 1, F.col("end")), lambda t: t["formatted"]), "")
    return (examples.select("conv_id", (F.col("at") + 1).alias("example"), text.alias("formatted"),
                            length.alias("loss_chars"), (F.col("end") == n).alias("last"))
            .select("conv_id", "example", "formatted",
                    (F.length("formatted") - F.col("loss_chars") - len(END)).alias("loss_start"),
                    "loss_chars", "last"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts in a formatted text, as an array of structs."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(piece, TEXT, -1)).alias("text")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from the formatted texts.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline,
    text, newline for every turn), ``loss_chars`` and ``loss_sha256`` (length
    and digest of all trainable text, in order) and ``formatted_chars``.
    """
    turns = F.when(F.col("last"), read_turns(F.col("formatted")))
    trained = unescape(F.substr(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select(
        "conv_id", "example", turns.alias("turns"), trained.alias("trained"), F.length("formatted").alias("chars"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digested = read.select("conv_id", "example", "trained", "chars", F.size("turns").cast("long").alias("n_turns"),
                           F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"))
    replies = F.array_join(F.transform(F.sort_array("replies"), lambda r: r["trained"]), "")
    return (digested.groupBy("conv_id")
            .agg(F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                 F.collect_list(F.struct("example", "trained")).alias("replies"),
                 F.sum(F.col("chars").cast("long")).alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", replies.alias("trained"), "formatted_chars")
            .select("conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))
