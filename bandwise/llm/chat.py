r"""Formatting conversations as training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are context
and only its text is trainable.  A turn is written as ``<|role|>``, a line feed, its
text and ``</s>``.  Where a role or text holds such a mark itself, a backslash after
the mark's first character disarms it; reading takes that backslash out again, so any
text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK_TAIL = r"(?=\\*(?:\||>|/s>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<|]){_MARK_TAIL}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<|])\\{_MARK_TAIL}", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples (conv_id, example, text, loss_start, loss_chars, complete).

    The trainable part starts ``loss_start`` characters into ``text``.  Turns are
    ordered by number; ties, in any case repeated rows, by role and text.  Null roles
    and texts are empty, a null conv_id is a conversation of its own.  Turns after the
    last assistant turn are in one more example without a trainable part, so that the
    example marked ``complete`` holds the whole conversation."""
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n")))
    texts = F.transform("turns", lambda t: escape(t["text"]))
    replies = F.expr("""filter(sequence(0, size(turns)), i ->
        get(turns, i).role = 'assistant' OR i = size(turns) AND element_at(turns, -1).role != 'assistant')""")
    context = F.expr("array_join(slice(transform(heads, (h, i) -> concat(h, texts[i], '</s>')), 1, at), '')")
    return (whole.select("conv_id", F.size("turns").alias("n"), heads.alias("heads"), texts.alias("texts"),
                         F.posexplode(replies).alias("example", "at"))
            .select("conv_id", "example", F.concat(context, F.coalesce(F.get("heads", "at"), empty)).alias("before"),
                    F.coalesce(F.get("texts", "at"), empty).alias("reply"), (F.col("at") < F.col("n")).alias("answers"),
                    (F.col("at") >= F.col("n") - 1).alias("complete"))
            .select("conv_id", "example",
                    F.concat("before", "reply", F.when(F.col("answers"), "</s>").otherwise("")).alias("text"),
                    F.length("before").alias("loss_start"), F.length("reply").alias("loss_chars"), "complete"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(text, "</s>"), lambda p: p != "")
    pattern = r"(?s)^<\|(.*?)\|>\n(.*)$"
    return F.transform(pieces, lambda p: F.struct(unescape(F.regexp_extract(p, pattern, 1)).alias("role"),
                                                  unescape(F.regexp_extract(p, pattern, 2)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when read back: the turns, the trainable
    text in order, and the size of all examples together."""
    loss = unescape(F.expr("substring(text, loss_start + 1, loss_chars)"))
    said = F.array_join(F.transform(read_turns(F.col("whole")),
                                    lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.sort_array("losses"), lambda x: x["loss"]), "")
    return (examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("complete"), F.col("text"))).alias("whole"),
        F.collect_list(F.struct("example", loss.alias("loss"))).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"))
        .select("conv_id", F.size(read_turns(F.col("whole"))).cast("long").alias("n_turns"),
                F.sha2(said, 256).alias("turns_sha256"), F.length(trained).cast("long").alias("loss_chars"),
                F.sha2(trained, 256).alias("loss_sha256"), F.col("formatted_chars").cast("long")))
