"""Chat conversations as training examples with one trainable reply each.

Every assistant turn becomes an example: all turns before it are context, and
only its own text lies under the loss mask.  A turn is written as

    [INST]role[/INST]text</s>

and the control strings are escaped inside roles and texts with a backslash
after their first character (a backslash itself is doubled), which
:func:`unescape` undoes.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import stored

OPEN, SAID, CLOSE = "[INST]", "[/INST]", "</s>"
CONTROL = (OPEN, SAID, CLOSE, "<s>")
TRAINED_ROLE = "assistant"


def _escaped(control: str) -> str:
    return control[0] + "\\" + control[1:]


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in CONTROL:
        text = F.replace(text, F.lit(c), F.lit(_escaped(c)))
    return text


def unescape(text: Column) -> Column:
    # a doubled backslash never stands alone between a control string's first character and the rest
    for c in CONTROL:
        text = F.replace(text, F.lit(_escaped(c)), F.lit(c))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def training_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_end`` for rows ``conv_id, turn, role, text``.

    Examples of a conversation are numbered in the order of their replies; the
    loss runs over the characters from ``loss_start`` up to ``loss_end``.  Turns
    after the last reply, or a conversation without one, give a last example
    with an empty mask, so that no turn is lost.  Null roles and texts are empty
    and never trained on; rows with equal turns follow in the order of role and
    text, null turns first.  One conversation is held in one task: an example
    repeats its context, so no conversation can be larger than a task's memory.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    convs = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(SAID))
    written = convs.select(
        "conv_id",
        F.transform("turns", head).alias("heads"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts"),
        F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("trained"),
    )
    last = F.size("trained")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("trained", i) | (i == last))
    each = written.select("conv_id", "heads", "texts", "trained", F.posexplode(ends).alias("example", "end"))
    whole = F.zip_with(F.col("heads"), F.col("texts"), lambda h, t: F.concat(h, t, F.lit(CLOSE)))
    context = F.concat(F.array_join(F.slice(whole, F.lit(1), F.col("end") - 1), ""), F.element_at("heads", F.col("end")))
    reply = F.element_at("texts", F.col("end"))
    start = F.length("context").cast("long")
    return each.select(
        "conv_id", "example", context.alias("context"), reply.alias("reply"), F.element_at("trained", F.col("end")).alias("trains")
    ).select(
        "conv_id", "example", F.concat("context", "reply", F.lit(CLOSE)).alias("text"),
        start.alias("loss_start"), F.when(F.col("trains"), start + F.length("reply")).otherwise(start).alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """``array<struct<role, text>>`` of the turns written in an example."""
    turns = F.filter(F.split(text, CLOSE, -1), lambda t: t != "")
    role_end = lambda t: F.instr(t, SAID)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring(t, F.lit(len(OPEN) + 1), role_end(t) - len(OPEN) - 1)).alias("role"),
        unescape(F.substring(t, role_end(t) + len(SAID), F.length(t))).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples hold of each conversation, read back from their texts and masks."""
    masked = unescape(F.substring("text", F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int")))
    convs = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", masked.alias("said")))), lambda x: x["said"]), "").alias("said"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    ).withColumn("turns", read_turns(F.col("longest")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return convs.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"), "formatted_chars",
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, write the examples to the shared folder, and digest what is read back."""
    return conversation_digests(stored(training_examples(turns)))
