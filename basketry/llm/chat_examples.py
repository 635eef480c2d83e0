"""Training examples from conversations: one for every assistant turn.

Each example holds the conversation up to and including one assistant turn, and
only that reply is trained on.  Turns are written as ::

    <|im_start|>role
    text<|im_end|>

and whatever looks like a control string inside a text gets a backslash behind
its ``<``, so that texts can neither open nor close a turn and come back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables

START, END = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break inside a role, whose own line ends with the first break.
BREAK = "<|im_break|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on: no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One example for each assistant turn, with all turns before it as context.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by turn, null first, then by role and text.  Null roles and
    texts count as empty, and repeated rows are turns of their own.  Returns
    conv_id, example (numbered from 0), text, loss_start and loss_end (the
    characters of ``text`` that are trained on) and whole (the example holds the
    whole conversation).  A conversation that does not end with the assistant
    has a last example with nothing to train on, its offsets null, so the
    examples hold every turn.
    """
    blank = F.lit("")
    role = F.replace(escape(F.coalesce("role", blank)), F.lit("\n"), F.lit(BREAK))
    body = escape(F.coalesce("text", blank))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turn = F.struct(
        "turn", "role", "text",
        F.concat(head, body, F.lit(END)).alias("written"),
        F.when(F.col("role") == ASSISTANT, F.struct(F.char_length(head).alias("head"), F.char_length(body).alias("body"))).alias("reply"),
    )
    talks = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    talks = talks.select("conv_id", F.col("turns.written").alias("written"), F.col("turns.reply").alias("replies"))
    count = F.size("written")
    ends = F.filter(F.sequence(F.lit(1), count), lambda n: F.get("replies", n - 1).isNotNull() | (n == count))
    examples = talks.select("conv_id", "written", "replies", F.posexplode(ends).alias("example", "end"))
    text = F.array_join(F.slice("written", 1, F.col("end")), "")
    reply = F.get("replies", F.col("end") - 1)
    examples = examples.select("conv_id", "example", text.alias("text"), reply.alias("reply"), (F.col("end") == count).alias("whole"))
    loss_end = F.when(F.col("reply").isNotNull(), F.char_length("text") - len(END))
    return examples.select("conv_id", "example", "text", (loss_end - F.col("reply.body")).alias("loss_start"), loss_end.alias("loss_end"), "whole")


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of (role, text)."""
    role = lambda t: F.replace(F.substring_index(t, "\n", 1), F.lit(BREAK), F.lit("\n"))
    body = lambda t: F.substr(t, F.instr(t, "\n") + 1)
    written = F.slice(F.split(text, r"<\|im_end\|>\n"), 1, F.size(F.split(text, r"<\|im_end\|>\n")) - 1)
    bare = F.transform(written, lambda t: F.substr(t, F.lit(len(START) + 1)))
    return F.transform(bare, lambda t: F.struct(unescape(role(t)).alias("role"), unescape(body(t)).alias("text")))


def example_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Returns conv_id, n_turns, turns_sha256 (over role and text of all turns, each
    followed by a line break), loss_chars and loss_sha256 (over all text that is
    trained on, in order) and formatted_chars (of all examples together).
    """
    examples = prefix_examples(conversations)
    trained = F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    turns = F.when(F.col("whole"), read_turns(F.col("text")))
    read = examples.select(
        "conv_id", "example", F.char_length("text").alias("chars"), F.coalesce(unescape(trained), F.lit("")).alias("trained"), turns.alias("turns")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read.select("*", F.size("turns").cast("long").alias("n"), F.sha2(F.array_join(lines, ""), 256).alias("digest"))
    loss = F.array_join(F.array_sort(F.collect_list(F.struct("example", "trained")))["trained"], "")
    whole = read.groupBy("conv_id").agg(
        F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"), loss.alias("loss"), F.sum("chars").cast("long").alias("formatted_chars")
    )
    return whole.select(
        "conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def chat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the training examples of every conversation in the corpus."""
    return example_digests(tables.read(spark, folder, "conversations"))
