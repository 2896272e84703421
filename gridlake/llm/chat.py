"""Chat formatting: one training example for every assistant turn.

A conversation becomes one example per assistant turn: all earlier turns are context,
and only that turn's reply is trainable.  A turn is written as
``<turn>role<text>words</turn>``.  Where a role or text contains one of these three
marks, a backslash is put behind its ``<``; reading back takes it away, so any text
survives the round trip and none can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.text import plain

TURN, TEXT, END = "<turn>", "<text>", "</turn>"


def escape(text: Column) -> Column:
    """``text`` with a backslash put into every turn mark."""
    return F.regexp_replace(text, r"<(\\*(?:/?turn|text)>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*(?:/?turn|text)>)", "<$1")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (from 0), n_turns (turns in the example), text (the whole
    formatted example), and loss_start and loss_end: the trainable reply's place in
    ``text`` in code points, end exclusive.  Turns after a conversation's last reply
    come as one more example with an empty loss span, so that no turn is lost.

    Turns go by ``turn``, equal ones by role and text; repeated rows are kept.  Null
    roles and texts count as empty, rows without conv_id form one conversation, and an
    empty table gives an empty result.  Other columns are ignored.  An example holds its
    whole context by definition, so a task's memory follows the longest conversation.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", plain(F.col("role")).alias("role"), plain(F.col("text")).alias("text")).alias("turn"))
    conversations = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    formatted = conversations.select(
        "conv_id",
        F.transform("turns", lambda t: t.role == "assistant").alias("replies"),
        F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT))).alias("heads"),
        F.transform("turns", lambda t: escape(t.text)).alias("bodies"),
        F.transform("turns", lambda t: F.concat(
            F.lit(TURN), escape(t.role), F.lit(TEXT), escape(t.text), F.lit(END))).alias("written"))
    size = F.size("replies")
    last_turns = F.filter(F.sequence(F.lit(1), size),
                          lambda n: F.get("replies", n - 1) | (n == size))
    examples = formatted.select("*", F.posexplode(last_turns).alias("example", "n_turns"))
    before = F.concat(F.array_join(F.slice("written", F.lit(1), F.col("n_turns") - 1), ""),
                      F.get("heads", F.col("n_turns") - 1))
    body = F.get("bodies", F.col("n_turns") - 1)
    trainable = F.get("replies", F.col("n_turns") - 1)
    return examples.select(
        "conv_id", F.col("example").cast("long").alias("example"),
        F.col("n_turns").cast("long").alias("n_turns"),
        F.concat(before, body, F.lit(END)).alias("text"),
        F.length(before).cast("long").alias("loss_start"),
        (F.length(before) + F.when(trainable, F.length(body)).otherwise(0)).cast("long").alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted example as an array of (role, text), unescaped."""
    pattern = F.lit(r"(?s)<turn>(.*?)<text>(.*?)</turn>")
    return F.zip_with(F.regexp_extract_all(text, pattern, F.lit(1)),
                      F.regexp_extract_all(text, pattern, F.lit(2)),
                      lambda role, words: F.struct(unescape(role).alias("role"),
                                                   unescape(words).alias("text")))


def trained_text(example: DataFrame) -> Column:
    """The text under an example's loss span, unescaped."""
    return unescape(F.substring(example.text, example.loss_start.cast("int") + 1,
                                (example.loss_end - example.loss_start).cast("int")))


def digest_conversations(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples.

    The longest example holds every turn; each loss span holds one reply.
    """
    read = examples.select("*", trained_text(examples).alias("reply"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("text"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))),
                                 lambda x: x.reply), "").alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = whole.select("*", F.explode(F.array(read_turns(F.col("text")))).alias("turns"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars")
