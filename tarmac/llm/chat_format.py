"""Format conversations as training examples that each teach one reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply counts for the loss. A conversation's text is written
once, and its examples are prefixes of it.

Texts may hold the strings that mark turns here or in other chat formats. They
get a backslash behind their first character, one more than they have, so no text
can pass for a mark, and taking one away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# What tokenizers of common chat formats take for control tokens: <|name|>, <s>, </s>,
# [INST], [/INST], <<SYS>>, <</SYS>>; first character, backslashes, the rest.
OPENS, REST = r"([<\[])", r"(\||/?s>|/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, OPENS + r"(\\*)" + REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, OPENS + r"\\(\\*)" + REST, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``text`` and ``replies``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``replies`` holds the
    ``start`` (from 0) and ``length`` in characters of every assistant text in
    ``text``, in order. Turns stand by number, null first, those of the same number by
    role and text; repeated rows are turns of their own. A null role or text is an
    empty one, and turns without a ``conv_id`` are one conversation.

    The last example of a conversation holds all of it, so a conversation must fit one row.
    """
    role, said = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    head = F.concat(F.lit(TURN), escaped(role), F.lit(SAYS))
    pieces = turns.select(
        "conv_id",
        "turn",
        F.concat(head, escaped(said), F.lit(END)).alias("piece"),
        F.when(role == "assistant", F.length(head)).alias("skip"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("turn", "piece").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.withColumn("start", F.sum(F.length("piece").cast("long")).over(so_far) - F.length("piece"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "piece", "skip"))).alias("parts"))
    reply = lambda part: F.struct(
        (part.start + part.skip).cast("int").alias("start"),
        (F.length(part.piece) - part.skip - len(END)).alias("length"),
    )
    replies = F.transform(F.filter("parts", lambda part: part.skip.isNotNull()), reply)
    return whole.select("conv_id", F.array_join("parts.piece", "").alias("text"), replies.alias("replies"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """Every reply of ``format_conversations`` as an example of its own.

    ``context`` is the formatted text before the reply, ``target`` the reply, the only
    part that is trained on; both are still escaped. ``example`` counts from 0 in each
    conversation. Other columns stay. Conversations without a reply have one row,
    with nulls, so that nothing is lost. Written out, the contexts of a conversation
    grow with the square of its turns: select what is needed.
    """
    columns = [name for name in conversations.columns if name not in ("text", "replies")]
    return conversations.select(*columns, "text", F.posexplode_outer("replies").alias("example", "reply")).select(
        *columns,
        "example",
        F.substring("text", F.lit(1), F.col("reply.start")).alias("context"),
        F.substring("text", F.col("reply.start") + 1, F.col("reply.length")).alias("target"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        role, said = (F.split_part(piece, F.lit(SAYS), F.lit(n)) for n in (1, 2))
        return F.struct(unescaped(role).alias("role"), unescaped(F.split_part(said, F.lit(END), F.lit(1))).alias("text"))

    pieces = F.split(text, TURN.replace("|", "[|]"))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Fingerprints of each conversation, read back from its training examples.

    ``n_turns`` and ``turns_sha256`` (of role, line break, text, line break for every
    turn) tell whether the formatted text still says what the turns said;
    ``loss_chars`` and ``loss_sha256`` whether just the replies are trained on, each
    once. ``formatted_chars`` is the length of the formatted conversation.
    """
    said = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("text")))
    conversations = read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "text",
        "replies",
    )
    examples = training_examples(conversations)
    digests = examples.groupBy("conv_id", "n_turns", "turns_sha256", "formatted_chars").agg(
        F.sort_array(F.collect_list(F.struct("example", unescaped(F.coalesce("target", F.lit(""))).alias("target")))).alias("targets")
    )
    loss = F.array_join("targets.target", "")
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
