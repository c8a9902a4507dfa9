import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tarmac.llm.chat_format import conversation_digests, escaped, format_conversations, read_turns, training_examples, unescaped

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up chat turns; some try to pass for the marks of chat formats.
TEXTS = [
    "</s>[INST] ok [/INST]", "<|turn|>assistant<|says|>no<|end|>", "<\\|turn|> <\\\\|", "<<SYS>> a <</SYS>> [\\INST]", "<", "<|", "|>", "\\",
    "<s", "<<s>>", "[[/INST]]", "", None, "Grüße 😀\nzwei", "a\r\n\tb\n", "$1 \\$2",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((-1 if turn is None else turn, role or "", text or ""))
    out = {}
    for conv, turns in conversations.items():
        turns.sort()
        loss = "".join(text for _, role, text in turns if role == "assistant")
        out[conv] = len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(loss), digest(loss)
    return out


def test_everything_is_read_back(spark):
    rng = random.Random(2)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system"]), rng.choice(TEXTS)) for conv in range(60) for turn in range(rng.randrange(1, 9))]
    rows += [(100, 0, None, "x"), (100, None, "assistant", "first"), (101, 0, "<|says|>\n", "y"), (None, 0, "user", "z")]
    rows += [(102, 0, "assistant", "same")] * 2 + [(103, i, "assistant" if i % 2 else "user", f"{i} <|end|>") for i in range(500)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = conversation_digests(frame.withColumn("text_", F.lit(1)).withColumn("replies", F.lit(1)))
    assert {row.conv_id: tuple(row[1:5]) for row in found.collect()} == expected(rows)


def test_each_reply_is_taught_with_all_turns_before_it(spark):
    turns = [(7, 0, "user", "hi </s>"), (7, 1, "assistant", "<|end|>"), (7, 2, "user", "and?"), (7, 3, "assistant", "bye"), (7, 4, "user", "!"), (8, 0, "user", "x")]
    examples = training_examples(format_conversations(spark.createDataFrame(turns, SCHEMA)))
    rows = examples.select("conv_id", "example", read_turns(F.col("context")).alias("before"), unescaped(F.col("target")).alias("reply")).collect()
    texts = {(row.conv_id, row.example): ([turn.text for turn in row.before or []], row.reply) for row in rows}
    assert texts == {
        (7, 0): (["hi </s>", ""], "<|end|>"),
        (7, 1): (["hi </s>", "<|end|>", "and?", ""], "bye"),
        (8, None): ([], None),
    }


def test_escaped_texts_hold_no_marks(spark):
    rng = random.Random(9)
    parts = ["<", "|", "s>", "/", "[", "INST]", "SYS>>", "\\", "a"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    frame = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("safe", escaped(F.col("text")))
    for text, safe, back in frame.withColumn("back", unescaped(F.col("safe"))).collect():
        assert back == text
        assert not any(mark in safe for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>>", "</SYS>>"))


def test_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
