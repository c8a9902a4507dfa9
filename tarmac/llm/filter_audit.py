"""What each text filter really removes, whatever order the filters run in.

A filter late in a chain looks harmless, as those before it took its documents
already. Here every document gets a mask of all the filters that it fails. The
masks are counted, and from the few counts follows what every filter removes in
every order, what only it removes, and how many good or toxic documents go.

Repeated texts are the costly filter, as it must compare whole texts. A counting
Bloom sketch goes first: a text whose slots were hit once is unique, and only
the others are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.frames import added, saved, table
from tarmac.llm.words import SPACED, find_words, mixed, slices, text_buffer, with_columns

SLOTS_A_TEXT = 16
MOST_SLOTS = 1 << 30  # 128 MB of bits; with more texts than this suits, more of them are compared in full
BITMAP = 1 << 15  # bits of one bitmap of Spark's bitmap functions
# Characters, words between white space, distinct words, capitals A-Z, and characters of #$%&*|.
MEASURES = "n_chars long, n_words long, n_distinct long, n_capitals long, n_symbols long"
IS_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))


def _slots(texts: int) -> int:
    """The sketch's slots: a power of two that grows with the texts."""
    return min(MOST_SLOTS, max(BITMAP, 1 << (SLOTS_A_TEXT * texts - 1).bit_length()))


def shared_slots(hashes: DataFrame, slots: int) -> np.ndarray:
    """The bits of the slots that were hit more than once.

    Each value of ``hash`` hits two slots. Spark adds the hits up within each
    partition before it merges them, so a text with very many copies is no burden.
    """
    two = F.array(F.col("hash"), F.shiftrightunsigned("hash", 32)).alias("both")
    hits = hashes.select(F.explode(two).alias("slot")).select(F.col("slot").bitwiseAND(slots - 1).alias("slot"))
    crowded = hits.groupBy("slot").count().where("count > 1")
    one_up = F.col("slot") + 1  # Spark's bitmaps number their bits from 1
    bitmaps = crowded.groupBy(F.bitmap_bucket_number(one_up).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(one_up)).alias("bits")
    )
    bits = np.zeros((slots // BITMAP, BITMAP // 8), np.uint8)
    for number, bitmap in bitmaps.toLocalIterator():
        bits[number - 1] = np.frombuffer(bitmap, np.uint8)
    return bits.reshape(-1)


def may_repeat(hashes: np.ndarray, bits: np.ndarray, slots: int) -> np.ndarray:
    """Whether texts with these hashes may occur more than once."""
    found = np.ones(len(hashes), bool)
    for half in (hashes, hashes >> 32):
        slot = half & (slots - 1)
        found &= (bits[slot >> 3] >> (slot & 7) & 1).astype(bool)
    return found


def later_copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hashes`` with a column ``copy``: whether a smaller id has the same text.

    ``texts`` has ``id``, ``text`` and ``hash``, ``hashes`` the same rows with
    anything but the text. Texts that the sketch does not clear are grouped in
    full, and each group keeps its smallest id alone, so copies never meet in one task.
    """
    slots = _slots(hashes.count())
    bits = hashes.sparkSession.sparkContext.broadcast(shared_slots(hashes, slots))

    def unsure(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(may_repeat(batch.column("hash").to_numpy(), bits.value, slots))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, unsure(batch)], [*batch.schema.names, "unsure"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(unsure(batch))

    suspects = texts.mapInArrow(pick, texts.schema)
    firsts = suspects.groupBy("text").agg(F.min("id").alias("id"), F.first("hash").alias("hash"))
    firsts = firsts.select("id", "hash", F.lit(True).alias("first")).distinct()
    marked = hashes.mapInArrow(mark, added(hashes, "unsure boolean"))
    copy = F.col("unsure") & F.col("first").isNull() & F.col("id").isNotNull()
    return marked.join(firsts, ["id", "hash"], "left").withColumn("copy", copy).drop("unsure", "first")


def measured(texts: pa.Array) -> dict[str, np.ndarray]:
    """What conditions on texts can ask for, as named in ``MEASURES``."""
    data, bounds = text_buffer(texts)
    words = find_words(texts, SPACED)
    count = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[bounds])
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    _, once = np.unique(mixed(words.hashes + mixed(text.astype(np.uint64))), return_index=True)
    return {
        "n_chars": count(data & 0xC0 != 0x80),
        "n_words": np.diff(words.first),
        "n_distinct": np.bincount(text[once], minlength=len(texts)),
        "n_capitals": count((data >= 65) & (data <= 90)),
        "n_symbols": count(IS_SYMBOL[data]),
    }


def audit(documents: DataFrame, labels: DataFrame, fails: dict[str, str], copies: str, part: str = "lang") -> DataFrame:
    """Counts for each part, order of the filters and step.

    ``fails`` names each filter by a letter and says in SQL, by the text's ``MEASURES``,
    when a document fails it; ``copies`` is the letter of one more filter, which
    documents fail whose text a smaller ``doc_id`` has too. ``labels`` tells good
    (``quality`` 1) and ``toxic`` (1) documents.

    Returns ``part`` (null: empty), ``filter_order``, ``step`` from 1, and counts
    of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but gone before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` of those removed, and ``shapley``, the
    filter's removals in all orders together. Steps that remove nothing have rows
    too; without documents there are none.

    A null text is an empty one. Repeated rows each count; with the same id and text
    none of them is the later copy. A document with a null id is never one either,
    and has no labels. A document labelled more than once is good or toxic if any label says so.
    """
    letters = "".join(sorted([*fails, copies]))
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = documents.select(F.col("doc_id").alias("id"), F.coalesce(part, F.lit("")).alias("part"), text)
    texts = texts.withColumn("hash", F.xxhash64("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield with_columns(batch.drop_columns(["text"]), **{name: pa.array(x) for name, x in measured(batch.column("text")).items()})

    failed = sum((F.expr(check).cast("int") * bit[letter] for letter, check in fails.items()), F.lit(0))
    masks = texts.mapInArrow(measure, added(texts.drop("text"), MEASURES)).select("id", "part", "hash", failed.alias("mask"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    masks = later_copies(texts.drop("part"), saved(masks)).join(known, "id", "left")
    masks = masks.withColumn("mask", F.col("mask") + F.col("copy").cast("int") * bit[copies])
    counts = masks.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")
    )

    # Each order's steps: the filters before a step, and its own.
    steps = [
        (order, i + 1, sum(bit[letter] for letter in order[:i]), bit[letter])
        for order in map("".join, permutations(letters))
        for i, letter in enumerate(order)
    ]
    fields = "filter_order", "step", "before", "own"
    every_step = F.from_json(
        F.lit(json.dumps([dict(zip(fields, step)) for step in steps])),
        "array<struct<filter_order:string,step:int,before:int,own:int>>",
    )
    mask = F.col("mask")
    gone, failing = mask.bitwiseAND(F.col("before")) != 0, mask.bitwiseAND(F.col("own")) != 0
    total = lambda when, n="n": F.sum(F.when(when, F.col(n)).otherwise(0))
    return (
        counts.select("*", F.inline(every_step))
        .groupBy("part", "filter_order", "step")
        .agg(
            total(~gone & ~failing).alias("kept"),
            total(~gone & failing).alias("removed"),
            total(gone & failing).alias("redundant"),
            total(mask == F.col("own")).alias("unique_fails"),
            total(~gone & failing, "n_good").alias("good_lost"),
            total(~gone & failing, "n_toxic").alias("toxic_lost"),
            # Of the filters that a document fails, each comes first in as many orders.
            F.sum(F.when(failing, F.col("n") * (factorial(len(letters)) / F.bit_count("mask")).cast("long")).otherwise(0)).alias("shapley"),
        )
    )


# A text fails A with under 100 words, B with under 80 % distinct words, C with
# over 10 % capitals, D with any symbol.
CHECKS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters on all ``documents`` in all 120 orders, by language: the four
    ``CHECKS``, and E for texts that a smaller id has too."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    return audit(documents, labels, CHECKS, copies="E")
