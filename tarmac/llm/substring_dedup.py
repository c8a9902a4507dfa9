"""Remove passages that stand more than once in a corpus.

A passage of at least ``length`` words holds a whole block of about half as many
words, wherever the blocks of its document begin. So only every document's
non-overlapping blocks are indexed. Every rolling window of a block's size is
looked up among them, and each hit is extended to all windows of full length
around it, which count as repeated if the same words start elsewhere too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import ASKED, Questions, among, answered, bucket_count, chunked, found_twice, opened, with_answers
from tarmac.llm.frames import added, table
from tarmac.llm.words import SPACED, Words, find_words, run_hashes, run_starts, spread, text_buffer, texts_without, with_columns

LENGTH = 35
FOUND = "n_words long, n_removed long, kept_text string"


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of rolling windows, and which of them are blocks of the index."""
    hashes = run_hashes(words.hashes, size)
    at = np.flatnonzero(run_starts(words.first, size))
    within = at - words.first[np.searchsorted(words.first, at, "right") - 1]
    return at, hashes[at], within % size == 0


def _anchor_hits(values: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Windows that equal a block and stand at more than one place; a value's last bit marks blocks."""
    keys = values >> np.uint32(1)
    blocks = np.unique(keys[(values & np.uint32(1)) == 1])
    return among(keys, np.intersect1d(blocks, found_twice(keys), assume_unique=True)), 0, 0


def _repeats(values: np.ndarray) -> tuple[np.ndarray, int, int]:
    return among(values, found_twice(values)), 0, 0


def remove_repeats(documents: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if it lies in a window of ``length`` words whose sequence
    also starts anywhere else, in the same document or another; so no copy of a
    repeated passage stays. Words are what stands between white space, unchanged.
    ``kept_text`` is the rest of the text as it was. Null texts have no words and
    stay null. Repeated rows are copies of each other. Columns of the results'
    names are replaced. Windows are compared by 64-bit hashes.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    size = (length + 1) // 2  # any window of `length` words holds a whole block of this size
    documents = documents.drop("n_words", "n_removed", "kept_text")
    chunks = chunked(documents, text)
    buckets = bucket_count(chunks)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch.column("chunk").to_pylist(), batch.column("rows")):
                _, hashes, blocks = _anchors(find_words(opened(rows.as_py()).column(text), SPACED), size)
                yield Questions(hashes, buckets).rows(chunk, hashes.astype("<u4") & np.uint32(0xFFFFFFFE) | blocks)

    hits = answered(chunks.mapInArrow(look_up, ASKED), np.dtype("<u4"), _anchor_hits)

    def around_hits(words: Words, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows that hold a hit."""
        at, hashes, _ = _anchors(words, size)
        hit = at[Questions(hashes, buckets).answers(answers, bool)]
        near = spread(np.maximum(0, hit - (length - size)), hit + 1, len(words.starts))
        full = run_hashes(words.hashes, length)
        starts = np.flatnonzero(near[: len(full)] & run_starts(words.first, length))
        return starts, full[starts]

    def extend(chunk: int, batch: pa.RecordBatch, answers: pa.Table) -> pa.Table:
        _, hashes = around_hits(find_words(batch.column(text), SPACED), answers)
        return pa.Table.from_batches([Questions(hashes, buckets).rows(chunk, hashes)])

    repeats = answered(with_answers(chunks, hits, extend, ASKED), np.dtype("<u8"), _repeats)
    both = hits.withColumn("full", F.lit(False)).unionByName(repeats.withColumn("full", F.lit(True)))

    def remove(chunk: int, batch: pa.RecordBatch, answers: pa.Table) -> pa.Table:
        words = find_words(batch.column(text), SPACED)
        full = answers["full"].to_numpy()
        starts, hashes = around_hits(words, answers.filter(pa.array(~full)))
        starts = starts[Questions(hashes, buckets).answers(answers.filter(pa.array(full)), bool)]
        gone = spread(starts, starts + length, len(words.starts))
        kept = texts_without(words, text_buffer(batch.column(text))[1], gone)
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
        return pa.Table.from_batches(
            [with_columns(batch, n_words=pa.array(np.diff(words.first)), n_removed=pa.array(removed), kept_text=kept)]
        )

    out = with_answers(chunks, both, remove, added(documents, FOUND))
    return out.withColumn("kept_text", F.when(F.col(text).isNotNull(), F.col("kept_text")))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of ``documents``; the kept words are told by their SHA-256."""
    found = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(spaced.cast("binary"), 256).alias("kept_sha256"))
