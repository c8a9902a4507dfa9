"""Find and remove benchmark passages in training texts.

Windows of benchmark words are hashed into one sorted array that every task
holds. Training texts are scanned once, window by window; a hash that is in the
array is compared word by word before it counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.frames import added, table, without
from tarmac.llm.words import (
    ALPHANUMERIC,
    find_words,
    run_hashes,
    run_starts,
    slices,
    spread,
    text_buffer,
    texts_without,
    with_columns,
)

FOUND = "n_words long, n_hit long, items array<string>"
CLEAN = ", clean_text string"
# Benchmark text whose windows one scan holds; a larger benchmark takes more scans.
SCAN_BYTES = 8 << 20
_FILTER = 1 << 22
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(ALPHANUMERIC.fold)


def _normal(text: bytes) -> bytes:
    return b" ".join(_WORD.findall(text.translate(_FOLD)))


class Windows:
    """Hashed windows of benchmark items, by their length in words."""

    def __init__(self, rows: list[tuple[str | None, str | None]], length: int):
        self.ids = [row[0] for row in rows]
        self.words = words = find_words(pa.array([row[1] for row in rows], pa.string()), ALPHANUMERIC)
        sizes = np.minimum(np.diff(words.first), length)
        self.by_length = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            hashes = run_hashes(words.hashes, size)
            owner = np.repeat(np.arange(len(sizes)), np.diff(words.first))[: len(hashes)]
            at = np.flatnonzero(run_starts(words.first, size) & (sizes[owner] == size))
            at = at[np.argsort(hashes[at], kind="stable")]
            present = np.zeros(_FILTER, bool)
            present[hashes[at] & np.uint64(_FILTER - 1)] = True
            self.by_length[size] = present, hashes[at], owner[at], at

    def hits(self, words) -> Iterator[tuple[int, int, int]]:
        """Word position, length and item of each window that stands in the texts."""
        for size, (present, known, owner, place) in self.by_length.items():
            hashes = run_hashes(words.hashes, size)
            at = np.flatnonzero(present[hashes & np.uint64(_FILTER - 1)] & run_starts(words.first, size))
            low, high = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low).tolist():
                here = _normal(words.text(at[i], at[i] + size - 1))
                for k in range(low[i], high[i]):
                    if _normal(self.words.text(place[k], place[k] + size - 1)) == here:
                        yield at[i], size, owner[k]


def _scan(windows, text: str, earlier: bool, clean: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = find_words(batch.column(text), ALPHANUMERIC)
            found = list(windows.value.hits(words))
            at, size, item = np.array(found, np.int64).reshape(-1, 3).T
            hit = spread(at, at + size, len(words.starts))
            items = [set() for _ in range(batch.num_rows)]
            for row, k in {*zip((np.searchsorted(words.first, at, "right") - 1).tolist(), item.tolist())}:
                if windows.value.ids[k] is not None:
                    items[row].add(windows.value.ids[k])
            if earlier:
                before = np.frombuffer(b"".join(batch.column("_hit").to_pylist()), bool)
                hit |= before
                items = [new.union(old) for new, old in zip(items, batch.column("_items").to_pylist())]
                batch = batch.drop_columns(["_hit", "_items"])
            marks = [hit[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            counts = np.concatenate(([0], np.cumsum(hit)))[words.first]
            found = {
                "n_words": pa.array(np.diff(words.first)),
                "n_hit": pa.array(np.diff(counts)),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            if clean:
                found["clean_text"] = texts_without(words, text_buffer(batch.column(text))[1], hit)
            yield with_columns(batch, **found, _hit=pa.array(marks, pa.binary()))

    return run


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    scan_bytes: int = SCAN_BYTES,
    clean: bool = True,
) -> DataFrame:
    """Words of each document that stand in a benchmark window.

    A window is ``length`` consecutive words of an item; an item of fewer words
    is one window. Words are runs of letters, digits and characters beyond
    ASCII; A-Z count as a-z. Adds ``n_words``, ``n_hit`` (words within any
    occurrence), ``items`` (sorted ids of the items found) and, if ``clean``,
    ``clean_text`` (the text without those words). Columns of these names are
    replaced.

    Null and empty texts have no words. An item that is null or without words
    matches nothing; repeated items count once; an item without an id marks
    words but is not listed. The benchmark is read in parts of at most
    ``scan_bytes`` of text, with one scan of the documents for each part.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).distinct()
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = -(-max(1, total) // scan_bytes)
    columns = FOUND + CLEAN * clean
    out = without(documents, columns)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(parts)) == part).collect()
        windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in rows], length))
        if part:
            out = out.withColumnRenamed("items", "_items").drop("n_words", "n_hit", "clean_text")
        schema = added(out.drop("_hit", "_items"), f"{columns}, _hit binary")
        out = out.mapInArrow(_scan(windows, text, part > 0, clean), schema)
    return out.drop("_hit")


def decontaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, same columns, without the words of benchmark windows;
    documents of which no word is left are gone, others keep their place."""
    found = find_contamination(documents, benchmark, text=text, **options)
    kept = found.where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
    cleaned = F.when(F.col("n_hit") > 0, F.col("clean_text")).otherwise(F.col(text))
    return kept.withColumn(text, cleaned).select(documents.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in ``documents``, one row for each document."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(documents, table(spark, tables_dir, "benchmark"), clean=False).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
