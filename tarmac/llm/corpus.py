"""Ask questions about each piece of a corpus that only the whole corpus can answer.

Is this window of words anywhere else? How often does this word occur? A row for
each window or word would shuffle many times the corpus. Here a task packs what
one chunk of documents asks into a few arrays, one for each bucket of hashes; a
bucket answers all its arrays at once, and the answers return to the chunk in
the same order. The documents stay in compressed chunks between the steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import saved
from tarmac.llm.words import slices

CHUNKS_A_BUCKET = 16  # as many values as these chunks ask about
LEAST_BUCKETS = 24
ASKED = "bucket int, chunk long, data binary"
ANSWERED = "chunk long, bucket int, data binary, kinds long, total long"


def chunked(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents as saved rows of ``chunk`` and ``rows``, each of about 2 MB of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["rows"])

    packed = documents.mapInArrow(run, "rows binary")
    return saved(packed.select(F.monotonically_increasing_id().alias("chunk"), "rows"))


def opened(rows: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(rows) as reader:
        return reader.read_next_batch()


def bucket_count(chunks: DataFrame) -> int:
    return max(LEAST_BUCKETS, chunks.count() // CHUNKS_A_BUCKET)


def packed(values: np.ndarray) -> bytes:
    """Values as all their first bytes, all their second and so on, compressed; sorted
    or small numbers take little room so."""
    data = np.ascontiguousarray(values.view("u1").reshape(len(values), -1).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    parts = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), "u1")
    return np.ascontiguousarray(parts.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Questions:
    """What one chunk asks, in the order of the buckets that answer."""

    def __init__(self, hashes: np.ndarray, buckets: int):
        number = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.int64)
        self.order = np.argsort(number, kind="stable")
        self.bounds = np.concatenate(([0], np.cumsum(np.bincount(number, minlength=buckets))))

    def rows(self, chunk: int, values: np.ndarray, tight: bool = False) -> pa.RecordBatch:
        """``tight`` is for values that compress well; the answers must be asked for and read likewise."""
        values = values[self.order]
        full = np.flatnonzero(np.diff(self.bounds))
        write = packed if tight else np.ndarray.tobytes
        data = [write(values[self.bounds[b] : self.bounds[b + 1]]) for b in full]
        return pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array(np.full(len(full), chunk), pa.int64()), pa.array(data, pa.binary())],
            ["bucket", "chunk", "data"],
        )

    def answers(self, rows: pa.Table, kind: type, tight: bool = False) -> np.ndarray:
        """The buckets' answers in the order of the questions."""
        read = unpacked if tight else np.frombuffer
        out = np.zeros(len(self.order), kind)
        for bucket, data in zip(rows["bucket"].to_pylist(), rows["data"].to_pylist()):
            out[self.order[self.bounds[bucket] : self.bounds[bucket + 1]]] = read(data, kind)
        return out


def answered(
    asked: DataFrame, kind: np.dtype, answer: Callable[[np.ndarray], tuple[np.ndarray, int, int]], tight: bool = False
) -> DataFrame:
    """Saved answers to rows of ``ASKED``. ``answer`` gets all values of a bucket
    and returns one answer for each, and two numbers that callers may sum up."""

    def run(rows: pa.Table) -> pa.Table:
        read, write = (unpacked, packed) if tight else (np.frombuffer, np.ndarray.tobytes)
        data = [read(x, kind) for x in rows["data"].to_pylist()]
        out, kinds, total = answer(np.concatenate(data))
        bounds = np.cumsum([0, *map(len, data)])
        parts = [write(out[a:b]) for a, b in zip(bounds, bounds[1:])]
        first = lambda n: pa.array([n] + [0] * (len(data) - 1), pa.int64())
        columns = [rows["chunk"], rows["bucket"], pa.array(parts, pa.binary()), first(kinds), first(total)]
        return pa.table(columns, ["chunk", "bucket", "data", "kinds", "total"])

    return saved(asked.groupBy("bucket").applyInArrow(run, ANSWERED))


def with_answers(chunks: DataFrame, answers: DataFrame, run: Callable[[int, pa.RecordBatch, pa.Table], pa.Table], schema) -> DataFrame:
    """``run`` on each chunk's number, documents and answers."""

    def both(chunk: pa.Table, own: pa.Table) -> pa.Table:
        return run(chunk["chunk"][0].as_py(), opened(chunk["rows"][0].as_py()), own)

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(both, schema)


def found_twice(values: np.ndarray) -> np.ndarray:
    """The distinct values that occur more than once, sorted."""
    values = np.sort(values)
    again = values[1:][values[1:] == values[:-1]]
    return again[np.concatenate(([True], again[1:] != again[:-1]))] if len(again) else again


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
