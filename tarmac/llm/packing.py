"""Pack tokenized documents into training sequences of a fixed length.

Each partition keeps a fixed number of open sequences. A document goes where
it leaves the least room; if it fits nowhere, the fullest open sequence is
filled with its beginning and closed. What is open at the end is merged, first
within the partition and then between partitions.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.frames import saved, table
from tarmac.llm.tokens import encoder
from tarmac.llm.words import slices

OPEN_SEQUENCES = 64
MERGED_PARTITIONS = 256  # whose last sequences one task merges
PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, partial boolean"
)


@dataclass
class Sequence:
    """Pieces (document id, start, document's tokens, ids) and their tokens."""

    size: int = 0
    pieces: list = field(default_factory=list)

    def add(self, piece: tuple) -> None:
        self.pieces.append(piece)
        self.size += len(piece[3])


class Packer:
    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.open: list[Sequence] = []

    def place(self, piece: tuple) -> Iterator[Sequence]:
        """Put a piece somewhere; yields the sequences that this fills."""
        key, start, total, ids = piece
        while len(ids) >= self.length:
            yield Sequence(self.length, [(key, start, total, ids[: self.length])])
            start, ids = start + self.length, ids[self.length :]
        if not len(ids):
            return
        room = [self.length - s.size for s in self.open]
        fits = [(left, i) for i, left in enumerate(room) if left >= len(ids)]
        if fits:
            best = self.open[min(fits)[1]]
            best.add((key, start, total, ids))
            if best.size == self.length:
                self.open.remove(best)
                yield best
        elif len(self.open) < self.most_open:
            self.open.append(Sequence(len(ids), [(key, start, total, ids)]))
        else:
            left, i = min((left, i) for i, left in enumerate(room))
            fullest = self.open.pop(i)
            fullest.add((key, start, total, ids[:left]))
            yield fullest
            yield from self.place((key, start + left, total, ids[left:]))

    def merge(self) -> Iterator[Sequence]:
        """Fill the fullest open sequences from the emptiest until one is left."""
        left = self.open = deque(sorted(self.open, key=lambda s: -s.size))
        while len(left) > 1:
            fullest, emptiest = left[0], left[-1]
            key, start, total, ids = emptiest.pieces.pop()
            emptiest.size -= len(ids)
            room = self.length - fullest.size
            fullest.add((key, start, total, ids[:room]))
            if len(ids) > room:
                emptiest.add((key, start + room, total, ids[room:]))
            if not emptiest.pieces:
                left.pop()
            if fullest.size == self.length:
                left.popleft()
                yield fullest


def _rows(sequences: Iterator[Sequence], number: Iterator[int], id_type: pa.DataType, partial: bool, with_ids: bool):
    """A batch with a row for each piece."""
    rows = []
    for sequence in sequences:
        k, at = next(number), 0
        for key, start, total, ids in sequence.pieces:
            raw = ids.astype("<u4").tobytes()
            rows.append((key, start, len(ids), zlib.crc32(raw), total, k, at, raw if with_ids or partial else None, partial))
            at += len(ids)
    names = ["id", *(column.split()[0] for column in PIECES.split(", "))]
    types = [id_type, *[pa.int64()] * 6, pa.binary(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 9, types)], names)


def _numbers(group: int, odd: int) -> Iterator[int]:
    """Numbers that no other task uses: even ones for partitions, odd ones for merged leftovers."""
    k = group << 32
    while True:
        yield k + odd
        k += 2


def _pack(vocabulary: str, length: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(vocabulary).encode, Packer(length, OPEN_SEQUENCES)
        number, id_type = _numbers(TaskContext.get().partitionId(), 0), pa.null()
        for batch in slices(batches, "text"):
            ids, bounds = encode(batch.column("text"))
            ids, id_type = np.insert(ids, bounds[1:], end_id), batch.column("id").type
            bounds = bounds + np.arange(len(bounds))
            full = []
            for i, key in enumerate(batch.column("id").to_pylist()):
                own = ids[bounds[i] : bounds[i + 1]].copy()
                full += packer.place((key, 0, len(own), own))
            yield _rows(full, number, id_type, False, with_ids)
        if packer.open:
            yield _rows(list(packer.merge()), number, id_type, False, with_ids)
            yield _rows(packer.open, number, id_type, True, with_ids)

    return run


def _merge(length: int, with_ids: bool):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        packer, id_type = Packer(length, 1), rows.schema.field("id").type
        rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequences: dict[int, Sequence] = {}
        for r in rows.to_pylist():
            piece = r["id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4")
            sequences.setdefault(r["sequence_id"], Sequence()).add(piece)
        packer.open = list(sequences.values())
        number = _numbers(key[0].as_py(), 1)
        done = [*packer.merge(), *packer.open]
        return pa.Table.from_batches([_rows(done, number, id_type, False, with_ids)])

    return run


def pack(
    documents: DataFrame,
    vocabulary: str,
    length: int = 2048,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Sequences of ``length`` tokens, a row for each document piece in them.

    ``vocabulary`` is the JSON file of a byte-level BPE tokenizer, readable on
    every machine. A document is its ids and then ``end_id``; the text of a
    special token is ordinary text. Columns: the id, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and, if asked for,
    ``ids`` (little-endian unsigned 32-bit numbers).

    Null and empty texts are their end id alone. Rows that repeat an id are
    packed each for itself. All sequences are full but one for each
    ``MERGED_PARTITIONS`` partitions, which is left to be padded.
    """
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([source.schema["id"], *T.StructType.fromDDL(PIECES).fields])
    pieces = saved(source.mapInArrow(_pack(vocabulary, length, end_id, with_ids), schema))
    group = F.shiftright("sequence_id", 32) / F.lit(MERGED_PARTITIONS)
    leftovers = pieces.where("partial").groupBy(F.floor(group)).applyInArrow(_merge(length, with_ids), schema)
    out = pieces.where("not partial").unionByName(leftovers).drop("partial").withColumnRenamed("id", doc_id)
    return out if with_ids else out.drop("ids")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` in sequences of 2048 tokens, with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(table(spark, tables_dir, "documents"), vocabulary, with_ids=False)
