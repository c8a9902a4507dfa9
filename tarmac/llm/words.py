"""Words of many texts at once, as arrays over Arrow's text buffers.

Tasks that look at every word of a corpus cannot afford a Python object for
each. Here a batch of texts stays one byte buffer: words are (start, end)
positions in it, and each word has a 64-bit hash, computed for all words of
the batch in a few array operations. Hashes of runs of words come from the
same prefix sums, so a longer run costs no more than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21  # text handled at once; one longer text is handled alone
_BLOCK = 1 << 20  # bytes whose prefix sums are held at once
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95  # odd, so both have inverses


class Alphabet:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.fold = np.arange(256, dtype=np.uint8)
        if fold_case:
            self.fold[65:91] += 32
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        if fold_case:
            self.inside[65:91] = self.inside[97:123]
        self.codes = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[self.fold]


WHITE_SPACE = b" \t\n\v\f\r"
SPACED = Alphabet(WHITE_SPACE, fold_case=False)
SPACED_FOLDED = Alphabet(WHITE_SPACE, fold_case=True)
# Letters, digits and everything beyond ASCII.
ALPHANUMERIC = Alphabet(
    bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)), fold_case=True
)


@dataclass
class Words:
    data: np.ndarray  # the texts' bytes, one after the other
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    def text(self, i: int, j: int) -> bytes:
        """The bytes from word i up to word j, both included."""
        return self.data[self.starts[i] : self.ends[j]].tobytes()


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_of_bytes, _of_words = _Powers(_BASE), _Powers(_STEP)


def powers(n: int) -> np.ndarray:
    """The first n powers, or more, of the number that byte hashes are built on."""
    return _of_bytes.to(n)[0]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than texts) of a string array; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    data, bounds = text_buffer(texts)
    inside = alphabet.inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before, after = inside & ~cut[:-1], inside & ~cut[1:]
    before[1:] &= inside[:-1]
    after[:-1] &= inside[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(data, starts, ends, alphabet.codes)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of byte spans that follow one another."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK)))
        at, s, e = starts[i], starts[i:j] - starts[i], ends[i:j] - starts[i]
        up, down = _of_bytes.to(int(e[-1]) + 1)
        sums = np.zeros(int(e[-1]) + 1, np.uint64)
        np.cumsum(codes[data[at : at + e[-1]]] * up[: e[-1]], out=sums[1:])
        hashes[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mixed(hashes)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words; run i starts at word i."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    up, down = _of_words.to(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[: len(words) - length + 1] + np.uint64(length))


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Whether a run of ``length`` words may start at a word, staying in its text;
    as long as the result of ``run_hashes``."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[0], first[-1])
    return (left >= length)[: max(0, len(left) - length + 1)]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a column take about ``most`` bytes."""
    for batch in batches:
        _, bounds = text_buffer(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def spread(spans_from: np.ndarray, spans_to: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the half-open spans."""
    steps = np.bincount(spans_from, minlength=n + 1)[: n + 1] - np.bincount(spans_to, minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0


def texts_without(words: Words, bounds: np.ndarray, drop: np.ndarray) -> pa.Array:
    """The texts without the marked words and without what stands between two
    marked neighbours; the rest stays as it was. ``bounds`` are the texts' offsets."""
    marked = np.flatnonzero(drop)
    stops = words.ends[marked].copy()
    joined = np.flatnonzero(np.diff(marked) == 1)
    joined = joined[~np.isin(marked[joined] + 1, words.first)]
    stops[joined] = words.starts[marked[joined + 1]]
    keep = ~spread(words.starts[marked], stops, len(words.data))
    offsets = np.concatenate(([0], np.cumsum(keep)))[bounds]
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])
    ).cast(pa.string())


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])
