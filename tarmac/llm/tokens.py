"""Token ids of many texts at once with a byte-level BPE vocabulary.

Corpora repeat their words, so texts are cut where the vocabulary's split
pattern always cuts, and each distinct piece is encoded once. Every Python
worker keeps the pieces it met in a table of fixed size.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from tarmac.llm.words import WHITE_SPACE, Alphabet, span_hashes, spread, text_buffer

# How byte-level BPE vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLOTS = 1 << 21
WIDTH = 8  # ids of a piece that a slot can hold

_BYTES = Alphabet(b"", fold_case=False).codes
# A piece starts at white space before anything else. Characters beyond ASCII
# that are white space themselves begin with one of the last four bytes.
_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True
_NO_START = _SPACE.copy()
_NO_START[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _vocabulary(path: str) -> tuple[tiktoken.Encoding, dict[bytes, int]]:
    """The vocabulary of a ``tokenizers`` JSON file, in which printable
    characters stand for bytes: most for themselves, the rest for the others in order.
    The second part are the tokens that are found in a text before it is split."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, whole = content["model"]["vocab"], {t["content"].encode(): t["id"] for t in content["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if set(token) <= byte_of.keys()}
    merged = {b: i for b, i in ranks.items() if b not in whole}
    return tiktoken.Encoding(path, pat_str=SPLIT, special_tokens={}, mergeable_ranks=merged), whole


class Encoder:
    def __init__(self, path: str):
        self.encoding, self.whole = _vocabulary(path)
        self.whole_tokens = re.compile(b"|".join(map(re.escape, sorted(self.whole, key=len, reverse=True))) or b"(?!)")
        self.lengths = np.zeros(self.encoding.n_vocab, np.int64)
        for token in self.encoding.token_byte_values():
            self.lengths[self.encoding.encode_single_token(token)] = len(token)
        kind = np.uint16 if max(self.encoding.n_vocab, *self.whole.values(), 0) < 1 << 16 else np.int32
        self.keys = np.zeros(SLOTS, np.uint64)
        self.counts = np.zeros(SLOTS, np.uint8)
        self.ids = np.zeros((SLOTS, WIDTH), kind)

    def _pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cut_only: np.ndarray):
        """Ids of pieces in the data, joined, and their number for each piece.

        Pieces that begin at a cut keep their ids when they stand behind any
        other piece, so they are encoded as one text.
        """
        begin = np.flatnonzero(~cut_only).tolist()
        joined = data[spread(starts[cut_only], ends[cut_only], len(data))].tobytes()
        sizes = np.empty(len(starts), np.int64)
        try:
            found = self.encoding.encode_to_numpy(joined.decode()).astype(np.int32)
            stops = np.searchsorted(np.cumsum(self.lengths[found]), np.cumsum((ends - starts)[cut_only])) + 1
            sizes[cut_only] = np.diff(stops, prepend=0)
        except UnicodeDecodeError:  # bytes that are no text: piece by piece, with replacement characters
            begin, found = range(len(starts)), np.empty(0, np.int32)
        if not len(begin):
            return found, sizes
        single = {i: self._piece(data[starts[i] : ends[i]].tobytes()) for i in begin}
        for i, piece in single.items():
            sizes[i] = len(piece)
        out = np.empty(sizes.sum(), np.int32)
        own = np.ones(len(starts), bool)
        own[list(single)] = False
        out[np.repeat(own, sizes)] = found
        out[np.repeat(~own, sizes)] = [k for i in sorted(single) for k in single[i]]
        return out, sizes

    def _piece(self, piece: bytes) -> list[int]:
        if piece in self.whole:
            return [self.whole[piece]]
        return self.encoding.encode_ordinary(piece.decode(errors="replace"))

    def _breaks(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the vocabulary starts anew: at each text, and at and behind each token found whole."""
        spans = np.array([found.span() for found in self.whole_tokens.finditer(data)], np.int64).reshape(-1, 2)
        inside = np.searchsorted(bounds, spans[:, 0], "right") == np.searchsorted(bounds, spans[:, 1], "left")
        return np.union1d(bounds, spans[inside])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the place of each text's first id (and the end)."""
        data, bounds = text_buffer(texts)
        cut = np.zeros(len(data) + 1, bool)
        breaks = self._breaks(data, bounds)
        cut[breaks] = True
        cut[1:-2] = cut[1:-2] | _SPACE[data[1:-1]] & ~_NO_START[data[2:]] & ~cut[2:-1]
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes = span_hashes(data, starts, ends, _BYTES)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        ids, counts = self.ids[slots].astype(np.int32), self.counts[slots]
        new = np.flatnonzero((self.keys[slots] != hashes) | (counts == 0))
        _, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        order = np.argsort(at)
        at, which = at[order], np.argsort(order)[which]
        found, sizes = self._pieces(data, starts[new[at]], ends[new[at]], cut_only=~np.isin(starts[new[at]], breaks))
        rows, long = np.zeros((len(at), WIDTH), np.int32), []
        short = sizes <= WIDTH
        rows[(np.arange(WIDTH) < sizes[:, None]) & short[:, None]] = found[np.repeat(short, sizes)]
        stops = np.cumsum(sizes)
        for i in np.flatnonzero(~short).tolist():
            long.append(found[stops[i] - sizes[i] : stops[i]])
            rows[i, 0], sizes[i] = -len(long), 1
        ids[new], counts[new] = rows[which], sizes[which]
        keep = rows[:, 0] >= 0
        slot = slots[new[at[keep]]]
        self.keys[slot], self.counts[slot], self.ids[slot] = hashes[new[at[keep]]], sizes[keep], rows[keep]
        flat = ids[np.arange(WIDTH) < counts[:, None]]
        lengths = np.ones(len(flat), np.int64)
        places = np.flatnonzero(flat < 0)
        pieces = [long[-k - 1] for k in flat[places].tolist()]
        lengths[places] = [len(piece) for piece in pieces]
        begins = np.concatenate(([0], np.cumsum(lengths)))
        out = np.repeat(flat, lengths)
        for place, piece in zip(begins[places].tolist(), pieces):
            out[place : place + len(piece)] = piece
        first = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        return out, begins[first[np.searchsorted(starts, bounds)]]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    return Encoder(path)
