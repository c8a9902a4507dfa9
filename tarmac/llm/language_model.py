"""Score texts with a language model that mixes several predictors bit by bit.

Each predictor sees the last one to four bytes and the bits of the current byte so
far, and has counted in hashed slots which bit followed in the training texts. Their
predictions are added up in the logistic domain with weights chosen by how much the
longest context has seen, and the sum is refined by how often such predictions came
true. Most bytes stand in contexts that came before, so each process remembers their costs.

So few bytes have only so many contexts, whatever the size of the corpus. What grows
with it is counted apart, without an upper end: how often each word occurs, and how often
it follows the two words before it. A word costs what these counts make of it, and the
mixed predictors say how likely words are that the counts have not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import ASKED, Questions, answered, bucket_count, chunked, opened, with_answers
from tarmac.llm.frames import added, remainder_of_id, table
from tarmac.llm.words import SPACED_FOLDED, Words, find_words, mixed, text_buffer

SLOTS = [1 << 16, 1 << 19, 1 << 21, 1 << 21]  # of each predictor
FIRST_SLOT = np.cumsum([0, *SLOTS])
ORDERS = len(SLOTS)
SEGMENTS = 1 << 9
AMOUNTS = np.append(0, np.unique(np.geomspace(1, 1 << 40, 255).round())).astype(np.float32)  # the model's counts are one of these
REMEMBERED = 1 << 22  # contexts that a process remembers, to count or score them once
BLOCK = 1 << 16  # contexts looked at together
LEVELS = 6  # sets of weights, by what the longest context has seen
FIRST_WEIGHTS = [0.0, 0.0, 0.1, 0.9]  # of the predictors, before they adapt
TINY = np.float32(1e-5)
PRIOR = np.float32(0.5)  # occurrences that the next shorter context's prediction counts for
RATE, BATCH = 0.02, 4096
END = np.uint64(0x5BD1E995_9E3779B1)  # stands for the end of a text among word hashes
TOKEN = np.dtype([("word", "<u8"), ("times", "<u4")])
FOLLOWED = np.dtype([("seen", "u1", 3)])  # how often a word follows two others, how often any does, how many do
SCORED = "n_tokens long, n_known long, base_score double, score double, bits_per_byte double"


def keys(found: np.ndarray) -> np.ndarray:
    """One number, not zero, for each kind of byte and context."""
    return mixed(found) | np.uint64(1)


def bits(found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the bytes: the slots of all predictors, the bits before it, the bit."""
    byte = found & np.uint64(255)
    seen = [mixed(found >> np.uint64(8) & np.uint64((1 << 8 * n) - 1)) for n in range(1, ORDERS + 1)]
    for place in range(7, -1, -1):
        so_far = (np.uint64(256) | byte) >> np.uint64(place + 1)
        slots = np.empty((ORDERS, len(found)), np.int64)
        for order, context in enumerate(seen):
            number = (context + so_far) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
            slots[order] = (number & np.uint64(SLOTS[order] - 1)) + np.uint64(FIRST_SLOT[order])
        yield slots, so_far.astype(np.int64), (byte >> np.uint64(place) & np.uint64(1)).astype(np.int64)


def contexts(texts: pa.Array) -> np.ndarray:
    """Each byte (the lowest of a number) below the four before it, zero before the text."""
    data, bounds = text_buffer(texts)
    folded = SPACED_FOLDED.fold[data].astype(np.uint64)
    near = folded.copy()
    for k in range(1, ORDERS + 1):
        before = np.zeros_like(folded)
        before[k:] = folded[:-k]
        for i in range(k):
            starts = bounds[:-1] + i
            before[starts[starts < bounds[1:]]] = 0
        near |= before << np.uint64(8 * k)
    return near


def counted(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct contexts and how often they occur."""
    return np.unique(found, return_counts=True)


class Repeats:
    """Adds up how often contexts occur before ``use`` gets them, as most come again.

    Contexts that find no room are handed on with each call of ``add``, the others by ``end``.
    """

    def __init__(self, use: Callable[[np.ndarray, np.ndarray], None]) -> None:
        self.use = use
        self.known, self.times = np.zeros(REMEMBERED, np.uint64), np.zeros(REMEMBERED, np.int64)
        self.contexts = np.zeros(REMEMBERED, np.uint64)

    def add(self, found: np.ndarray) -> None:
        own = keys(found)
        place = _places(own)
        free = np.flatnonzero(self.known[place] == 0)
        self.known[place[free]] = own[free]
        free = free[self.known[place[free]] == own[free]]
        self.contexts[place[free]] = found[free]
        fits = self.known[place] == own
        self.times += np.bincount(place[fits], minlength=REMEMBERED)
        self.use(*counted(found[~fits]))

    def end(self) -> None:
        used = np.flatnonzero(self.known)
        self.use(self.contexts[used], self.times[used])


def count_bits(counts: np.ndarray, found: np.ndarray, times: np.ndarray) -> None:
    """Add to ``counts`` the zeros and ones that follow in each slot."""
    flat = counts.reshape(-1)
    for i in range(0, len(found), BLOCK):
        some = times[i : i + BLOCK].astype(np.uint32)
        for slots, _, bit in bits(found[i : i + BLOCK]):
            for own in slots:
                np.add.at(flat, 2 * own + bit, some)


def _places(own: np.ndarray) -> np.ndarray:
    return (own >> np.uint64(40) & np.uint64(REMEMBERED - 1)).astype(np.int64)


@dataclass
class Model:
    counts: np.ndarray  # of zeros and ones in each slot, as places in AMOUNTS
    weights: np.ndarray
    refined: np.ndarray  # zeros and ones seen by bits so far and predicted probability
    known: np.ndarray | None = None  # contexts with remembered costs
    cost: np.ndarray | None = None

    def seen(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Zeros and ones that followed, by predictor."""
        both = self.counts.view("<u2").ravel().take(slots)  # one look into the large table for two counts
        return AMOUNTS.take(both & 255), AMOUNTS.take(both >> 8)

    def mix(self, zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The predictions in the logistic domain, the set of weights used, the mixed probability."""
        total = zeros + ones
        level = np.minimum(LEVELS - 1, np.log2(1 + total[-1]).astype(np.int64) // 2)
        chance, inputs, mixed_input = np.float32(0.5), np.empty_like(total), np.zeros_like(total[0])
        for order in range(ORDERS):  # what a context has not seen often, the shorter one says
            chance = (ones[order] + PRIOR * chance) / (total[order] + PRIOR)
            inputs[order] = np.log((chance + TINY) / (1 - chance + TINY))
            mixed_input += inputs[order] * self.weights[order][level]
        return inputs, level, 1 / (1 + np.exp(-np.clip(mixed_input, -12, 12)))

    def refine(self, so_far: np.ndarray, chance: np.ndarray) -> np.ndarray:
        place = (chance * 31.999).astype(np.int64)
        zeros, ones = self.refined[:, :, 0][so_far, place], self.refined[:, :, 1][so_far, place]
        return ((3 * chance + (ones + 4 * chance) / (zeros + ones + 4)) / 4).clip(1e-6, 1 - 1e-6)

    def costs(self, found: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability."""
        if self.known is None:
            self.known, self.cost = np.zeros(REMEMBERED, np.uint64), np.zeros(REMEMBERED)
        own = keys(found)
        place = _places(own)
        out, new = self.cost[place], np.flatnonzero(self.known[place] != own)
        kinds, which = np.unique(found[new], return_inverse=True)
        fresh = np.zeros(len(kinds))
        for i in range(0, len(kinds), BLOCK):
            for slots, so_far, bit in bits(kinds[i : i + BLOCK]):
                chance = self.refine(so_far, self.mix(*self.seen(slots))[2])
                fresh[i : i + BLOCK] += np.log10(np.where(bit == 1, chance, 1 - chance))
        out[new] = fresh[which]
        own = keys(kinds)
        self.known[_places(own)], self.cost[_places(own)] = own, fresh
        return out

    def adapt(self, found: np.ndarray, times: np.ndarray) -> None:
        """Learn from contexts in random order, batch after batch."""
        order = np.random.default_rng(1).permutation(len(found))
        for i in range(0, len(found), BATCH):
            self.learn(found[order[i : i + BATCH]], times[order[i : i + BATCH]])

    def learn(self, found: np.ndarray, times: np.ndarray) -> None:
        """Adapt weights and refinement to a batch of training contexts; each
        prediction leaves out the occurrence that it predicts."""
        for slots, so_far, bit in bits(found):
            zeros, ones = self.seen(slots)
            zeros, ones = np.maximum(0, zeros - (bit == 0)), np.maximum(0, ones - (bit == 1))
            inputs, level, chance = self.mix(zeros.astype(np.float32), ones.astype(np.float32))
            weight = np.minimum(times, 50)
            used = np.maximum(1, np.bincount(level, weight, LEVELS))
            error = weight * (bit - chance)
            for order in range(ORDERS):
                change = np.bincount(level, error * inputs[order], LEVELS)
                self.weights[order] += (RATE * change / used).astype(np.float32)
            cell = (so_far * 32 + (chance * 31.999).astype(np.int64)) * 2 + bit
            self.refined += np.bincount(cell, times, self.refined.size).reshape(self.refined.shape)


def rounded(counts: np.ndarray) -> np.ndarray:
    """The places in AMOUNTS that are nearest to counts."""
    return np.searchsorted((AMOUNTS[1:] + AMOUNTS[:-1]) / 2, counts).astype(np.uint8)


def fit_model(chunks: DataFrame) -> Model:
    """Count all training texts of the chunks, then learn mixing weights and refinement from all.

    Every task adapts weights of its own. The model has their average, by the
    tasks' bytes, and the sum of what the tasks saw for the refinement.
    """

    def training_texts(rows: pa.Scalar) -> pa.Array:
        documents = opened(rows.as_py())
        return documents.filter(pc.invert(documents.column("held_out"))).column("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((FIRST_SLOT[-1], 2), np.uint32)
        repeats = Repeats(partial(count_bits, counts))
        for batch in batches:
            for rows in batch.column("rows"):
                repeats.add(contexts(training_texts(rows)))
        repeats.end()
        parts = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in counts.reshape(SEGMENTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SEGMENTS), pa.int32()), pa.array(parts, pa.binary())], ["segment", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        size = 2 * FIRST_SLOT[-1] // SEGMENTS
        total = np.zeros(size, np.int64)
        for part in rows["counts"].to_pylist():
            total += np.frombuffer(pa.decompress(part, 4 * size, "zstd"), "<u4")
        return pa.table({"segment": rows["segment"][:1], "counts": pa.array([rounded(total).tobytes()], pa.binary())})

    counts = np.zeros((SEGMENTS, 2 * FIRST_SLOT[-1] // SEGMENTS), np.uint8)
    kind = "segment int, counts binary"
    for row in chunks.mapInArrow(count, kind).groupBy("segment").applyInArrow(add, kind).collect():
        counts[row.segment] = np.frombuffer(row.counts, np.uint8)
    shared = chunks.sparkSession.sparkContext.broadcast(counts.reshape(-1, 2))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = new_model(shared.value)
        repeats, size = Repeats(model.adapt), 0
        for batch in batches:
            for rows in batch.column("rows"):
                found = contexts(training_texts(rows))
                repeats.add(found)
                size += len(found)
        repeats.end()
        amounts = np.concatenate(([size], size * model.weights.ravel(), model.refined.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(amounts)), pa.int32()), pa.array(amounts)], ["place", "amount"])

    model = new_model(shared.value)
    learnt = np.zeros(1 + model.weights.size + model.refined.size)
    for place, amount in chunks.mapInArrow(learn, "place int, amount double").groupBy("place").agg(F.sum("amount")).collect():
        learnt[place] = amount
    size, weights, refined = np.split(learnt, [1, 1 + model.weights.size])
    if size[0]:
        model.weights = (weights / size[0]).reshape(model.weights.shape).astype(np.float32)
        model.refined = refined.reshape(model.refined.shape)
    return model


def new_model(counts: np.ndarray) -> Model:
    return Model(counts, np.tile(np.array(FIRST_WEIGHTS, np.float32)[:, None], LEVELS), np.zeros((256, 32, 2)))


def runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word a hash of the two before it in its text, and a number that
    holds 32 bits of this, 16 of the word, and 8 that are free. The corpus makes
    buckets more, not larger, so these bits tell a bucket's runs apart at any size."""
    before = np.zeros((2, len(words.hashes)), np.uint64)
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    for k in (1, 2):
        before[k - 1, k:] = words.hashes[:-k]
        before[k - 1, place < k] = 0
    context = mixed(before[0] * np.uint64(3) + before[1])
    return context, context >> np.uint64(32) << np.uint64(24) | words.hashes >> np.uint64(48) << np.uint64(8)


def followers(values: np.ndarray) -> tuple[np.ndarray, int, int]:
    """What ``FOLLOWED`` says of each run, from all chunks' runs with their counts in the free bits."""
    kinds, which = np.unique(values >> np.uint64(8), return_inverse=True)
    times = np.bincount(which, AMOUNTS[values & np.uint64(255)], len(kinds))
    context = kinds >> np.uint64(16)
    first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    size = np.diff(np.append(first, len(kinds)))
    seen = [times, np.repeat(np.add.reduceat(times, first), size), np.repeat(np.add.reduceat(times > 0, first, dtype=np.int64), size)]
    return np.stack([rounded(x) for x in seen], axis=1)[which], 0, 0


def backed_off(times: np.ndarray, total: np.ndarray, kinds: np.ndarray, share: np.ndarray, less: np.ndarray) -> np.ndarray:
    """Natural logarithm of a word's probability where ``times`` of ``total`` words were this
    one, of ``kinds`` different ones; ``less`` is that of the shorter context's prediction."""
    with np.errstate(divide="ignore"):
        seen = np.log(times * share)
    kinds = np.maximum(kinds, 1)
    return np.logaddexp(seen, np.log(kinds) + less) - np.log(total + kinds)


def score_texts(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts, learnt from those not ``held_out``.

    ``documents`` has ``doc_id``, ``text`` and ``held_out``. Adds ``n_tokens`` (words
    between white space, and the end), ``n_known`` (tokens that the training texts
    have), ``train_tokens``, ``base_score`` (by the tokens' frequencies, with one
    added to each), ``score`` (by the mixing model) and the ``bits_per_byte`` that this
    makes (null without text). A-Z count as a-z. A null
    text is empty. Repeated rows count and are scored each for itself.

    When ``score`` judges a word of a training text, the counts of words leave out this
    one occurrence. So a text's own words don't make it likely, but its copies do.
    """
    spark = documents.sparkSession
    chunks = chunked(documents.select("doc_id", "held_out", F.coalesce("text", F.lit("")).alias("text")))
    buckets = bucket_count(chunks)

    def tokens(batch: pa.RecordBatch):
        words = find_words(batch.column("text"), SPACED_FOLDED)
        kinds, which = np.unique(np.append(words.hashes, END), return_inverse=True)
        return words, kinds, which

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch.column("chunk").to_pylist(), batch.column("rows")):
                documents = opened(rows.as_py())
                words, kinds, which = tokens(documents)
                learnt = ~documents.column("held_out").to_numpy(zero_copy_only=False)
                values = np.empty(len(kinds), TOKEN)
                values["word"] = kinds
                values["times"] = np.bincount(which, np.append(np.repeat(learnt, np.diff(words.first)), learnt.sum()), len(kinds))
                yield Questions(kinds, buckets).rows(chunk, values, tight=True)

    def count(values: np.ndarray) -> tuple[np.ndarray, int, int]:
        kinds, which = np.unique(values["word"], return_inverse=True)
        times = np.bincount(which, values["times"], len(kinds)).astype(np.int64)
        return times[which], int((times > 0).sum()), int(times.sum())

    def ask_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch.column("chunk").to_pylist(), batch.column("rows")):
                documents = opened(rows.as_py())
                words = find_words(documents.column("text"), SPACED_FOLDED)
                learnt = np.repeat(~documents.column("held_out").to_numpy(zero_copy_only=False), np.diff(words.first))
                context, run = runs(words)
                kinds, first, which = np.unique(run, return_index=True, return_inverse=True)
                values = kinds | rounded(np.bincount(which, learnt, len(kinds)))
                yield Questions(context[first] << np.uint64(32), buckets).rows(chunk, values, tight=True)

    answers = answered(chunks.mapInArrow(ask, ASKED), TOKEN, count, tight=True)
    kinds, total = answers.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    followed = answered(chunks.mapInArrow(ask_runs, ASKED), np.dtype("<u8"), followers, tight=True)
    answers = answers.unionByName(followed.withColumn("bucket", F.col("bucket") + buckets))
    model = spark.sparkContext.broadcast(fit_model(chunks))

    def score(chunk: int, batch: pa.RecordBatch, answers: pa.Table) -> pa.Table:
        words, own, which = tokens(batch)
        of_words = pc.less(answers["bucket"], buckets)
        times = Questions(own, buckets).answers(answers.filter(of_words), np.int64, tight=True)[which]
        base = np.log10((times + 1) / (total + kinds + 1))
        sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x[:-1])))[words.first]) + x[-1]

        bounds = text_buffer(batch.column("text"))[1]
        costs = np.concatenate(([0], np.cumsum(model.value.costs(contexts(batch.column("text"))))))
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        stops = np.minimum(np.append(words.starts[1:], len(words.data)), bounds[text + 1])  # with the white space behind
        spaces = stops - words.ends
        one = (spaces == 0) | (spaces == 1) & (words.data[np.minimum(words.ends, len(words.data) - 1)] == 32)
        share = np.where(one, 0.9, 0.1 / 16.0 ** np.minimum(spaces, 200))  # of this white space behind words
        itself = ~batch.column("held_out").to_numpy(zero_copy_only=False)[text]
        by_bytes = (costs[stops] - costs[words.starts]) * np.log(10)
        seen = times[:-1]
        chance = backed_off(seen - itself, total - itself, kinds - (itself & (seen == 1)), share, by_bytes)

        context, run = runs(words)
        _, first, place = np.unique(run, return_index=True, return_inverse=True)
        followed = answers.filter(pc.invert(of_words))
        followed = followed.set_column(1, "bucket", pc.subtract(followed["bucket"], buckets))
        found = Questions(context[first] << np.uint64(32), buckets).answers(followed, FOLLOWED, tight=True)["seen"][place]
        seen, all_seen, different = AMOUNTS[found].astype(float).T
        different -= itself & (seen == 1)
        longer = backed_off(np.maximum(seen - itself, 0), np.maximum(all_seen - itself, 0), different, share, chance)
        chance = np.where(all_seen > itself, longer, chance) / np.log(10)
        before = np.minimum(np.append(words.starts, len(words.data))[words.first[:-1]], bounds[1:])  # the first word
        columns = {
            "n_tokens": np.diff(words.first) + 1,
            "n_known": sums((times > 0).astype(np.int64)),
            "base_score": sums(base),
            "score": costs[before] - costs[bounds[:-1]] + np.bincount(text, chance, batch.num_rows),
        }
        size = np.diff(bounds)
        needed = columns["score"] / -np.log10(2) / np.maximum(size, 1)
        names = [*batch.schema.names, *columns, "bits_per_byte"]
        values = [*map(pa.array, columns.values()), pa.array(needed, mask=size == 0)]
        return pa.table([*batch.columns, *values], names).drop_columns(["text"])

    schema = added(documents.select("doc_id", "held_out"), SCORED)
    return with_answers(chunks, answers, score, schema).withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them is held out, by the id's crc32."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(documents.withColumn("held_out", remainder_of_id("doc_id", 7) == 2))
