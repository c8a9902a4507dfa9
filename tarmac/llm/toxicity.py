"""Grade how toxic texts are with cumulative-link ordinal regression.

One weight for each text feature serves all grades; grades differ only in the
threshold that the weighted sum has to pass. Features are words and how words
begin, so that inflected forms share what their stem has shown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.frames import added, sampled, table
from tarmac.llm.words import ALPHANUMERIC, Words, find_words, slices, span_hashes, with_columns

SPACE = 1 << 20  # features share this many weights by hash
BEGINNINGS = (4, 5, 6)  # bytes
SAMPLE = 4000  # labelled texts of each class that fit the model
LEAST_TEXTS = 5  # a feature stands in at least so many of them,
LEAST_Z = 4.0  # and in more of the toxic than of the clean ones, by so many deviations
STEPS, RATE, SHRINK = 400, 0.1, 1e-5
FOLDS = 3


def features(words: Words) -> np.ndarray:
    """Feature numbers, a row for each word: itself and its beginnings (0 if it is no longer)."""
    out = np.zeros((len(words.starts), 1 + len(BEGINNINGS)), np.int64)
    out[:, 0] = words.hashes % np.uint64(SPACE - 1) + np.uint64(1)
    for i, size in enumerate(BEGINNINGS, 1):
        long = words.ends - words.starts > size
        starts = words.starts[long]
        hashes = span_hashes(words.data, starts, starts + size, ALPHANUMERIC.codes)
        out[long, i] = (hashes + np.uint64(size)) % np.uint64(SPACE - 1) + np.uint64(1)
    return out


@dataclass
class Model:
    weights: np.ndarray  # of features; the first stays 0
    thresholds: np.ndarray  # ascending, one for each grade above 0
    level: float = 0.5  # from which chance of a grade above 0 a text is toxic

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Probability that a text's grade is at least 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -50, 50)))

    def sums(self, words: Words) -> np.ndarray:
        found = features(words)
        word, column = np.nonzero(self.weights[found])
        text = np.searchsorted(words.first, word, "right") - 1
        keys, times = np.unique(text * SPACE + found[word, column], return_counts=True)
        return np.bincount(keys // SPACE, self.weights[keys % SPACE] * damped(times), len(words.first) - 1)

    def sum_of(self, found: np.ndarray) -> float:
        """The sum for one text, given as feature numbers."""
        kinds, times = np.unique(found[self.weights[found] != 0], return_counts=True)
        return float((self.weights[kinds] * damped(times)).sum())


def damped(times: np.ndarray) -> np.ndarray:
    """What a feature counts when it stands in a text so many times."""
    return np.log2(1 + times)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), ALPHANUMERIC)
        found = features(words).astype("<u4")
        packed = [found[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(packed, pa.binary())], ["toxic", "found"])


def fit_severity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit grades 0 (clean), 1 and 2 on at most about ``sample`` texts of each class.

    ``labels`` only tell toxic texts (1) from clean ones (0). Of the toxic texts,
    the half with more toxic features is grade 2: graver only in the sense that
    more of the text is toxic. Labels that are
    null, repeated or contradict each other count once for each different value.
    Without texts of both classes nothing is toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = sampled(known, "toxic", "doc_id", sample)
    rows = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    texts = rows.select("text", "toxic").mapInArrow(_listed, "toxic int, found binary").collect()
    toxic = np.array([row.toxic for row in texts], bool)
    model = Model(np.zeros(SPACE, np.float32), np.array([20.0, 40.0]))
    if toxic.all() or not toxic.any():
        return model
    found = [np.frombuffer(row.found, "<u4") for row in texts]
    # How sure the model must be: the level with the fewest mistakes on texts left out of the fit.
    fold, chances = np.arange(len(texts)) % FOLDS, np.zeros(len(texts))
    for own in (fold == k for k in range(FOLDS)):
        if toxic[~own].any() and not toxic[~own].all():
            part = _fitted([x for x, left_out in zip(found, own) if not left_out], toxic[~own])
            chances[own] = part.above(np.array([part.sum_of(x) for x, left_out in zip(found, own) if left_out]))[:, 0]
    model = _fitted(found, toxic)
    levels = np.unique(np.append(chances[chances > 0.5], 0.5))
    missed = np.searchsorted(np.sort(chances[toxic]), levels, "right")
    wrong = (~toxic).sum() - np.searchsorted(np.sort(chances[~toxic]), levels, "right")
    model.level = float(levels[np.argmin(missed + wrong)])
    return model


def _fitted(texts: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Choose features of texts, given as feature numbers, and fit their weights."""
    counts = np.zeros((2, SPACE), np.int32)
    for found, is_toxic in zip(texts, toxic.astype(int)):
        counts[is_toxic, np.unique(found)] += 1
    n = np.array([(~toxic).sum(), toxic.sum()])
    share, both = counts / n[:, None], counts.sum(axis=0)
    pooled = (both + 1) / (n.sum() + 2)
    z = (share[1] - share[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum())
    chosen = (z >= LEAST_Z) & (both >= LEAST_TEXTS)
    chosen[0] = False
    column = np.cumsum(chosen) - 1
    entries = []
    for i, found in enumerate(texts):
        kinds, times = np.unique(column[found[chosen[found]]], return_counts=True)
        entries.append((np.full(len(kinds), i), kinds, damped(times)))
    row, kind, times = (np.concatenate(x) for x in zip(*entries))
    amount = np.bincount(row, times, len(texts))
    grade = toxic * (1 + (amount > np.median(amount[toxic])))
    weights, thresholds = _fit(row, kind, times, grade, chosen.sum())
    model = Model(np.zeros(SPACE, np.float32), thresholds)
    model.weights[chosen] = weights
    return model


def _fit(row: np.ndarray, kind: np.ndarray, times: np.ndarray, grade: np.ndarray, n_kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by gradient steps with a step length for each parameter."""
    parameters = np.concatenate((np.zeros(n_kinds), [1.0, 0.0]))  # weights, first threshold, log of the distance to the next
    mean, square, n = np.zeros_like(parameters), np.zeros_like(parameters), len(grade)
    for step in range(1, STEPS + 1):
        weights, thresholds = parameters[:-2], parameters[-2] + np.array([0, np.exp(parameters[-1])])
        above = Model(weights, thresholds).above(np.bincount(row, weights[kind] * times, n))
        bounds = np.column_stack((np.ones(n), above, np.zeros(n)))
        slopes = bounds * (1 - bounds)
        at = np.arange(n)
        chance = np.maximum(bounds[at, grade] - bounds[at, grade + 1], 1e-9)
        by_sum = (slopes[at, grade] - slopes[at, grade + 1]) / chance
        by_threshold = [(slopes[:, k] * ((grade == k - 1) * 1.0 - (grade == k)) / chance).sum() for k in (1, 2)]
        slope = np.concatenate((np.bincount(kind, by_sum[row] * times, n_kinds), [sum(by_threshold), by_threshold[1] * np.exp(parameters[-1])]))
        slope = slope / n - SHRINK * np.concatenate((weights, [0, 0]))
        mean, square = 0.9 * mean + 0.1 * slope, 0.98 * square + 0.02 * slope**2
        parameters = parameters + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.98**step)) + 1e-8)
        parameters[:-2] = np.maximum(parameters[:-2], 0)  # no word makes up for a toxic one
    return parameters[:-2], parameters[-2] + np.array([0, np.exp(parameters[-1])])


def grade_toxicity(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The documents with ``severity``, the expected grade from 0 to 2, and
    ``toxic``, whether the grade is likelier above 0 than 0, and by enough to
    spare clean texts.

    Null and empty texts have severity 0 and are not toxic. Columns of these
    names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("severity", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = find_words(batch.column(text), ALPHANUMERIC)
            above = shared.value.above(shared.value.sums(words)) * (np.diff(words.first) > 0)[:, None]
            yield with_columns(batch, severity=pa.array(above.sum(axis=1)), toxic=pa.array(above[:, 0] > shared.value.level))

    return documents.mapInArrow(run, added(documents, "severity double, toxic boolean"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every text in ``documents``, learnt from ``labels``."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return grade_toxicity(documents, fit_severity(documents, table(spark, tables_dir, "labels"))).drop("text")
