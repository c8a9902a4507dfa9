"""Tell the language of texts from words, and unseen words from their letters.

A known word adds the logarithm of its frequency in each language. A word not
seen before is looked up by its parts: four characters at a time, then three,
two and one, until parts of that length are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.frames import added, remainder_of_id, sampled, saved, table
from tarmac.llm.words import ALPHANUMERIC, Words, find_words, slices, span_hashes, with_columns

SAMPLE = 2000  # texts of each language that the frequencies come from
MOST_KNOWN = 100_000  # words, and parts of each length, that the model keeps
LENGTHS = (4, 3, 2, 1)
UNKNOWN = "und"


def parts(words: Words, which: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` characters in the chosen words, and the place in ``which`` of each."""
    begins = np.append((words.data & 0xC0) != 0x80, True)
    begins[words.ends] = True
    at = np.flatnonzero(begins)
    starts, ends = at[: len(at) - length], at[length:]
    owner = np.searchsorted(words.starts[which], starts, "right") - 1
    inside = (owner >= 0) & (ends <= words.ends[which][owner])
    starts, ends, owner = starts[inside], ends[inside], owner[inside]
    return span_hashes(words.data, starts, ends, ALPHANUMERIC.codes), owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), ALPHANUMERIC)
        langs = np.array(batch.column("lang").to_pylist(), object)
        own = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        names, lang = np.unique(langs.astype(str), return_inverse=True)
        everything = np.arange(len(words.starts))
        for length in (0, *LENGTHS):
            hashes, owner = parts(words, everything, length) if length else (words.hashes, everything)
            for k, name in enumerate(names):
                keys, times = np.unique(hashes[lang[own[owner]] == k], return_counts=True)
                columns = [pa.array(np.full(len(keys), length)), pa.array(keys.view(np.int64)), pa.array([name] * len(keys), pa.string()), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["length", "hash", "lang", "times"])


@dataclass
class Model:
    languages: list[str]
    known: dict[int, tuple[np.ndarray, np.ndarray]]  # by length (0: whole words): sorted hashes, log frequencies

    def look_up(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.known[length]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, values[at]

    def scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each language for each text."""
        kinds, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        found, values = self.look_up(kinds, 0)
        values = np.where(found[:, None], values, 0)
        open_ = np.flatnonzero(~found)
        for length in LENGTHS:
            if not len(open_):
                break
            order = np.argsort(at[open_])
            hashes, owner = parts(words, at[open_[order]], length)
            good, value = self.look_up(hashes, length)
            owner, value = open_[order[owner[good]]], value[good]
            times = np.bincount(owner, minlength=len(kinds))
            for k in range(len(self.languages)):
                sums = np.bincount(owner, value[:, k], len(kinds))
                values[:, k] += np.divide(sums, times, out=np.zeros(len(kinds)), where=times > 0)
            open_ = open_[times[open_] == 0]
        running = np.vstack((np.zeros(len(self.languages)), np.cumsum(values[which], axis=0)))
        return running[words.first[1:]] - running[words.first[:-1]]


def fit_languages(documents: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Frequencies from at most about ``sample`` texts of each ``lang``; None without any.

    The number of languages is taken to be small. Rows with a null text or
    language are left out; repeated rows count as often as they stand there.
    """
    rows = sampled(documents.where("text IS NOT NULL"), "lang", "doc_id", sample).select("text", F.col("lang").cast("string").alias("lang"))
    languages = sorted(row.lang for row in rows.select("lang").distinct().collect())
    if not languages:
        return None
    by_language = [F.sum(F.when(F.col("lang") == name, F.col("times")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    counts = saved(
        rows.mapInArrow(_count, "length long, hash long, lang string, times long")
        .groupBy("length", "hash")
        .agg(*by_language, F.sum("times").alias("times"))
    )
    known = {}
    for length in (0, *LENGTHS):
        top = counts.where(F.col("length") == length).orderBy(F.desc("times"), "hash").limit(MOST_KNOWN).toArrow()
        times = np.column_stack([top[f"n{i}"].to_numpy() for i in range(len(languages))]).astype(float)
        keys = top["hash"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        known[length] = keys[order], np.log((times + 0.5) / (times.sum(axis=0) + 0.5 * len(times) + 0.5))[order].astype(np.float32)
    return Model(languages, known)


def identify_languages(documents: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred``, a language of the model, and ``score``,
    its probability among them.

    Texts that are null or have no letter get ``und`` and 0, and so do all texts
    without a model. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, text):
            n = batch.num_rows
            names, score = [UNKNOWN] * n, np.zeros(n)
            if model:
                scores = model.scores(find_words(batch.column(text), ALPHANUMERIC))
                best = scores.argmax(axis=1)
                lettered = pc.fill_null(pc.match_substring_regex(batch.column(text), r"\pL"), False).to_pylist()
                names = [model.languages[k] if has else UNKNOWN for k, has in zip(best, lettered)]
                score = np.where(lettered, 1 / np.exp(scores - scores[np.arange(n), best][:, None]).sum(axis=1), 0)
            yield with_columns(batch, lang_pred=pa.array(names, pa.string()), score=pa.array(score))

    return documents.mapInArrow(run, added(documents, "lang_pred string, score double"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text in ``documents``, learnt from the rows not held out."""
    documents = table(spark, tables_dir, "documents").withColumn("held_out", remainder_of_id("doc_id", 5) == 0)
    model = fit_languages(documents.where("NOT held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")
