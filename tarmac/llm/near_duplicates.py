"""Join documents whose sets of word n-grams are similar, by Jaccard similarity.

Two similar sets share one of their rarest few n-grams, which brings both into a
common block. A block is searched with an R-tree over count vectors: a set's
n-grams are hashed into groups and counted, and two sets can share no more than
the smaller count of each group. All pairs that could be similar by this bound are
compared n-gram by n-gram, each in the first block that both sets are in. Links are
counted there and not listed, as many alike texts have very many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import component_roots
from tarmac.llm.corpus import ASKED, Questions, answered, bucket_count, chunked, opened, with_answers
from tarmac.llm.frames import added, saved, table
from tarmac.llm.words import SPACED_FOLDED, find_words, mixed, run_hashes

GROUPS = 32  # dimensions of a count vector
LEAF = 64  # sets in a leaf of the tree
BLOCK = 4000  # sets in a part of a block
NONE = np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; a shorter text is one n-gram."""
    words = find_words(texts, SPACED_FOLDED)
    runs, sets = run_hashes(words.hashes, n), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        sets.append(np.unique(runs[a : b - n + 1]) if b - a >= n else run_hashes(words.hashes[a:b], b - a) if b > a else runs[:0])
    return sets


def fingerprint(shingles: np.ndarray) -> int:
    """A number that tells different sets apart."""
    return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def sharing(lists: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that counts the values one list has in common with each of some others."""
    sizes = np.array([len(x) for x in lists])
    stops = np.cumsum(sizes)
    _, ids = np.unique(np.concatenate(lists), return_inverse=True)
    marked = np.zeros(len(ids), bool)

    def shared(i: int, others: np.ndarray) -> np.ndarray:
        own = ids[stops[i] - sizes[i] : stops[i]]
        marked[own] = True
        bounds = np.concatenate(([0], np.cumsum(sizes[others])))
        places = np.repeat(stops[others] - sizes[others] - bounds[:-1], sizes[others]) + np.arange(bounds[-1])
        found = np.concatenate(([0], np.cumsum(marked[ids[places]])))
        marked[own] = False
        return found[bounds[1:]] - found[bounds[:-1]]

    return shared


def similar_pairs(
    sets: list[np.ndarray], percent: int, copies: np.ndarray, parts: np.ndarray, earlier: list[np.ndarray]
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many documents have a set similar to each set, and links that connect all similar sets.

    ``copies`` are the documents of each set. If the sets come from two ``parts``,
    only pairs across them count; pairs with a common ``earlier`` block never do.
    """
    sizes, owner = np.array([len(s) for s in sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    everything = np.concatenate(sets)
    counts = np.bincount(owner * GROUPS + (everything % np.uint64(GROUPS)).astype(np.int64), minlength=len(sets) * GROUPS)
    counts = counts.reshape(-1, GROUPS)
    # Leaves hold neighbours by size, then by their counts.
    order = np.lexsort((*counts[:, :3].T, sizes))
    sizes, counts, copies, parts = sizes[order], counts[order].astype(np.int32), copies[order], parts[order]
    begins = np.arange(0, len(sets), LEAF)
    highest, smallest = np.maximum.reduceat(counts, begins), sizes[begins]
    common, common_blocks = sharing([sets[i] for i in order]), sharing([earlier[i] for i in order])
    across, some_earlier = parts.min() != parts.max(), any(map(len, earlier))
    label, linked, links = np.arange(len(sets)), np.zeros(len(sets), np.int64), []
    needed = lambda size, other: -(-percent * (size + other) // (100 + percent))
    for i in range(len(sets) - 1):
        leaves = np.flatnonzero(np.minimum(highest, counts[i]).sum(axis=1) >= needed(sizes[i], smallest))
        leaves = leaves[(leaves + 1) * LEAF > i + 1]
        near = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        near = near[(near > i) & (near < len(sets))]
        if across:
            near = near[parts[near] != parts[i]]
        near = near[np.minimum(counts[near], counts[i]).sum(axis=1) >= needed(sizes[i], sizes[near])]
        if some_earlier and len(near):
            near = near[common_blocks(i, near) == 0]
        if not len(near):
            continue
        shared = common(i, near)
        near = near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]
        linked[i] += copies[near].sum()
        linked[near] += copies[i]
        for k in near[label[near] != label[i]].tolist():
            if label[k] != label[i]:
                label[label == label[k]] = label[i]
                links.append((int(order[i]), int(order[k])))
    out = np.empty_like(linked)
    out[order] = linked
    return out, links


def _first_of_each(values: np.ndarray) -> tuple[np.ndarray, int, int]:
    out = np.zeros(len(values), bool)
    out[np.unique(values, return_index=True)[1]] = True
    return out, 0, 0


def _documents_with(values: np.ndarray) -> tuple[np.ndarray, int, int]:
    """How many sets have each n-gram: up to 9 the number, then its size by powers of 1.1."""
    ordered = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(values) else np.empty(0, int)
    sizes = np.diff(np.append(first, len(values)))
    levels = np.where(sizes < 10, sizes, np.minimum(255, 10 + np.log(np.maximum(sizes, 10) / 10) / np.log(1.1))).astype(np.uint8)
    return levels[np.searchsorted(ordered[first], values)], 0, 0


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that are linked by similar texts.

    Returns the id, ``n_shingles`` (distinct n-grams of words between white
    space, A-Z as a-z), ``component_id``, the smallest id reachable over links,
    its own included, and ``n_links``, the number of other documents it is linked
    with. Two documents are linked when their sets' intersection has
    at least ``percent`` per cent of the size of their union. A text of fewer
    words is one n-gram; null texts and texts without words are linked with
    nothing. Every row is a document, and rows may repeat ids and texts.
    """
    chunks = chunked(documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")))
    buckets = bucket_count(chunks)

    def different(documents: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, dict[int, np.ndarray]]:
        """Every document's set and its number, and the sets that differ within the chunk."""
        sets = shingle_sets(documents.column("text"), n)
        nodes = np.array([fingerprint(s) for s in sets], np.int64)
        return sets, nodes, {node: s for node, s in zip(nodes.tolist(), sets) if len(s)}

    def asking(of_sets: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, rows in zip(batch.column("chunk").to_pylist(), batch.column("rows")):
                    own = different(opened(rows.as_py()))[2]
                    values = np.array([*own], np.int64).view(np.uint64) if of_sets else np.concatenate([NONE, *own.values()])
                    yield Questions(values, buckets).rows(chunk, values if of_sets else values.astype("<u4"))

        return run

    copies = answered(chunks.mapInArrow(asking(True), ASKED), np.dtype("<u8"), _first_of_each)
    counts = answered(chunks.mapInArrow(asking(False), ASKED), np.dtype("<u4"), _documents_with)
    answers = copies.withColumn("of_sets", F.lit(True)).unionByName(counts.withColumn("of_sets", F.lit(False)))

    def describe(chunk: int, batch: pa.RecordBatch, answers: pa.Table) -> pa.Table:
        """A row for each document; the first copy of a set that may have partners comes
        with its n-grams and the rarest of them, of which similar sets share one."""
        sets, nodes, own = different(batch)
        of_sets = answers["of_sets"].to_numpy()
        names, hashes = np.array([*own], np.int64).view(np.uint64), np.concatenate([NONE, *own.values()])
        first = Questions(names, buckets).answers(answers.filter(pa.array(of_sets)), bool)
        count = Questions(hashes, buckets).answers(answers.filter(pa.array(~of_sets)), np.uint8)
        shingles, rare, at = [None] * len(sets), [None] * len(sets), 0
        places = {node: i for i, node in enumerate(nodes.tolist())}
        for (node, s), is_first in zip(own.items(), first):
            times, at = count[at : at + len(s)], at + len(s)
            chosen = np.lexsort((s, times))[: len(s) - -(-percent * len(s) // 100) + 1]
            chosen = chosen[times[chosen] > 1]
            if is_first and len(chosen):
                shingles[places[node]], rare[places[node]] = s.tobytes(), s[chosen].view(np.int64)
        columns = pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes), pa.array(shingles, pa.binary()), pa.array(rare, pa.list_(pa.int64()))
        return pa.table([batch.column("id"), *columns], ["id", "n_shingles", "node", "shingles", "rare"])

    schema = added(documents.select(F.col(doc_id).alias("id")), "n_shingles long, node long, shingles binary, rare array<long>")
    described = saved(with_answers(chunks, answers, describe, schema))
    candidates = described.where("shingles IS NOT NULL")
    # A block for each rare n-gram, named by the smallest set in it; most blocks of alike sets have the same name.
    rare = candidates.select("node", F.explode("rare").alias("shingle"))
    groups = rare.groupBy("shingle").agg(F.min("node").alias("block"), F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / F.lit(BLOCK)).cast("int")
    members = rare.join(groups, "shingle").groupBy("node", "block").agg(F.max(parts).alias("own_parts"))
    # All sets of a block use its largest number of parts; each goes to all pairs of parts with its own.
    parts = members.groupBy("block").agg(F.max("own_parts").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = members.groupBy("node").agg(F.collect_set("block").alias("blocks"))
    copies = described.where("n_shingles > 0").groupBy("node").agg(F.count("*").alias("copies"))
    sent = (
        members.join(parts, "block")
        .select("node", "block", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("node", "block", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(blocks, "node")
        .withColumn("earlier", F.filter("blocks", lambda x: x < F.col("block")))
        .drop("blocks")
        .join(copies, "node")
        .join(candidates.select("node", "shingles"), "node")
    )

    def link(rows: pa.Table) -> pa.Table:
        """Each linked set with itself and the number of documents, then links without a number."""
        nodes, links, linked = rows["node"].to_numpy(), [], np.zeros(rows.num_rows, np.int64)
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        parts = rows["part"].to_numpy()
        if rows.num_rows > 1 and (low == high or parts.min() != parts.max()):
            sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
            earlier = [np.array(x, np.int64) for x in rows["earlier"].to_pylist()]
            linked, links = similar_pairs(sets, percent, rows["copies"].to_numpy(), parts, earlier)
        some, ends = np.flatnonzero(linked), np.array(links, np.int64).reshape(-1, 2)
        columns = [nodes[np.append(some, ends[:, 0])], nodes[np.append(some, ends[:, 1])], np.append(linked[some], np.zeros(len(ends), np.int64))]
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["a", "b", "linked"])

    links = saved(sent.groupBy("block", "low", "high").applyInArrow(link, "a long, b long, linked long"))
    roots = component_roots(links)
    linked = links.where("linked > 0").select(F.col("a").alias("node"), "linked")
    linked = linked.unionByName(copies.where("copies > 1").select("node", (F.col("copies") - 1).alias("linked")))
    facts = saved(linked.groupBy("node").agg(F.sum("linked").alias("n_links")).join(roots, "node", "left"))
    nodes = described.select("id", "n_shingles", "node").join(facts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = nodes.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    # Texts without words have no component to look up.
    return (
        nodes.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root")))
        .join(smallest, "root", "left")
        .select(
            F.col("id").alias(doc_id),
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
            F.when(F.col("n_shingles") > 0, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        )
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents``."""
    return near_duplicates(table(spark, tables_dir, "documents"))
