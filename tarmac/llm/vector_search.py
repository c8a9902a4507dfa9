"""Exact top-k search by inner product with the threshold algorithm.

Each block of vectors is read from lists sorted by single dimensions, best
values first. What a vector not yet seen can score at most is the product of the
query and the values at the lists' current depth; a query is done with a block
as soon as that falls below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.frames import table

QUERY_BLOCK = 32768  # queries that a scan of the table answers at once
PILOTS = 2048  # vectors whose scores give the scan thresholds to begin with
FIRST_DEPTH = 16
EXACT_FLOAT = 1 << 53


class Best:
    """The k best (score, id) of each query so far; of equal scores the smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floor = np.full(len(ids), -np.inf) if floor is None else floor
        self.found = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)  # query, score, id

    def read(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a block of vectors."""
        n, order = len(ids), np.argsort(vectors, axis=0)
        low = np.take_along_axis(vectors, order, axis=0)
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        unseen, depth, step = np.ones(n, bool), 0, FIRST_DEPTH
        active = np.arange(len(self.ids))
        while depth < n and unseen.any():
            bound = up[active] @ low[n - 1 - depth] + down[active] @ low[depth]
            active = active[bound >= self.floor[active]]
            if not len(active):
                return
            ends = order[depth : depth + step], order[max(0, n - depth - step) : n - depth]
            rows = np.unique(np.concatenate(ends))
            rows = rows[unseen[rows]]
            unseen[rows] = False
            self._score(active, ids[rows], vectors[rows])
            depth, step = depth + step, 2 * step

    def _score(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(ids):
            return
        scores = self.vectors[queries] @ vectors.T
        scores = np.where(self.ids[queries][:, None] == ids, -np.inf, scores.astype(float))
        if len(ids) >= self.k:
            kth = np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            self.floor[queries] = np.maximum(self.floor[queries], kth)
        q, i = np.nonzero((scores >= self.floor[queries][:, None]) & (scores > -np.inf))
        new = queries[q], scores[q, i], ids[i]
        query, score, key = (np.concatenate(pair) for pair in zip(self.found, new))
        order = np.lexsort((key, -score, query))
        query, score, key = query[order], score[order], key[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        self.found = tuple(x[rank < self.k] for x in (query, score, key))


def _blocks(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors, apart for each number of dimensions."""
    lists = batch.column("vector")
    sizes = np.diff(lists.offsets.to_numpy())
    ids = batch.column("id").to_numpy()
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = lists.take(pa.array(rows)).flatten().to_numpy().astype(float).reshape(-1, size)
        values = np.floor(scale * values)
        if np.abs(values).max() ** 2 * size >= EXACT_FLOAT:
            values = values.astype(np.int64)
        yield ids[rows], values


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding", scale: float = 256.0
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank`` from
    1, the vector's id under ``vec_id`` and ``score``; ties go to the smaller id.
    A vector never answers a query of its own id. Rows whose id or vector is
    null, or whose vector is empty or holds null or non-finite components, take
    no part; vectors of another length than the query's are not compared. A
    repeated vector can take several ranks, a repeated query id is answered
    once. Scores must fit a long.
    """
    spark = vectors.sparkSession
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = lambda frame: frame.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite
    )
    rows, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    parts = -(-max(1, asked.count()) // QUERY_BLOCK)

    def scan(blocks: list):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(ids, values, k, floor.copy()) for ids, values, floor in blocks.value]
            for batch in batches:
                for ids, values in _blocks(batch, scale):
                    for state in best:
                        if state.vectors.shape[1] == values.shape[1]:
                            state.read(ids, values)
            for state in best:
                query, score, key = state.found
                columns = [pa.array(state.ids[query]), pa.array(key), pa.array(score.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", vec_id, "score"])

        return run

    # Only scores of rows that the scan will meet are safe thresholds.
    first = rows.limit(PILOTS).collect()
    columns = [pa.array([row.id for row in first], pa.int64()), pa.array([row.vector for row in first], pa.list_(pa.float64()))]
    pilots = {values.shape[1]: (ids, values) for ids, values in _blocks(pa.RecordBatch.from_arrays(columns, ["id", "vector"]), scale)}

    found = None
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        prepared = []
        for batch in block.to_batches():
            for ids, values in _blocks(batch, scale):
                pilot = Best(ids, values, k)
                if values.shape[1] in pilots:
                    pilot.read(*pilots[values.shape[1]])
                prepared.append((ids, values, pilot.floor))
        one = rows.mapInArrow(scan(spark.sparkContext.broadcast(prepared)), f"query_id long, `{vec_id}` long, score long")
        found = one if found is None else found.unionByName(one)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", vec_id, "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` of each vector whose id is divisible by 50."""
    embeddings = table(spark, tables_dir, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 50 = 0"))
