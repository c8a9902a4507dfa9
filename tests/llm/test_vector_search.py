import math
import random

from tarmac.llm.vector_search import nearest


def brute_force(rows, queries, k, scale=256):
    good = {}
    for key, vector in rows:
        if key is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            good[key] = [math.floor(scale * x) for x in vector]
    out = set()
    for q in set(queries) & good.keys():
        scores = [(-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_agrees_with_brute_force(spark):
    rng = random.Random(7)
    vector = lambda size: [rng.choice([-0.5, -0.1, 0.0, 0.25, rng.random()]) for _ in range(size)]
    rows = [(i, vector(6)) for i in range(400)] + [(400 + i, vector(3)) for i in range(4)]
    rows += [(500, None), (501, []), (502, [1.0, None] * 3), (503, [float("nan")] * 6), (504, [float("inf")] * 6), (None, vector(6))]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, score string")
    rows = [(row.vec_id, row.embedding) for row in vectors.collect()]
    found = nearest(vectors.repartition(4), vectors.where("vec_id % 10 = 0"), k=5).collect()
    assert {tuple(row) for row in found} == brute_force(rows, range(0, 510, 10), 5)
    assert len(found) == len(set(found))


def test_queries_that_are_not_among_the_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.random() for _ in range(4)]) for i in range(300)]
    # The queries match each other far better than any vector matches them.
    asked = [(1000 + i, [50 + rng.random() for _ in range(4)]) for i in range(40)]
    frames = [spark.createDataFrame(part, "vec_id long, embedding array<double>") for part in (rows, asked)]
    floors = lambda vector: [math.floor(256 * x) for x in vector]
    expected = set()
    for q, vector in asked:
        scores = sorted((-sum(a * b for a, b in zip(floors(vector), floors(v))), i) for i, v in rows)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in nearest(*frames).collect()} == expected


def test_large_components_and_no_rows(spark):
    vectors = spark.createDataFrame([(1, [3e5, 1.0]), (2, [3e5, 2.0]), (3, [3e5, 3.0])], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id = 1"))
    assert [row.vec_id for row in found.collect()] == [3, 2]
    assert nearest(vectors.limit(0), vectors).count() == 0
    assert nearest(vectors, vectors.limit(0)).count() == 0
