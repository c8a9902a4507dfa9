import random
from datetime import datetime, timezone

from pyspark.sql import functions as F
from tarmac.operators.ranking import positions, top_k


def test_positions_match_a_sort(spark):
    rng = random.Random(7)
    # one hot group holding most rows, some small groups and a null group
    rows = [("hot", rng.randint(0, 50), i) for i in range(3000)]
    rows += [(f"g{i % 7}", rng.randint(0, 5), 10_000 + i) for i in range(200)]
    rows += [(None, rng.randint(0, 5), 20_000 + i) for i in range(30)]
    frame = spark.createDataFrame(rows, "g string, v int, id int").repartition(6)
    got = {
        r["id"]: r["pos"]
        for r in positions(frame, ["g"], [F.col("v").asc(), F.col("id").asc()], "pos").collect()
    }
    expected = {}
    for group in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_global_positions_and_top_k(spark):
    frame = spark.createDataFrame([(i % 13, i) for i in range(500)], "a int, b int")
    ordered = positions(frame, [], [F.col("a").desc(), F.col("b").asc()], "p").collect()
    expected = sorted(((i % 13, i) for i in range(500)), key=lambda r: (-r[0], r[1]))
    assert sorted((r["p"], r["a"], r["b"]) for r in ordered) == [
        (i + 1, a, b) for i, (a, b) in enumerate(expected)
    ]
    top = top_k(frame, [F.col("b").desc()], 3, "rank").collect()
    assert [(r["rank"], r["b"]) for r in top] == [(1, 499), (2, 498), (3, 497)]


def _flight(fid, at, eid, gate="G1", run="r1"):
    t = datetime(2026, 9, 12, 12, at, tzinfo=timezone.utc)
    return (fid, run, "AO1", t.date(), "JFK", "LAX", t, None, "scheduled", gate, t, eid)


FLIGHT_DDL = (
    "flight_id string, source_run_id string, flight_number string, flight_date date, "
    "origin string, dest string, scheduled_dep timestamp, actual_dep timestamp, status string, "
    "gate string, last_event_at timestamp, last_event_id string"
)


def test_first_per_key_groups_nulls_and_orders(spark):
    from tarmac.operators.dedup import first_per_key

    frame = spark.createDataFrame(
        [("a", 3, "x"), ("a", 1, "y"), (None, 5, "z"), (None, 2, "w"), ("b", 1, "v")],
        "k string, n int, s string",
    )
    out = {r["k"]: (r["n"], r["s"]) for r in first_per_key(frame, ["k"], [F.col("n").asc()]).collect()}
    assert out == {"a": (1, "y"), None: (2, "w"), "b": (1, "v")}
