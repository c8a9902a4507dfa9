from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.operators.ranking import positions
from tests.test_normalize import faulty_feed

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(min_value=0, max_value=5)),
    min_size=0,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=6))
def test_positions_are_a_per_group_sort(spark, rows, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    frame = spark.createDataFrame(data, "g string, v int, id int").repartition(parts)
    got = {
        r["id"]: r["p"]
        for r in positions(frame, ["g"], [F.col("v").desc(), F.col("id").asc()], "p").collect()
    }
    expected = {}
    for group in {g for g, _, _ in data}:
        members = sorted((r for r in data if r[0] == group), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected


log_strategy = st.lists(
    st.tuples(
        st.sampled_from(["r1", "r2", "r3"]),
        st.sampled_from(["a1", "a2", "a3"]),
        st.sampled_from(["pending", "completed", "failed"]),
        st.integers(min_value=0, max_value=4),
        st.integers(min_value=0, max_value=9),
    ),
    min_size=1,
    max_size=25,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=log_strategy)
def test_ledger_fold_matches_a_model(spark, log):
    from datetime import datetime, timedelta

    from tarmac.plans.ledger import fold_ledger
    from tarmac.schemas import LEDGER_SCHEMA

    base = datetime(2026, 4, 2)
    rows = []
    for run, attempt, status, hour, n in log:
        done = status == "completed"
        rows.append((run, attempt, status, base + timedelta(hours=hour), 10,
                     n if done else None, n if done else None, 0 if done else None, 0 if done else None,
                     f"error {n}" if status == "failed" else None))
    got = {r["run_id"]: tuple(r) for r in fold_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    rank = {"completed": 3, "failed": 2, "pending": 1}
    expected = {}
    for run in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == run]
        current = max(mine, key=lambda r: (r[3], rank[r[2]], r[1]))
        done = [r for r in mine if r[2] == "completed"]
        last_done = max(done, key=lambda r: (r[3], r[1])) if done else None
        expected[run] = (
            run,
            min(r[3] for r in mine),
            last_done[3] if last_done else None,
            current[2],
            current[4],
            *(last_done[5:9] if last_done else (0, 0, 0, 0)),
            current[9][:1000] if current[2] == "failed" else None,
        )
    assert got == expected


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order=st.permutations(faulty_feed()), parts=st.integers(min_value=1, max_value=5))
def test_classification_ignores_arrival_order(spark, order, parts):
    from collections import Counter

    from tarmac.plans.normalize import Normalization
    from tests.feeds import SCAN_SCHEMA, scan_rows

    feed = faulty_feed()

    def outcome(rows):
        scan = spark.createDataFrame(scan_rows(rows), SCAN_SCHEMA).repartition(parts)
        decisions = Normalization(scan, persist=False).decisions.collect()
        by_key = {k: text for _, k, text, _ in scan_rows(rows)}
        return Counter((by_key[d["raw_key"]], d["disposition"], d["reject_reason"]) for d in decisions)

    baseline = outcome([text for text, _, _ in feed])
    assert outcome([text for text, _, _ in order]) == baseline
    expected = Counter(disposition for _, disposition, _ in feed)
    assert Counter(disposition for _, disposition, _ in baseline.elements()) == expected
