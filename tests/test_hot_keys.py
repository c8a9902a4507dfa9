"""A feed where one flight and one booking hold most of the rows, with many
invalid rows whose keys are null; all made up for the test. The result must
match the brute force whatever the skew."""

import json

from pyspark.sql import functions as F

from tarmac.plans import state
from tarmac.plans.normalize import Normalization
from tests.feeds import LIMA, OSLO, RUN, SCAN_SCHEMA, only, scan_rows, trip_events
from tests.test_classification_bruteforce import brute_force


def hot_feed():
    events = trip_events()
    hot = only(trip_events(OSLO), "passenger_checkin")
    rows = [json.dumps(e) for e in events]
    for i in range(2500):
        rows.append(json.dumps(dict(hot, event_id=f"hot-{i}", pax_id=f"{hot['flight_id']}-H{i:05d}")))
    for i in range(600):
        rows.append(json.dumps(dict(hot, event_id=f"nullflight-{i}", flight_id=None)))
    other = only(trip_events(LIMA), "passenger_checkin")
    for i in range(300):
        source = hot if i % 2 else other
        rows.append(json.dumps(dict(source, event_id=f"shared-{i}", pax_id="shared-booking")))
    rows += rows[:50]
    return rows


def test_hot_groups_match_brute_force(spark):
    rows = hot_feed()
    scan = spark.createDataFrame(scan_rows(rows), SCAN_SCHEMA).repartition(7)
    norm = Normalization(scan, persist=False)
    parsed = [r.asDict() for r in norm.parsed.drop("payload", "payload_base64").collect()]
    payloads = {(RUN, key): text for _, key, text, _ in scan_rows(rows)}
    expected = brute_force(parsed, payloads)
    got = {
        (r["run_id"], r["raw_key"]): (r["disposition"], r["reject_reason"])
        for r in norm.decisions.collect()
    }
    assert got == expected
    board = state.passenger_checkins(norm.events).groupBy("flight_id").count()
    counts = {r["flight_id"]: r["count"] for r in board.collect()}
    assert counts[OSLO.flight_id(RUN)] == 2502
    assert norm.booking_conflicts.filter(F.col("pax_id") == "shared-booking").count() == 1
