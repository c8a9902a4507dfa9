import json

from pyspark.sql import functions as F

from tarmac.plans import outcomes, state
from tarmac.plans.normalize import BOOKING_CONFLICT, PARENT_MISMATCH, Normalization
from tests.feeds import CAIRO, LIMA, OSLO, RUN, SCAN_SCHEMA, only, payload, scan_rows, trip_events

ALL_ROW_CODES = [
    "malformed_json",
    "unsupported_schema",
    "run_id_mismatch",
    "invalid_event_id",
    "invalid_flight_id",
    "invalid_flight_number",
    "unknown_event_type",
    "invalid_route",
    "invalid_timestamp",
    "invalid_scheduled_dep",
    "invalid_delay_min",
    "invalid_actual_dep",
    "invalid_pax_id",
    "missing_gate",
]


def normalize(spark, payloads, run=RUN, partitions=None):
    scan = spark.createDataFrame(scan_rows(payloads, run), SCAN_SCHEMA)
    if partitions:
        scan = scan.repartition(partitions)
    return Normalization(scan, persist=False)


def counts(norm):
    rows = norm.decisions.groupBy("disposition").count().collect()
    return {r["disposition"]: r["count"] for r in rows}


def test_trips_end_in_their_latest_state(spark):
    norm = normalize(spark, [payload(e) for e in trip_events()])
    assert counts(norm) == {"valid": 12}
    flights = {f["flight_number"]: (f["status"], f["gate"]) for f in state.flight_state(norm.events).collect()}
    assert flights == {"QX7": ("departed", "22"), "HK220": ("delayed", None), "ZU31": ("scheduled", "C9")}
    delays = state.delay_observations(norm.events).collect()
    assert sorted((d["delay_min"], d["reason"]) for d in delays) == [(35, "unspecified"), (80, "unspecified")]
    assert state.passenger_checkins(norm.events).count() == 3


def faulty_feed():
    """Sent payloads, each with the disposition and reject reason it must get.

    The faults are planted for the test, one stage of classification after another.
    """
    oslo, lima = trip_events(OSLO), trip_events(LIMA)
    departure, checkin, gate = only(oslo, "flight_departed"), only(oslo, "passenger_checkin"), only(oslo, "gate_change")
    feed = [(payload(e), "valid", None) for e in oslo + lima]
    # row rules: alone, and two at once in the order of the rules
    feed.append((payload(gate | {"event_id": "g1", "gate": "  "}), "rejected", "missing_gate"))
    late = {"event_id": "d1", "actual_dep": "2026-11-03T06:32:00Z"}
    feed.append((payload(departure | late), "rejected", "invalid_actual_dep"))
    feed.append((payload(gate | {"event_id": "g2", "gate": None, "dest": "Oslo"}), "rejected", "invalid_route;missing_gate"))
    # a flight nobody scheduled, and one event that names another departure time
    feed.append((payload(gate | {"event_id": "g3", "flight_id": "ghost"}), "rejected", PARENT_MISMATCH))
    moved = {"event_id": "g4", "scheduled_dep": "2026-11-03T07:25:00Z"}
    feed.append((payload(gate | moved), "rejected", PARENT_MISMATCH))
    # one booking on two flights takes both check-ins down
    for number, event in enumerate((checkin, only(lima, "passenger_checkin"))):
        feed.append((payload(event | {"event_id": f"b{number}", "pax_id": "twice"}), "rejected", BOOKING_CONFLICT))
    # the same fact under a later event ID
    feed.append((payload(gate | {"event_id": "resent"}), "duplicate", None))
    return feed


def test_faulty_feed(spark):
    feed = faulty_feed()
    norm = normalize(spark, [text for text, _, _ in feed])
    decided = sorted(norm.decisions.collect(), key=lambda r: r["raw_key"])
    found = [(text, r["disposition"], r["reject_reason"]) for (text, _, _), r in zip(feed, decided)]
    assert found == feed
    assert outcomes.rejected_events(norm.classified).count() == 7


def test_order_and_partitioning_do_not_matter(spark):
    rows = [text for text, _, _ in faulty_feed()]
    a = normalize(spark, rows).decisions.collect()
    b = normalize(spark, list(reversed(rows)), partitions=5).decisions.collect()
    # raw keys follow list position, so compare dispositions by payload instead
    by_payload_a = _dispositions_by_payload(spark, rows, a)
    by_payload_b = _dispositions_by_payload(spark, list(reversed(rows)), b)
    assert by_payload_a == by_payload_b


def _dispositions_by_payload(spark, rows, decisions):
    keys = {r[1]: r[2] for r in scan_rows(rows)}
    out = {}
    for d in decisions:
        out.setdefault(keys[d["raw_key"]], []).append((d["disposition"], d["reject_reason"]))
    return {k: sorted(v) for k, v in out.items()}


def test_empty_input(spark):
    norm = normalize(spark, [])
    assert norm.decisions.count() == 0
    assert state.flight_state(norm.events).count() == 0


def test_contested_booking_rejects_every_checkin(spark):
    events = trip_events(OSLO, LIMA)
    rows = [e for e in events if e["event_type"] == "flight_scheduled"]
    rows += [e | {"pax_id": "shared"} for e in events if e["event_type"] == "passenger_checkin"]
    norm = normalize(spark, [payload(e) for e in rows])
    conflicts = norm.booking_conflicts.collect()
    assert [(c["pax_id"], c["flights"], c["checkins"]) for c in conflicts] == [("shared", 2, 3)]
    assert state.passenger_checkins(norm.events).count() == 0
    rejected = outcomes.rejected_events(norm.classified).collect()
    assert [r["reason"] for r in rejected] == [BOOKING_CONFLICT] * 3


BAD_ROWS = [
    ("flight_delay", {"schema_version": 2}, "unsupported_schema"),
    ("flight_delay", {"schema_version": "1.0"}, "unsupported_schema"),
    ("flight_delay", {"run_id": "another run"}, "run_id_mismatch"),
    ("flight_delay", {"flight_id": "F" * 129}, "invalid_flight_id"),
    ("flight_delay", {"flight_number": None}, "invalid_flight_number"),
    ("flight_delay", {"event_type": "FLIGHT_DELAY"}, "unknown_event_type"),
    ("flight_delay", {"dest": "BOG"}, "invalid_route"),
    ("flight_delay", {"origin": "bog"}, "invalid_route"),
    ("flight_delay", {"origin": "BOG\n"}, "invalid_route"),
    ("flight_delay", {"timestamp": "2026-09-12T10:00:00+0530"}, "invalid_timestamp"),
    ("flight_delay", {"timestamp": "10:00:00Z"}, "invalid_timestamp"),
    ("flight_delay", {"scheduled_dep": "soon"}, "invalid_scheduled_dep"),
    ("flight_delay", {"delay_min": 2000}, "invalid_delay_min"),
    ("flight_delay", {"delay_min": "ten"}, "invalid_delay_min"),
    ("flight_departed", {"actual_dep": None}, "invalid_actual_dep"),
    ("passenger_checkin", {"pax_id": "P" * 201}, "invalid_pax_id"),
    ("gate_change", {"gate": None}, "missing_gate"),
]


def test_each_row_rule(spark):
    events = trip_events()
    bases = {"flight_delay": only(events, "flight_delay")}
    bases |= {kind: only(trip_events(OSLO), kind) for kind in ("flight_departed", "passenger_checkin", "gate_change")}
    rows = [payload(e) for e in events]
    rows += [payload(bases[kind] | {"event_id": f"bad-{i}"} | change) for i, (kind, change, _) in enumerate(BAD_ROWS)]
    rows.append(payload(bases["flight_delay"] | {"event_id": "   "}))
    decisions = {r["event_id"]: r for r in normalize(spark, rows).decisions.collect()}
    for i, (_, _, code) in enumerate(BAD_ROWS):
        assert decisions[f"bad-{i}"]["disposition"] == "rejected"
        assert decisions[f"bad-{i}"]["reject_reason"] == code
    assert decisions[None]["reject_reason"] == "invalid_event_id"
    assert sum(d["disposition"] == "valid" for d in decisions.values()) == len(events)


def test_malformed_and_blank_payloads(spark):
    norm = normalize(spark, ['{"broken":', "[1, 2]", "null", "", None])
    reasons = sorted(r["reject_reason"] for r in norm.decisions.collect())
    everything = ";".join(ALL_ROW_CODES)
    without_malformed = ";".join(ALL_ROW_CODES[1:])
    assert reasons == sorted([everything] * 4 + [without_malformed])


def test_lenient_parse_and_typed_fields(spark):
    doc = "{'schema_version': '1', 'delay_min': '  0042 ', 'gate': ' B7 ', 'gate': 'B8'} junk"
    norm = normalize(spark, [doc, json.dumps({"delay_min": "2.5", "timestamp": "2026-09-12T10:00:00.123456-02:00"})])
    rows = {r["raw_key"][-7:-5]: r for r in norm.parsed.collect()}
    first, second = rows["00"], rows["01"]
    assert first["malformed"] is False
    assert first["schema_version"] == "1"
    assert first["gate"] == "B8"
    assert first["delay_value"] == 42
    assert second["delay_value"] is None
    assert second["event_at"].isoformat() == "2026-09-12T12:00:00.123456"


def test_later_reschedule_is_a_conflict(spark):
    events = trip_events(CAIRO)
    first = only(events, "flight_scheduled")
    moved = {"event_id": "moved", "timestamp": "2026-11-03T20:00:00Z", "scheduled_dep": "2026-11-04T15:00:00Z"}
    norm = normalize(spark, [payload(e) for e in [first | moved, *events]])
    assert norm.schedule_conflicts.count() == 1
    assert [p["event_id"] for p in norm.schedule_parents.collect()] == [first["event_id"]]
