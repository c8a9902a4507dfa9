"""Classification at scale against a brute-force re-implementation.

The brute force takes the parsed fields (parsing is pinned by the unit tests)
and applies the rules, parent schedules, booking conflicts and both
de-duplication stages with plain Python over every record.
"""

import hashlib
import re
from collections import defaultdict

import pytest

from tarmac import jobs

TYPES = {"flight_scheduled", "gate_change", "passenger_checkin", "flight_delay", "flight_departed"}
CODE = re.compile(r"[A-Z]{3}")


def row_codes(r):
    def fails(test):
        return test is not True

    def length_ok(v, n):
        return v is not None and len(v) <= n

    t = r["event_type"]
    codes = []

    def rule(code, ok):
        if fails(ok):
            codes.append(code)

    rule("malformed_json", not r["malformed"])
    rule("unsupported_schema", None if r["schema_version"] is None else r["schema_version"] == "1")
    rule("run_id_mismatch", None if r["payload_run_id"] is None else r["payload_run_id"] == r["run_id"])
    rule("invalid_event_id", length_ok(r["event_id"], 128))
    rule("invalid_flight_id", length_ok(r["flight_id"], 128))
    rule("invalid_flight_number", length_ok(r["flight_number"], 128))
    rule("unknown_event_type", None if t is None else t in TYPES)
    o, d = r["origin"], r["dest"]
    route = None if o is None or d is None else bool(
        CODE.fullmatch(o) and CODE.fullmatch(d) and o != d
    )
    rule("invalid_route", route)
    rule("invalid_timestamp", r["event_at"] is not None)
    rule("invalid_scheduled_dep", r["scheduled_at"] is not None)

    def typed(kind, ok):
        if t is None:
            return True if ok is True else None
        return True if t != kind else ok

    dv = r["delay_value"]
    rule("invalid_delay_min", typed("flight_delay", None if dv is None else 0 <= dv <= 1440))
    aa, ea = r["actual_at"], r["event_at"]
    rule("invalid_actual_dep", typed("flight_departed", None if aa is None or ea is None else aa == ea))
    rule("invalid_pax_id", typed("passenger_checkin", length_ok(r["pax_id"], 200)))
    rule("missing_gate", typed("gate_change", r["gate"] is not None))
    return ";".join(codes)


def brute_force(parsed, payloads):
    rows = []
    for r in parsed:
        r = dict(r)
        r["error"] = row_codes(r)
        if r["event_type"] != "passenger_checkin":
            r["pax_id"] = None
        text = payloads[(r["run_id"], r["raw_key"])]
        r["sha"] = None if text is None else hashlib.sha256(text.encode()).hexdigest()
        rows.append(r)
    parents = {}
    for r in rows:
        if r["error"] == "" and r["event_type"] == "flight_scheduled":
            key = (r["run_id"], r["flight_id"])
            rank = (r["event_at"], r["event_id"], r["sha"], r["raw_key"])
            if key not in parents or rank < parents[key][0]:
                parents[key] = (rank, r)
    for r in rows:
        r["reason"] = r["error"] or None
        if r["reason"] is None:
            p = parents.get((r["run_id"], r["flight_id"]))
            same = p is not None and all(
                r[c] == p[1][c] for c in ("origin", "dest", "flight_number", "scheduled_at")
            )
            if not same:
                r["reason"] = "missing_or_conflicting_schedule"
    flights_by_pax = defaultdict(set)
    for r in rows:
        if r["reason"] is None and r["event_type"] == "passenger_checkin":
            flights_by_pax[(r["run_id"], r["pax_id"])].add(r["flight_id"])
    for r in rows:
        if r["reason"] is None and r["event_type"] == "passenger_checkin":
            if len(flights_by_pax[(r["run_id"], r["pax_id"])]) > 1:
                r["reason"] = "booking_assigned_to_multiple_flights"
    first = {}
    for r in rows:
        if r["reason"] is None:
            key = (r["run_id"], r["event_id"])
            if key not in first or (r["sha"], r["raw_key"]) < (first[key]["sha"], first[key]["raw_key"]):
                first[key] = r
    second = {}
    for r in first.values():
        key = (r["run_id"], r["event_type"], r["flight_id"], r["event_at"], r["pax_id"])
        if key not in second or (r["event_id"], r["raw_key"]) < (second[key]["event_id"], second[key]["raw_key"]):
            second[key] = r
    kept = {(r["run_id"], r["raw_key"]) for r in second.values()}
    out = {}
    for r in rows:
        key = (r["run_id"], r["raw_key"])
        if r["reason"] is not None:
            out[key] = ("rejected", r["reason"])
        else:
            out[key] = ("valid" if key in kept else "duplicate", None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classification_matches_brute_force(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    parsed = [r.asDict() for r in jobs.parse_events(spark, tables).collect()]
    payloads = {
        (r["run_id"], r["raw_key"]): r["payload"]
        for r in jobs.scan_run_records(spark, tables).collect()
    }
    expected = brute_force(parsed, payloads)
    got = {
        (r["run_id"], r["raw_key"]): (r["disposition"], r["reason"])
        for r in jobs.classify_records(spark, tables).collect()
    }
    assert got == expected


def _iso(moment):
    text = moment.strftime("%Y-%m-%dT%H:%M:%S")
    if moment.microsecond % 1000:
        return f"{text}.{moment.microsecond:06d}Z"
    return f"{text}.{moment.microsecond // 1000:03d}Z"


def _json_string(value):
    import json

    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_derived_tables_match_brute_force(spark, data_dir, scale):
    from decimal import ROUND_HALF_UP, Decimal

    tables = f"{data_dir}/{scale}"
    events = [r.asDict() for r in jobs.dedup_events(spark, tables).collect()]
    state_rank, gate_rank = {}, {}
    for e in events:
        key = (e["run_id"], e["flight_id"])
        rank = (e["event_at"], e["event_id"])
        if e["event_type"] in ("flight_scheduled", "flight_delay", "flight_departed"):
            if key not in state_rank or rank > state_rank[key][0]:
                state_rank[key] = (rank, e)
        if e["gate"] is not None and (key not in gate_rank or rank > gate_rank[key][0]):
            gate_rank[key] = (rank, e)
    expected_flights = {}
    for key, (_, e) in state_rank.items():
        status = {"flight_departed": "departed", "flight_delay": "delayed"}.get(e["event_type"], "scheduled")
        expected_flights[key] = (
            e["flight_number"], e["scheduled_at"].date(), e["origin"], e["dest"], e["scheduled_at"],
            e["actual_at"] if status == "departed" else None, status,
            gate_rank[key][1]["gate"] if key in gate_rank else None, e["event_at"], e["event_id"],
        )
    got = {
        (r["source_run_id"], r["flight_id"]): tuple(r)[2:]
        for r in jobs.flight_state(spark, tables).collect()
    }
    assert got == expected_flights

    delays = {}
    for e in events:
        if e["event_type"] == "flight_delay":
            doc = '{"flight_id":%s,"event_at":"%s"}' % (_json_string(e["flight_id"]), _iso(e["event_at"]))
            delay_id = hashlib.sha256(doc.encode()).hexdigest()
            delays[(e["run_id"], delay_id)] = (e["flight_id"], e["delay_min"], e["reason"] or "unspecified", e["event_at"])
    got_delays = {
        (r["run_id"], r["delay_id"]): (r["flight_id"], r["delay_min"], r["reason"], r["occurred_at"])
        for r in jobs.delay_observations(spark, tables).collect()
    }
    assert got_delays == delays

    bookings = {}
    for e in events:
        if e["event_type"] == "passenger_checkin":
            key = (e["run_id"], e["pax_id"])
            if key not in bookings or (e["event_at"], e["event_id"]) < bookings[key][:2]:
                bookings[key] = (e["event_at"], e["event_id"], e["flight_id"])
    pax_per_flight = defaultdict(int)
    for (run, _), (_, _, flight) in bookings.items():
        pax_per_flight[(run, flight)] += 1
    latest = {}
    for (run, _), (flight, minutes, reason, at) in delays.items():
        if (run, flight) not in latest or at > latest[(run, flight)][0]:
            latest[(run, flight)] = (at, minutes, reason)
    board = {
        key: (pax_per_flight.get(key, 0), latest.get(key, (None, None, None))[1],
              latest.get(key, (None, None, None))[2])
        for key in expected_flights
    }
    got_board = {
        (r["source_run_id"], r["flight_id"]): (r["passengers"], r["delay_min"], r["delay_reason"])
        for r in jobs.flight_board(spark, tables).collect()
    }
    assert got_board == board

    summary = {}
    runs = [r["run_id"] for r in spark.read.parquet(f"{tables}/run_manifests.parquet").select("run_id").collect()]
    for run in runs:
        rows = [(k, v) for k, v in expected_flights.items() if k[0] == run]
        n = len(rows)
        departed = sum(1 for _, v in rows if v[6] == "departed")
        total = sum((board[k][1] or 0) for k, _ in rows)
        avg = float((Decimal(total) / Decimal(n)).quantize(Decimal("0.1"), ROUND_HALF_UP)) if n else 0.0
        delayed = sum(1 for k, _ in rows if (board[k][1] or 0) > 0)
        pax = sum(board[k][0] for k, _ in rows)
        summary[run] = (n, departed, n - departed, avg, delayed, pax)
    got_summary = {r["run_id"]: tuple(r)[1:] for r in jobs.operations_summary(spark, tables).collect()}
    assert got_summary == summary

    edges, touches = defaultdict(int), defaultdict(int)
    for v in expected_flights.values():
        edges[(v[2], v[3])] += 1
        for airport in {v[2], v[3]}:
            touches[airport] += 1
    network = {k: (n, touches[k[0]], touches[k[1]]) for k, n in edges.items()}
    got_network = {(r["origin"], r["dest"]): tuple(r)[2:] for r in jobs.route_network(spark, tables).collect()}
    assert got_network == network
