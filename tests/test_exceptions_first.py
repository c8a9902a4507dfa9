"""Classification moves the few records that need a comparison, not all of them."""

import pytest

from tarmac.plans import normalize
from tarmac.plans.normalize import Normalization
from tests.feeds import LIMA, OSLO, SCAN_SCHEMA, only, payload, scan_rows, trip_events


@pytest.fixture(scope="module")
def scan(spark):
    """Made-up records: two trips, a copy, a stray route and a booking on two flights."""
    events = trip_events(OSLO, LIMA)
    late = only(trip_events(LIMA), "passenger_checkin")
    early = only(trip_events(OSLO), "passenger_checkin")
    events += [events[0], dict(early, event_id="stray", origin="XYZ")]
    events += [dict(e, event_id=f"both-{i}", pax_id="both") for i, e in enumerate((early, late))]
    return spark.createDataFrame(scan_rows([payload(e) for e in events] + [None]), SCAN_SCHEMA)


def outcomes_of(norm):
    return sorted((r.raw_key, r.disposition, r.reject_reason or "") for r in norm.decisions.collect())


def test_records_are_not_moved_to_their_parents_and_bookings(scan):
    decided = Normalization(scan).decisions
    decided.collect()
    moves = [x for x in decided._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in x]
    assert moves and not any("_pkey#" in x or "_bkey#" in x for x in moves)


def test_many_exceptions_give_the_same_result(scan, monkeypatch):
    few = Normalization(scan)
    expected, rejected = outcomes_of(few), {tuple(r) for r in few.rejected.collect()}
    assert {d for _, d, _ in expected} == {"valid", "duplicate", "rejected"} and len(rejected) == 4
    monkeypatch.setattr(normalize, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(normalize, "MAX_EXCEPTIONS", 0)
    monkeypatch.setattr(normalize, "MAX_HASHES", 0)
    many = Normalization(scan)
    assert outcomes_of(many) == expected
    assert {tuple(r) for r in many.rejected.collect()} == rejected


def test_payloads_of_many_rejected_records_are_not_moved(scan, monkeypatch):
    monkeypatch.setattr(normalize, "DEFAULT_BROADCAST_ROWS", 0)
    rejected = Normalization(scan).rejected
    assert {r.payload is None for r in rejected.collect()} == {True, False}
    assert "Exchange hash" not in rejected._jdf.queryExecution().executedPlan().toString()
