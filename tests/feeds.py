"""Event feeds for tests: trips whose histories differ in length and outcome.

Every trip, run and booking is made up for the tests.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

RUN = "3b1d7c52-6a0e-4c8f-9d21-0c5e8f7a4b10"
SCAN_SCHEMA = "run_id string, raw_key string, payload string, payload_base64 string"


@dataclass(frozen=True)
class Trip:
    """A flight and what happened to it: (UTC time, event type, member, value)."""

    number: str
    route: str
    leaves: str
    history: tuple[tuple[str, str, str | None, object], ...]

    def flight_id(self, run: str) -> str:
        return f"{self.number}/{run[:8]}"


# Checked in, boarded and gone six minutes late.
OSLO = Trip(
    "QX7",
    "LIS OSL",
    "2026-11-03T06:25:00Z",
    (
        ("2026-11-02T18:00:00Z", "flight_scheduled", None, None),
        ("2026-11-03T04:10:00Z", "passenger_checkin", "pax_id", "window seat"),
        ("2026-11-03T04:55:30Z", "passenger_checkin", "pax_id", "aisle seat"),
        ("2026-11-03T05:40:00Z", "gate_change", "gate", "22"),
        ("2026-11-03T06:31:00Z", "flight_departed", "actual_dep", "2026-11-03T06:31:00Z"),
    ),
)
# Held up twice and still waiting.
LIMA = Trip(
    "HK220",
    "BOG LIM",
    "2026-11-03T23:50:00Z",
    (
        ("2026-11-01T09:00:00Z", "flight_scheduled", None, None),
        ("2026-11-03T21:15:00Z", "flight_delay", "delay_min", 35),
        ("2026-11-03T22:05:00Z", "passenger_checkin", "pax_id", "front row"),
        ("2026-11-03T23:30:00Z", "flight_delay", "delay_min", 80),
    ),
)
# Moved from gate to gate, nothing else yet.
CAIRO = Trip(
    "ZU31",
    "ATH CAI",
    "2026-11-04T12:00:00Z",
    (
        ("2026-11-03T07:00:00Z", "gate_change", "gate", "C1"),
        ("2026-11-03T08:00:00Z", "flight_scheduled", None, None),
        ("2026-11-03T19:45:00Z", "gate_change", "gate", "C9"),
    ),
)
TRIPS = (OSLO, LIMA, CAIRO)


def trip_events(*trips: Trip, run: str = RUN) -> list[dict]:
    """The events of the trips (of all, if none is named) as one run sends them."""
    sent = []
    for trip in trips or TRIPS:
        origin, dest = trip.route.split()
        for step, (at, kind, member, value) in enumerate(trip.history):
            about = {"flight_id": trip.flight_id(run), "flight_number": trip.number, "origin": origin, "dest": dest}
            message = {"schema_version": 1, "run_id": run, "event_id": f"{trip.number}#{step}", "event_type": kind}
            message |= about | {"timestamp": at, "scheduled_dep": trip.leaves}
            if member == "pax_id":
                value = f"{trip.flight_id(run)} {value}"
            sent.append(message | ({member: value} if member else {}))
    return sent


def only(events: list[dict], kind: str) -> dict:
    """The first event of a kind."""
    return next(event for event in events if event["event_type"] == kind)


def payload(event: dict) -> str:
    return json.dumps(event)


def scan_rows(payloads: list[str | None], run: str = RUN) -> list[tuple]:
    """(run_id, raw_key, payload, payload_base64) rows with distinct keys."""
    return [
        (run, f"raw/date=2026-11-03/topic=t/partition=0/offset={i:020d}.json", text, None)
        for i, text in enumerate(payloads)
    ]
