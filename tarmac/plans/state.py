"""Flight state, delay observations and bookings derived from the clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import iso_utc_text, sha256_hex, utc_date
from tarmac.schemas import STATE_EVENT_TYPES


def flight_state(events: DataFrame) -> DataFrame:
    """Current state of each flight by event time.

    The state event is the latest schedule, delay or departure by
    (event_at, event_id); gate changes and check-ins never move the status or
    version. The gate is taken from the latest event of any type carrying
    one. One aggregate per (run, flight): both picks are partial maxima, so
    arrival order never matters and a busy flight is combined map-side. Events
    that neither pick can take, such as most check-ins, are left out before it.
    """
    is_state = F.col("event_type").isin(STATE_EVENT_TYPES)
    state = F.max(
        F.when(
            is_state,
            F.struct(
                "event_at",
                "event_id",
                "event_type",
                "flight_number",
                "origin",
                "dest",
                "scheduled_at",
                "actual_at",
            ),
        )
    ).alias("s")
    gate = F.max(
        F.when(F.col("gate").isNotNull(), F.struct("event_at", "event_id", "gate"))
    ).alias("g")
    telling = events.filter(is_state | F.col("gate").isNotNull())
    picked = telling.groupBy("run_id", "flight_id").agg(state, gate).filter(F.col("s").isNotNull())
    departed = F.col("s.event_type") == F.lit("flight_departed")
    status = (
        F.when(departed, F.lit("departed"))
        .when(F.col("s.event_type") == F.lit("flight_delay"), F.lit("delayed"))
        .otherwise(F.lit("scheduled"))
    )
    return picked.select(
        F.col("run_id").alias("source_run_id"),
        "flight_id",
        F.col("s.flight_number").alias("flight_number"),
        utc_date(F.col("s.scheduled_at")).alias("flight_date"),
        F.col("s.origin").alias("origin"),
        F.col("s.dest").alias("dest"),
        F.col("s.scheduled_at").alias("scheduled_dep"),
        F.when(departed, F.col("s.actual_at")).alias("actual_dep"),
        status.alias("status"),
        F.col("g.gate").alias("gate"),
        F.col("s.event_at").alias("last_event_at"),
        F.col("s.event_id").alias("last_event_id"),
    )


def delay_id(flight_id, event_at):
    """SHA-256 of ``{"flight_id":"F","event_at":"T"}``: the flight ID as a JSON
    string and the instant in UTC with milliseconds (microseconds only when
    present)."""
    document = F.to_json(
        F.struct(flight_id.alias("flight_id"), iso_utc_text(event_at).alias("event_at"))
    )
    return sha256_hex(document)


def delay_observations(events: DataFrame) -> DataFrame:
    """One observation per valid delay event. Observations are not increments
    and are never summed."""
    return events.filter(F.col("event_type") == F.lit("flight_delay")).select(
        "run_id",
        delay_id(F.col("flight_id"), F.col("event_at")).alias("delay_id"),
        "flight_id",
        "delay_min",
        F.coalesce(F.col("reason"), F.lit("unspecified")).alias("reason"),
        F.col("event_at").alias("occurred_at"),
    )


def passenger_checkins(events: DataFrame) -> DataFrame:
    """One booking per (run, booking ID): its first check-in by (event_at,
    event_id)."""
    first = F.min(F.struct("event_at", "event_id", "flight_id")).alias("c")
    return (
        events.filter(F.col("event_type") == F.lit("passenger_checkin"))
        .groupBy("run_id", "pax_id")
        .agg(first)
        .select(
            "run_id",
            "pax_id",
            F.col("c.flight_id").alias("flight_id"),
            F.col("c.event_at").alias("checkin_time"),
        )
    )


def latest_delay(delays: DataFrame) -> DataFrame:
    """Minutes and reason of each flight's newest delay observation."""
    newest = F.max(F.struct("occurred_at", "delay_min", "reason")).alias("d")
    return delays.groupBy("run_id", "flight_id").agg(newest).select(
        "run_id",
        "flight_id",
        F.col("d.delay_min").alias("delay_min"),
        F.col("d.reason").alias("reason"),
        F.col("d.occurred_at").alias("occurred_at"),
    )
