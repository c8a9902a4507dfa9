"""Explicit schemas for every table the pipeline reads or writes.

Nothing is inferred: scans and JSON parses take these schemas so that a
malformed file or payload can never change a column's type.
"""

from pyspark.sql import types as T

# Top-level members of an event payload, in the order producers write them.
EVENT_FIELDS = [
    "schema_version",
    "run_id",
    "event_id",
    "event_type",
    "flight_id",
    "flight_number",
    "timestamp",
    "origin",
    "dest",
    "scheduled_dep",
    "actual_dep",
    "delay_min",
    "reason",
    "gate",
    "pax_id",
]

# The five event types of the feed.
EVENT_TYPES = [
    "flight_scheduled",
    "gate_change",
    "passenger_checkin",
    "flight_delay",
    "flight_departed",
]

# Event types that move a flight's state and version.
STATE_EVENT_TYPES = ["flight_scheduled", "flight_delay", "flight_departed"]

# Name of the column that receives text the JSON reader could not parse. It is
# deliberately unlike any payload member so an unknown member never fills it.
CORRUPT_COLUMN = "__unparsed_payload__"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

BROKER_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("raw_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("payload_base64", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_timestamp_ms", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("lake_date", T.DateType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("producer_count", T.LongType()),
        T.StructField("unique_event_count", T.LongType()),
        T.StructField("expected_duplicates", T.LongType()),
        T.StructField("expected_rejected", T.LongType()),
        T.StructField("expected_flights", T.LongType()),
        T.StructField("expected_delays", T.LongType()),
        T.StructField("expected_passengers", T.LongType()),
        T.StructField("raw_keys", T.ArrayType(T.StringType())),
        T.StructField("flight_ids", T.ArrayType(T.StringType())),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("attempt_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("producer_count", T.LongType()),
        T.StructField("raw_count", T.LongType()),
        T.StructField("valid_count", T.LongType()),
        T.StructField("rejected_count", T.LongType()),
        T.StructField("duplicate_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

QUALITY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("validation_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("details", T.StringType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("source_run_id", T.StringType()),
        T.StructField("flight_id", T.StringType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("scheduled_dep", T.TimestampType()),
        T.StructField("actual_dep", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("gate", T.StringType()),
        T.StructField("last_event_at", T.TimestampType()),
        T.StructField("last_event_id", T.StringType()),
    ]
)

DELAY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("delay_id", T.StringType()),
        T.StructField("flight_id", T.StringType()),
        T.StructField("delay_min", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
    ]
)

PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pax_id", T.StringType()),
        T.StructField("flight_id", T.StringType()),
        T.StructField("checkin_time", T.TimestampType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("rejection_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("raw_key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("rejected_at", T.TimestampType()),
    ]
)

# Schema of each input table by its name in a tables folder.
TABLE_SCHEMAS = {
    "raw_envelopes": ENVELOPE_SCHEMA,
    "broker_messages": BROKER_MESSAGE_SCHEMA,
    "run_manifests": MANIFEST_SCHEMA,
    "run_ledger": LEDGER_SCHEMA,
    "quality_report": QUALITY_REPORT_SCHEMA,
    "airports": AIRPORT_SCHEMA,
}
