"""Classify every listed record as valid, duplicate or rejected.

The stages, in order:

1. parse each payload leniently into cleaned text fields and typed values;
2. apply the fourteen row rules and join every failing code;
3. choose each flight's parent schedule and reject events that disagree
   with it or have none;
4. reject every check-in of a booking claimed by two flights;
5. among the accepted records, keep one per event ID, then one per natural
   key; the rest are duplicates.

Every decision is an aggregate (partially combined before its shuffle), never a
window over a possibly hot group. Most records agree with their parent, have a
booking of their own and no copies. So each stage first finds the exceptions, from
few columns; while these are few, they are broadcast and the records stay where
they are. Rows that cannot take part in a join get a per-record key instead of a
null one, so they spread evenly instead of piling into one task. The result does
not depend on row order or partitioning.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clean_text, parse_instant, sha256_hex, whole_match
from tarmac.operators.sizing import DEFAULT_BROADCAST_ROWS, never_broadcast
from tarmac.schemas import CORRUPT_COLUMN, EVENT_FIELDS, EVENT_TYPES, PAYLOAD_SCHEMA
from tarmac.sources.worktables import work_table

# Parsed payload columns; the member run_id is renamed so it cannot be
# confused with the run that listed the record.
FIELD_COLUMNS = ["payload_run_id" if f == "run_id" else f for f in EVENT_FIELDS]
PAYLOAD_COLUMNS = ["payload", "payload_base64"]
TYPED_COLUMNS = ["event_at", "scheduled_at", "actual_at", "delay_value"]

PARENT_MISMATCH = "missing_or_conflicting_schedule"
BOOKING_CONFLICT = "booking_assigned_to_multiple_flights"

AIRPORT_CODE = "[A-Z]{3}"
MAX_ID_LENGTH = 128
MAX_BOOKING_LENGTH = 200
MAX_DELAY_MINUTES = 1440

# What a record and its flight's parent schedule must agree on.
AGREED_COLUMNS = ["flight_number", "origin", "dest", "scheduled_at"]
NATURAL_KEY = ["run_id", "event_type", "flight_id", "event_at", "pax_id"]
# Most hashes (one long each) that are broadcast, half for each kind of copy, to find their records.
MAX_HASHES = 3_000_000
# Most exceptions of one kind (some 350 bytes each) that are broadcast.
MAX_EXCEPTIONS = 3 * DEFAULT_BROADCAST_ROWS


def parse_events(scan: DataFrame) -> DataFrame:
    """Parse payloads leniently into cleaned text fields and typed values.

    Single-quoted JSON, trailing text after the first object and repeated
    members (the last wins) are accepted. A null payload, or one that is not
    a JSON object, is ``malformed`` and all its fields are null. A blank
    payload is not malformed, but has no fields.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    doc = scan.select("*", F.from_json("payload", PAYLOAD_SCHEMA, options).alias("_doc"))
    malformed = F.col("payload").isNull() | F.col(f"_doc.{CORRUPT_COLUMN}").isNotNull()
    flagged = doc.select("*", malformed.alias("malformed"))
    fields = [
        F.when(~F.col("malformed"), clean_text(F.col(f"_doc.{name}"))).alias(column)
        for name, column in zip(EVENT_FIELDS, FIELD_COLUMNS)
    ]
    cleaned = flagged.select(
        *[c for c in scan.columns], "malformed", *fields
    )
    return cleaned.select(
        "*",
        parse_instant(F.col("timestamp")).alias("event_at"),
        parse_instant(F.col("scheduled_dep")).alias("scheduled_at"),
        parse_instant(F.col("actual_dep")).alias("actual_at"),
        F.when(
            whole_match(F.col("delay_min"), "[0-9]+"), F.col("delay_min").try_cast("int")
        ).alias("delay_value"),
    )


def _required_length(column: str, limit: int) -> Column:
    return F.col(column).isNotNull() & (F.length(column) <= limit)


def row_rules() -> list[tuple[str, Column]]:
    """The fourteen row rules in output order, as (reject code, passes).

    A rule whose test is null fails, so a malformed record collects every
    code. Type-specific rules pass for other event types.
    """
    event_type = F.col("event_type")
    is_delay = event_type == F.lit("flight_delay")
    is_departure = event_type == F.lit("flight_departed")
    is_checkin = event_type == F.lit("passenger_checkin")
    is_gate_change = event_type == F.lit("gate_change")
    return [
        ("malformed_json", ~F.col("malformed")),
        ("unsupported_schema", F.col("schema_version") == F.lit("1")),
        ("run_id_mismatch", F.col("payload_run_id") == F.col("run_id")),
        ("invalid_event_id", _required_length("event_id", MAX_ID_LENGTH)),
        ("invalid_flight_id", _required_length("flight_id", MAX_ID_LENGTH)),
        ("invalid_flight_number", _required_length("flight_number", MAX_ID_LENGTH)),
        ("unknown_event_type", event_type.isin(EVENT_TYPES)),
        (
            "invalid_route",
            whole_match(F.col("origin"), AIRPORT_CODE)
            & whole_match(F.col("dest"), AIRPORT_CODE)
            & (F.col("origin") != F.col("dest")),
        ),
        ("invalid_timestamp", F.col("event_at").isNotNull()),
        ("invalid_scheduled_dep", F.col("scheduled_at").isNotNull()),
        ("invalid_delay_min", ~is_delay | F.col("delay_value").between(0, MAX_DELAY_MINUTES)),
        ("invalid_actual_dep", ~is_departure | (F.col("actual_at") == F.col("event_at"))),
        ("invalid_pax_id", ~is_checkin | _required_length("pax_id", MAX_BOOKING_LENGTH)),
        ("missing_gate", ~is_gate_change | F.col("gate").isNotNull()),
    ]


def validate_events(parsed: DataFrame) -> DataFrame:
    """Add ``validation_error``: every failing reject code joined with ';' in
    rule order, empty when all rules pass."""
    codes = [F.when(~F.coalesce(test, F.lit(False)), F.lit(code)) for code, test in row_rules()]
    return parsed.withColumn("validation_error", F.concat_ws(";", *codes))


def _salted(key: Column, takes_part: Column) -> tuple[Column, Column]:
    """Join key for a left join that only some rows take part in.

    Rows that take part use ``key``; others use their own record address and a
    different kind, so they never match and never share one hash bucket.
    """
    kind = F.when(takes_part, F.lit("key")).otherwise(F.lit("record"))
    return kind, F.when(takes_part, key).otherwise(F.col("raw_key"))


# Columns of the classification decisions and of clean events; the untyped text stays
# in the record table until a job asks for it.
DECISION_COLUMNS = [
    "run_id",
    "raw_key",
    "row_valid",
    "validation_error",
    "event_id",
    "event_type",
    "flight_id",
    "flight_number",
    "origin",
    "dest",
    "scheduled_at",
    "event_at",
    "pax_id",
    "payload_sha256",
    "actual_at",
    "delay_value",
    "reason",
    "gate",
]


class Normalization:
    """All stages of classification over one scan of listed records.

    ``scan`` has ``run_id`` (the run whose manifest lists the record),
    ``raw_key``, ``payload`` and ``payload_base64``. Each record is parsed
    and checked against the row rules once (``records``); when ``persist``
    is true that frame is written as a work table in the shared folder so
    the stages below re-read it column-pruned instead of parsing again.
    The decisions are then made on narrow frames (``decisions``). Payloads lie in the
    record table too, so the lake is not read and moved again for the jobs that need
    them (``classified``, ``rejected``). With ``shared`` the decisions, events and
    rejected records are written too, for jobs that read them several times.
    """

    def __init__(self, scan: DataFrame, persist: bool = True, shared: bool = False):
        self.scan = scan
        self.persist = persist
        self.shared = persist and shared

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_events(self.scan)

    @cached_property
    def records(self) -> DataFrame:
        checked = validate_events(self.parsed).select(
            "*",
            # as bytes: they sort like the digits and take half the room
            F.unhex(sha256_hex(F.col("payload"))).alias("payload_sha256"),
        )
        records = checked.select(
            *[c for c in checked.columns if c != "pax_id"],
            # a booking ID only means something on a check-in
            F.when(F.col("event_type") == F.lit("passenger_checkin"), F.col("pax_id")).alias(
                "pax_id"
            ),
            (F.col("validation_error") == F.lit("")).alias("row_valid"),
        )
        if self.persist:
            records = work_table(records, "records")
        return records

    def _few(self, exceptions: DataFrame, label: str) -> DataFrame:
        """Exceptions as a join side: written once, then broadcast if they really are few."""
        if self.persist:
            exceptions = work_table(exceptions, label)
        few = exceptions.limit(MAX_EXCEPTIONS + 1).count() <= MAX_EXCEPTIONS
        return F.broadcast(exceptions) if few else never_broadcast(exceptions)

    @cached_property
    def schedule_parents(self) -> DataFrame:
        """Per (run_id, flight_id), the earliest row-valid schedule, ordered by
        event time, event ID, payload hash and raw key."""
        candidates = self.records.filter(
            F.col("row_valid") & (F.col("event_type") == F.lit("flight_scheduled"))
        )
        earliest = F.min(
            F.struct(
                "event_at",
                "event_id",
                "payload_sha256",
                "raw_key",
                "flight_number",
                "origin",
                "dest",
                "scheduled_at",
            )
        ).alias("p")
        return candidates.groupBy("run_id", "flight_id").agg(earliest).select(
            "run_id",
            "flight_id",
            F.col("p.event_id").alias("event_id"),
            F.col("p.raw_key").alias("raw_key"),
            F.col("p.flight_number").alias("flight_number"),
            F.col("p.origin").alias("origin"),
            F.col("p.dest").alias("dest"),
            F.col("p.scheduled_at").alias("scheduled_dep"),
        )

    @cached_property
    def parent_checked(self) -> DataFrame:
        """Decision and payload columns of every record plus ``parent_ok``: the record is
        row-valid, its flight has a parent and it agrees with the parent on
        route, departure instant and flight number."""
        stated = self.records.filter("row_valid").select("run_id", "flight_id", *AGREED_COLUMNS).distinct()
        parents = self.schedule_parents.withColumnRenamed("scheduled_dep", "scheduled_at")
        # what rows state about their flight without a parent that says the same
        strays = stated.join(never_broadcast(parents), ["run_id", "flight_id", *AGREED_COLUMNS], "left_anti")
        strays = self._few(strays, "strays").select(
            "run_id",
            F.lit("key").alias("_pkind"),
            F.col("flight_id").alias("_pkey"),
            *AGREED_COLUMNS,
            F.lit(True).alias("_stray"),
        )
        kind, key = _salted(F.col("flight_id"), F.col("row_valid"))
        columns = [*DECISION_COLUMNS, *PAYLOAD_COLUMNS]
        rows = self.records.select(*columns, kind.alias("_pkind"), key.alias("_pkey"))
        return rows.join(strays, ["run_id", "_pkind", "_pkey", *AGREED_COLUMNS], "left").select(
            *columns, (F.col("row_valid") & F.col("_stray").isNull()).alias("parent_ok")
        )

    @cached_property
    def schedule_conflicts(self) -> DataFrame:
        return self.parent_checked.filter(F.col("row_valid") & ~F.col("parent_ok")).select(
            "run_id", "raw_key", "flight_id", F.lit(PARENT_MISMATCH).alias("reason")
        )

    @cached_property
    def booking_conflicts(self) -> DataFrame:
        """Bookings checked in on two or more flights of one run, among
        check-ins that passed the row rules and the parent check."""
        checkins = self.parent_checked.filter(
            F.col("parent_ok") & (F.col("event_type") == F.lit("passenger_checkin"))
        )
        return (
            checkins.groupBy("run_id", "pax_id")
            .agg(
                F.count_distinct("flight_id").alias("flights"),
                F.count(F.lit(1)).alias("checkins"),
            )
            .filter(F.col("flights") >= 2)
        )

    @cached_property
    def screened(self) -> DataFrame:
        """``parent_checked`` with ``reject_reason`` (first failing stage only)
        and ``accepted`` for the rest."""
        is_checkin = F.col("parent_ok") & (F.col("event_type") == F.lit("passenger_checkin"))
        kind, key = _salted(F.col("pax_id"), is_checkin)
        rows = self.parent_checked.select("*", kind.alias("_bkind"), key.alias("_bkey"))
        conflicts = self._few(self.booking_conflicts, "booking-conflicts").select(
            "run_id",
            F.lit("key").alias("_bkind"),
            F.col("pax_id").alias("_bkey"),
            F.lit(True).alias("_contested"),
        )
        joined = rows.join(conflicts, ["run_id", "_bkind", "_bkey"], "left")
        reason = (
            F.when(~F.col("row_valid"), F.col("validation_error"))
            .when(~F.col("parent_ok"), F.lit(PARENT_MISMATCH))
            .when(F.col("_contested").isNotNull(), F.lit(BOOKING_CONFLICT))
        )
        return joined.select(
            *self.parent_checked.columns,
            reason.alias("reject_reason"),
            reason.isNull().alias("accepted"),
        )

    @cached_property
    def compared(self) -> DataFrame:
        """``screened`` with ``contended``: the record may share its event ID or
        natural key with another accepted one. All that do share one are marked;
        equal hashes may mark others, which changes no decision."""
        event = F.xxhash64(F.lit("event"), "run_id", "event_id")
        natural = F.xxhash64(F.lit("natural"), *NATURAL_KEY)
        hashes = self.screened.filter("accepted").select(F.posexplode(F.array(event, natural)).alias("_of", "_hash"))
        repeated = hashes.groupBy("_of", "_hash").count().filter("count >= 2").select("_of", "_hash")
        if self.persist:
            repeated = work_table(repeated, "repeated")
        if repeated.limit(MAX_HASHES + 1).count() > MAX_HASHES:
            return self.screened.withColumn("contended", F.col("accepted"))
        rows = self.screened
        for of, (name, value) in enumerate((("_event", event), ("_natural", natural))):
            known = F.broadcast(repeated.filter(F.col("_of") == of).select(F.col("_hash").alias(name)))
            rows = rows.join(known, value == F.col(name), "left")
        shares = F.col("_event").isNotNull() | F.col("_natural").isNotNull()
        return rows.select(*self.screened.columns, (F.col("accepted") & shares).alias("contended"))

    @cached_property
    def kept_keys(self) -> DataFrame:
        """(run_id, raw_key) of the contended records kept by both de-duplication stages.

        First per (run_id, event_id) the smallest payload hash then raw key;
        among those, per (run_id, event_type, flight_id, event_at, pax_id) the
        smallest event ID then raw key. Both are aggregates.
        """
        by_event_id = self.compared.filter("contended").groupBy("run_id", "event_id").agg(
            F.min(
                F.struct(
                    "payload_sha256", "raw_key", "event_type", "flight_id", "event_at", "pax_id"
                )
            ).alias("w")
        )
        natural = by_event_id.select(
            "run_id",
            "event_id",
            F.col("w.raw_key").alias("raw_key"),
            F.col("w.event_type").alias("event_type"),
            F.col("w.flight_id").alias("flight_id"),
            F.col("w.event_at").alias("event_at"),
            F.col("w.pax_id").alias("pax_id"),
        )
        by_natural_key = natural.groupBy(*NATURAL_KEY).agg(F.min(F.struct("event_id", "raw_key")).alias("k"))
        return by_natural_key.select("run_id", F.col("k.raw_key").alias("raw_key"))

    @cached_property
    def decisions(self) -> DataFrame:
        """One narrow row per record: run_id, raw_key, event_id,
        ``disposition`` (valid, duplicate or rejected) and ``reject_reason``."""
        kept = self.kept_keys.select("run_id", "raw_key", F.lit("valid").alias("_kept"))
        contended = self.compared.filter("contended").join(never_broadcast(kept), ["run_id", "raw_key"], "left")
        alone = F.when(F.col("accepted"), F.lit("valid")).otherwise(F.lit("rejected"))

        def decided_as(rows: DataFrame, disposition: Column) -> DataFrame:
            return rows.select("run_id", "raw_key", "event_id", disposition.alias("disposition"), "reject_reason")

        decided = decided_as(self.compared.filter("NOT contended"), alone).unionByName(
            decided_as(contended, F.coalesce("_kept", F.lit("duplicate")))
        )
        if self.shared:
            decided = work_table(decided, "decisions")
        return decided

    @cached_property
    def classified(self) -> DataFrame:
        """Every record's full columns with its disposition and reject reason."""
        decided = self.decisions.drop("event_id")
        return self.records.join(never_broadcast(decided), ["run_id", "raw_key"])

    @cached_property
    def rejected(self) -> DataFrame:
        """Every rejected record with its reason and payload."""
        rejected = self.screened.filter("NOT accepted").select(
            "run_id", "raw_key", "event_id", F.lit("rejected").alias("disposition"), "reject_reason", *PAYLOAD_COLUMNS
        )
        if self.shared:
            rejected = work_table(rejected, "rejected")
        return rejected

    @cached_property
    def events(self) -> DataFrame:
        """The clean event set: one typed row per valid record."""
        contended = self.compared.filter("contended").join(
            never_broadcast(self.kept_keys), ["run_id", "raw_key"], "left_semi"
        )
        valid = self.compared.filter("accepted AND NOT contended").unionByName(contended)
        events = valid.select(
            "run_id",
            "raw_key",
            "event_id",
            "event_type",
            "flight_id",
            "flight_number",
            "origin",
            "dest",
            "event_at",
            "scheduled_at",
            "actual_at",
            F.col("delay_value").alias("delay_min"),
            "reason",
            "gate",
            "pax_id",
        )
        if self.shared:
            events = work_table(events, "events")
        return events
