"""Operational reports over the derived flights and the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import parse_instant
from tarmac.operators.ranking import positions
from tarmac.operators.sizing import broadcast_if_small, never_broadcast
from tarmac.plans.ingest import first_landings
from tarmac.plans.manifests import manifest_entries
from tarmac.schemas import EVENT_TYPES

# Raw members shown when browsing landed events, untrimmed and unvalidated.
BROWSE_FIELDS = [
    "run_id",
    "event_id",
    "event_type",
    "flight_id",
    "flight_number",
    "timestamp",
    "gate",
    "delay_min",
    "pax_id",
]

# Display labels of the five event types.
EVENT_LABELS = {
    "flight_scheduled": "Flight scheduled",
    "flight_delay": "Delay reported",
    "gate_change": "Gate updated",
    "passenger_checkin": "Passenger checked in",
    "flight_departed": "Flight departed",
}

# Airports are a fixed dimension; it is broadcast only below this many rows.
AIRPORT_BROADCAST_ROWS = 100_000


def flight_board(flights: DataFrame, passengers: DataFrame, latest_delays: DataFrame) -> DataFrame:
    """Every flight with its passenger count (0 if none) and latest delay and
    reason (null if none). Both children are aggregated per flight first,
    so each join is one-to-one and all three sides share the flight key."""
    counts = passengers.groupBy("run_id", "flight_id").agg(
        F.count(F.lit(1)).alias("passengers")
    )
    delays = latest_delays.select(
        "run_id", "flight_id", "delay_min", F.col("reason").alias("delay_reason")
    )
    keyed = flights.withColumnRenamed("source_run_id", "run_id")
    board = keyed.join(counts, ["run_id", "flight_id"], "left").join(
        delays, ["run_id", "flight_id"], "left"
    )
    return board.select(
        F.col("run_id").alias("source_run_id"),
        *[c for c in flights.columns if c != "source_run_id"],
        F.coalesce(F.col("passengers"), F.lit(0).cast("long")).alias("passengers"),
        "delay_min",
        "delay_reason",
    )


def enrich_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """City and coordinates of both ends of each flight (null when unknown).

    Airport codes are unique, so flights are never dropped or repeated. The
    dimension is broadcast after a size check.
    """
    dim = broadcast_if_small(
        airports.select("code", "city", "lon", "lat"), AIRPORT_BROADCAST_ROWS
    )
    origin = dim.select(
        F.col("code").alias("origin"),
        F.col("city").alias("origin_city"),
        F.col("lon").alias("origin_lon"),
        F.col("lat").alias("origin_lat"),
    )
    dest = dim.select(
        F.col("code").alias("dest"),
        F.col("city").alias("dest_city"),
        F.col("lon").alias("dest_lon"),
        F.col("lat").alias("dest_lat"),
    )
    return flights.join(origin, "origin", "left").join(dest, "dest", "left")


def departure_board(board: DataFrame) -> DataFrame:
    """Display rows: time and date shown (actual departure, else scheduled)
    in UTC, gate or a dash, latest delay (0 if none) and a readable reason."""
    shown = F.coalesce(F.col("actual_dep"), F.col("scheduled_dep"))
    return board.select(
        "source_run_id",
        "flight_id",
        "flight_number",
        shown.alias("shown_at"),
        F.date_format(shown, "HH:mm").alias("time_utc"),
        F.date_format(shown, "MMM d, yyyy").alias("date_utc"),
        F.coalesce(F.col("gate"), F.lit("—")).alias("gate_text"),
        F.coalesce(F.col("delay_min"), F.lit(0)).alias("delay_min"),
        F.replace(F.col("delay_reason"), F.lit("_"), F.lit(" ")).alias("reason_text"),
        "status",
    )


def search_flights(flights: DataFrame, airports: DataFrame, query: str) -> DataFrame:
    """Flights whose search text (flight number, both codes and both known
    cities, joined by spaces) contains ``query``, ignoring case."""
    places = enrich_airports(flights, airports)
    text = F.lower(
        F.concat_ws(" ", "flight_number", "origin", "dest", "origin_city", "dest_city")
    )
    return places.filter(text.contains(F.lower(F.lit(query)))).select(
        "source_run_id", "flight_id", "flight_number"
    )


def flight_schedule(flights: DataFrame) -> DataFrame:
    """All flights numbered by scheduled departure, then flight and run."""
    ordered = positions(
        flights.select("source_run_id", "flight_id", "flight_number", "scheduled_dep", "status"),
        [],
        [F.col("scheduled_dep").asc(), F.col("flight_id").asc(), F.col("source_run_id").asc()],
        "position",
    )
    return ordered.select(
        "position", "source_run_id", "flight_id", "flight_number", "scheduled_dep", "status"
    )


def browse_raw_events(lake: DataFrame) -> DataFrame:
    """Landed payloads that are strict JSON objects, one row per address.

    Strict means double quotes only and nothing but white space after the
    object. The payload is parsed as the first of two elements of a JSON array;
    the second holds the payload's hash. Text behind the object breaks the
    parse or keeps that hash from being the second element. Members are
    returned untrimmed; a repeated member keeps its last value.
    """
    fields = [*BROWSE_FIELDS, "_closing"]
    element = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    closing = F.xxhash64("payload").cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    landed = first_landings(lake.select("raw_key", "ingested_at", "payload"))
    wrapped = F.from_json(
        F.concat(F.lit("["), F.col("payload"), F.lit(', {"_closing": "'), closing, F.lit('"}]')),
        T.ArrayType(element),
        strict,
    )
    parsed = landed.select(
        "raw_key",
        "payload",
        (F.size(wrapped) == 2).alias("_alone"),
        (F.get(wrapped, 1)["_closing"] == closing).alias("_closed"),
        F.get(wrapped, 0).alias("_doc"),
    )
    is_object = (
        F.col("payload").rlike("^[ \\t\\n\\r]*\\{")
        & F.col("_alone")
        & F.col("_closed")
        & F.col("_doc").isNotNull()
    )
    return parsed.filter(F.coalesce(is_object, F.lit(False))).select(
        "raw_key", *[F.col("_doc")[f].alias(f) for f in BROWSE_FIELDS]
    )


def flight_timeline(raw_events: DataFrame) -> DataFrame:
    """Each flight's raw history, one row per event ID (the copy with the
    largest raw key), numbered by parsed time (unparsable last) then raw key,
    with a display label and detail."""
    keyed = raw_events.filter(F.col("flight_id").isNotNull() & F.col("event_id").isNotNull())
    last_copy = keyed.groupBy("flight_id", "event_id").agg(
        F.max(F.struct("raw_key", "event_type", "timestamp", "gate", "delay_min", "pax_id")).alias(
            "e"
        )
    )
    rows = last_copy.select(
        "flight_id",
        "event_id",
        *[F.col(f"e.{c}").alias(c) for c in ("raw_key", "event_type", "gate", "delay_min", "pax_id")],
        parse_instant(F.trim(F.col("e.timestamp"))).alias("_at"),
    )
    numbered = positions(
        rows, ["flight_id"], [F.col("_at").asc_nulls_last(), F.col("raw_key").asc()], "seq"
    )
    labels = F.create_map(*[F.lit(x) for pair in EVENT_LABELS.items() for x in pair])
    label = F.coalesce(F.try_element_at(labels, F.col("event_type")), F.col("event_type"))
    delay_is_zero = F.coalesce(F.col("delay_min").try_cast("double") == F.lit(0.0), F.lit(False))
    detail = (
        F.when(F.length("gate") > 0, F.concat(F.lit("Gate "), F.col("gate")))
        .when(
            (F.length("delay_min") > 0) & ~delay_is_zero,
            F.concat(F.lit("+"), F.col("delay_min"), F.lit(" minutes")),
        )
        .when(
            F.length("pax_id") > 0,
            F.concat(F.lit("Booking "), F.substring_index(F.col("pax_id"), "-", -1)),
        )
        .otherwise(F.lit("Operational event"))
    )
    return numbered.select(
        "flight_id",
        "seq",
        "event_id",
        "raw_key",
        "event_type",
        label.alias("label"),
        detail.alias("detail"),
    )


def capped_raw_events(manifests: DataFrame, raw_events: DataFrame, k: int = 500) -> DataFrame:
    """The first ``k`` listed keys of each manifest that landed and parse, with
    their position and raw event type. The cap is the feature of this view;
    use :func:`raw_event_warnings` for what it leaves out."""
    entries = manifest_entries(manifests).filter(F.col("position") <= F.lit(k))
    return never_broadcast(entries).join(raw_events.select("raw_key", "event_type"), "raw_key").select(
        "run_id", "position", "raw_key", "event_type"
    )


def raw_event_warnings(manifests: DataFrame, lake: DataFrame, k: int = 500) -> DataFrame:
    """Warnings for the capped view: runs listing more than ``k`` keys, and
    runs with keys among the first ``k`` that have not landed."""
    truncated = manifests.filter(F.size("raw_keys") > F.lit(k)).select(
        "run_id",
        F.lit("truncated").alias("warning"),
        F.format_string("showing %d of %d records", F.lit(k), F.size("raw_keys")).alias("detail"),
    )
    entries = manifest_entries(manifests).filter(F.col("position") <= F.lit(k))
    unlanded = (
        never_broadcast(entries).join(lake.select("raw_key"), "raw_key", "left_anti")
        .groupBy("run_id")
        .agg(F.count_distinct("raw_key").alias("n"))
        .select(
            "run_id",
            F.lit("not_landed").alias("warning"),
            F.format_string("%d listed records have not landed", F.col("n")).alias("detail"),
        )
    )
    return truncated.unionByName(unlanded)


def event_distribution(manifests: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Raw messages per run and event type, all five types shown even at 0.

    Counts every parsable listed record whose own run ID and type match,
    copies and rejects included.
    """
    listed = manifests.select("run_id", F.explode("raw_keys").alias("raw_key")).dropDuplicates(
        ["run_id", "raw_key"]
    )
    matched = never_broadcast(listed).join(
        raw_events.select(
            "raw_key", F.col("run_id").alias("_member_run_id"), "event_type"
        ),
        "raw_key",
    ).filter(
        (F.col("_member_run_id") == F.col("run_id")) & F.col("event_type").isin(EVENT_TYPES)
    )
    counts = matched.groupBy("run_id", "event_type").agg(F.count(F.lit(1)).alias("events"))
    grid = manifests.select(
        "run_id", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])).alias("event_type")
    )
    return grid.join(counts, ["run_id", "event_type"], "left").select(
        "run_id", "event_type", F.coalesce(F.col("events"), F.lit(0).cast("long")).alias("events")
    )


def operations_summary(manifests: DataFrame, board: DataFrame) -> DataFrame:
    """Headline figures per manifested run over its flight board rows.

    The average delay counts each flight's latest delay only (0 when none),
    computed exactly in decimals and rounded half up to one place.
    """
    per_run = board.groupBy(F.col("source_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("status") == F.lit("departed")).alias("departed"),
        F.count_if(F.col("delay_min") > F.lit(0)).alias("delayed_flights"),
        F.sum("passengers").alias("passengers"),
        F.sum(F.coalesce(F.col("delay_min"), F.lit(0))).alias("_delay_total"),
    )
    joined = manifests.select("run_id").join(per_run, "run_id", "left")
    flights = F.coalesce(F.col("flights"), F.lit(0).cast("long"))
    mean = F.col("_delay_total").cast("decimal(20,0)") / F.col("flights").cast("decimal(20,0)")
    return joined.select(
        "run_id",
        flights.alias("flights"),
        F.coalesce(F.col("departed"), F.lit(0).cast("long")).alias("departed"),
        (flights - F.coalesce(F.col("departed"), F.lit(0).cast("long"))).alias("remaining"),
        F.coalesce(F.round(mean, 1).cast("double"), F.lit(0.0)).alias("avg_delay"),
        F.coalesce(F.col("delayed_flights"), F.lit(0).cast("long")).alias("delayed_flights"),
        F.coalesce(F.col("passengers"), F.lit(0).cast("long")).alias("passengers"),
    )


def route_network(flights: DataFrame) -> DataFrame:
    """Directed routes with their flight counts, and how many flights touch
    each end airport. Both are partial aggregates, so a hub airport on a
    third of all routes is combined before its shuffle."""
    edges = flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))
    touches = flights.select(
        F.explode(F.array_distinct(F.array("origin", "dest"))).alias("airport")
    ).groupBy("airport").agg(F.count(F.lit(1)).alias("n"))
    by_origin = touches.select(F.col("airport").alias("origin"), F.col("n").alias("origin_flights"))
    by_dest = touches.select(F.col("airport").alias("dest"), F.col("n").alias("dest_flights"))
    return edges.join(by_origin, "origin", "left").join(by_dest, "dest", "left").select(
        "origin", "dest", "flights", "origin_flights", "dest_flights"
    )


# Reference SQL (DuckDB, tables as views under their names) for the raw-event
# views; DuckDB's JSON reader is strict, as raw browsing requires. The tests
# compare the Spark jobs with it.
BROWSE_RAW_EVENTS_SQL = """
WITH landed AS (
  SELECT raw_key, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY raw_key ORDER BY ingested_at) AS rn
        FROM raw_envelopes)
  WHERE rn = 1
)
SELECT raw_key,
       json_extract_string(payload, '$.run_id') AS run_id,
       json_extract_string(payload, '$.event_id') AS event_id,
       json_extract_string(payload, '$.event_type') AS event_type,
       json_extract_string(payload, '$.flight_id') AS flight_id,
       json_extract_string(payload, '$.flight_number') AS flight_number,
       json_extract_string(payload, '$.timestamp') AS timestamp,
       json_extract_string(payload, '$.gate') AS gate,
       json_extract_string(payload, '$.delay_min') AS delay_min,
       json_extract_string(payload, '$.pax_id') AS pax_id
FROM landed
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
"""

EVENT_DISTRIBUTION_SQL = f"""
WITH raw AS ({BROWSE_RAW_EVENTS_SQL}),
listed AS (SELECT DISTINCT run_id, unnest(raw_keys) AS raw_key FROM run_manifests),
types AS (SELECT unnest(['flight_scheduled', 'gate_change', 'passenger_checkin',
                         'flight_delay', 'flight_departed']) AS event_type),
counts AS (
  SELECT l.run_id, r.event_type, count(*) AS events
  FROM listed l JOIN raw r ON l.raw_key = r.raw_key AND r.run_id = l.run_id
  GROUP BY l.run_id, r.event_type
)
SELECT m.run_id, t.event_type, coalesce(c.events, 0) AS events
FROM run_manifests m CROSS JOIN types t
LEFT JOIN counts c ON c.run_id = m.run_id AND c.event_type = t.event_type
"""

CAPPED_RAW_EVENTS_SQL = f"""
WITH raw AS ({BROWSE_RAW_EVENTS_SQL}),
entries AS (
  SELECT run_id, generate_subscripts(raw_keys, 1) AS position, unnest(raw_keys) AS raw_key
  FROM run_manifests
)
SELECT e.run_id, e.position::INTEGER AS position, e.raw_key, r.event_type
FROM entries e JOIN raw r ON e.raw_key = r.raw_key
WHERE e.position <= 500
"""

FLIGHT_TIMELINE_SQL = f"""
WITH raw AS ({BROWSE_RAW_EVENTS_SQL}),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id, event_id ORDER BY raw_key DESC) AS rn
    FROM raw WHERE flight_id IS NOT NULL AND event_id IS NOT NULL)
  WHERE rn = 1
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(timestamp, ' '),
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
    THEN try_cast(trim(timestamp, ' ') AS TIMESTAMPTZ) END AS parsed_at
  FROM kept
)
SELECT flight_id,
       row_number() OVER (PARTITION BY flight_id ORDER BY parsed_at NULLS LAST, raw_key) AS seq,
       event_id, raw_key, event_type,
       CASE event_type
         WHEN 'flight_scheduled' THEN 'Flight scheduled'
         WHEN 'flight_delay' THEN 'Delay reported'
         WHEN 'gate_change' THEN 'Gate updated'
         WHEN 'passenger_checkin' THEN 'Passenger checked in'
         WHEN 'flight_departed' THEN 'Flight departed'
         ELSE event_type END AS label,
       CASE WHEN length(gate) > 0 THEN 'Gate ' || gate
            WHEN length(delay_min) > 0 AND coalesce(try_cast(delay_min AS DOUBLE) <> 0, true)
              THEN '+' || delay_min || ' minutes'
            WHEN length(pax_id) > 0 THEN 'Booking ' || string_split(pax_id, '-')[-1]
            ELSE 'Operational event' END AS detail
FROM timed
"""
