"""Manifests: which records each delivered run acknowledged, and checks on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clamped_epoch_ms, clean_text, raw_key, utf8_text, whole_match
from tarmac.operators.sizing import never_broadcast
from tarmac.plans.ingest import first_landings

# Canonical UUID text: 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """One row per listed key of each manifest, with its 1-based position."""
    return manifests.select(
        "run_id",
        F.posexplode("raw_keys").alias("position", "raw_key"),
        "created_at",
        "producer_count",
    ).select(
        "run_id",
        (F.col("position") + 1).cast("int").alias("position"),
        "raw_key",
        "created_at",
        "producer_count",
    )


def listed_keys(manifests: DataFrame) -> DataFrame:
    """Distinct (run_id, raw_key) pairs listed by the manifests."""
    return manifests.select("run_id", F.explode("raw_keys").alias("raw_key")).dropDuplicates(
        ["run_id", "raw_key"]
    )


def key_date(raw_key_column: Column) -> Column:
    """The lake date named inside a record address (``raw/date=D/...``), null if none is."""
    return F.regexp_extract(
        raw_key_column, "^raw/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1
    ).try_cast("date")


def listed_dates_only(lake: DataFrame, manifests: DataFrame) -> DataFrame:
    """The lake restricted to the dates the manifests' keys name.

    A record's ``lake_date`` is the date inside its address, so no listed
    record is lost. The dates are always broadcast: four-digit years have fewer
    than four million days, whatever the manifests hold. So no payload is
    shuffled for this, and on a lake partitioned by ``lake_date`` Spark prunes
    every other day's folder at run time.
    """
    keys = manifests.select(F.explode("raw_keys").alias("raw_key"))
    dates = keys.select(key_date(F.col("raw_key")).alias("lake_date")).distinct()
    return lake.join(F.broadcast(dates), "lake_date", "left_semi")


def scan_run_records(manifests: DataFrame, lake: DataFrame) -> DataFrame:
    """Exactly the landed records each manifest lists.

    Only the lake dates the manifests name are read. The lake is reduced to
    its first landing per key (an aggregate hashed on ``raw_key``), then
    joined with the listed keys on ``raw_key``; the per-run de-duplication
    after the join reuses that partitioning, so the lake is shuffled once.
    """
    relevant = listed_dates_only(lake, manifests)
    landed = first_landings(
        relevant.select("raw_key", "ingested_at", "payload", "payload_base64")
    )
    entries = manifests.select("run_id", F.explode("raw_keys").alias("raw_key"))
    return (
        landed.join(never_broadcast(entries), "raw_key")
        .dropDuplicates(["run_id", "raw_key"])
        .select("run_id", "raw_key", "payload", "payload_base64")
    )


def missing_raw(manifests: DataFrame, lake: DataFrame) -> DataFrame:
    """Listed keys that have not landed, with the count of such keys per run."""
    missing = never_broadcast(listed_keys(manifests)).join(
        listed_dates_only(lake, manifests).select("raw_key"), "raw_key", "left_anti"
    )
    per_run = missing.groupBy("run_id").agg(F.count(F.lit(1)).alias("missing_in_run"))
    return missing.join(per_run, "run_id").select("run_id", "raw_key", "missing_in_run")


def check_manifest(manifests: DataFrame) -> DataFrame:
    """Manifests that do not identify each acknowledged record exactly once,
    or whose run ID is not canonical UUID text. One row per violation."""
    keys = F.coalesce(F.size("raw_keys"), F.lit(0))
    distinct_keys = F.coalesce(F.size(F.array_distinct("raw_keys")), F.lit(0))
    checks = F.array(
        F.when(keys == 0, F.lit("empty_keys")),
        F.when(distinct_keys < keys, F.lit("repeated_keys")),
        F.when(
            ~F.coalesce(keys.cast("long") == F.col("producer_count"), F.lit(False)),
            F.lit("count_mismatch"),
        ),
        F.when(
            ~F.coalesce(whole_match(F.col("run_id"), UUID_PATTERN), F.lit(False)),
            F.lit("bad_run_id"),
        ),
    )
    return (
        manifests.select("run_id", F.explode(F.array_compact(checks)).alias("violation"))
    )


def build_manifests(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Describe each run delivered on the topic that has no manifest yet.

    A message belongs to the run named by the trimmed, non-blank string
    member ``run_id`` of its JSON object value (parsed as leniently as event
    payloads).
    ``raw_keys`` lists the messages' addresses and ``flight_ids`` their
    distinct trimmed flight IDs, both sorted in binary order. A run ID that
    already has a manifest is refused (exact, case-sensitive match).

    The key list is one array per run by definition of the manifest format;
    it is built with a partial ``collect_list`` per run.
    """
    # run_id is read as a variant so that only a JSON string counts
    parsed = F.from_json(
        utf8_text(F.col("value")),
        "run_id VARIANT, flight_id STRING",
        {"mode": "PERMISSIVE"},
    )
    addressed = messages.select(
        parsed.alias("doc"),
        raw_key(
            F.col("topic"), F.col("partition"), F.col("offset"), clamped_epoch_ms(F.col("timestamp"))
        ).alias("raw_key"),
    )
    is_text = F.schema_of_variant(F.col("doc.run_id")) == F.lit("STRING")
    run_text = F.variant_get(F.col("doc.run_id"), "$", "string")
    records = addressed.select(
        F.when(is_text, clean_text(run_text)).alias("run_id"),
        F.trim(F.col("doc.flight_id")).alias("flight_id"),
        "raw_key",
    ).filter(F.col("run_id").isNotNull())
    new_records = records.join(existing.select("run_id"), "run_id", "left_anti")
    return new_records.groupBy("run_id").agg(
        F.current_timestamp().alias("created_at"),
        F.count(F.lit(1)).alias("producer_count"),
        F.array_sort(F.collect_list("raw_key")).alias("raw_keys"),
        F.array_sort(F.collect_set("flight_id")).alias("flight_ids"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the manifest
# queries; the tests compare the Spark jobs with it.
MANIFEST_ENTRIES_SQL = """
SELECT run_id, position::INTEGER AS position, raw_key, created_at, producer_count
FROM (SELECT run_id, created_at, producer_count,
             generate_subscripts(raw_keys, 1) AS position, unnest(raw_keys) AS raw_key
      FROM run_manifests)
"""

SCAN_RUN_RECORDS_SQL = """
WITH landed AS (
  SELECT raw_key, payload, payload_base64
  FROM (SELECT *, row_number() OVER (PARTITION BY raw_key ORDER BY ingested_at) AS rn
        FROM raw_envelopes)
  WHERE rn = 1
), listed AS (
  SELECT DISTINCT run_id, unnest(raw_keys) AS raw_key FROM run_manifests
)
SELECT l.run_id, l.raw_key, d.payload, d.payload_base64
FROM listed l JOIN landed d ON l.raw_key = d.raw_key
"""

MISSING_RAW_SQL = """
WITH listed AS (SELECT DISTINCT run_id, unnest(raw_keys) AS raw_key FROM run_manifests),
missing AS (
  SELECT * FROM listed l
  WHERE NOT EXISTS (SELECT 1 FROM raw_envelopes r WHERE r.raw_key = l.raw_key)
)
SELECT run_id, raw_key, count(*) OVER (PARTITION BY run_id) AS missing_in_run FROM missing
"""

CHECK_MANIFEST_SQL = """
SELECT run_id, 'empty_keys' AS violation FROM run_manifests WHERE len(raw_keys) = 0
UNION ALL
SELECT run_id, 'repeated_keys' FROM run_manifests
WHERE len(list_distinct(raw_keys)) < len(raw_keys)
UNION ALL
SELECT run_id, 'count_mismatch' FROM run_manifests
WHERE producer_count IS NULL OR len(raw_keys) <> producer_count
UNION ALL
SELECT run_id, 'bad_run_id' FROM run_manifests
WHERE run_id IS NULL OR NOT regexp_full_match(run_id,
  '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
"""
