"""Data-quality checks over the loaded tables and the stored check outcomes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import recovered_bytes, utc_date, whole_match
from tarmac.operators.constraints import duplicate_keys, not_null, orphans, violation_counts
from tarmac.operators.ranking import positions
from tarmac.plans.ingest import address_messages, first_landings
from tarmac.plans.ledger import RUN_LEDGER_SQL, RUN_STATUSES

MAX_DETAIL_CHARS = 8000
AIRPORT_CODE = "[A-Z]{3}"
FLIGHT_STATUSES = ["scheduled", "delayed", "departed"]
# The broker keeps messages from this instant on; older ones exist only in the lake.
RETENTION_START = datetime(2026, 4, 1, tzinfo=timezone.utc)

# ---------------------------------------------------------------- stored reports


def validation_summary(report: DataFrame) -> DataFrame:
    """Per validation session: all passed?, tests, failures, runs, last check."""
    return report.groupBy("validation_id").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count_distinct("run_id").alias("runs"),
        F.max("checked_at").alias("last_checked_at"),
    ).select(
        "validation_id",
        (F.col("failed") == F.lit(0)).alias("all_passed"),
        "tests",
        "failed",
        "runs",
        "last_checked_at",
    )


def latest_validation(report: DataFrame) -> DataFrame:
    """Per run, every check of its newest validation (by checked_at, then
    validation ID), numbered in report order. Rows must match both the run
    and the validation, so another run's checks never leak in."""
    newest = report.groupBy("run_id").agg(
        F.max(F.struct("checked_at", "validation_id")).alias("n")
    ).select("run_id", F.col("n.validation_id").alias("validation_id"))
    rows = report.join(newest, ["run_id", "validation_id"], "left_semi")
    numbered = positions(rows, ["run_id"], [F.col("report_id").asc()], "position")
    return numbered.select(
        "run_id",
        "validation_id",
        "position",
        "report_id",
        "test_name",
        "passed",
        "details",
        "checked_at",
    )


def quality_pass_rate(runs: DataFrame, latest: DataFrame) -> DataFrame:
    """Per run: passed, failed and total checks of its latest validation, a
    whole percentage (half up) and a verdict."""
    counts = latest.groupBy("run_id").agg(
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
    )
    joined = runs.select("run_id").join(counts, "run_id", "left")
    passed = F.coalesce(F.col("passed"), F.lit(0).cast("long"))
    failed = F.coalesce(F.col("failed"), F.lit(0).cast("long"))
    total = passed + failed
    percent = F.when(
        total > 0,
        F.round(passed.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)"), 0),
    ).otherwise(F.lit(0))
    verdict = (
        F.when(total == 0, F.lit("awaiting"))
        .when(failed == 0, F.lit("all passed"))
        .otherwise(F.lit("exceptions"))
    )
    return joined.select(
        "run_id",
        passed.alias("passed"),
        failed.alias("failed"),
        total.alias("total"),
        percent.cast("int").alias("percent"),
        verdict.alias("verdict"),
    )


def failure_drilldown(report: DataFrame) -> DataFrame:
    """Failed checks with their full details."""
    return report.filter(~F.col("passed")).select(
        "report_id", "validation_id", "run_id", "test_name", "details", "checked_at"
    )


# ---------------------------------------------------------------- row constraints


def flight_rules() -> dict[str, Column]:
    """Column constraints of the flights table."""
    return {
        "flights.not_null": not_null(
            [
                "flight_id",
                "source_run_id",
                "flight_number",
                "flight_date",
                "origin",
                "dest",
                "scheduled_dep",
                "status",
                "last_event_at",
                "last_event_id",
            ]
        ),
        "flights.origin_code": whole_match(F.col("origin"), AIRPORT_CODE),
        "flights.dest_code": whole_match(F.col("dest"), AIRPORT_CODE)
        & (F.col("dest") != F.col("origin")),
        "flights.status_value": F.col("status").isin(FLIGHT_STATUSES),
        "flights.date_matches": F.col("flight_date") == utc_date(F.col("scheduled_dep")),
        "flights.departed_has_actual": (F.col("status") == F.lit("departed"))
        == F.col("actual_dep").isNotNull(),
    }


def delay_rules() -> dict[str, Column]:
    return {
        "delays.not_null": not_null(
            ["delay_id", "flight_id", "delay_min", "reason", "occurred_at"]
        ),
        "delays.delay_range": F.col("delay_min").between(0, 1440),
    }


def passenger_rules() -> dict[str, Column]:
    return {"passengers.not_null": not_null(["pax_id", "flight_id", "checkin_time"])}


def rejected_rules() -> dict[str, Column]:
    return {
        "rejected_events.not_null": not_null(["rejection_id", "run_id", "raw_key", "reason"])
    }


def run_rules() -> dict[str, Column]:
    counts = ["producer_count", "raw_count", "valid_count", "rejected_count", "duplicate_count"]
    non_negative = F.lit(True)
    for c in counts:
        non_negative = non_negative & (F.col(c) >= F.lit(0))
    return {
        "runs.status_value": F.col("status").isin(RUN_STATUSES),
        "runs.counts_non_negative": non_negative,
    }


def _constraint_tables(flights, delays, passengers, rejected, runs):
    """(frame, rules, run column) for every constrained table."""
    return [
        (flights, flight_rules(), "source_run_id"),
        (delays, delay_rules(), "run_id"),
        (passengers, passenger_rules(), "run_id"),
        (rejected, rejected_rules(), "run_id"),
        (runs, run_rules(), "run_id"),
    ]


def check_row_constraints(flights, delays, passengers, rejected, runs) -> DataFrame:
    """Rows breaking each column constraint (a null test passes, except for
    not-null rules)."""
    result = None
    for frame, rules, _ in _constraint_tables(flights, delays, passengers, rejected, runs):
        counts = violation_counts(frame, rules)
        result = counts if result is None else result.unionByName(counts)
    return result


def runs_breaking_constraints(flights, delays, passengers, rejected, runs) -> DataFrame:
    """Run IDs owning at least one row that breaks a column constraint."""
    result = None
    for frame, rules, run_column in _constraint_tables(
        flights, delays, passengers, rejected, runs
    ):
        breaks = F.lit(False)
        for rule in rules.values():
            breaks = breaks | ~F.coalesce(rule, F.lit(True))
        bad = frame.filter(breaks).select(F.col(run_column).alias("run_id"))
        result = bad if result is None else result.unionByName(bad)
    return result.distinct()


# ---------------------------------------------------------------- keys


def _key_specs(flights, delays, passengers, rejected, report, runs):
    """(key name, frame, key columns, run column) of every unique key."""
    return [
        ("flights.flight_id", flights, ["flight_id"], "source_run_id"),
        (
            "flights.(source_run_id, flight_number, flight_date)",
            flights,
            ["source_run_id", "flight_number", "flight_date"],
            "source_run_id",
        ),
        ("delays.delay_id", delays, ["delay_id"], "run_id"),
        ("delays.(flight_id, occurred_at)", delays, ["flight_id", "occurred_at"], "run_id"),
        ("passengers.pax_id", passengers, ["pax_id"], "run_id"),
        ("rejected_events.rejection_id", rejected, ["rejection_id"], "run_id"),
        ("rejected_events.(run_id, raw_key)", rejected, ["run_id", "raw_key"], "run_id"),
        ("quality_report.report_id", report, ["report_id"], "run_id"),
        (
            "quality_report.(validation_id, run_id, test_name)",
            report,
            ["validation_id", "run_id", "test_name"],
            "run_id",
        ),
        ("runs.run_id", runs, ["run_id"], "run_id"),
    ]


def check_unique_keys(flights, delays, passengers, rejected, report, runs) -> DataFrame:
    """Primary and composite key values held by two or more rows."""
    result = None
    for name, frame, keys, _ in _key_specs(flights, delays, passengers, rejected, report, runs):
        dups = duplicate_keys(frame, name, keys)
        result = dups if result is None else result.unionByName(dups)
    return result


def runs_holding_duplicate_keys(flights, delays, passengers, rejected, report, runs) -> DataFrame:
    """Run IDs owning a row whose key value is held by another row too."""
    result = None
    for _, frame, keys, run_column in _key_specs(
        flights, delays, passengers, rejected, report, runs
    ):
        repeated = (
            frame.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") >= 2)
            .select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        )
        condition = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
        holders = frame.join(repeated, condition, "left_semi").select(
            F.col(run_column).alias("run_id")
        )
        result = holders if result is None else result.unionByName(holders)
    return result.distinct()


def runs_repeating_keys(flights, delays, passengers, rejected, report, runs) -> DataFrame:
    """Run IDs with two rows of their own that share a key value."""
    result = None
    for _, frame, keys, run_column in _key_specs(
        flights, delays, passengers, rejected, report, runs
    ):
        repeating = (
            frame.groupBy(*dict.fromkeys([run_column, *keys]))
            .count()
            .filter("count >= 2")
            .select(F.col(run_column).alias("run_id"))
        )
        result = repeating if result is None else result.unionByName(repeating)
    return result.distinct()


def foreign_key_orphans(flights, delays, passengers, rejected, report, manifests, runs):
    """Orphan child rows with the run each belongs to (column ``owner_run``)."""
    return (
        orphans(delays, "flight_id", flights, "flight_id", "delays.flight_id", "delay_id",
                [F.col("run_id").alias("owner_run")])
        .unionByName(
            orphans(passengers, "flight_id", flights, "flight_id", "passengers.flight_id",
                    "pax_id", [F.col("run_id").alias("owner_run")])
        )
        .unionByName(
            orphans(flights, "source_run_id", manifests, "run_id", "flights.source_run_id",
                    "flight_id", [F.col("source_run_id").alias("owner_run")])
        )
        .unionByName(
            orphans(rejected, "run_id", manifests, "run_id", "rejected_events.run_id",
                    "rejection_id", [F.col("run_id").alias("owner_run")])
        )
        .unionByName(
            orphans(report, "run_id", runs, "run_id", "quality_report.run_id", "report_id",
                    [F.col("run_id").alias("owner_run")])
        )
    )


def check_foreign_keys(flights, delays, passengers, rejected, report, manifests, runs):
    """Child rows whose parent is missing."""
    return foreign_key_orphans(
        flights, delays, passengers, rejected, report, manifests, runs
    ).drop("owner_run")


# ---------------------------------------------------------------- per-run checks


def check_expected_counts(manifests, flights, delays, passengers) -> DataFrame:
    """Loaded flights, delays and passengers per run against the manifest's
    expectations. Delays and passengers count only when their flight was
    loaded in the same run."""
    loaded = flights.select(F.col("source_run_id").alias("run_id"), "flight_id")
    flight_counts = loaded.groupBy("run_id").agg(F.count(F.lit(1)).alias("flights"))
    delay_counts = (
        delays.join(loaded, ["run_id", "flight_id"], "left_semi")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("delays"))
    )
    pax_counts = (
        passengers.join(loaded, ["run_id", "flight_id"], "left_semi")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
    joined = (
        manifests.select("run_id", "expected_flights", "expected_delays", "expected_passengers")
        .join(flight_counts, "run_id", "left")
        .join(delay_counts, "run_id", "left")
        .join(pax_counts, "run_id", "left")
    )
    zero = F.lit(0).cast("long")
    flights_n = F.coalesce(F.col("flights"), zero)
    delays_n = F.coalesce(F.col("delays"), zero)
    pax_n = F.coalesce(F.col("passengers"), zero)
    f_ok = F.coalesce(flights_n == F.col("expected_flights"), F.lit(False))
    d_ok = F.coalesce(delays_n == F.col("expected_delays"), F.lit(False))
    p_ok = F.coalesce(pax_n == F.col("expected_passengers"), F.lit(False))
    return joined.select(
        "run_id",
        flights_n.alias("flights"),
        delays_n.alias("delays"),
        pax_n.alias("passengers"),
        f_ok.alias("flights_match"),
        d_ok.alias("delays_match"),
        p_ok.alias("passengers_match"),
        (f_ok & d_ok & p_ok).alias("all_match"),
    )


def check_accounting(manifests: DataFrame, runs: DataFrame) -> DataFrame:
    """Each manifested run's recorded load: completed, balanced against the
    producer's count, and matching the manifest's expectations."""
    joined = manifests.select(
        "run_id", "unique_event_count", "expected_duplicates", "expected_rejected"
    ).join(runs, "run_id", "left")
    total = F.col("valid_count") + F.col("duplicate_count") + F.col("rejected_count")
    balanced = (F.col("producer_count") == F.col("raw_count")) & (F.col("raw_count") == total)
    matches = (
        (F.col("valid_count") == F.col("unique_event_count"))
        & (F.col("duplicate_count") == F.col("expected_duplicates"))
        & (F.col("rejected_count") == F.col("expected_rejected"))
    )
    return joined.select(
        "run_id",
        F.coalesce(F.col("status") == F.lit("completed"), F.lit(False)).alias("completed"),
        F.coalesce(balanced, F.lit(False)).alias("balanced"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def check_final_state(flights: DataFrame) -> DataFrame:
    """Flights missing the expected final state, one row per failed
    expectation: departed, an actual time, a B gate and the right date."""
    expectations = F.array(
        F.when(
            ~F.coalesce(F.col("status") == F.lit("departed"), F.lit(False)), F.lit("not_departed")
        ),
        F.when(F.col("actual_dep").isNull(), F.lit("no_actual_dep")),
        F.when(
            ~F.coalesce(whole_match(F.col("gate"), "B[0-9]+"), F.lit(False)), F.lit("gate_pattern")
        ),
        F.when(
            ~F.col("flight_date").eqNullSafe(utc_date(F.col("scheduled_dep"))),
            F.lit("date_mismatch"),
        ),
    )
    return flights.select(
        "source_run_id", "flight_id", F.explode(F.array_compact(expectations)).alias("expectation")
    )


def reconcile_delivery(
    messages: DataFrame, lake: DataFrame, retention_start: datetime = RETENTION_START
) -> DataFrame:
    """Compare retained broker messages with landed records by coordinates.

    Issues: ``not_landed``, ``not_in_broker``, ``wrong_key`` (the lake's
    address differs from the message's) and ``bytes_differ`` (null equals
    only null). Lake records older than the broker's retention are out of
    scope.
    """
    start_ms = int(retention_start.timestamp() * 1000)
    coords = ["topic", "partition", "offset"]
    broker = address_messages(messages).join(
        messages.select(*coords, "value"), coords
    ).select(
        *coords, F.col("raw_key").alias("_expected_key"), "value", F.lit(True).alias("_in_broker")
    )
    landed = (
        first_landings(lake)
        .filter(F.col("kafka_timestamp_ms") >= F.lit(start_ms))
        .select(
            *coords,
            F.col("raw_key").alias("_lake_key"),
            recovered_bytes(F.col("payload"), F.col("payload_base64")).alias("_bytes"),
            F.lit(True).alias("_in_lake"),
        )
    )
    joined = broker.join(landed, coords, "full_outer")
    both = F.col("_in_broker").isNotNull() & F.col("_in_lake").isNotNull()
    issues = F.array(
        F.when(F.col("_in_lake").isNull(), F.lit("not_landed")),
        F.when(F.col("_in_broker").isNull(), F.lit("not_in_broker")),
        F.when(both & (F.col("_lake_key") != F.col("_expected_key")), F.lit("wrong_key")),
        F.when(both & ~F.col("_bytes").eqNullSafe(F.col("value")), F.lit("bytes_differ")),
    )
    return joined.select(*coords, F.explode(F.array_compact(issues)).alias("issue")).distinct()


# ---------------------------------------------------------------- the suite

SUITE_TESTS = [
    "manifest_valid",
    "delivery_complete",
    "accounting_balances",
    "expected_counts_match",
    "accounting_matches_manifest",
    "row_constraints_hold",
    "keys_unique",
    "foreign_keys_resolve",
]


def run_quality_suite(
    validation_id: str,
    manifests: DataFrame,
    manifest_violations: DataFrame,
    missing: DataFrame,
    accounting: DataFrame,
    expected_counts: DataFrame,
    recorded_accounting: DataFrame,
    constraint_breakers: DataFrame,
    duplicate_key_holders: DataFrame,
    orphan_rows: DataFrame,
) -> DataFrame:
    """One named pass or fail row per manifested run and check, under one
    validation ID, ready to be recorded in the quality report."""

    def runs_with(frame: DataFrame, flag: str, count_column: str | None = None) -> DataFrame:
        agg = F.count(F.lit(1)) if count_column is None else F.count(F.col(count_column))
        return frame.groupBy("run_id").agg(agg.alias(flag))

    per_run = (
        manifests.select("run_id")
        .join(runs_with(manifest_violations, "_violations"), "run_id", "left")
        .join(runs_with(missing, "_missing"), "run_id", "left")
        .join(accounting.select("run_id", F.col("balanced").alias("_balanced")), "run_id", "left")
        .join(
            expected_counts.select("run_id", F.col("all_match").alias("_counts_match")),
            "run_id",
            "left",
        )
        .join(
            recorded_accounting.select("run_id", F.col("matches").alias("_recorded_match")),
            "run_id",
            "left",
        )
        .join(constraint_breakers.select("run_id", F.lit(True).alias("_breaks")), "run_id", "left")
        .join(duplicate_key_holders.select("run_id", F.lit(True).alias("_dups")), "run_id", "left")
        .join(
            runs_with(orphan_rows.withColumnRenamed("owner_run", "run_id"), "_orphans"),
            "run_id",
            "left",
        )
    )

    def outcome(name: str, passed: Column, failure: Column) -> Column:
        ok = F.coalesce(passed, F.lit(False))
        return F.struct(
            F.lit(name).alias("test_name"),
            ok.alias("passed"),
            F.when(ok, F.lit("ok")).otherwise(failure).alias("details"),
        )

    outcomes = F.array(
        outcome(
            "manifest_valid",
            F.col("_violations").isNull(),
            F.format_string("%d manifest violations", F.col("_violations")),
        ),
        outcome(
            "delivery_complete",
            F.col("_missing").isNull(),
            F.format_string("%d listed records have not landed", F.col("_missing")),
        ),
        outcome("accounting_balances", F.col("_balanced"), F.lit("counts do not balance")),
        outcome(
            "expected_counts_match",
            F.col("_counts_match"),
            F.lit("loaded counts differ from the manifest"),
        ),
        outcome(
            "accounting_matches_manifest",
            F.col("_recorded_match"),
            F.lit("recorded counts differ from the manifest"),
        ),
        outcome("row_constraints_hold", F.col("_breaks").isNull(), F.lit("rows break constraints")),
        outcome("keys_unique", F.col("_dups").isNull(), F.lit("rows hold repeated keys")),
        outcome(
            "foreign_keys_resolve",
            F.col("_orphans").isNull(),
            F.format_string("%d orphan rows", F.col("_orphans")),
        ),
    )
    return per_run.select(
        F.lit(validation_id).alias("validation_id"), "run_id", F.explode(outcomes).alias("o")
    ).select("validation_id", "run_id", "o.test_name", "o.passed", "o.details")


def record_quality(
    report: DataFrame, results: DataFrame, checked_at: datetime
) -> DataFrame:
    """Upsert check outcomes into the stored report by (validation, run,
    test), cutting details to 8,000 characters.

    A matched row keeps its report ID and takes the new outcome; a new row
    gets an ID above every stored one, numbered in (validation, run, test)
    order.
    """
    keys = ["validation_id", "run_id", "test_name"]
    fresh = results.select(
        *keys,
        F.col("passed").alias("_n_passed"),
        F.substring(F.col("details"), 1, MAX_DETAIL_CHARS).alias("_n_details"),
        F.lit(checked_at).cast("timestamp").alias("_n_checked_at"),
    )
    stored = report.select("report_id", *keys, "passed", "details", "checked_at")
    merged = stored.join(fresh, keys, "full_outer")
    is_new = F.col("report_id").isNull()
    top = report.agg(F.coalesce(F.max("report_id"), F.lit(0).cast("long")).alias("m")).first()["m"]
    new_rows = positions(
        merged.filter(is_new).select(*keys, "_n_passed", "_n_details", "_n_checked_at"),
        [],
        [F.col(k).asc() for k in keys],
        "_seq",
    ).select(
        (F.lit(top) + F.col("_seq")).alias("report_id"),
        *keys,
        F.col("_n_passed").alias("passed"),
        F.col("_n_details").alias("details"),
        F.col("_n_checked_at").alias("checked_at"),
    )
    matched = F.col("_n_passed").isNotNull() | F.col("_n_checked_at").isNotNull()
    kept = merged.filter(~is_new).select(
        "report_id",
        *keys,
        F.when(matched, F.col("_n_passed")).otherwise(F.col("passed")).alias("passed"),
        F.when(matched, F.col("_n_details")).otherwise(F.col("details")).alias("details"),
        F.when(matched, F.col("_n_checked_at")).otherwise(F.col("checked_at")).alias("checked_at"),
    )
    return kept.unionByName(new_rows)


# Reference SQL (DuckDB, tables as views under their names) for the queries
# over stored check outcomes and the ledger; the tests compare the Spark jobs
# with it.
VALIDATION_SUMMARY_SQL = """
SELECT validation_id, count(*) FILTER (WHERE NOT passed) = 0 AS all_passed, count(*) AS tests,
       count(*) FILTER (WHERE NOT passed) AS failed, count(DISTINCT run_id) AS runs,
       max(checked_at) AS last_checked_at
FROM quality_report
GROUP BY validation_id
"""

LATEST_VALIDATION_SQL = """
WITH newest AS (
  SELECT run_id, arg_max(validation_id, (checked_at, validation_id)) AS validation_id
  FROM quality_report GROUP BY run_id
)
SELECT q.run_id, q.validation_id,
       row_number() OVER (PARTITION BY q.run_id ORDER BY q.report_id) AS position,
       q.report_id, q.test_name, q.passed, q.details, q.checked_at
FROM quality_report q JOIN newest n ON q.run_id = n.run_id AND q.validation_id = n.validation_id
"""

FAILURE_DRILLDOWN_SQL = """
SELECT report_id, validation_id, run_id, test_name, details, checked_at
FROM quality_report WHERE NOT passed
"""

QUALITY_PASS_RATE_SQL = f"""
WITH latest AS ({LATEST_VALIDATION_SQL}),
counts AS (
  SELECT run_id, count(*) FILTER (WHERE passed) AS passed,
         count(*) FILTER (WHERE NOT passed) AS failed
  FROM latest GROUP BY run_id
)
SELECT r.run_id, coalesce(c.passed, 0) AS passed, coalesce(c.failed, 0) AS failed,
       coalesce(c.passed, 0) + coalesce(c.failed, 0) AS total,
       CASE WHEN coalesce(c.passed, 0) + coalesce(c.failed, 0) = 0 THEN 0
            ELSE round(100 * c.passed::DECIMAL(20, 0) / (c.passed + c.failed), 0) END::INTEGER
         AS percent,
       CASE WHEN coalesce(c.passed, 0) + coalesce(c.failed, 0) = 0 THEN 'awaiting'
            WHEN coalesce(c.failed, 0) = 0 THEN 'all passed' ELSE 'exceptions' END AS verdict
FROM ({RUN_LEDGER_SQL}) r LEFT JOIN counts c USING (run_id)
"""

CHECK_ACCOUNTING_SQL = f"""
SELECT m.run_id,
       coalesce(r.status = 'completed', false) AS completed,
       coalesce(r.producer_count = r.raw_count
                AND r.raw_count = r.valid_count + r.duplicate_count + r.rejected_count, false)
         AS balanced,
       coalesce(r.valid_count = m.unique_event_count
                AND r.duplicate_count = m.expected_duplicates
                AND r.rejected_count = m.expected_rejected, false) AS matches
FROM run_manifests m LEFT JOIN ({RUN_LEDGER_SQL}) r USING (run_id)
"""

RECONCILE_DELIVERY_SQL = """
WITH broker AS (
  SELECT topic, "partition", "offset", value,
         'raw/date=' || strftime(epoch_ms(greatest(epoch_ms("timestamp"), 0)), '%Y-%m-%d')
         || '/topic=' || topic || '/partition=' || "partition"::VARCHAR
         || '/offset=' || lpad("offset"::VARCHAR, 20, '0') || '.json' AS expected_key
  FROM broker_messages
), lake AS (
  SELECT topic, "partition", "offset", raw_key,
         coalesce(encode(payload), from_base64(payload_base64)) AS bytes
  FROM (SELECT *, row_number() OVER (PARTITION BY raw_key ORDER BY ingested_at) AS rn
        FROM raw_envelopes)
  WHERE rn = 1 AND kafka_timestamp_ms >= 1775001600000
), joined AS (
  SELECT coalesce(b.topic, l.topic) AS topic, coalesce(b."partition", l."partition") AS "partition",
         coalesce(b."offset", l."offset") AS "offset",
         b.topic IS NOT NULL AS in_broker, l.topic IS NOT NULL AS in_lake,
         b.expected_key, l.raw_key, b.value, l.bytes
  FROM broker b FULL OUTER JOIN lake l
    ON b.topic = l.topic AND b."partition" = l."partition" AND b."offset" = l."offset"
)
SELECT DISTINCT topic, "partition", "offset", issue FROM (
  SELECT *, 'not_landed' AS issue FROM joined WHERE NOT in_lake
  UNION ALL SELECT *, 'not_in_broker' FROM joined WHERE NOT in_broker
  UNION ALL SELECT *, 'wrong_key' FROM joined WHERE in_broker AND in_lake AND raw_key <> expected_key
  UNION ALL SELECT *, 'bytes_differ' FROM joined
    WHERE in_broker AND in_lake AND bytes IS DISTINCT FROM value
)
"""


def run_health(
    manifests: DataFrame, accounting: DataFrame, runs: DataFrame, pass_rate: DataFrame
) -> DataFrame:
    """One row per manifested run: its recorded load status and error, its
    record accounting against the lake, and its latest quality verdict
    (``awaiting`` when no checks are stored)."""
    status = runs.select("run_id", F.col("status").alias("load_status"), "transformed_at", "error")
    verdicts = pass_rate.select("run_id", F.col("percent").alias("quality_percent"), "verdict")
    joined = (
        manifests.select("run_id", "created_at")
        .join(accounting, "run_id", "left")
        .join(status, "run_id", "left")
        .join(verdicts, "run_id", "left")
    )
    return joined.select(
        "run_id",
        "created_at",
        F.coalesce(F.col("load_status"), F.lit("never loaded")).alias("load_status"),
        "transformed_at",
        "producer_count",
        "raw_count",
        "valid_count",
        "duplicate_count",
        "rejected_count",
        "balanced",
        F.coalesce(F.col("quality_percent"), F.lit(0)).alias("quality_percent"),
        F.coalesce(F.col("verdict"), F.lit("awaiting")).alias("verdict"),
        "error",
    )
