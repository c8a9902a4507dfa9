"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``<name>.parquet``) and returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls. They read the
tables with explicit schemas, set the session to UTC and compose plans from
:mod:`tarmac.plans`.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import (
    ingest,
    ledger,
    load,
    manifests,
    merges,
    outcomes,
    publishing,
    quality,
    reports,
    state,
)
from tarmac.plans.normalize import FIELD_COLUMNS, Normalization
from tarmac.session import shared_dir, use_utc
from tarmac.sources import lake, topics
from tarmac.sources import manifests as manifest_files
from tarmac.sources.store import Store
from tarmac.sources.tables import Tables
from tarmac.sources.worktables import work_table


# Defaults for jobs that stamp a validation; callers normally pass their own.
DEFAULT_VALIDATION_ID = "00000000-0000-4000-8000-000000000000"
DEFAULT_CHECKED_AT = datetime(2026, 5, 2, tzinfo=timezone.utc)
# Columns that hold wall-clock times or free error text, left out when a
# replay is compared with the first load.
REPLAY_IGNORED_COLUMNS = ("rejected_at", "ingested_at", "logged_at", "transformed_at", "error")


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def normalization(spark: SparkSession, tables_dir: str) -> Normalization:
    """Classification of every record listed by every manifest (replay mode)."""
    t = _tables(spark, tables_dir)
    return Normalization(manifests.scan_run_records(t.run_manifests, t.raw_envelopes))


# ---------------------------------------------------------------- landing


def raw_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic raw-lake address of every retained broker message."""
    return ingest.address_messages(_tables(spark, tables_dir).broker_messages)


def raw_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lossless envelope of every retained broker message."""
    envelopes = ingest.envelope_messages(_tables(spark, tables_dir).broker_messages)
    return envelopes.select(*ingest.ENVELOPE_COLUMNS)


def dedupe_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lake as one row per record address (first landing)."""
    return ingest.first_landings(_tables(spark, tables_dir).raw_envelopes)


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses landed more than once, to audit at-least-once landing."""
    return ingest.redelivered_records(_tables(spark, tables_dir).raw_envelopes)


def distinct_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lake with identical rows collapsed."""
    return ingest.distinct_rows(_tables(spark, tables_dir).raw_envelopes)


# ---------------------------------------------------------------- manifests


def manifest_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per listed record key of every manifest."""
    return manifests.manifest_entries(_tables(spark, tables_dir).run_manifests)


def scan_run_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed records each manifest lists."""
    t = _tables(spark, tables_dir)
    return manifests.scan_run_records(t.run_manifests, t.raw_envelopes)


def missing_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed keys that have not landed; each blocks its run."""
    t = _tables(spark, tables_dir)
    return manifests.missing_raw(t.run_manifests, t.raw_envelopes)


def check_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest violations: empty, repeated or miscounted keys, bad run IDs."""
    return manifests.check_manifest(_tables(spark, tables_dir).run_manifests)


# ---------------------------------------------------------------- classification


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed record's payload parsed into cleaned fields and typed values."""
    parsed = normalization(spark, tables_dir).parsed
    return parsed.select(
        "run_id",
        "raw_key",
        "malformed",
        *FIELD_COLUMNS,
        "event_at",
        "scheduled_at",
        "actual_at",
        "delay_value",
    )


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed record with its failing reject codes."""
    records = normalization(spark, tables_dir).records
    return records.select("run_id", "raw_key", "validation_error")


def schedule_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's parent schedule per run."""
    return normalization(spark, tables_dir).schedule_parents


def schedule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-valid events without an agreeing parent schedule."""
    return normalization(spark, tables_dir).schedule_conflicts


def booking_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings checked in on more than one flight of a run."""
    return normalization(spark, tables_dir).booking_conflicts


def classify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, duplicate or rejected, for every listed record."""
    return outcomes.classify_records(normalization(spark, tables_dir).decisions)


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean event set after both de-duplication stages."""
    return normalization(spark, tables_dir).events


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every rejected record with reasons and payload, written
    to a new table in the shared folder and read back."""
    rejected = outcomes.rejected_events(normalization(spark, tables_dir).rejected)
    path = f"{shared_dir(spark)}/tarmac-quarantine-{uuid.uuid4().hex}"
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per run and reject code."""
    return outcomes.reject_reason_counts(outcomes.rejected_events(normalization(spark, tables_dir).rejected))


def run_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: raw, valid, duplicate and rejected counts and their balance."""
    t = _tables(spark, tables_dir)
    norm = Normalization(manifests.scan_run_records(t.run_manifests, t.raw_envelopes))
    return outcomes.run_accounting(t.run_manifests, norm.decisions)


# ---------------------------------------------------------------- flight model


def flight_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every flight of every manifested run."""
    return state.flight_state(normalization(spark, tables_dir).events)


def delay_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per valid delay event."""
    return state.delay_observations(normalization(spark, tables_dir).events)


def passenger_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One booking per booking ID with its first check-in."""
    return state.passenger_checkins(normalization(spark, tables_dir).events)


def latest_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's newest delay observation."""
    return state.latest_delay(delay_observations(spark, tables_dir))


# ---------------------------------------------------------------- reports


class _Derived:
    """The derived tables of one classification, built lazily. With
    ``shared`` the decisions and clean events are written once for the
    several tables that read them; single-table jobs pass ``shared=False``."""

    def __init__(self, spark: SparkSession, tables_dir: str, shared: bool = True):
        self.tables = _tables(spark, tables_dir)
        self.norm = Normalization(
            manifests.scan_run_records(self.tables.run_manifests, self.tables.raw_envelopes),
            shared=shared,
        )

    @cached_property
    def flights(self) -> DataFrame:
        return state.flight_state(self.norm.events)

    @cached_property
    def delays(self) -> DataFrame:
        return state.delay_observations(self.norm.events)

    @cached_property
    def passengers(self) -> DataFrame:
        return state.passenger_checkins(self.norm.events)

    @cached_property
    def rejected(self) -> DataFrame:
        return outcomes.rejected_events(self.norm.rejected)

    @cached_property
    def board(self) -> DataFrame:
        return reports.flight_board(
            self.flights, self.passengers, state.latest_delay(self.delays)
        )

    @cached_property
    def runs(self) -> DataFrame:
        return ledger.fold_ledger(self.tables.run_ledger)


def flight_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with passenger count and latest delay and reason."""
    return _Derived(spark, tables_dir).board


def enrich_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with city and coordinates of both airports."""
    d = _Derived(spark, tables_dir, shared=False)
    return reports.enrich_airports(
        d.flights.select("source_run_id", "flight_id", "origin", "dest"), d.tables.airports
    ).select(
        "source_run_id",
        "flight_id",
        "origin",
        "dest",
        "origin_city",
        "origin_lon",
        "origin_lat",
        "dest_city",
        "dest_lon",
        "dest_lat",
    )


def departure_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure display rows for every flight."""
    return reports.departure_board(_Derived(spark, tables_dir).board)


def search_flights(spark: SparkSession, tables_dir: str, q: str = "") -> DataFrame:
    """Flights matching a case-insensitive text search (all flights for '')."""
    d = _Derived(spark, tables_dir, shared=False)
    return reports.search_flights(d.flights, d.tables.airports, q)


def flight_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flights in order of scheduled departure."""
    return reports.flight_schedule(_Derived(spark, tables_dir, shared=False).flights)


def browse_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed payload that is a JSON object, unvalidated."""
    return reports.browse_raw_events(_tables(spark, tables_dir).raw_envelopes)


def flight_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's raw event history in time order."""
    return reports.flight_timeline(browse_raw_events(spark, tables_dir))


def capped_raw_events(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The first ``k`` listed records of each run that landed and parse."""
    t = _tables(spark, tables_dir)
    listed_days = manifests.listed_dates_only(t.raw_envelopes, t.run_manifests)
    return reports.capped_raw_events(t.run_manifests, reports.browse_raw_events(listed_days), k)


def raw_event_warnings(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """Warnings that go with the capped raw-event view."""
    t = _tables(spark, tables_dir)
    return reports.raw_event_warnings(t.run_manifests, t.raw_envelopes, k)


def event_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages per run and event type."""
    t = _tables(spark, tables_dir)
    listed_days = manifests.listed_dates_only(t.raw_envelopes, t.run_manifests)
    return reports.event_distribution(t.run_manifests, reports.browse_raw_events(listed_days))


def operations_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per run."""
    d = _Derived(spark, tables_dir)
    return reports.operations_summary(d.tables.run_manifests, d.board)


def route_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed routes with flight counts per route and per airport."""
    return reports.route_network(_Derived(spark, tables_dir, shared=False).flights)


# ---------------------------------------------------------------- run ledger


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per run from the loader's status log."""
    return ledger.fold_ledger(_tables(spark, tables_dir).run_ledger)


def recent_runs(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """Run history newest first, top ``k``."""
    return ledger.recent_runs(run_ledger(spark, tables_dir), k)


def latest_completed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The completed run transformed last."""
    return ledger.latest_completed_run(run_ledger(spark, tables_dir))


def pending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifests still to load, oldest first."""
    t = _tables(spark, tables_dir)
    return ledger.pending_runs(t.run_manifests, t.run_ledger)


def select_run(spark: SparkSession, tables_dir: str, requested: str | None = None) -> DataFrame:
    """The run a report is scoped to."""
    return ledger.select_run(run_ledger(spark, tables_dir), requested)


# ---------------------------------------------------------------- quality


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per validation session, whether all checks passed and how many ran."""
    return quality.validation_summary(_tables(spark, tables_dir).quality_report)


def latest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, every check of its most recent validation."""
    return quality.latest_validation(_tables(spark, tables_dir).quality_report)


def quality_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, pass rate and verdict of its latest validation."""
    t = _tables(spark, tables_dir)
    return quality.quality_pass_rate(
        ledger.fold_ledger(t.run_ledger), quality.latest_validation(t.quality_report)
    )


def failure_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed checks with details."""
    return quality.failure_drilldown(_tables(spark, tables_dir).quality_report)


def check_row_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the loaded tables breaking each column constraint."""
    d = _Derived(spark, tables_dir)
    return quality.check_row_constraints(d.flights, d.delays, d.passengers, d.rejected, d.runs)


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary and composite keys."""
    d = _Derived(spark, tables_dir)
    return quality.check_unique_keys(
        d.flights, d.delays, d.passengers, d.rejected, d.tables.quality_report, d.runs
    )


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose parent is missing."""
    d = _Derived(spark, tables_dir)
    return quality.check_foreign_keys(
        d.flights,
        d.delays,
        d.passengers,
        d.rejected,
        d.tables.quality_report,
        d.tables.run_manifests,
        d.runs,
    )


def check_expected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded counts per run against the manifest's expectations."""
    d = _Derived(spark, tables_dir)
    return quality.check_expected_counts(
        d.tables.run_manifests, d.flights, d.delays, d.passengers
    )


def check_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's recorded load against the producer and the manifest."""
    t = _tables(spark, tables_dir)
    return quality.check_accounting(t.run_manifests, ledger.fold_ledger(t.run_ledger))


def check_final_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights missing the expected final state."""
    return quality.check_final_state(_Derived(spark, tables_dir, shared=False).flights)


def reconcile_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained broker messages against landed records."""
    t = _tables(spark, tables_dir)
    return quality.reconcile_delivery(t.broker_messages, t.raw_envelopes)


def _quality_results(spark: SparkSession, tables_dir: str, validation_id: str) -> DataFrame:
    d = _Derived(spark, tables_dir)
    t = d.tables
    return quality.run_quality_suite(
        validation_id,
        t.run_manifests,
        manifests.check_manifest(t.run_manifests),
        manifests.missing_raw(t.run_manifests, t.raw_envelopes),
        outcomes.run_accounting(t.run_manifests, d.norm.decisions),
        quality.check_expected_counts(t.run_manifests, d.flights, d.delays, d.passengers),
        quality.check_accounting(t.run_manifests, d.runs),
        quality.runs_breaking_constraints(d.flights, d.delays, d.passengers, d.rejected, d.runs),
        quality.runs_holding_duplicate_keys(
            d.flights, d.delays, d.passengers, d.rejected, t.quality_report, d.runs
        ),
        quality.foreign_key_orphans(
            d.flights, d.delays, d.passengers, d.rejected, t.quality_report, t.run_manifests, d.runs
        ),
    )


def _record(
    spark: SparkSession, tables_dir: str, results: DataFrame, checked_at: datetime
) -> DataFrame:
    """Upsert ``results`` into the stored report and write the new version
    to a store seeded from the folder; returns the written report."""
    store = new_store(spark, tables_dir)
    merged = quality.record_quality(store.quality_report(), results, checked_at)
    store.write_quality_report(merged, version=1)
    return store.quality_report()


def run_quality_suite(
    spark: SparkSession,
    tables_dir: str,
    validation_id: str = DEFAULT_VALIDATION_ID,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Every check for every manifested run under one validation ID, recorded
    in the quality report; returns the outcome rows."""
    results = work_table(_quality_results(spark, tables_dir, validation_id), "quality-results")
    _record(spark, tables_dir, results, checked_at or datetime.now(timezone.utc))
    return results


def record_quality(
    spark: SparkSession,
    tables_dir: str,
    validation_id: str = DEFAULT_VALIDATION_ID,
    checked_at: datetime = DEFAULT_CHECKED_AT,
) -> DataFrame:
    """The stored quality report with one validation's outcomes upserted,
    written as the report's new version."""
    results = work_table(_quality_results(spark, tables_dir, validation_id), "quality-results")
    return _record(spark, tables_dir, results, checked_at)


# ---------------------------------------------------------------- ownership


def ownership_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights claimed by several runs and bookings claimed by several flights."""
    d = _Derived(spark, tables_dir)
    return merges.ownership_collisions(d.tables.run_manifests, d.flights, d.passengers)


# ---------------------------------------------------------------- loading


def new_store(spark: SparkSession, tables_dir: str) -> Store:
    """A fresh store in the shared folder, its ledger and quality report
    seeded from the folder's status log and stored outcomes."""
    t = _tables(spark, tables_dir)
    root = f"{shared_dir(spark)}/tarmac-store-{uuid.uuid4().hex}"
    return Store.create(spark, root, t.run_ledger, t.quality_report)


def load_runs(spark: SparkSession, tables_dir: str, clock: datetime | None = None) -> DataFrame:
    """Replay-mode load of every manifest into a fresh store: one outcome row
    per run (refused, failed or completed, with counts when completed)."""
    t = _tables(spark, tables_dir)
    store = new_store(spark, tables_dir)
    return load.load_runs(store, t.run_manifests, t.raw_envelopes, clock=clock)


def replay_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every manifest twice into one store and list rows that differ
    between the two publications (wall-clock columns and error text aside).
    A correct load gives no rows."""
    t = _tables(spark, tables_dir)
    store = new_store(spark, tables_dir)
    first_clock = datetime.now(timezone.utc)
    first = load.load_runs(store, t.run_manifests, t.raw_envelopes, clock=first_clock)
    first_tables = load.published_snapshot(store)
    second = load.load_runs(
        store, t.run_manifests, t.raw_envelopes, clock=first_clock + timedelta(hours=1)
    )
    second_tables = load.published_snapshot(store)
    pairs = {
        name: (first_tables[name], second_tables[name])
        for name in ("flights", "delays", "passengers", "rejected_events")
    }
    pairs["load_runs"] = (first, second)
    return load.replay_differences(pairs, ignore=REPLAY_IGNORED_COLUMNS)


def read_consistent_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every manifest, then read the six modelled tables from one pinned
    committed state; returns each table's name and row count."""
    t = _tables(spark, tables_dir)
    store = new_store(spark, tables_dir)
    load.load_runs(store, t.run_manifests, t.raw_envelopes).count()
    tables = load.published_snapshot(store)
    counts = [
        frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, frame in tables.items()
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


# ---------------------------------------------------------------- landing and publishing


def backfill_raw_lake(
    spark: SparkSession, tables_dir: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Land the retained messages the lake lacks into a new lake folder in the
    shared folder, and return the appended envelopes."""
    t = _tables(spark, tables_dir)
    lake_dir = f"{shared_dir(spark)}/tarmac-lake-{uuid.uuid4().hex}"
    appended = lake.land_new_messages(t.broker_messages, t.raw_envelopes, lake_dir, ingested_at)
    return appended.select(*ingest.ENVELOPE_COLUMNS, "lake_date")


def build_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifests for runs delivered on the topic that have none yet, written
    one per run to a new manifest folder in the shared folder."""
    t = _tables(spark, tables_dir)
    built = work_table(manifests.build_manifests(t.broker_messages, t.run_manifests), "built")
    folder = f"{shared_dir(spark)}/tarmac-manifests-{uuid.uuid4().hex}"
    manifest_files.write_new_manifests(built, folder, t.run_manifests)
    return built


def republish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-send every valid event, keyed by flight ID, to a new topic kept as files
    in the shared folder (``sources.topics.publish`` sends to a broker instead);
    returns the messages as they are read from there."""
    messages = publishing.republish_messages(normalization(spark, tables_dir).classified)
    topic = f"{shared_dir(spark)}/tarmac-topic-{uuid.uuid4().hex}"
    return topics.publish_files(messages, topic, "redrive").select(*messages.columns)


def export_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard snapshot to a new folder in the shared folder and
    return its lines."""
    d = _Derived(spark, tables_dir)
    t = d.tables
    raw_events = reports.browse_raw_events(t.raw_envelopes)
    document = publishing.dashboard_snapshot(
        d.runs, d.board, t.airports, t.quality_report, t.run_manifests, raw_events, t.raw_envelopes
    )
    path = f"{shared_dir(spark)}/tarmac-snapshot-{uuid.uuid4().hex}"
    publishing.export_snapshot(document, path)
    return spark.read.schema(document.schema).json(path)


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifested run: load status, record accounting and quality verdict."""
    t = _tables(spark, tables_dir)
    norm = Normalization(manifests.scan_run_records(t.run_manifests, t.raw_envelopes))
    runs = ledger.fold_ledger(t.run_ledger)
    return quality.run_health(
        t.run_manifests,
        outcomes.run_accounting(t.run_manifests, norm.decisions),
        runs,
        quality.quality_pass_rate(runs, quality.latest_validation(t.quality_report)),
    )
