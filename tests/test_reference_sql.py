import pytest

from tarmac import jobs
from tarmac.plans import ingest, ledger, manifests, quality, reports
from tests.reference import as_bag, duckdb_rows

CASES = [
    (jobs.raw_address, ingest.RAW_ADDRESS_SQL),
    (jobs.dedupe_landed_records, ingest.FIRST_LANDINGS_SQL),
    (jobs.redelivered_records, ingest.REDELIVERED_RECORDS_SQL),
    (jobs.distinct_staged, ingest.DISTINCT_ROWS_SQL),
    (jobs.manifest_entries, manifests.MANIFEST_ENTRIES_SQL),
    (jobs.scan_run_records, manifests.SCAN_RUN_RECORDS_SQL),
    (jobs.missing_raw, manifests.MISSING_RAW_SQL),
    (jobs.check_manifest, manifests.CHECK_MANIFEST_SQL),
    (jobs.run_ledger, ledger.RUN_LEDGER_SQL),
    (jobs.recent_runs, ledger.RECENT_RUNS_SQL),
    (jobs.latest_completed_run, ledger.LATEST_COMPLETED_RUN_SQL),
    (jobs.pending_runs, ledger.PENDING_RUNS_SQL),
    (jobs.select_run, ledger.SELECT_NEWEST_RUN_SQL),
    (jobs.validation_summary, quality.VALIDATION_SUMMARY_SQL),
    (jobs.latest_validation, quality.LATEST_VALIDATION_SQL),
    (jobs.failure_drilldown, quality.FAILURE_DRILLDOWN_SQL),
    (jobs.quality_pass_rate, quality.QUALITY_PASS_RATE_SQL),
    (jobs.check_accounting, quality.CHECK_ACCOUNTING_SQL),
    (jobs.reconcile_delivery, quality.RECONCILE_DELIVERY_SQL),
    (jobs.browse_raw_events, reports.BROWSE_RAW_EVENTS_SQL),
    (jobs.event_distribution, reports.EVENT_DISTRIBUTION_SQL),
    (jobs.capped_raw_events, reports.CAPPED_RAW_EVENTS_SQL),
    (jobs.flight_timeline, reports.FLIGHT_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    tables = f"{data_dir}/{scale}"
    expected = as_bag(duckdb_rows(tables, sql))
    got = as_bag(job(spark, tables).collect())
    assert got == expected
