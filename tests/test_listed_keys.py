"""Keys listed by manifests stay out of broadcasts, which the driver must hold whole."""

from datetime import datetime, timezone

import pytest

from tarmac.plans import manifests, reports
from tarmac.plans.normalize import Normalization
from tarmac.schemas import ENVELOPE_SCHEMA, MANIFEST_SCHEMA
from tests.feeds import RUN, payload, trip_events

AT = datetime(2026, 11, 3, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A run's manifest and its landed records, read from files."""
    folder = tmp_path_factory.mktemp("listed")
    events = trip_events()
    keys = [f"raw/date=2026-11-03/topic=t/partition=0/offset={i:020d}.json" for i in range(len(events))]
    landed = [(k, payload(e), None, "t", 0, i, 0, AT, AT.date()) for i, (k, e) in enumerate(zip(keys, events))]
    listed = [(RUN, AT, len(keys), *[None] * 6, keys, [])]
    spark.createDataFrame(landed, ENVELOPE_SCHEMA).write.parquet(f"{folder}/lake")
    spark.createDataFrame(listed, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifests")
    return spark.read.parquet(f"{folder}/manifests"), spark.read.parquet(f"{folder}/lake")


QUERIES = {
    "scan_run_records": manifests.scan_run_records,
    "missing_raw": manifests.missing_raw,
    "event_distribution": lambda m, lake: reports.event_distribution(m, reports.browse_raw_events(lake)),
    "capped_raw_events": lambda m, lake: reports.capped_raw_events(m, reports.browse_raw_events(lake)),
    "raw_event_warnings": reports.raw_event_warnings,
    "decisions": lambda m, lake: Normalization(manifests.scan_run_records(m, lake)).decisions,
    "classified": lambda m, lake: Normalization(manifests.scan_run_records(m, lake)).classified,
    "events": lambda m, lake: Normalization(manifests.scan_run_records(m, lake)).events,
}


@pytest.mark.parametrize("name", QUERIES)
def test_listed_keys_are_never_broadcast(stored, name):
    found = QUERIES[name](*stored)
    found.collect()
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line]
    by_key = [line for line in joins if "raw_key#" in line]
    assert by_key and not any("Broadcast" in line for line in by_key)
