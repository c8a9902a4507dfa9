import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tarmac.plans import manifests, publishing
from tarmac.plans.normalize import Normalization
from tarmac.schemas import BROKER_MESSAGE_SCHEMA, MANIFEST_SCHEMA
from tarmac.session import shared_dir
from tarmac.sources import topics
from tests.feeds import RUN, SCAN_SCHEMA, TRIPS, only, payload, scan_rows, trip_events


def test_republish_sends_valid_records_unchanged(spark):
    rows = [payload(e) for e in [*trip_events(), only(trip_events(), "gate_change")]] + ['{"broken":']
    scan = spark.createDataFrame(scan_rows(rows), SCAN_SCHEMA)
    messages = publishing.republish_messages(Normalization(scan, persist=False).classified).collect()
    assert len(messages) == 12
    by_key = {k: text for _, k, text, _ in scan_rows(rows)}
    for m in messages:
        assert bytes(m["value"]).decode() == by_key[m["raw_key"]]
        assert bytes(m["key"]).decode() in {trip.flight_id(RUN) for trip in TRIPS}


def test_build_manifests(spark):
    at = datetime(2026, 4, 2, 8, tzinfo=timezone.utc)

    def msg(offset, value):
        return (None, None if value is None else bytearray(value), "t", 0, offset, at)

    rows = [
        msg(3, b'{"run_id": " new-run ", "flight_id": "F2"}'),
        msg(1, b'{"run_id": "new-run", "flight_id": " F1 "}'),
        msg(2, b'{"run_id": "new-run", "flight_id": "F1"}'),
        msg(4, b'{"run_id": "old-run", "flight_id": "F9"}'),
        msg(5, b'{"run_id": "   ", "flight_id": "F8"}'),
        msg(6, b"\xff\xfe"),
        msg(7, None),
        msg(8, b"[1, 2]"),
        msg(9, b'{"run_id": 12345, "flight_id": "F7"}'),
    ]
    existing = spark.createDataFrame(
        [("old-run", at, 1, 1, 0, 0, 1, 0, 0, ["k"], ["F9"])], MANIFEST_SCHEMA
    )
    built = manifests.build_manifests(spark.createDataFrame(rows, BROKER_MESSAGE_SCHEMA), existing)
    out = built.collect()
    assert [r["run_id"] for r in out] == ["new-run"]
    assert out[0]["producer_count"] == 3
    assert out[0]["flight_ids"] == ["F1", "F2"]
    assert out[0]["raw_keys"] == sorted(out[0]["raw_keys"])
    assert out[0]["raw_keys"][0].endswith("offset=00000000000000000001.json")


def test_snapshot_lines_are_labelled_by_section(spark, data_dir):
    from tarmac import jobs

    lines = jobs.export_snapshot(spark, f"{data_dir}/sf0.001").collect()
    assert {r["label"] for r in lines} == {"snapshot"}
    sections = {r["section"] for r in lines}
    assert {"runs", "flights", "checks", "raw_events"} <= sections
    runs = {r["run_id"] for r in lines if r["section"] == "runs"}
    assert len(runs) == 12
    assert {r["run_id"] for r in lines} <= runs


def test_topics_kept_as_files(spark):
    folder = f"{shared_dir(spark)}/topic-{uuid.uuid4().hex}"
    at = datetime(2026, 4, 2, 8, tzinfo=timezone.utc)
    rows = [(f"F{i % 5}".encode(), b"\xff\x00 %d" % i, at + timedelta(seconds=-i), str(i)) for i in range(60)]
    messages = spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp, run_id string")
    first, second = messages.where("run_id < 30"), messages.where("run_id >= 30")
    sent = topics.publish_files(first, folder, "redrive", partitions=3).collect()
    assert sorted((bytes(r["value"]), r["run_id"]) for r in sent) == sorted((bytes(v), n) for _, v, _, n in rows if int(n) < 30)
    broken = second.withColumn("value", F.when(F.col("run_id") == "45", F.raise_error(F.lit("disk on fire")).cast("binary")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="disk on fire"):
        topics.publish_files(broken, folder, "redrive", partitions=3)
    assert topics.publish_files(second, folder, "redrive", partitions=3).count() == 30
    kept = spark.read.schema(BROKER_MESSAGE_SCHEMA).parquet(folder).collect()
    assert Counter((bytes(r["key"]), bytes(r["value"])) for r in kept) == Counter((k, v) for k, v, _, _ in rows)
    offsets, homes = defaultdict(list), defaultdict(set)
    for row in kept:
        offsets[row["partition"]].append(row["offset"])
        homes[bytes(row["key"])].add(row["partition"])
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())
    assert all(len(found) == 1 for found in homes.values())
