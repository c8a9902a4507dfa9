import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tarmac.plans import manifests
from tarmac.schemas import BROKER_MESSAGE_SCHEMA, ENVELOPE_SCHEMA
from tarmac.session import shared_dir
from tarmac.sources.lake import create_lake, land_new_messages, read_lake
from tarmac.sources.topics import read_message_files_stream
from tarmac.streaming.landing import land_raw_stream


def _messages(spark, offsets):
    at = datetime(2026, 4, 2, 8, tzinfo=timezone.utc)
    rows = [(b"F1", bytearray(f'{{"n": {o}}}'.encode()), "t", 0, o, at) for o in offsets]
    return spark.createDataFrame(rows, BROKER_MESSAGE_SCHEMA)


def test_landing_twice_adds_nothing(spark):
    lake_dir = f"{shared_dir(spark)}/test-lake-{uuid.uuid4().hex}"
    create_lake(spark, lake_dir)
    batch = _messages(spark, [1, 2, 3])
    assert land_new_messages(batch, read_lake(spark, lake_dir), lake_dir).count() == 3
    # the same micro-batch replayed after a crash, plus one new message
    again = land_new_messages(_messages(spark, [2, 3, 4]), read_lake(spark, lake_dir), lake_dir)
    assert [r["offset"] for r in again.collect()] == [4]
    lake = read_lake(spark, lake_dir)
    assert lake.count() == 4 and lake.select("raw_key").distinct().count() == 4
    assert lake.filter(F.col("ingested_at").isNull()).count() == 0


def test_stream_restart_resumes_from_checkpoint(spark):
    work = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex}"
    source, lake_dir, checkpoint = f"{work}/source", f"{work}/lake", f"{work}/checkpoint"
    _messages(spark, [1, 2]).write.parquet(f"{source}/arrival=1")
    land_raw_stream(read_message_files_stream(spark, source), lake_dir, checkpoint).awaitTermination()
    _messages(spark, [3]).write.parquet(f"{source}/arrival=2")
    land_raw_stream(read_message_files_stream(spark, source), lake_dir, checkpoint).awaitTermination()
    land_raw_stream(read_message_files_stream(spark, source), lake_dir, checkpoint).awaitTermination()
    offsets = sorted(r["offset"] for r in read_lake(spark, lake_dir).collect())
    assert offsets == [1, 2, 3]


def test_lake_dates_outside_the_manifests_are_not_read(spark):
    at = datetime(2026, 4, 2, tzinfo=timezone.utc)
    lake = spark.createDataFrame(
        [("raw/date=2026-04-02/topic=t/partition=0/offset=00000000000000000001.json", "p", None,
          "t", 0, 1, 0, at, at.date()),
         ("raw/date=2026-04-03/topic=t/partition=0/offset=00000000000000000002.json", "q", None,
          "t", 0, 2, 0, at, datetime(2026, 4, 3).date())],
        ENVELOPE_SCHEMA,
    )
    listed = spark.createDataFrame(
        [("r", ["raw/date=2026-04-02/topic=t/partition=0/offset=00000000000000000001.json"])],
        "run_id string, raw_keys array<string>",
    )
    assert manifests.listed_dates_only(lake, listed).count() == 1
