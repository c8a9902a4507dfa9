from datetime import datetime, timezone

from pyspark.sql import functions as F

from tarmac.functions import iso_utc_text, parse_instant
from tarmac.plans import ingest
from tarmac.schemas import BROKER_MESSAGE_SCHEMA, ENVELOPE_SCHEMA


def messages(spark, rows):
    return spark.createDataFrame(rows, BROKER_MESSAGE_SCHEMA)


def test_envelopes_and_addresses(spark):
    late = datetime.fromtimestamp(1789257599, tz=timezone.utc)
    rows = [
        (b"F1", bytearray(b'{"a": 1}'), "t", 2, 17, late),
        (b"F1", bytearray(b"\xff\xfe"), "t", 2, 18, late),
        (None, None, "t", 0, 5, datetime(1970, 1, 1, tzinfo=timezone.utc)),
        (b"F2", bytearray("héllo".encode()), "t", 1, 3, datetime(1969, 12, 31, tzinfo=timezone.utc)),
        (b"F3", bytearray(b"x" * 120), "t", 1, 4, late),
    ]
    out = {r["offset"]: r for r in ingest.envelope_messages(messages(spark, rows)).collect()}
    assert out[17]["raw_key"] == (
        "raw/date=2026-09-12/topic=t/partition=2/offset=00000000000000000017.json"
    )
    assert out[17]["payload"] == '{"a": 1}' and out[17]["payload_base64"] is None
    assert out[18]["payload"] is None and out[18]["payload_base64"] == "//4="
    assert out[5]["payload"] is None and out[5]["payload_base64"] is None
    assert out[5]["raw_key"].startswith("raw/date=1970-01-01/")
    assert out[3]["kafka_timestamp_ms"] == 0 and out[3]["raw_key"].startswith("raw/date=1970-01-01/")
    assert out[3]["payload"] == "héllo"
    assert "\n" not in out[4]["payload"] and out[4]["payload_base64"] is None
    assert str(out[17]["lake_date"]) == "2026-09-12"


def test_redelivery_keeps_the_key(spark):
    at = datetime(2026, 9, 12, 23, 59, 59, tzinfo=timezone.utc)
    rows = [(b"k", bytearray(b"v"), "t", 2, 17, at)] * 2
    keys = {r["raw_key"] for r in ingest.address_messages(messages(spark, rows)).collect()}
    assert keys == {"raw/date=2026-09-12/topic=t/partition=2/offset=00000000000000000017.json"}


def test_first_landing_and_redeliveries(spark):
    t1 = datetime(2026, 4, 2, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 4, 2, 2, tzinfo=timezone.utc)
    base = ("k1", "p", None, "t", 0, 1, 1, t1, t1.date())
    rows = [base, base, ("k1", "q", None, "t", 0, 1, 1, t2, t1.date()),
            ("k2", None, None, "t", 0, 2, 1, t1, t1.date())]
    lake = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    first = {r["raw_key"]: r for r in ingest.first_landings(lake).collect()}
    assert first["k1"]["payload"] == "p" and first["k1"]["ingested_at"] == t1.replace(tzinfo=None)
    again = ingest.redelivered_records(lake).collect()
    assert [(r["raw_key"], r["landings"], r["distinct_payloads"]) for r in again] == [("k1", 3, 2)]
    assert ingest.distinct_rows(lake).count() == 3


def test_instants(spark):
    frame = spark.createDataFrame(
        [("2026-09-12T11:40:00.123Z",), ("2026-09-12T11:40:00.123456+00:00",),
         ("2026-09-12T11:40:00Z\n",), ("2026-09-12T13:40:00+02:00",)], "t string")
    out = frame.select(iso_utc_text(parse_instant(F.col("t"))).alias("s")).collect()
    assert [r["s"] for r in out] == [
        "2026-09-12T11:40:00.123Z",
        "2026-09-12T11:40:00.123456Z",
        None,
        "2026-09-12T11:40:00.000Z",
    ]
