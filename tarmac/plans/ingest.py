"""Landing broker messages into the raw lake and reading the lake back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    clamped_epoch_ms,
    lake_date,
    one_line_base64,
    raw_key,
    utf8_text,
)

ENVELOPE_COLUMNS = [
    "raw_key",
    "payload",
    "payload_base64",
    "topic",
    "partition",
    "offset",
    "kafka_timestamp_ms",
]


def address_messages(messages: DataFrame) -> DataFrame:
    """Deterministic lake address of each broker message.

    The key depends only on topic, partition, offset and broker time, so a
    redelivered message always lands under the same address.
    """
    epoch_ms = clamped_epoch_ms(F.col("timestamp"))
    return messages.select(
        "topic",
        "partition",
        "offset",
        raw_key(F.col("topic"), F.col("partition"), F.col("offset"), epoch_ms).alias("raw_key"),
    )


def envelope_messages(messages: DataFrame) -> DataFrame:
    """Wrap each broker message in a lossless envelope.

    Valid UTF-8 goes to ``payload``; other bytes go to ``payload_base64``; a
    tombstone leaves both null. ``lake_date`` is the UTC date of the broker
    time, which is also the date part of the address.
    """
    epoch_ms = clamped_epoch_ms(F.col("timestamp"))
    text = utf8_text(F.col("value"))
    return messages.select(
        raw_key(F.col("topic"), F.col("partition"), F.col("offset"), epoch_ms).alias("raw_key"),
        text.alias("payload"),
        F.when(F.col("value").isNotNull() & text.isNull(), one_line_base64(F.col("value"))).alias(
            "payload_base64"
        ),
        "topic",
        "partition",
        "offset",
        epoch_ms.alias("kafka_timestamp_ms"),
        lake_date(epoch_ms).alias("lake_date"),
    )


def first_landings(lake: DataFrame) -> DataFrame:
    """One row per record address: the earliest landing of each raw key.

    Redeliveries and copied files collapse here. This is an aggregate rather
    than a window, so copies are combined map-side before the shuffle and a
    key landed many times never lands whole in one task.
    """
    others = [c for c in lake.columns if c not in ("raw_key", "ingested_at")]
    first = F.min(F.struct("ingested_at", *others)).alias("first")
    return lake.groupBy("raw_key").agg(first).select(
        "raw_key",
        *[F.col(f"first.{c}").alias(c) for c in others],
        F.col("first.ingested_at").alias("ingested_at"),
    ).select(*lake.columns)


def redelivered_records(lake: DataFrame) -> DataFrame:
    """Record addresses landed more than once, with how often and when."""
    return (
        lake.groupBy("raw_key")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            # count_distinct skips nulls; a null payload counts as one more value
            (
                F.count_distinct("payload")
                + F.max(F.when(F.col("payload").isNull(), 1).otherwise(0))
            ).alias("distinct_payloads"),
        )
        .filter(F.col("landings") >= 2)
    )


def distinct_rows(frame: DataFrame) -> DataFrame:
    """Collapse identical rows (nulls equal to nulls), keeping one of each."""
    return frame.distinct()


def unlanded_envelopes(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Envelopes of broker messages whose raw key the lake does not hold yet.

    An anti join on the key, so running a backfill over its own output adds
    nothing.
    """
    envelopes = envelope_messages(messages)
    landed = lake.select("raw_key")
    return envelopes.join(landed, "raw_key", "left_anti").dropDuplicates(["raw_key"])


# Reference SQL (DuckDB, tables as views under their names) stating what the
# landing queries return; the tests compare the Spark jobs with it.
RAW_ADDRESS_SQL = """
SELECT topic, "partition", "offset",
       'raw/date=' || strftime(epoch_ms(greatest(epoch_ms("timestamp"), 0)), '%Y-%m-%d')
       || '/topic=' || topic || '/partition=' || "partition"::VARCHAR
       || '/offset=' || lpad("offset"::VARCHAR, 20, '0') || '.json' AS raw_key
FROM broker_messages
"""

FIRST_LANDINGS_SQL = """
SELECT raw_key, payload, payload_base64, topic, "partition", "offset", kafka_timestamp_ms,
       ingested_at, lake_date
FROM (SELECT *, row_number() OVER (PARTITION BY raw_key ORDER BY ingested_at) AS rn
      FROM raw_envelopes)
WHERE rn = 1
"""

REDELIVERED_RECORDS_SQL = """
SELECT raw_key, count(*) AS landings, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(DISTINCT payload) + max(CASE WHEN payload IS NULL THEN 1 ELSE 0 END) AS distinct_payloads
FROM raw_envelopes
GROUP BY raw_key
HAVING count(*) >= 2
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM raw_envelopes"
