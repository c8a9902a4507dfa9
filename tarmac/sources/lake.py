"""The raw lake: envelopes as Parquet, partitioned by lake date, topic and
broker partition, with ``raw_key`` as a column (many records per file)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.ingest import ENVELOPE_COLUMNS, envelope_messages, unlanded_envelopes
from tarmac.schemas import ENVELOPE_SCHEMA
from tarmac.sources.worktables import work_table

LAKE_PARTITIONS = ["lake_date", "topic", "partition"]


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The lake with its explicit schema; partition folders become columns."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(lake_dir)


def create_lake(spark: SparkSession, lake_dir: str) -> None:
    """Lay out an empty lake so readers and anti joins can start from it."""
    empty = spark.createDataFrame([], ENVELOPE_SCHEMA)
    empty.write.mode("append").partitionBy(*LAKE_PARTITIONS).parquet(lake_dir)


def write_envelopes(envelopes: DataFrame, lake_dir: str, ingested_at: datetime | None = None) -> None:
    """Append envelopes to the lake, stamping ``ingested_at`` (landing time)."""
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    rows = envelopes.select(*ENVELOPE_COLUMNS, stamp.alias("ingested_at"), "lake_date")
    rows.write.mode("append").partitionBy(*LAKE_PARTITIONS).parquet(lake_dir)


def land_new_messages(
    messages: DataFrame, lake: DataFrame, lake_dir: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Append the envelopes of messages whose address the lake lacks.

    Only the lake dates the messages touch are read for the anti join, so
    partition pruning keeps the check proportional to the new data. Returns
    the appended envelopes (computed once, as a work table).
    """
    dates = envelope_messages(messages).select("lake_date").distinct()
    relevant = lake.join(dates, "lake_date", "left_semi")
    fresh = work_table(unlanded_envelopes(messages, relevant), "backfill")
    write_envelopes(fresh, lake_dir, ingested_at)
    return fresh
