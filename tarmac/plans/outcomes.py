"""What classification means for each run: dispositions, quarantine and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import sha256_hex


def classify_records(decisions: DataFrame) -> DataFrame:
    """One disposition per listed record, with the reason for rejects."""
    return decisions.select(
        "run_id",
        "raw_key",
        "event_id",
        "disposition",
        F.col("reject_reason").alias("reason"),
    )


def rejected_events(classified: DataFrame) -> DataFrame:
    """Quarantine rows with raw lineage.

    The rejection ID is the SHA-256 of the run ID immediately followed by the
    raw key, so reloading a run yields the same IDs. The payload is returned
    exactly as landed.
    """
    return classified.filter(F.col("disposition") == F.lit("rejected")).select(
        sha256_hex(F.concat(F.col("run_id"), F.col("raw_key"))).alias("rejection_id"),
        "run_id",
        "raw_key",
        F.col("reject_reason").alias("reason"),
        "payload",
    )


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected records per run and reject code; a record counts once under
    each of its codes."""
    codes = rejected.select(
        "run_id",
        "raw_key",
        F.explode(F.array_distinct(F.split(F.col("reason"), ";"))).alias("code"),
    )
    return codes.groupBy("run_id", "code").agg(F.count(F.lit(1)).alias("records"))


def run_accounting(manifests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Raw, valid, duplicate and rejected counts per manifest, and whether they
    balance against each other and the producer's count."""
    counts = decisions.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(F.col("disposition") == F.lit("valid")).alias("valid_count"),
        F.count_if(F.col("disposition") == F.lit("duplicate")).alias("duplicate_count"),
        F.count_if(F.col("disposition") == F.lit("rejected")).alias("rejected_count"),
    )
    joined = manifests.select("run_id", "producer_count").join(counts, "run_id", "left")
    filled = [
        F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
        for c in ("raw_count", "valid_count", "duplicate_count", "rejected_count")
    ]
    out = joined.select("run_id", "producer_count", *filled)
    balanced = (
        F.col("raw_count")
        == F.col("valid_count") + F.col("duplicate_count") + F.col("rejected_count")
    ) & (F.col("raw_count") == F.col("producer_count"))
    return out.select("*", F.coalesce(balanced, F.lit(False)).alias("balanced"))
