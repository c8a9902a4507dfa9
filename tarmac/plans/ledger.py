"""The loader's status log folded into one current row per run, and the
run-level views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import positions, top_k

MAX_ERROR_CHARS = 1000
RUN_STATUSES = ["pending", "completed", "failed"]
COUNT_COLUMNS = ["raw_count", "valid_count", "rejected_count", "duplicate_count"]


def fold_ledger(log: DataFrame) -> DataFrame:
    """One current row per run from its append-only status log.

    The current row is the newest entry (on equal times completed beats
    failed beats pending). Counts come from the latest completed entry, so a
    later failed retry keeps them; the error shows only while the run is
    failed, cut to 1,000 characters. One aggregate per run.
    """
    precedence = (
        F.when(F.col("status") == F.lit("completed"), F.lit(3))
        .when(F.col("status") == F.lit("failed"), F.lit(2))
        .when(F.col("status") == F.lit("pending"), F.lit(1))
        .otherwise(F.lit(0))
    )
    completed = F.col("status") == F.lit("completed")
    folded = log.groupBy("run_id").agg(
        F.min("logged_at").alias("created_at"),
        F.max(
            F.struct(
                F.col("logged_at"),
                precedence.alias("precedence"),
                F.col("attempt_id"),
                F.col("status"),
                F.col("producer_count"),
                F.col("error"),
            )
        ).alias("current"),
        F.max(
            F.when(
                completed,
                F.struct(F.col("logged_at"), F.col("attempt_id"), *[F.col(c) for c in COUNT_COLUMNS]),
            )
        ).alias("done"),
    )
    status = F.col("current.status")
    return folded.select(
        "run_id",
        "created_at",
        F.col("done.logged_at").alias("transformed_at"),
        status.alias("status"),
        F.col("current.producer_count").alias("producer_count"),
        *[F.coalesce(F.col(f"done.{c}"), F.lit(0).cast("long")).alias(c) for c in COUNT_COLUMNS],
        F.when(
            status == F.lit("failed"), F.substring(F.col("current.error"), 1, MAX_ERROR_CHARS)
        ).alias("error"),
    )


def recent_runs(runs: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` newest runs (by creation, then run ID) with their rank."""
    ranked = top_k(runs, [F.col("created_at").desc(), F.col("run_id").asc()], k, "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "run_id",
        "created_at",
        "status",
        *COUNT_COLUMNS,
        "error",
    )


def latest_completed_run(runs: DataFrame) -> DataFrame:
    """The completed run transformed last (then the largest run ID)."""
    return (
        runs.filter(F.col("status") == F.lit("completed"))
        .orderBy(F.col("transformed_at").desc(), F.col("run_id").desc())
        .limit(1)
        .select("run_id", "transformed_at")
    )


def pending_runs(manifests: DataFrame, log: DataFrame) -> DataFrame:
    """Manifests with no completed ledger entry, numbered oldest first."""
    done = log.filter(F.col("status") == F.lit("completed")).select("run_id")
    waiting = manifests.select("run_id", "created_at").join(done, "run_id", "left_anti")
    numbered = positions(
        waiting, [], [F.col("created_at").asc(), F.col("run_id").asc()], "position"
    )
    return numbered.select("position", "run_id", "created_at")


def select_run(runs: DataFrame, requested: str | None = None) -> DataFrame:
    """The run a report is scoped to: the requested one when it exists, else
    the newest (then the smallest run ID)."""
    chosen = F.coalesce(F.col("run_id") == F.lit(requested), F.lit(False))
    return (
        runs.select("run_id", "created_at", chosen.alias("chosen"))
        .orderBy(F.col("chosen").desc(), F.col("created_at").desc(), F.col("run_id").asc())
        .limit(1)
    )


# Reference SQL (DuckDB, tables as views under their names) for the ledger
# queries; the tests compare the Spark jobs with it.
RUN_LEDGER_SQL = """
WITH ranked AS (
  SELECT *, CASE status WHEN 'completed' THEN 3 WHEN 'failed' THEN 2
                        WHEN 'pending' THEN 1 ELSE 0 END AS precedence
  FROM run_ledger
), current_row AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
                                 ORDER BY logged_at DESC, precedence DESC, attempt_id DESC) AS rn
    FROM ranked) WHERE rn = 1
), done AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, attempt_id DESC) AS rn
    FROM run_ledger WHERE status = 'completed') WHERE rn = 1
), created AS (SELECT run_id, min(logged_at) AS created_at FROM run_ledger GROUP BY run_id)
SELECT c.run_id, created.created_at, d.logged_at AS transformed_at, c.status, c.producer_count,
       coalesce(d.raw_count, 0) AS raw_count, coalesce(d.valid_count, 0) AS valid_count,
       coalesce(d.rejected_count, 0) AS rejected_count,
       coalesce(d.duplicate_count, 0) AS duplicate_count,
       CASE WHEN c.status = 'failed' THEN substr(c.error, 1, 1000) END AS error
FROM current_row c JOIN created USING (run_id) LEFT JOIN done d USING (run_id)
"""

RECENT_RUNS_SQL = f"""
SELECT (row_number() OVER (ORDER BY created_at DESC, run_id))::INTEGER AS rank, run_id,
       created_at, status, raw_count, valid_count, rejected_count, duplicate_count, error
FROM ({RUN_LEDGER_SQL})
ORDER BY created_at DESC, run_id
LIMIT 12
"""

LATEST_COMPLETED_RUN_SQL = f"""
SELECT run_id, transformed_at FROM ({RUN_LEDGER_SQL})
WHERE status = 'completed'
ORDER BY transformed_at DESC, run_id DESC
LIMIT 1
"""

PENDING_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY created_at, run_id) AS position, run_id, created_at
FROM run_manifests m
WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.run_id = m.run_id AND l.status = 'completed')
"""

SELECT_NEWEST_RUN_SQL = f"""
SELECT run_id, created_at, false AS chosen FROM ({RUN_LEDGER_SQL})
ORDER BY created_at DESC, run_id
LIMIT 1
"""
