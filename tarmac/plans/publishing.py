"""Outbound data: re-sending valid events to a topic and the dashboard
snapshot document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.ledger import recent_runs
from tarmac.plans.reports import capped_raw_events, enrich_airports, raw_event_warnings
from tarmac.plans.quality import latest_validation

SNAPSHOT_LABEL = "snapshot"


def republish_messages(classified: DataFrame) -> DataFrame:
    """One message per valid record: keyed by the trimmed flight ID, carrying
    the landed payload unchanged, timed at the event's instant. Duplicates
    and rejects are not sent."""
    return classified.filter(F.col("disposition") == F.lit("valid")).select(
        "run_id",
        "raw_key",
        F.encode(F.col("flight_id"), "UTF-8").alias("key"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
        F.col("event_at").alias("timestamp"),
    )


def dashboard_snapshot(
    runs: DataFrame,
    board: DataFrame,
    airports: DataFrame,
    report: DataFrame,
    manifests: DataFrame,
    raw_events: DataFrame,
    lake: DataFrame,
    recent: int = 12,
    raw_cap: int = 500,
) -> DataFrame:
    """The dashboard document as labelled JSON lines, one per item.

    Sections: ``runs`` (the ``recent`` newest), and for those runs
    ``flights`` (board rows with airport places), ``checks`` (latest
    validation), ``raw_events`` (first ``raw_cap`` listed records) and
    ``warnings``. Every line carries the label, its section and run, a
    ``sort_key`` (JSON of the fields that order items within a section, such
    as rank or position) and the item as JSON; no section is gathered into
    one row, so the document scales with the runs shown. Job state is not
    included.
    """
    shown = recent_runs(runs, recent)
    scope = shown.select("run_id")
    flights = enrich_airports(board, airports).join(
        scope.withColumnRenamed("run_id", "source_run_id"), "source_run_id", "left_semi"
    )
    checks = latest_validation(report.join(scope, "run_id", "left_semi"))
    scoped_manifests = manifests.join(scope, "run_id", "left_semi")
    raw = capped_raw_events(scoped_manifests, raw_events, raw_cap)
    warnings = raw_event_warnings(scoped_manifests, lake, raw_cap)

    def lines(section: str, frame: DataFrame, run_column: str, order: list[str]) -> DataFrame:
        item = F.to_json(F.struct(*[F.col(c) for c in frame.columns]))
        return frame.select(
            F.lit(SNAPSHOT_LABEL).alias("label"),
            F.lit(section).alias("section"),
            F.col(run_column).alias("run_id"),
            F.to_json(F.struct(*[F.col(c) for c in order])).alias("sort_key"),
            item.alias("item"),
        )

    return (
        lines("runs", shown, "run_id", ["rank"])
        .unionByName(lines("flights", flights, "source_run_id", ["scheduled_dep", "flight_id"]))
        .unionByName(lines("checks", checks, "run_id", ["position"]))
        .unionByName(lines("raw_events", raw, "run_id", ["position"]))
        .unionByName(lines("warnings", warnings, "run_id", ["warning"]))
    )


def export_snapshot(document: DataFrame, path: str) -> None:
    """Write the snapshot document as JSON lines to a new folder."""
    document.write.json(path)
