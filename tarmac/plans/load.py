"""The whole batch load: check, scan, classify, derive, audit, merge and
publish each run whole or not at all.

All runs of a load share one plan (the run is a column), but each run
succeeds or fails on its own. The outcome of a run:

* ``refused`` when its manifest is invalid (no ledger rows are written);
* ``failed`` when listed records have not landed, when it claims a flight
  or booking another run owns (a refused run may own them too), when any of
  its rows breaks a column constraint, when two of them share a key or when
  one lacks its parent;
* ``completed`` otherwise, with its raw, valid, duplicate and rejected counts.

The findings on keys and parents are recorded in the store before anything is
published. When the load itself breaks off, its runs are logged as failed.

A completed run's rows are merged with what the store already publishes for
it (by the merge rules), written under the load's attempt ID, and published
by appending the ``completed`` ledger row last. Loading the same input again
publishes the same rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans import merges, outcomes, quality, state
from tarmac.plans.ledger import fold_ledger
from tarmac.plans.manifests import check_manifest, missing_raw, scan_run_records
from tarmac.plans.normalize import Normalization
from tarmac.schemas import LEDGER_SCHEMA
from tarmac.sources.keyed import replace
from tarmac.sources.store import Store
from tarmac.sources.worktables import work_table

RESULT_COLUMNS = [
    "run_id",
    "status",
    "raw_count",
    "valid_count",
    "duplicate_count",
    "rejected_count",
    "error",
]
MAX_ERROR_LENGTH = 1000
NOT_LANDED = "not_landed"  # the finding of runs that are worth another try
COMPARED_GROUPS = 4096  # groups of rows whose sums are compared before the rows are


@dataclass
class Staged:
    """The rows one load derived for its runs, before publishing."""

    flights: DataFrame
    delays: DataFrame
    passengers: DataFrame
    rejected: DataFrame


def _ledger_rows(frame: DataFrame, attempt_id: str, status: str, clock: datetime) -> DataFrame:
    """Ledger rows in the ledger's column order; missing counts and error are null."""
    present = set(frame.columns)
    columns = []
    for field in LEDGER_SCHEMA.fields:
        if field.name == "attempt_id":
            value = F.lit(attempt_id)
        elif field.name == "status":
            value = F.lit(status)
        elif field.name == "logged_at":
            value = F.lit(clock)
        elif field.name in present:
            value = F.col(field.name)
        else:
            value = F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return frame.select(*columns)


def stage_runs(manifests: DataFrame, lake: DataFrame, clock: datetime) -> tuple[Normalization, Staged]:
    """Classify the listed records of ``manifests`` and derive their rows. The checks and
    the publication read them several times, so what takes a shuffle is written once."""
    norm = Normalization(scan_run_records(manifests, lake), shared=True)
    staged = Staged(
        flights=work_table(state.flight_state(norm.events), "flights"),
        delays=state.delay_observations(norm.events),
        passengers=work_table(state.passenger_checkins(norm.events), "passengers"),
        rejected=outcomes.rejected_events(norm.rejected).withColumn(
            "rejected_at", F.lit(clock).cast("timestamp")
        ),
    )
    return norm, staged


def decide(
    manifests: DataFrame,
    lake: DataFrame,
    norm: Normalization,
    staged: Staged,
    lost: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """Outcome of every run of ``manifests``: run_id, status, counts, error and the
    ``reasons`` of a failure. ``lost`` are the claims that other runs hold."""
    refused = check_manifest(manifests).groupBy("run_id").agg(
        F.concat_ws(",", F.array_sort(F.collect_set("violation"))).alias("_violations")
    )
    missing = missing_raw(manifests, lake).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_missing")
    )
    colliding = lost.groupBy("run_id").agg(F.count(F.lit(1)).alias("_collisions"))
    empty_runs = staged.flights.sparkSession.createDataFrame(
        [], "run_id string, status string, producer_count long, raw_count long, "
        "valid_count long, rejected_count long, duplicate_count long"
    )
    breaking = quality.runs_breaking_constraints(
        staged.flights, staged.delays, staged.passengers, staged.rejected, empty_runs
    ).select("run_id", F.lit(True).alias("_breaks"))
    breaking = breaking.join(manifests.select("run_id"), "run_id", "left_semi")
    unsound = findings.groupBy("run_id").agg(F.count(F.lit(1)).alias("_findings"))
    accounting = outcomes.run_accounting(manifests, norm.decisions)
    joined = (
        manifests.select("run_id", "producer_count")
        .join(refused, "run_id", "left")
        .join(missing, "run_id", "left")
        .join(colliding, "run_id", "left")
        .join(breaking, "run_id", "left")
        .join(unsound, "run_id", "left")
        .join(accounting.drop("producer_count", "balanced"), "run_id", "left")
    )
    status = (
        F.when(F.col("_violations").isNotNull(), F.lit("refused"))
        .when(
            F.col("_missing").isNotNull()
            | F.col("_collisions").isNotNull()
            | F.col("_breaks").isNotNull()
            | F.col("_findings").isNotNull(),
            F.lit("failed"),
        )
        .otherwise(F.lit("completed"))
    )
    error = F.concat_ws(
        "; ",
        F.when(
            F.col("_missing").isNotNull(),
            F.format_string("%d listed records have not landed", F.col("_missing")),
        ),
        F.when(
            F.col("_collisions").isNotNull(),
            F.format_string("%d flights or bookings are owned by another run", F.col("_collisions")),
        ),
        F.when(F.col("_breaks").isNotNull(), F.lit("rows break column constraints")),
        F.when(F.col("_findings").isNotNull(), F.lit("rows share a key or lack their parent")),
    )
    completed = status == F.lit("completed")
    return joined.select(
        "run_id",
        status.alias("status"),
        "producer_count",
        *[F.when(completed, F.col(c)).alias(c) for c in ("raw_count", "valid_count", "duplicate_count", "rejected_count")],
        F.when(status == F.lit("failed"), error).alias("error"),
        F.array_compact(
            F.array(
                F.when(F.col("_missing").isNotNull(), F.lit(NOT_LANDED)),
                F.when(F.col("_collisions").isNotNull(), F.lit("owned_elsewhere")),
                F.when(F.col("_breaks").isNotNull(), F.lit("breaks_constraint")),
            )
        ).alias("reasons"),
    )


def audit_staged(staged: Staged, manifests: DataFrame) -> DataFrame:
    """Key and reference findings in a load's staged rows, per run:
    ``duplicate_key`` when two rows of the run share a key value, ``orphan``
    when a child row's parent is missing."""
    spark = staged.flights.sparkSession
    no_report = spark.createDataFrame(
        [], "report_id long, validation_id string, run_id string, test_name string"
    )
    no_runs = spark.createDataFrame([], "run_id string")
    duplicates = quality.runs_repeating_keys(
        staged.flights, staged.delays, staged.passengers, staged.rejected, no_report, no_runs
    ).select("run_id", F.lit("duplicate_key").alias("finding"), F.lit("").alias("detail"))
    lonely = quality.foreign_key_orphans(
        staged.flights, staged.delays, staged.passengers, staged.rejected, no_report, manifests,
        no_runs,
    ).select(
        F.col("owner_run").alias("run_id"),
        F.lit("orphan").alias("finding"),
        F.concat_ws(" ", "relation", "child_key").alias("detail"),
    )
    return duplicates.unionByName(lonely)


def load_runs(
    store: Store,
    manifests: DataFrame,
    lake: DataFrame,
    clock: datetime | None = None,
    attempt_id: str | None = None,
    replay: bool = True,
    run_id: str | None = None,
    claimants: DataFrame | None = None,
) -> DataFrame:
    """Load runs into ``store`` and return one outcome row per run.

    In replay mode every manifest is processed; otherwise only manifests
    without a completed ledger entry. ``run_id`` restricts the load to one
    run. ``clock`` stamps ledger rows and new rejections. ``claimants`` are
    further manifests whose flights and bookings count as claims (they are
    classified but neither decided nor published), such as runs that an earlier
    loader completed elsewhere.

    The oldest manifest owns a contested flight or booking, but what is published
    stays with its run, also when an older manifest arrives later.
    """
    clock = clock or datetime.now(timezone.utc)
    attempt_id = attempt_id or str(uuid.uuid4())
    chosen = manifests
    if not replay and run_id is None:
        done = store.ledger().filter(F.col("status") == F.lit("completed")).select("run_id")
        chosen = chosen.join(done, "run_id", "left_anti")
    if run_id is not None:
        chosen = chosen.filter(F.col("run_id") == F.lit(run_id))
    chosen = work_table(chosen, "load-manifests")

    valid_manifests = chosen.join(check_manifest(chosen).select("run_id"), "run_id", "left_anti")
    store.append_ledger(_ledger_rows(valid_manifests, attempt_id, "pending", clock))

    try:
        outcome = _publish(store, chosen, claimants, lake, clock, attempt_id)
    except Exception as problem:
        broken = valid_manifests.withColumn("error", F.lit(str(problem)[:MAX_ERROR_LENGTH]))
        store.append_ledger(_ledger_rows(broken, attempt_id, "failed", clock))
        raise
    return outcome.select(*RESULT_COLUMNS)


def _publish(
    store: Store,
    chosen: DataFrame,
    claimants: DataFrame | None,
    lake: DataFrame,
    clock: datetime,
    attempt_id: str,
) -> DataFrame:
    """Decide the chosen runs, publish the completed ones and log the outcomes."""
    committed = store.committed()
    published = {
        name: store.read(name, committed)
        for name in ("flights", "delays", "passengers", "rejected_events")
    }
    staged_manifests = chosen
    if claimants is not None:
        staged_manifests = chosen.unionByName(
            claimants.join(chosen.select("run_id"), "run_id", "left_anti")
        )
    norm, staged = stage_runs(staged_manifests, lake, clock)
    claims = work_table(merges.claims_of(staged.flights, staged.passengers, staged_manifests), "claims")
    stored_owners = store.owners().read_near(claims)
    owners = work_table(merges.settle_claims(claims, stored_owners, committed), "owners")
    findings = work_table(
        audit_staged(staged, staged_manifests).join(chosen.select("run_id"), "run_id", "left_semi"),
        "load-findings",
    )
    lost = merges.lost_claims(claims, owners).join(chosen.select("run_id"), "run_id", "left_semi")
    outcome = work_table(decide(chosen, lake, norm, staged, lost, findings), "load-outcome")
    failed = outcome.filter(F.col("status") == F.lit("failed"))
    reasons = failed.select("run_id", F.explode("reasons").alias("finding"), F.lit("").alias("detail"))
    store.write_audit(findings.unionByName(reasons), attempt_id)
    # Owners are stored before anything is published, so no published claim can get lost.
    store.owners().merge(
        owners.exceptAll(stored_owners), lambda old, new: replace(old, new, ["kind", "key"])
    )
    done_runs = outcome.filter(F.col("status") == F.lit("completed")).select("run_id")

    def ours(frame: DataFrame, run_column: str) -> DataFrame:
        return frame.join(done_runs.withColumnRenamed("run_id", run_column), run_column, "left_semi")

    flights = merges.merge_flights(
        ours(published["flights"], "source_run_id"), ours(staged.flights, "source_run_id")
    )
    delays = merges.merge_delays(
        ours(published["delays"], "run_id"), ours(staged.delays, "run_id"), ("run_id",)
    )
    passengers = merges.merge_passengers(
        ours(published["passengers"], "run_id"), ours(staged.passengers, "run_id"), ("run_id",)
    )
    rejected = merges.merge_rejections(
        ours(published["rejected_events"], "run_id"), ours(staged.rejected, "run_id")
    )
    store.write_attempt("flights", flights, attempt_id)
    store.write_attempt("delays", delays, attempt_id)
    store.write_attempt("passengers", passengers, attempt_id)
    store.write_attempt("rejected_events", rejected, attempt_id)

    finished = outcome.filter(F.col("status").isin("completed", "failed"))
    store.append_ledger(
        _ledger_rows(finished.filter(F.col("status") == F.lit("failed")), attempt_id, "failed", clock)
        .unionByName(
            _ledger_rows(
                finished.filter(F.col("status") == F.lit("completed")), attempt_id, "completed", clock
            )
        )
    )
    return outcome


def published_snapshot(store: Store) -> dict[str, DataFrame]:
    """The six modelled tables as of one committed state: the four published
    tables of each run's newest completed attempt, the folded run ledger and
    the newest quality report."""
    ledger_rows = work_table(store.ledger(), "ledger-snapshot")
    committed = store.committed(ledger_rows)
    tables = {
        name: store.read(name, committed)
        for name in ("flights", "delays", "passengers", "rejected_events")
    }
    tables["pipeline_runs"] = fold_ledger(ledger_rows)
    tables["data_quality_report"] = store.quality_report()
    return tables


def _rows_of_unequal_groups(first: DataFrame, second: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both frames without the groups of rows that are the same bag in each.

    A row's group follows from its hash. A group's sums are the number of its rows and
    two totals of 64-bit hashes, so only these sums are shuffled. Hashes skip nulls,
    so each value is hashed with whether it is null.
    """
    values = [part for c in first.columns for part in (F.col(c).isNull(), F.col(c))]
    one, two = (F.xxhash64(F.lit(seed), *values) for seed in ("one", "two"))
    group = F.pmod(one, F.lit(COMPARED_GROUPS)).cast("int").alias("_group")

    def sums(frame: DataFrame, sign: int) -> DataFrame:
        hashed = frame.select(group, one.cast("decimal(20,0)").alias("_one"), two.cast("decimal(20,0)").alias("_two"))
        totals = hashed.groupBy("_group").agg(
            F.count(F.lit(1)).alias("_rows"), F.sum("_one").alias("_one"), F.sum("_two").alias("_two")
        )
        return totals.select("_group", *[(F.col(c) * sign).alias(c) for c in ("_rows", "_one", "_two")])

    both = sums(first, 1).unionByName(sums(second, -1)).groupBy("_group")
    left_over = both.agg(*[F.sum(c).alias(c) for c in ("_rows", "_one", "_two")])
    unequal = work_table(left_over.where("_rows <> 0 OR _one <> 0 OR _two <> 0").select("_group"), "unequal")

    def kept(frame: DataFrame) -> DataFrame:
        return frame.select("*", group).join(F.broadcast(unequal), "_group", "left_semi").drop("_group")

    return kept(first), kept(second)


def replay_differences(
    pairs: dict[str, tuple[DataFrame, DataFrame]], ignore: tuple[str, ...] = ()
) -> DataFrame:
    """Rows present more times on one side than the other, per table.

    Both sides are summed up in groups of rows first, and only the rows of groups
    whose sums differ are moved and compared. These give the bag difference
    (``exceptAll``) in both directions, without the ignored columns; each row is
    reported as JSON text with its table and side.
    """
    result = None
    for name, (first, second) in pairs.items():
        columns = [c for c in first.columns if c not in ignore]
        a, b = _rows_of_unequal_groups(first.select(*columns), second.select(*columns))
        for side, left, right in (("first", a, b), ("second", b, a)):
            extra = left.exceptAll(right).select(
                F.lit(name).alias("table_name"),
                F.lit(side).alias("side"),
                F.to_json(F.struct(*columns)).alias("row"),
            )
            result = extra if result is None else result.unionByName(extra)
    return result
