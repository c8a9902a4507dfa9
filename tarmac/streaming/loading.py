"""Load each run once its manifest arrives.

Manifests are read as a file stream with an explicit schema. Every micro-batch
loads its new manifests together with the runs that failed because records had
not landed. The only state beside the store is a log of the manifests that arrived
and of the load attempts made for them; which runs are due and how each one ended
follows from the store's ledger. So a stop at any point loses no outcome and
doubles none: the restarted batch finds the runs that completed and loads the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans import load
from tarmac.plans.manifests import check_manifest
from tarmac.schemas import MANIFEST_SCHEMA
from tarmac.sources.store import Store
from tarmac.sources.worktables import work_table

ATTEMPT_SCHEMA = "sequence long, attempt_id string"
LakeSource = Union[DataFrame, Callable[[], DataFrame]]


def read_manifest_stream(spark: SparkSession, folder: str, file_format: str = "parquet") -> DataFrame:
    """New manifest files as a stream, with the manifest schema."""
    return spark.readStream.schema(MANIFEST_SCHEMA).format(file_format).load(folder)


class _Log:
    """Manifests that arrived, and the attempts to load them in their order.

    Both only grow. A batch that runs again adds its manifests again, which
    changes nothing, as each run counts once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def create(self) -> None:
        self.spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("append").parquet(f"{self.folder}/arrived")
        self.spark.createDataFrame([], ATTEMPT_SCHEMA).write.mode("append").parquet(f"{self.folder}/attempts")

    def arrived(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.folder}/arrived").dropDuplicates(["run_id"])

    def attempts(self) -> DataFrame:
        return self.spark.read.schema(ATTEMPT_SCHEMA).parquet(f"{self.folder}/attempts")

    def add_arrived(self, manifests: DataFrame) -> None:
        manifests.write.mode("append").parquet(f"{self.folder}/arrived")

    def new_attempt(self) -> str:
        """An attempt ID of its own for every try, so what a broken-off one wrote is never published."""
        last = self.attempts().agg(F.max("sequence")).first()[0]
        attempt_id = str(uuid.uuid4())
        row = [(0 if last is None else last + 1, attempt_id)]
        self.spark.createDataFrame(row, ATTEMPT_SCHEMA).write.mode("append").parquet(f"{self.folder}/attempts")
        return attempt_id


def _last_outcomes(store: Store, log: _Log) -> DataFrame:
    """The newest finished ledger row of each run among the log's attempts."""
    finished = store.ledger().filter(F.col("status").isin("completed", "failed"))
    ours = finished.join(log.attempts(), "attempt_id")
    counts = [c for c in load.RESULT_COLUMNS if c != "run_id"]
    last = ours.groupBy("run_id").agg(F.max(F.struct("sequence", "attempt_id", *counts)).alias("last"))
    return last.select("run_id", "last.*")


def _completed(store: Store) -> DataFrame:
    return store.ledger().filter(F.col("status") == F.lit("completed")).select("run_id").distinct()


def _waiting(store: Store, log: _Log) -> DataFrame:
    """Manifests worth another try: their last load failed as records were missing,
    or broke off before it found anything."""
    failed = _last_outcomes(store, log).filter(F.col("status") == F.lit("failed")).select("run_id", "attempt_id")
    found = store.audits().groupBy("run_id", "attempt_id").agg(
        F.bool_or(F.col("finding") == F.lit(load.NOT_LANDED)).alias("not_landed")
    )
    due = failed.join(found, ["run_id", "attempt_id"], "left").filter(F.coalesce("not_landed", F.lit(True)))
    return log.arrived().join(due, "run_id", "left_semi")


def load_arrived(
    arrived: DataFrame | None, lake: LakeSource, store: Store, log_dir: str, clock: datetime | None = None
) -> None:
    """Load manifests that just arrived and those still waiting for records.

    Each micro-batch of ``stream_load_runs`` does this. Call it without manifests
    to retry the waiting ones when none arrive for a while.
    """
    log = _Log(store.spark, log_dir)
    log.create()
    if arrived is None:
        arrived = store.spark.createDataFrame([], MANIFEST_SCHEMA)
    arrived = work_table(arrived.select(*MANIFEST_SCHEMA.fieldNames()).dropDuplicates(["run_id"]), "arrived")
    log.add_arrived(arrived)
    completed = _completed(store)
    due = arrived.unionByName(_waiting(store, log)).dropDuplicates(["run_id"])
    load.load_runs(
        store,
        work_table(due.join(completed, "run_id", "left_anti"), "due"),
        lake() if callable(lake) else lake,
        clock=clock,
        attempt_id=log.new_attempt(),
        claimants=arrived.join(completed, "run_id", "left_semi"),
    )


def stream_load_runs(
    manifests: DataFrame,
    lake: LakeSource,
    store: Store,
    log_dir: str,
    checkpoint_dir: str,
    clock: datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading runs from a manifest stream into ``store``.

    ``lake`` is the raw lake, or a function returning it as of now (use one
    when records keep landing while the stream runs). ``log_dir`` keeps what
    arrived and belongs to this stream alone, like its checkpoint.
    """
    _Log(manifests.sparkSession, log_dir).create()

    def process(batch: DataFrame, batch_id: int) -> None:
        load_arrived(batch, lake, store, log_dir, clock)

    writer = manifests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_outcomes(store: Store, log_dir: str) -> DataFrame:
    """One row for each run that the stream processed, with its latest outcome.

    Refused runs have no ledger rows; they are told by their manifests. Runs that
    were completed before they arrived are not the stream's.
    """
    log = _Log(store.spark, log_dir)
    finished = _last_outcomes(store, log).select(*load.RESULT_COLUMNS)
    refused = check_manifest(log.arrived()).select("run_id").distinct().join(_completed(store), "run_id", "left_anti")
    names = {"run_id": F.col("run_id"), "status": F.lit("refused")}
    columns = [names.get(c, F.lit(None)).cast(finished.schema[c].dataType).alias(c) for c in load.RESULT_COLUMNS]
    return finished.unionByName(refused.select(*columns))
