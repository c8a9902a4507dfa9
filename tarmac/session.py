"""Session settings the pipeline relies on."""

import re
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session time zone UTC.

    Dates of instants (flight dates, lake dates) and display formats are all
    defined in UTC, and Spark derives them with the session time zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written work tables.

    It is the session's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context). On a single machine, where every executor
    shares its disk, a new temporary folder takes its place when it is unset;
    on a cluster the caller must configure one.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            folder = tempfile.mkdtemp(prefix="tarmac-")
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")
