"""Small helpers on DataFrames that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import shared_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def added(frame: DataFrame, columns: str) -> T.StructType:
    """The frame's schema with the columns of a DDL string behind it."""
    return T.StructType([*frame.schema.fields, *T.StructType.fromDDL(columns).fields])


def without(frame: DataFrame, columns: str) -> DataFrame:
    """The frame without columns named as those of a DDL string, which results replace."""
    return frame.drop(*T.StructType.fromDDL(columns).names)


def saved(frame: DataFrame) -> DataFrame:
    """The frame read back from a checkpoint in the folder that the cluster shares.

    It runs now, once. Spark removes the files with the frame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def remainder_of_id(column: str, divisor: int):
    """crc32 of an id's text modulo a number; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def sampled(frame: DataFrame, label: str, id_column: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all if it has fewer.

    Ids decide by their hash, so the same rows are taken each time, and no row
    moves for it. The labels must be few.
    """
    frame = frame.where(F.col(label).isNotNull())
    counts = frame.groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(label) == value, min(1.0, most / count)).otherwise(share)
    return frame.where(F.pmod(F.xxhash64(F.col(id_column)), F.lit(1_000_000)) < share * 1_000_000)
