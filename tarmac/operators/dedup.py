"""Keep one row per key under an ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(frame: DataFrame, keys: list[str], ordering: list[Column]) -> DataFrame:
    """One row per ``keys`` (null keys group together): the first under
    ``ordering``, which should be a total order within a key.

    ``row_number() == 1`` plans as a group limit on both sides of the shuffle,
    so each map task forwards at most one row per key and a key with many
    rows is reduced before it moves.
    """
    ranked = frame.withColumn("_first", F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering)))
    return ranked.filter(F.col("_first") == F.lit(1)).drop("_first")
