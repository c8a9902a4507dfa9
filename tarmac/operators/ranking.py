"""Positions (1, 2, 3, ...) within groups, safe for hot groups.

``row_number()`` over a window sends each whole group to one task, so a
group holding a third of all rows would run in a single task. Here the rows
are range-partitioned on the full ordering instead (a hot group spans many
partitions), each partition is tagged with its ID and a running row ID,
and a small table of per-partition group sizes turns those into global
positions. The size table has at most one row per partition and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    frame: DataFrame,
    group_by: list[str],
    order_by: list[Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based place of each row within its group under
    ``order_by``, which must be a total order within the group.

    The tagged rows are checkpointed (to the session's checkpoint folder) so
    that partition IDs and row IDs are fixed before they are used twice.
    """
    ordered = frame.orderBy(*[F.col(c).asc_nulls_first() for c in group_by], *order_by)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)
    spans = tagged.groupBy("_part", *group_by).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = spans.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_g_{c}") for c in group_by],
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    condition = [F.col("_part") == F.col("_o_part")] + [
        F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_by
    ]
    joined = tagged.join(offsets, condition)
    place = (F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)).cast("long")
    return joined.select(*frame.columns, place.alias(name))


def top_k(frame: DataFrame, order_by: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order_by`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans as a bounded top-k on every partition,
    so only ``k`` rows per partition move; the rank is then taken over at
    most ``k`` rows.
    """
    head = frame.orderBy(*order_by).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
