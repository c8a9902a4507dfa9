"""Staging a run's rows in an external database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.plans.merges import DELAY_COLUMNS, FLIGHT_COLUMNS, PASSENGER_COLUMNS, REJECTION_COLUMNS

# Target column order of each staging table.
STAGING_COLUMNS = {
    "flights": FLIGHT_COLUMNS,
    "delays": DELAY_COLUMNS,
    "passengers": PASSENGER_COLUMNS,
    "rejected_events": REJECTION_COLUMNS,
}

# Rows per JDBC batch and the most connections opened at once.
BATCH_ROWS = 500
MAX_WRITERS = 2


def staging_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each staged table in its target's column order."""
    return {name: tables[name].select(*STAGING_COLUMNS[name]) for name in STAGING_COLUMNS}


def stage_to_database(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    schema: str,
    max_writers: int = MAX_WRITERS,
) -> None:
    """Append flights, delays, passengers and rejects to ``schema``'s staging
    tables, 500 rows per batch and at most ``max_writers`` connections."""
    options = {
        "batchsize": str(BATCH_ROWS),
        "isolationLevel": "READ_COMMITTED",
        "numPartitions": str(max_writers),
        **properties,
    }
    for name, frame in staging_frames(tables).items():
        frame.write.jdbc(
            url=url, table=f"{schema}.{name}", mode="append", properties=options
        )


def read_database_table(
    spark, url: str, table: str, properties: dict[str, str], partition_column: str | None = None,
    lower: int | None = None, upper: int | None = None, partitions: int = MAX_WRITERS,
):
    """Read a table of an external database for reporting, in parallel over a
    numeric column when one is given."""
    if partition_column is None:
        return spark.read.jdbc(url=url, table=table, properties=properties)
    return spark.read.jdbc(
        url=url, table=table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties,
    )
