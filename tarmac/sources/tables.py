"""Read the pipeline's input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    Parquet scans prune columns and push filters down, so callers should
    select and filter as early as they like.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def raw_envelopes(self) -> DataFrame:
        return self.read("raw_envelopes")

    @property
    def broker_messages(self) -> DataFrame:
        return self.read("broker_messages")

    @property
    def run_manifests(self) -> DataFrame:
        return self.read("run_manifests")

    @property
    def run_ledger(self) -> DataFrame:
        return self.read("run_ledger")

    @property
    def quality_report(self) -> DataFrame:
        return self.read("quality_report")

    @property
    def airports(self) -> DataFrame:
        return self.read("airports")
