"""Intermediate tables written to the cluster-shared folder.

A frame that several later stages read (for example the parsed records) is
written once as Parquet under ``spark.checkpoint.dir`` and read back. That
cuts the lineage, so a lost executor never forces the parse to run again,
and later stages read only the columns they need. It is compressed with zstd, which
takes less room than Spark's default. The folder goes when the Spark application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tarmac.session import shared_dir


def work_table(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared folder and return a
    frame that reads it back with the same schema."""
    spark = frame.sparkSession
    path = f"{shared_dir(spark)}/tarmac-work/{label}-{uuid.uuid4().hex}"
    frame.write.parquet(path, compression="zstd")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(frame.schema).parquet(path)
