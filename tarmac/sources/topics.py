"""Broker topics through Spark's Kafka connector.

The connector jar must be on the classpath (``spark-sql-kafka``). Offline,
any source with the same columns (key, value, topic, partition, offset,
timestamp) stands in, for example Parquet files read as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.ranking import positions
from tarmac.schemas import BROKER_MESSAGE_SCHEMA
from tarmac.sources.worktables import work_table


def read_topic_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Subscribe to a topic from its earliest retained offset. Offsets are
    tracked by the query's checkpoint, never auto-committed."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
        .load()
        .select(*BROKER_MESSAGE_SCHEMA.fieldNames())
    )


def read_message_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Broker-shaped messages from Parquet files, as a stream with an explicit
    schema (stands in for the topic where no broker is reachable). New files
    may arrive in the folder itself or in ``key=value`` subfolders."""
    return spark.readStream.schema(BROKER_MESSAGE_SCHEMA).parquet(folder)


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value``/``timestamp`` messages to a topic, requiring
    acknowledgement from all in-sync replicas and idempotent delivery."""
    (
        messages.select("key", "value", "timestamp")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .save()
    )


def publish_files(messages: DataFrame, folder: str, topic: str, partitions: int = 8) -> DataFrame:
    """Append messages to a topic kept as files, and return what was appended.

    Where no broker is reachable, ``read_message_files_stream`` reads such a topic.
    As in a broker, messages of one key share a partition, and offsets go on without
    gaps behind those already there, in order of time. Columns beside ``key``,
    ``value`` and ``timestamp`` travel along, like headers. Spark shows the files of a write only
    when all its tasks are done, so a write that breaks off sends nothing; one
    writer at a time.
    """
    spark = messages.sparkSession
    own = [c for c in messages.columns if c not in ("topic", "partition", "offset")]
    spark.createDataFrame([], BROKER_MESSAGE_SCHEMA).write.mode("append").parquet(folder)
    sent = spark.read.schema(BROKER_MESSAGE_SCHEMA).parquet(folder)
    ends = work_table(sent.groupBy("partition").agg((F.max("offset") + 1).alias("end")), "topic-ends")
    keyed = messages.select(*own, F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"))
    placed = positions(keyed, ["partition"], [F.col("timestamp"), F.xxhash64(*own), *map(F.col, own)], "offset")
    offset = F.col("offset") - 1 + F.coalesce("end", F.lit(0))
    columns = [*own, F.lit(topic).alias("topic"), "partition", offset.alias("offset")]
    new = work_table(placed.join(F.broadcast(ends), "partition", "left").select(*columns), "messages")
    new.write.mode("append").parquet(folder)
    read = spark.read.schema(new.schema).parquet(folder)
    return read.join(F.broadcast(ends), "partition", "left").where(F.col("offset") >= F.coalesce("end", F.lit(0))).select(*new.columns)
