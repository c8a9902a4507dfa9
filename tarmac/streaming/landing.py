"""Land every broker message into the raw lake, continuously.

Each micro-batch is stored before the query's checkpoint marks its offsets
consumed, so delivery is at least once. A micro-batch replayed after a
crash lands keys that may already be in the lake; an anti join on
``raw_key`` (within the dates the batch touches) drops them, so a restart
neither loses nor doubles a record. No watermark is used: late messages are
never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.lake import create_lake, land_new_messages, read_lake


def land_raw_stream(
    messages: DataFrame,
    lake_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing a stream of broker-shaped messages into ``lake_dir``.

    With ``available_now`` the query lands everything available and stops;
    otherwise it keeps running. Restarting with the same checkpoint resumes
    after the last committed micro-batch.
    """
    spark = messages.sparkSession
    create_lake(spark, lake_dir)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_new_messages(batch, read_lake(spark, lake_dir), lake_dir)

    writer = messages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
