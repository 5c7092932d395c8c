"""Continuous ingestion: captured results in, normalized JSON events out.

The query normalizes each captured result with the SSH preset, encodes it
as one JSON message and appends it to the topic folder (or Kafka). Its
checkpoint records which input files are done, so a restart neither loses
nor repeats a message; event ids derive from the result id, so a replayed
batch writes the same messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from authwatch.operators.normalize import ssh_events
from authwatch.schemas import RAW_RESULT
from authwatch.sources.messages import encode_events
from authwatch.sources.topic import KafkaTopic, file_stream


def raw_results_stream(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, RAW_RESULT, source, max_files_per_trigger=max_files_per_trigger)


def start_ingest(
    results: DataFrame,
    target: str | KafkaTopic,
    checkpoint: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start publishing normalized events for a stream of captured results."""
    trigger = trigger or {"availableNow": True}
    messages = encode_events(ssh_events(results))
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger)
    if isinstance(target, KafkaTopic):
        out = messages.selectExpr("msg_key AS key", "CAST(value AS BINARY) AS value")
        return (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
    return writer.format("parquet").option("path", target).start()
