"""The event topic as a table, a stream, or Kafka.

A topic replay is a table of messages (`MESSAGE` schema). As a stream it is
either a folder of message files, read in file order, or a Kafka topic read
from the earliest offset. Publishing writes unkeyed messages to Kafka or
appends them to a topic folder. Kafka needs the spark-sql-kafka package on
the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.schemas import MESSAGE
from authwatch.sources.messages import TOPIC

# Order of arrival on a Kafka topic: broker time, then partition and offset.
KAFKA_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. A stream takes at most `max_offsets_per_trigger`
    messages per micro-batch, so a replay from the earliest offset proceeds
    in bounded steps and one address's rows in a micro-batch stay bounded
    too; None takes everything available at once."""

    bootstrap_servers: str
    topic: str = TOPIC
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = 5_000_000


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(None).cast("long").alias("msg_seq"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, source: str | KafkaTopic) -> DataFrame:
    """The whole topic from the earliest offset, as a table."""
    if isinstance(source, KafkaTopic):
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", source.starting_offsets)
            .load()
        )
        return _from_kafka(raw)
    return spark.read.schema(MESSAGE).parquet(source)


def topic_stream(
    spark: SparkSession, source: str | KafkaTopic, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream; a folder (or file) of message Parquet files, or Kafka."""
    if isinstance(source, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", source.starting_offsets)
        )
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(source.max_offsets_per_trigger))
        return _from_kafka(reader.load())
    return file_stream(spark, MESSAGE, source, max_files_per_trigger=max_files_per_trigger)


def file_stream(spark: SparkSession, schema, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream: a folder that new files arrive in, or one
    file (read as a single micro-batch)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = source.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        # The file source lists a folder or a glob; a single file is read
        # through a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def publish(messages: DataFrame, target: str | KafkaTopic) -> None:
    """Publish unkeyed messages; returns once every message is written."""
    if isinstance(target, KafkaTopic):
        (
            messages.select(F.col("msg_key").alias("key"), F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .save()
        )
        return
    messages.write.mode("append").parquet(target)
