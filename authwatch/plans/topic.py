"""Batch replay jobs over the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.operators.detect import detect, failure_counts
from authwatch.operators.rules import BruteForceRule
from authwatch.plans.common import alert_log_dir, run_dir, write_flagged
from authwatch.session import path_exists
from authwatch.sources.alert_log import append_alerts
from authwatch.sources.messages import EVENT_OUTPUT, MESSAGE_ID_COLUMNS, auth_fields, flag_messages, split_messages
from authwatch.sources.tables import table_path
from authwatch.sources.topic import KAFKA_ORDER, KafkaTopic, read_topic

ALERT_COLUMNS = ["rule", "source_ip", "count", "window_seconds", "timestamp"]


def _topic(spark: SparkSession, data_dir: str, source: str | KafkaTopic | None) -> DataFrame:
    return read_topic(spark, source if source is not None else table_path(data_dir, "event_messages"))


def quarantine_messages(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode the whole topic once, writing decoded events and rejects side by
    side under `path`; returns both, read back."""
    good_cols = [*MESSAGE_ID_COLUMNS, *EVENT_OUTPUT]
    return write_flagged(flag_messages(messages), "_ok", path, good_cols, ["msg_seq", "value"])


def decode_event_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | KafkaTopic | None = None
) -> DataFrame:
    """Replay the topic from the earliest offset and decode every message;
    rejects and decoded events are written, the decoded events returned."""
    events, _ = quarantine_messages(_topic(spark, data_dir, source), run_dir(spark, "decoded_messages", out_dir))
    return events


def message_rejects(spark: SparkSession, data_dir: str, source: str | KafkaTopic | None = None) -> DataFrame:
    """Messages that cannot become events: not a JSON object, or no usable time."""
    _, rejects = split_messages(_topic(spark, data_dir, source))
    return rejects.select("msg_seq", "value")


def messages_to_auth_events(spark: SparkSession, data_dir: str, source: str | KafkaTopic | None = None) -> DataFrame:
    """Decoded messages projected onto the four fields detection reads."""
    events, _ = split_messages(_topic(spark, data_dir, source))
    return auth_fields(events, keep=("msg_seq",))


def messages_to_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | KafkaTopic | None = None,
    threshold: int = 5,
    window_seconds: int = 60,
) -> DataFrame:
    """Batch replay: decode (quarantining bad messages), project, detect, and
    append the alerts to the alert log."""
    events, _ = quarantine_messages(_topic(spark, data_dir, source), run_dir(spark, "replayed_messages", out_dir))
    alerts = detect(
        auth_fields(events, keep=("msg_seq",)),
        BruteForceRule(threshold=threshold, window_seconds=window_seconds),
        seq_col="msg_seq",
    )
    return append_alerts(alerts, alert_log_dir(spark, out_dir)).select(*ALERT_COLUMNS)


def archive_events(events: DataFrame, archive: str) -> DataFrame:
    """Add decoded events to the archive table, by UTC day; returns the archive.

    Of events with the same event_id, only the delivery with the lowest msg_seq
    is kept, and none if the archive has that id. Events without an id are all
    kept, unless the archive has their msg_seq. One run at a time may write.
    """
    spark = events.sparkSession
    first = F.row_number().over(Window.partitionBy("event_id").orderBy("msg_seq"))
    named = events.where(F.col("event_id").isNotNull()).withColumn("_place", first).where("_place = 1").drop("_place")
    unnamed = events.where(F.col("event_id").isNull())
    day = F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())).alias("event_date")
    columns = ["msg_seq", day, *EVENT_OUTPUT]
    schema = events.select(columns).schema
    if path_exists(spark, archive):
        held = spark.read.schema(schema).parquet(archive)
        named = named.join(held.select("event_id"), "event_id", "left_anti")
        unnamed = unnamed.join(held.where("event_id IS NULL").select("msg_seq"), "msg_seq", "left_anti")
    new = named.unionByName(unnamed).select(columns)
    new.write.mode("append").partitionBy("event_date").parquet(archive)
    return spark.read.schema(schema).parquet(archive).select(schema.names)


def event_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | KafkaTopic | None = None,
    archive: str | None = None,
) -> DataFrame:
    """The topic as a lasting archive: decoded, without repeated deliveries,
    stored by the day of the event. By default a new archive."""
    base = run_dir(spark, "event_archive", out_dir)
    events, _ = quarantine_messages(_topic(spark, data_dir, source), f"{base}/decoded")
    return archive_events(events, archive or f"{base}/archive")


# Timestamps of search documents keep their microseconds.
_DOCUMENT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def event_documents(events: DataFrame, threshold: int = 5, window_seconds: int = 60) -> DataFrame:
    """One search document per event: doc_id, the daily index it belongs to, the
    event's fields, and its address's failures in the trailing window.

    events: decoded events with their broker time, partition and offset. Of the
        deliveries of one event_id the first in broker order is taken. Events
        without an id are named by partition and offset.
    """
    first = F.row_number().over(Window.partitionBy("event_id").orderBy(*KAFKA_ORDER))
    named = events.where("event_id IS NOT NULL").withColumn("_place", first).where("_place = 1").drop("_place")
    doc_id = F.coalesce("event_id", F.concat_ws("-", "kafka_partition", "kafka_offset")).alias("doc_id")
    kept = named.unionByName(events.where("event_id IS NULL")).withColumn("_order", F.struct(*KAFKA_ORDER))
    counts = failure_counts(kept, window_seconds, seq_col="_order", count_col="failure_count").select("_order", "failure_count")
    day = F.date_format(F.to_utc_timestamp("timestamp", F.current_timezone()), "yyyy.MM.dd")
    alert = F.coalesce(F.col("failure_count") >= threshold, F.lit(False)).alias("alert")
    return kept.join(counts, "_order", "left").select(
        F.concat(F.lit("ids-events-"), day).alias("index_name"), doc_id, *EVENT_OUTPUT, "failure_count", alert
    )


def search_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | KafkaTopic | None = None,
    store: str | None = None,
) -> DataFrame:
    """The topic as documents for a search store, JSON Lines in a folder per
    daily index. Documents that the store has are not written again; by default
    it is a new one. Returns the store's documents."""
    base = run_dir(spark, "search_documents", out_dir)
    columns = [*KAFKA_ORDER, *EVENT_OUTPUT]
    flagged = flag_messages(_topic(spark, data_dir, source), keep=(*MESSAGE_ID_COLUMNS, "kafka_ts"))
    events, _ = write_flagged(flagged, "_ok", f"{base}/decoded", columns, ["msg_seq", "value"])
    documents, folder = event_documents(events), store or f"{base}/store"
    new = documents
    if path_exists(spark, folder):
        held = spark.read.schema(documents.schema).options(**_DOCUMENT_JSON).json(folder)
        new = documents.join(held.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
    new.write.mode("append").partitionBy("index_name").options(**_DOCUMENT_JSON).json(folder)
    return spark.read.schema(documents.schema).options(**_DOCUMENT_JSON).json(folder).select(documents.columns)
