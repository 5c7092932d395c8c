"""Continuous jobs run over the topic and the captured results.

Each run uses a fresh deployment folder under the output root: the alert
folder, the rejects folder and the checkpoints. With the available-now
trigger the queries drain what the source holds and stop; restarting them
on the same folders resumes from their checkpoints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from authwatch.operators.rules import BruteForceRule, rules_from_specs
from authwatch.plans.common import run_dir
from authwatch.schemas import LOGGED_ALERT
from authwatch.sources.tables import read_table, table_path
from authwatch.sources.topic import KAFKA_ORDER, KafkaTopic, topic_stream
from authwatch.streaming.detection import BY_SEQUENCE, LiveDetection, StreamPaths, read_stream_alerts, run_until_drained
from authwatch.streaming.ingest import raw_results_stream, start_ingest

DEFAULT_RULE = BruteForceRule(threshold=5, window_seconds=60)


def deployment(spark: SparkSession, name: str, out_dir: str | None = None) -> StreamPaths:
    base = run_dir(spark, name, out_dir)
    return StreamPaths(alerts=f"{base}/alerts", rejects=f"{base}/rejects", checkpoint=f"{base}/checkpoint")


def run_detection(
    spark: SparkSession,
    source: str | KafkaTopic,
    rules,
    paths: StreamPaths,
    *,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
    lateness_seconds: float | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Drain the topic through continuous detection and return the alerts.

    order: columns that give the order of arrival; by default broker order for
        Kafka, whose messages have no msg_seq, else msg_seq.
    """
    order = order or (KAFKA_ORDER if isinstance(source, KafkaTopic) else BY_SEQUENCE)
    job = LiveDetection(rules, paths, order=order, lateness_seconds=lateness_seconds)
    run_until_drained([job.start(topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger))], timeout_seconds)
    job.finish(spark)
    return read_stream_alerts(spark, paths)


def stream_alerts_arrival(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | KafkaTopic | None = None
) -> DataFrame:
    """Continuous detection on the topic, counting failures per address on
    arrival, with state across micro-batches; returns the committed alerts."""
    src = source if source is not None else table_path(data_dir, "event_messages")
    return run_detection(spark, src, [DEFAULT_RULE], deployment(spark, "stream_alerts_arrival", out_dir))


def live_alert_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | KafkaTopic | None = None
) -> DataFrame:
    """The live job: failures counted as the broker delivers them, alerts
    stamped and appended to the job's own log; returns the log's records."""
    src = source if source is not None else table_path(data_dir, "event_messages")
    paths = deployment(spark, "live_alert_log", out_dir)
    run_detection(spark, src, [DEFAULT_RULE], paths, order=KAFKA_ORDER)
    return read_stream_alerts(spark, paths, LOGGED_ALERT)


def stream_alerts_event_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | KafkaTopic | None = None
) -> DataFrame:
    """Continuous detection in event-time order with 10 seconds of allowed
    lateness; rows that arrive later are dropped. Alerts of failures the
    watermark has not yet passed are still pending when the topic is drained."""
    src = source if source is not None else table_path(data_dir, "event_messages")
    paths = deployment(spark, "stream_alerts_event_time", out_dir)
    return run_detection(spark, src, [DEFAULT_RULE], paths, lateness_seconds=10)


def stream_multi_rule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | KafkaTopic | None = None
) -> DataFrame:
    """Continuous detection with every valid, enabled rule in one pass over
    each micro-batch, each rule keeping its own counts."""
    rules = rules_from_specs(read_table(spark, data_dir, "rule_specs"))
    src = source if source is not None else table_path(data_dir, "event_messages")
    return run_detection(spark, src, rules, deployment(spark, "stream_multi_rule", out_dir))


def stream_ingest_raw_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, target: str | KafkaTopic | None = None
) -> DataFrame:
    """Continuous ingestion of captured results into the topic; returns the
    messages the topic folder holds after the source is drained."""
    base = run_dir(spark, "stream_ingest", out_dir)
    folder = target if target is not None else f"{base}/topic"
    results = raw_results_stream(spark, table_path(data_dir, "raw_results"))
    query = start_ingest(results, folder, f"{base}/checkpoint")
    run_until_drained([query])
    if isinstance(folder, KafkaTopic):
        return spark.createDataFrame([], "result_id long, topic string, msg_key binary, value string")
    return spark.read.parquet(folder).select("result_id", "topic", "msg_key", "value")
