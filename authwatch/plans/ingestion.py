"""Ingestion jobs: captured results to normalized events, messages and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators.detect import detect
from authwatch.operators.distributed import distributed_attacks as find_distributed_attacks
from authwatch.operators.filters import failed_ssh_events
from authwatch.operators.normalize import normalize_results, ssh_events
from authwatch.operators.rules import BruteForceRule
from authwatch.operators.scopes import Scope
from authwatch.plans.common import alert_log_dir, run_dir, write_table
from authwatch.sources.alert_log import append_alerts
from authwatch.sources.messages import encode_events
from authwatch.sources.tables import read_table
from authwatch.sources.topic import KafkaTopic, publish

ALERT_COLUMNS = ["rule", "source_ip", "count", "window_seconds", "timestamp"]


def normalize_raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured result as one normalized event, with no preset."""
    return normalize_results(read_table(spark, data_dir, "raw_results"))


def ssh_preset_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Captured SSH results normalized with the SSH preset filling missing
    context, written as the normalized event table."""
    events = ssh_events(read_table(spark, data_dir, "raw_results"))
    return write_table(events, run_dir(spark, "normalized_events", out_dir))


def ingest_ssh_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, target: str | KafkaTopic | None = None
) -> DataFrame:
    """Whole ingestion: both labelled feeds (each row's `feed`), SSH preset,
    JSON encoding, and publication to the topic; returns what was published.

    target: a Kafka topic, or a topic folder; by default a fresh folder under
        the output root.
    """
    messages = encode_events(ssh_events(read_table(spark, data_dir, "raw_results")))
    folder = target if target is not None else run_dir(spark, "topic", out_dir)
    publish(messages, folder)
    if isinstance(folder, KafkaTopic):
        return messages
    return spark.read.parquet(folder).select("result_id", "topic", "msg_key", "value")


def raw_results_to_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: int = 5, window_seconds: int = 60
) -> DataFrame:
    """End to end from captured results: SSH preset and normalization (the
    normalized table is written), auth projection, detection, and an append
    of the alerts to the alert log."""
    events = ssh_preset_events(spark, data_dir, out_dir)
    auth = events.select(
        "result_id", "source_type", "source_ip", "outcome", F.col("timestamp")
    )
    alerts = detect(auth, BruteForceRule(threshold=threshold, window_seconds=window_seconds), seq_col="result_id")
    logged = append_alerts(alerts, alert_log_dir(spark, out_dir))
    return logged.select(*ALERT_COLUMNS)


def brute_force_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 failures in 60 seconds from one address against one service, so that
    attempts against several services don't add up."""
    target = ("dest_ip", "dest_port")
    events = ssh_events(read_table(spark, data_dir, "raw_results"))
    alerts = detect(events, BruteForceRule(5, 60), Scope("per_target", keys=target), seq_col="result_id")
    return alerts.select("rule", "source_ip", *target, "count", "window_seconds", "timestamp")


def distributed_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks in which at least 5 addresses fail at one service within a minute."""
    return find_distributed_attacks(failed_ssh_events(ssh_events(read_table(spark, data_dir, "raw_results"))))
