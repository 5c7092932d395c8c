"""Detection jobs over the flat auth-event table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.timecols import MICROS, seconds_to_micros
from authwatch.operators.arrival import arrival_counts
from authwatch.operators.bans import ban_replay as replay_bans
from authwatch.operators.comparison import strategy_comparison as compare_strategies
from authwatch.operators.custom import FailureStreak, SuccessAfterFailures, run_rule
from authwatch.operators.detect import detect, detect_scopes, failure_counts
from authwatch.operators.filters import failed_ssh_events as failed_ssh, untimed_events
from authwatch.operators.ordering import time_ordered
from authwatch.operators.rules import BruteForceRule, GuessedPasswordRule, rules_from_specs, validate_rule_specs as validate_specs
from authwatch.operators.sessions import incidents
from authwatch.operators.scopes import BATCH, SERIAL, SLIDING_WINDOW, scopes_from_presets
from authwatch.operators.trailing import trailing_counts
from authwatch.plans.common import auth_events, run_dir, write_table
from authwatch.sources.alert_log import append_alerts
from authwatch.plans.common import alert_log_dir
from authwatch.session import FROM_SESSION
from authwatch.sources.tables import read_table

ALERT_COLUMNS = ["rule", "source_ip", "count", "window_seconds", "timestamp"]


def failed_ssh_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed SSH logins that brute-force detection counts."""
    return failed_ssh(auth_events(spark, data_dir)).select("event_seq", "source_ip", "timestamp")


def trailing_failure_count(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Every failed SSH login with its address's failures in the trailing window."""
    counted = failure_counts(auth_events(spark, data_dir), window_seconds)
    return counted.select("event_seq", "source_ip", "timestamp", "count")


def _alerts(spark: SparkSession, data_dir: str, rule: BruteForceRule) -> DataFrame:
    return detect(auth_events(spark, data_dir), rule).select(*ALERT_COLUMNS)


def brute_force_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At least 5 failures from one address within the trailing 60 seconds."""
    return _alerts(spark, data_dir, BruteForceRule(threshold=5, window_seconds=60))


def brute_force_alerts_default_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule with its own defaults: 5 failures within 10 seconds."""
    return _alerts(spark, data_dir, BruteForceRule())


def brute_force_alerts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow brute force: 5 failures within the trailing 7 days."""
    return _alerts(spark, data_dir, BruteForceRule(threshold=5, window_seconds=7 * 86400))


def _arrival(events: DataFrame, window_seconds: int, split_seq=FROM_SESSION) -> DataFrame:
    failures = failed_ssh(events).select(
        "event_seq", "source_ip", "timestamp", seconds_to_micros(F.col("timestamp")).alias("_us")
    )
    return arrival_counts(
        failures, key="source_ip", time_us="_us", window_us=window_seconds * MICROS, seq="event_seq",
        split_seq=split_seq,
    )


def arrival_order_alerts(spark: SparkSession, data_dir: str, threshold: int = 5, window_seconds: int = 60) -> DataFrame:
    """Brute force counted in arrival (event_seq) order, as a live consumer
    counts: permanent eviction and no upper time edge."""
    counted = _arrival(auth_events(spark, data_dir), window_seconds)
    return counted.where(F.col("count") >= threshold).select(
        "event_seq",
        F.lit("ssh_brute_force").alias("rule"),
        "source_ip",
        "count",
        F.lit(window_seconds).cast("long").alias("window_seconds"),
        "timestamp",
    )


def arrival_vs_event_time_counts(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Failures whose arrival-order count differs from their event-time count."""
    events = auth_events(spark, data_dir)
    by_time = failure_counts(events, window_seconds, count_col="time_count").select("event_seq", "time_count")
    by_arrival = _arrival(events, window_seconds).select(
        "event_seq", "source_ip", "timestamp", F.col("count").alias("arrival_count")
    )
    joined = by_arrival.join(by_time, "event_seq")
    return joined.where(F.col("time_count") != F.col("arrival_count")).select(
        "event_seq", "source_ip", "timestamp", "time_count", "arrival_count"
    )


def backfill_alerts_for_day(
    spark: SparkSession, data_dir: str, day: str = "2026-03-10", window_seconds: int = 60, threshold: int = 5
) -> DataFrame:
    """Re-run detection for one UTC day, with the window before midnight as
    history. Only the day and its preceding window are read: the time range
    reaches the Parquet scan as a pushed filter."""
    start = _dt.datetime.fromisoformat(day).replace(tzinfo=_dt.timezone.utc).timestamp()
    end = start + 86400
    events = auth_events(spark, data_dir)
    # One extra second of history keeps rounding at the edge harmless.
    relevant = events.where((F.col("timestamp") >= start - window_seconds - 1) & (F.col("timestamp") < end))
    alerts = detect(relevant, BruteForceRule(threshold=threshold, window_seconds=window_seconds))
    return alerts.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)).select(*ALERT_COLUMNS)


def tumbling_missed_alerts(
    spark: SparkSession, data_dir: str, threshold: int = 5, window_seconds: int = 60, bucket_seconds: int = 30
) -> DataFrame:
    """Failures that alert over the whole timeline but not inside 30-second
    buckets. Both counts come from one window pass (bucket setting as a
    state group), paired by event_seq."""
    failures = failed_ssh(auth_events(spark, data_dir)).select(
        "event_seq", "source_ip", "timestamp", seconds_to_micros(F.col("timestamp")).alias("_us")
    )
    both = failures.withColumn("_g", F.explode(F.array(F.lit(0), F.lit(1))))
    counted = trailing_counts(
        both,
        key="source_ip",
        time_us="_us",
        window_us=window_seconds * MICROS,
        tiebreak="event_seq",
        bucket_us=F.when(F.col("_g") == 1, F.lit(bucket_seconds * MICROS)),
        groups=("_g",),
        max_window_us=window_seconds * MICROS,
    )
    # Only full-timeline counts that alert and bucket counts that do not can
    # pair up, so the rest is dropped before the pairing shuffle.
    candidates = counted.where(
        ((F.col("_g") == 0) & (F.col("count") >= threshold)) | ((F.col("_g") == 1) & (F.col("count") < threshold))
    )
    paired = candidates.groupBy("event_seq", "source_ip", "timestamp").agg(
        F.max(F.when(F.col("_g") == 0, F.col("count"))).alias("full_count"),
        F.max(F.when(F.col("_g") == 1, F.col("count"))).alias("bucket_count"),
    )
    return paired.where((F.col("full_count") >= threshold) & (F.col("bucket_count") < threshold)).select(
        "event_seq", "source_ip", "timestamp", "full_count", "bucket_count"
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and alert count of serial, batch and 30-second tumbling
    detection (5 failures in 60 seconds) over the auth events."""
    return compare_strategies(auth_events(spark, data_dir))


def validate_rule_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured rule with a flag telling whether it is usable."""
    return validate_specs(read_table(spark, data_dir, "rule_specs"))


def _configured_rules(spark: SparkSession, data_dir: str) -> list[BruteForceRule]:
    return rules_from_specs(read_table(spark, data_dir, "rule_specs"))


def detect_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid, enabled rule over the whole input, labelled serial."""
    return detect(auth_events(spark, data_dir), _configured_rules(spark, data_dir), SERIAL)


def detect_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured rules with state per address, labelled batch."""
    return detect(auth_events(spark, data_dir), _configured_rules(spark, data_dir), BATCH)


def detect_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured rules with state reset every 30 epoch-aligned seconds
    per address, labelled sliding_window."""
    return detect(auth_events(spark, data_dir), _configured_rules(spark, data_dir), SLIDING_WINDOW)


def detect_custom_scope(spark: SparkSession, data_dir: str, label: str = "daily") -> DataFrame:
    """The configured rules under a scope from the preset table (daily:
    state per address resets at each UTC midnight)."""
    scopes = [s for s in scopes_from_presets(read_table(spark, data_dir, "scope_presets")) if s.label == label]
    return detect_scopes(auth_events(spark, data_dir), _configured_rules(spark, data_dir), scopes)


def detect_all_scopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every configured rule under every scope preset in one plan; the alerts
    are appended to the alert log and returned as appended."""
    scopes = scopes_from_presets(read_table(spark, data_dir, "scope_presets"))
    alerts = detect_scopes(auth_events(spark, data_dir), _configured_rules(spark, data_dir), scopes)
    logged = append_alerts(alerts, alert_log_dir(spark, out_dir))
    return logged.select("strategy", *ALERT_COLUMNS)


def alert_log_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stamp the 5-in-60-seconds alerts with the run time and label serial and
    append them to the alert log; returns the rows appended."""
    alerts = brute_force_alerts(spark, data_dir)
    return append_alerts(alerts, alert_log_dir(spark, out_dir), "serial")


def auth_event_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Auth events that no window can place (null time), written to a rejects
    table and returned; every other row goes on to detection unchanged."""
    rejects = untimed_events(auth_events(spark, data_dir)).select(
        "event_seq", "source_type", "source_ip", "outcome", "received_at"
    )
    return write_table(rejects, run_dir(spark, "auth_event_rejects", out_dir))


def events_time_ordered(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Auth events exported in stable ascending event-time order with a
    gapless position; the export is written and its keys returned."""
    ordered = time_ordered(auth_events(spark, data_dir))
    written = write_table(ordered, run_dir(spark, "events_time_ordered", out_dir))
    return written.select("event_seq", "position")


def custom_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-written stateful rule over every address's events in time
    order: a successful SSH login right after repeated failures."""
    events = auth_events(spark, data_dir).where(F.col("timestamp").isNotNull())
    return run_rule(events, SuccessAfterFailures(threshold=3, window_seconds=300.0))


def success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful SSH logins right after at least 3 failures of the address
    within 300 seconds: probably guessed passwords."""
    found = detect(auth_events(spark, data_dir), GuessedPasswordRule(3, 300), keep=("event_seq",))
    return found.select("event_seq", "source_ip", "timestamp", F.col("count").alias("failure_count"))


def mixed_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute force and guessed passwords together, under every scope preset."""
    scopes = scopes_from_presets(read_table(spark, data_dir, "scope_presets"))
    return detect_scopes(auth_events(spark, data_dir), [BruteForceRule(5, 60), GuessedPasswordRule(3, 300)], scopes)


def user_rule_set_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured rules and one with code of its own, ten failures in a row,
    in one rule set under every scope preset."""
    rules = [*_configured_rules(spark, data_dir), FailureStreak(10)]
    scopes = scopes_from_presets(read_table(spark, data_dir, "scope_presets"))
    return detect_scopes(auth_events(spark, data_dir), rules, scopes)


def ban_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bans of 10 minutes that 5 failures in a minute would have brought, and
    the logins each would have stopped."""
    return replay_bans(auth_events(spark, data_dir))


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's brute-force alerts and guessed passwords, grouped into
    incidents that 1800 quiet seconds part."""
    guessed = GuessedPasswordRule(3, 300)
    signals = detect(auth_events(spark, data_dir), [BruteForceRule(5, 60), guessed])
    return incidents(signals, guessed.name)
