"""Jobs over the JSON Lines alert log, given as a table of its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authwatch.operators import sessions
from authwatch.plans.common import run_dir, write_flagged
from authwatch.schemas import LOGGED_ALERT_FIELDS
from authwatch.sources.alert_log import alerts_for_source as for_source
from authwatch.sources.alert_log import alerts_per_source as per_source
from authwatch.sources.alert_log import flag_log_lines, parse_log_lines
from authwatch.sources.tables import read_table

WATCHED_SOURCE = "203.0.113.66"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_lines")


def parse_alert_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole log as a typed table; malformed lines go to a rejects table."""
    good_cols = ["line_id", "file_path", *LOGGED_ALERT_FIELDS]
    good, _ = write_flagged(
        flag_log_lines(_lines(spark, data_dir)), "_ok", run_dir(spark, "parsed_alert_log", out_dir),
        good_cols, ["line_id", "file_path", "line"],
    )
    return good


def alert_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that cannot be read back as alerts."""
    return parse_log_lines(_lines(spark, data_dir))[1].select("line_id", "file_path", "line")


def alerts_for_source(spark: SparkSession, data_dir: str, source_ip: str = WATCHED_SOURCE) -> DataFrame:
    """Every logged alert of one address, from every log file."""
    alerts = parse_log_lines(_lines(spark, data_dir))[0]
    return for_source(alerts, source_ip).select("line_id", *LOGGED_ALERT_FIELDS)


def alerts_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged alerts per address across the whole log."""
    return per_source(parse_log_lines(_lines(spark, data_dir))[0])


def attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged alerts as attack sessions, parted by half an hour without alerts."""
    return sessions.attack_sessions(parse_log_lines(_lines(spark, data_dir))[0])


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and attacking addresses per hour and strategy, for a dashboard."""
    return sessions.alert_timeline(parse_log_lines(_lines(spark, data_dir))[0])
