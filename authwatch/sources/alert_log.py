"""The JSON Lines alert log: append stamped alerts, read lines back.

The log is a folder of JSON Lines files, compressed by gzip: alerts repeat each other,
and a set of rules and scopes may raise dozens for one login. Every append writes a subfolder of its
own, so runs that append at the same time share nothing and the log is never
listed. Each line is one flat object: `logged_at`, `strategy`, then the alert's
own fields.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.columns import is_json_object
from authwatch.schemas import ALERT, LOGGED_ALERT, LOGGED_ALERT_FIELDS
from authwatch.session import delete_own_files, list_data_files, run_id

# Write every field, nulls as JSON null, and leave no _SUCCESS marker.
_WRITE_OPTIONS = {"compression": "gzip", "ignoreNullFields": "false", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Bytes of a gzip file without content.
_EMPTY_FILE = 20


def stamp_alerts(alerts: DataFrame, strategy: str, logged_at: float | None = None) -> DataFrame:
    """Prefix alerts with `logged_at` and `strategy` as the log writes them.

    An alert column of the same name as a stamp field keeps its own value.
    `logged_at` is one value for the whole run (epoch seconds).
    """
    if logged_at is None:
        logged_at = time.time()
    stamps = {"logged_at": F.lit(float(logged_at)), "strategy": F.lit(strategy)}
    cols = []
    for f in LOGGED_ALERT.fields:
        if f.name in alerts.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in stamps:
            cols.append(stamps[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [c for c in alerts.columns if c not in LOGGED_ALERT_FIELDS]
    return alerts.select(*cols, *extra)


def append_alerts(
    alerts: DataFrame,
    log_dir: str,
    strategy: str | None = None,
    logged_at: float | None = None,
) -> DataFrame:
    """Append alerts to the log folder and return exactly the rows appended.

    strategy: stamp label; None when `alerts` already carries `strategy`.
    The folder is created when absent. With no alerts no file is left behind.
    """
    if strategy is not None or "logged_at" not in alerts.columns:
        alerts = stamp_alerts(alerts, strategy if strategy is not None else "", logged_at)
    own = f"{log_dir.rstrip('/')}/{run_id()}"
    alerts.write.mode("errorifexists").options(**_WRITE_OPTIONS).json(own)
    delete_own_files(alerts.sparkSession, [p for p, n in list_data_files(alerts.sparkSession, own).items() if n <= _EMPTY_FILE])
    return alerts.sparkSession.read.schema(alerts.schema).json(own)


def parse_log_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(alerts, rejects) from log lines.

    A line is an alert when it is one JSON object; fields are read by name, a
    missing or null field reads as null, and text is kept exactly. Blank,
    truncated or otherwise malformed lines are rejects, returned unchanged.
    Repeated lines stay separate rows.
    """
    raw = F.col(line_col)
    flagged = lines.withColumn("_ok", is_json_object(raw))
    good = flagged.where("_ok").drop("_ok")
    parsed = F.from_json(raw, LOGGED_ALERT)
    others = [c for c in lines.columns if c != line_col]
    alerts = good.select(*others, *[parsed[f].alias(f) for f in LOGGED_ALERT_FIELDS])
    rejects = flagged.where(~F.col("_ok")).drop("_ok")
    return alerts, rejects


def flag_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line once with the parsed fields and `_ok` (one JSON object)."""
    raw = F.col(line_col)
    parsed = F.from_json(raw, LOGGED_ALERT)
    return lines.select(
        "*",
        *[parsed[f].alias(f) for f in LOGGED_ALERT_FIELDS if f not in lines.columns],
        is_json_object(raw).alias("_ok"),
    )


def read_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Physical lines of a log folder with the file each came from."""
    return spark.read.option("recursiveFileLookup", "true").text(log_dir).select(
        F.input_file_name().alias("file_path"), F.col("value").alias("line")
    )


def read_alert_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The valid alerts of a log folder, typed."""
    return parse_log_lines(read_log_lines(spark, log_dir))[0]


def alerts_for_source(alerts: DataFrame, source_ip: str) -> DataFrame:
    """Logged alerts of one address, compared as exact text."""
    return alerts.where(F.col("source_ip") == F.lit(source_ip))


def alerts_per_source(alerts: DataFrame) -> DataFrame:
    """Number of logged alerts per address; a null address is its own row."""
    return alerts.groupBy("source_ip").agg(F.count(F.lit(1)).alias("alert_count"))


__all__ = [
    "ALERT",
    "stamp_alerts",
    "append_alerts",
    "parse_log_lines",
    "read_log_lines",
    "read_alert_log",
    "alerts_for_source",
    "alerts_per_source",
]
