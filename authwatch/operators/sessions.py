"""Derived views of logged alerts over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions.timecols import floor_bucket, seconds_to_micros


def _sessions(alerts: DataFrame, gap_seconds: int, sums: dict[str, Column], peak: Column) -> DataFrame:
    """Each address's rows in time order, parted where more than `gap_seconds`
    lie between two of them; with the sum of each of `sums` and the highest
    `peak`. Rows without a time are left out; a null address is one address.

    Rows in one epoch-aligned bucket as long as the gap are always in one
    session. So buckets are summed up first, and only these sums are put in
    order per address: a busy address brings a row per bucket, not per alert.
    """
    gap = gap_seconds * 1_000_000
    time = F.col("_time")
    timed = alerts.where(F.col("timestamp").isNotNull()).withColumn("_time", seconds_to_micros(F.col("timestamp")))
    buckets = timed.groupBy("source_ip", floor_bucket(time, gap).alias("bucket")).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.min(time).alias("first"),
        F.max(time).alias("last"),
        F.max(peak).alias("peak_count"),
        *[F.sum(value).alias(name) for name, value in sums.items()],
    )
    in_order = Window.partitionBy("source_ip").orderBy("bucket")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = buckets.withColumn("opens", opens).withColumn("session", F.sum(F.col("opens").cast("long")).over(in_order))
    return (
        numbered.groupBy("source_ip", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("peak_count").alias("peak_count"),
            *[F.sum(name).alias(name) for name in sums],
        )
        .drop("session")
    )


def with_sessions(rows: DataFrame, keys: list[str], time_us: str, gap_us: int) -> DataFrame:
    """Add `_session`: rows of the same keys, parted where more than `gap_us`
    lie between two of them. Numbered by key; put in order as in `_sessions`.
    """
    placed = rows.withColumns({"_of": F.struct(*keys), "_bucket": floor_bucket(F.col(time_us), gap_us)})
    buckets = placed.groupBy("_of", "_bucket").agg(F.min(time_us).alias("first"), F.max(time_us).alias("last"))
    in_order = Window.partitionBy("_of").orderBy("_bucket")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_us, F.lit(True)).cast("long")
    numbered = buckets.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_order))
    return placed.join(numbered.select("_of", "_bucket", "_session"), ["_of", "_bucket"]).drop("_of", "_bucket")


def attack_sessions(alerts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each address's alerts, grouped into sessions parted by quiet gaps.

    An alert more than `gap_seconds` after the one before it starts a session.
    Alerts without a time are left out; a null address is one address.
    """
    found = _sessions(alerts, gap_seconds, {"alert_count": F.lit(1)}, F.col("count"))
    return found.select("source_ip", "started_at", "ended_at", "alert_count", "peak_count")


def incidents(signals: DataFrame, guessed_rule: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions over brute-force alerts and guessed passwords together.

    guessed_rule: the `rule` whose rows are guessed passwords; they count as
        guessed_logins, all others as alerts. peak_count is null without alerts.
    """
    guessed = F.col("rule") == guessed_rule
    sums = {"alert_count": F.when(guessed, 0).otherwise(1), "guessed_logins": F.when(guessed, 1).otherwise(0)}
    found = _sessions(signals, gap_seconds, sums, F.when(~guessed, F.col("count")))
    return found.select("source_ip", "started_at", "ended_at", "alert_count", "peak_count", "guessed_logins")


def alert_timeline(alerts: DataFrame) -> DataFrame:
    """Alerts and attacking addresses per UTC hour and strategy.

    Alerts without a time are left out; a null address counts as one address,
    and a null strategy is a group of its own.
    """
    timed = alerts.where(F.col("timestamp").isNotNull())
    hour = floor_bucket(seconds_to_micros(F.col("timestamp")), 3_600_000_000) * 3600
    return timed.groupBy(F.timestamp_seconds(hour).alias("hour"), "strategy").agg(
        F.count(F.lit(1)).alias("alert_count"), F.count_distinct(F.struct("source_ip")).alias("source_count")
    )
