"""Attacks on one service that are spread over many addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions.timecols import MICROS, floor_bucket
from authwatch.operators.sessions import with_sessions


def sources_in_window(failures: DataFrame, target: str, source: str, time_us: str, window_us: int, chunk_us: int) -> DataFrame:
    """target, time and `sources`: the target's distinct sources in the trailing
    window, once for each time with a failure.

    A source counts from each of its failures to its next one, at most for the
    window; the sources are a running sum of such spans. A busy target is cut
    into chunks of time, each with the failures of the window before it.
    """
    t = F.col(time_us)
    chunk = floor_bucket(t, chunk_us)
    chunks = F.when(t > (chunk + 1) * chunk_us - window_us, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    rows = failures.select(target, source, time_us, chunk.alias("_own"), F.explode(chunks).alias("_c"))
    following = F.lead(t).over(Window.partitionBy(target, "_c", source).orderBy(time_us))
    end = F.least(t + window_us, following)
    spans = rows.withColumn("_end", end).select(
        target, "_c", F.inline(F.array(
            F.struct(t.alias("_at"), F.lit(1).alias("_step"), (F.col("_own") == F.col("_c")).alias("_failure")),
            F.struct(F.col("_end").alias("_at"), F.lit(-1).alias("_step"), F.lit(False).alias("_failure")),
        ))
    )
    times = spans.groupBy(target, "_c", "_at").agg(F.sum("_step").alias("_step"), F.max("_failure").alias("_failure"))
    running = F.sum("_step").over(Window.partitionBy(target, "_c").orderBy("_at"))
    return times.withColumn("sources", running).where("_failure").select(target, F.col("_at").alias(time_us), "sources")


def distributed_attacks(
    failures: DataFrame,
    *,
    service: Sequence[str] = ("dest_ip", "dest_port"),
    window_seconds: int = 60,
    min_sources: int = 5,
    gap_seconds: int = 1800,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Times when at least `min_sources` addresses fail at one service within the
    window, grouped into attacks that more than `gap_seconds` part.

    failures: source_ip, timestamp and the service's columns. Returns those
        columns, started_at, ended_at, failure_count and source_count (of the
        attack and the window before it) and peak_sources. Nulls in the service
        or the address are values like any other; rows without a time are left out.
    """
    window_us, chunk_us = window_seconds * MICROS, max(chunk_seconds, window_seconds) * MICROS
    rows = failures.where(F.col("timestamp").isNotNull()).select(
        F.struct(*service).alias("_target"), F.struct("source_ip").alias("_source"), F.unix_micros("timestamp").alias("_at")
    )
    counted = sources_in_window(rows, "_target", "_source", "_at", window_us, chunk_us)
    signals = with_sessions(counted.where(F.col("sources") >= min_sources), ["_target"], "_at", gap_seconds * MICROS)
    attacks = signals.groupBy("_target", "_session").agg(
        F.min("_at").alias("_start"), F.max("_at").alias("_end"), F.max("sources").alias("peak_sources")
    )
    # Attacks and failures meet by target and chunk of time.
    first, last = floor_bucket(F.col("_start") - window_us, chunk_us), floor_bucket(F.col("_end"), chunk_us)
    spread = attacks.withColumn("_c", F.explode(F.sequence(first, last)))
    inside = (F.col("_at") > F.col("_start") - window_us) & (F.col("_at") <= F.col("_end"))
    part = rows.withColumn("_c", floor_bucket(F.col("_at"), chunk_us)).join(spread, ["_target", "_c"]).where(inside)
    by_source = part.groupBy("_target", "_start", "_end", "peak_sources", "_source").agg(F.count("*").alias("_n"))
    return by_source.groupBy("_target", "_start", "_end", "peak_sources").agg(
        F.sum("_n").alias("failure_count"), F.count("*").alias("source_count")
    ).select(
        "_target.*", F.timestamp_micros("_start").alias("started_at"), F.timestamp_micros("_end").alias("ended_at"), "failure_count", "source_count", "peak_sources"
    )
