"""User-written stateful rules.

A rule sees each event of one key in order and may emit one alert, of any
shape it declares, per event. Spark partitions the events by key and sorts
them; each task streams through its keys, so only one key's rule state is in
memory at a time.

Skew. A rule that declares a horizon H (its decision for an event at time t
depends only on the key's events with time in [t - H, t]) is run per (key,
time chunk) instead, with chunks of at least H. Each chunk first replays, as
warm-up rows whose alerts are discarded, the events of the last H before it
starts, so every decision sees the same events as in one pass over the key.
A hot key then spreads over one task per chunk. A rule without a horizon
keeps one task per key.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.functions.timecols import MICROS, event_micros, floor_bucket
from authwatch.operators.scopes import Scope
from authwatch.operators.trailing import DEFAULT_SPLIT_SECONDS
from authwatch.session import FROM_SESSION, TIME_SPLIT_CONF, split_setting


class StatefulRule:
    """Base class: subclass, set `name` and `alert_schema`, implement
    `evaluate`. A fresh instance serves each key, so state needs no sharing.
    """

    name: str = "custom_rule"
    alert_schema: T.StructType = T.StructType([])
    # Seconds of look-back a decision needs (events in [t - H, t]); None
    # means the whole history of the key.
    horizon_seconds: float | None = None

    def evaluate(self, event: dict) -> dict | None:
        raise NotImplementedError

    def fresh(self) -> "StatefulRule":
        return type(self)(**self.params())

    def params(self) -> dict:
        return {}


def _laid_out(
    events: DataFrame, horizon: float | None, group_cols: list[str], order: Sequence[str], time_col: str, split_seconds
) -> DataFrame:
    """Events by group and in order, with their time chunk `_c` and `_warm`.

    group_cols: the key columns and `_c`. With a horizon, events of the last
    `horizon` seconds before a chunk also come first in that chunk, as `_warm`.
    """
    split = split_setting(events.sparkSession, TIME_SPLIT_CONF, split_seconds, DEFAULT_SPLIT_SECONDS)
    if horizon is None or split is None:
        placed = events.withColumns({"_c": F.lit(0).cast("long"), "_warm": F.lit(False)})
    else:
        if not order or order[0] != time_col:
            raise ValueError(f"a rule with a horizon needs events ordered by {time_col!r} first, got {list(order)}")
        h_us = int(math.ceil(float(horizon) * MICROS))
        c_us = max(int(split) * MICROS, h_us, 1)
        us = event_micros(events, time_col)
        chunk = floor_bucket(us, c_us)
        own = F.struct(chunk.alias("c"), F.lit(False).alias("w"))
        ahead = F.struct((chunk + 1).alias("c"), F.lit(True).alias("w"))
        copies = F.when(us >= (chunk + 1) * F.lit(c_us) - F.lit(h_us), F.array(own, ahead)).otherwise(F.array(own))
        placed = events.withColumn("_cw", F.explode(copies)).withColumns({"_c": F.col("_cw.c"), "_warm": F.col("_cw.w")}).drop("_cw")
    return placed.repartition(*group_cols).sortWithinPartitions(*group_cols, *order)


def run_rule(
    events: DataFrame,
    rule: StatefulRule,
    *,
    key: str = "source_ip",
    order: Sequence[str] = ("timestamp", "event_seq"),
    time_col: str = "timestamp",
    split_seconds=FROM_SESSION,
) -> DataFrame:
    """Apply `rule` to every key's events in `order`; one row per alert.

    `order` must sort by `time_col` first when the rule has a horizon.
    split_seconds: chunk length for rules with a horizon (at least the
        horizon is used); by default the session setting
        `authwatch.split.seconds`, else one hour. None keeps one task per key.
    """
    schema = rule.alert_schema
    names = [f.name for f in schema.fields]
    columns = events.columns
    group_cols = ["_kn", "_kv", "_c"]
    keyed = events.withColumns({"_kn": F.col(key).isNull(), "_kv": F.coalesce(F.col(key), F.lit(""))})
    laid_out = _laid_out(keyed, rule.horizon_seconds, group_cols, order, time_col, split_seconds)

    def run(batches):
        current = None
        instance = None
        for pdf in batches:
            out = []
            group = list(zip(*[pdf[c].tolist() for c in group_cols]))
            warm = pdf["_warm"].tolist()
            records = pdf[columns].to_dict("records")
            for g, w, event in zip(group, warm, records):
                if g != current:
                    current, instance = g, rule.fresh()
                alert = instance.evaluate(event)
                if alert and not w:
                    out.append({n: alert.get(n) for n in names})
            yield pd.DataFrame(out, columns=names)

    return laid_out.mapInPandas(run, schema)


def run_rule_set(
    events: DataFrame,
    rules: Sequence[StatefulRule],
    scopes: Sequence[Scope],
    *,
    seq_col: str = "event_seq",
    time_col: str = "timestamp",
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
    split_seconds=FROM_SESSION,
) -> DataFrame:
    """Alerts of all rules under all scopes, from one pass over the events.

    Each address's events go by time and `seq_col`; events without a time are
    left out. A scope with buckets gets fresh rules in every bucket. Returns
    `keep`, strategy, rule, source_ip, count, window_seconds and timestamp: an
    alert's own values, else the rule's name and the event's address and time.
    keep and by: as for `detect_scopes`.

    An address is one task unless every rule has a horizon; only its rules'
    state is in memory.
    """
    settings: dict[int | None, list[str]] = {}
    for scope in scopes:
        settings.setdefault(scope.bucket_seconds, []).append(scope.label)
    horizons = [r.horizon_seconds for r in rules]
    horizon = None if None in horizons else max(horizons)
    columns = events.columns
    key_cols = list(dict.fromkeys(["source_ip", *by]))
    timed = events.where(F.col(time_col).isNotNull()).withColumns({"_key": F.struct(*key_cols), "_us": event_micros(events, time_col)})
    group_cols = ["_key", "_c"]
    laid_out = _laid_out(timed, horizon, group_cols, ["_us", seq_col], "_us", split_seconds)
    # A number for each group that follows another, since structs are slow to compare in pandas.
    laid_out = laid_out.withColumn("_group", F.xxhash64(F.to_json("_key"), "_c")).drop("_key", "_c")
    fields = [events.schema[c] for c in keep] + [
        T.StructField("strategy", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("window_seconds", T.LongType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
    names = [f.name for f in fields]

    def run(batches):
        current, live = None, {}
        for pdf in batches:
            out = []
            groups, warm, times = pdf["_group"].tolist(), pdf["_warm"].tolist(), pdf["_us"].tolist()
            for group, w, us, event in zip(groups, warm, times, pdf[columns].to_dict("records")):
                if group != current:
                    current, live = group, {}
                for bucket_seconds, labels in settings.items():
                    bucket = None if bucket_seconds is None else us // (bucket_seconds * MICROS)
                    if bucket_seconds not in live or live[bucket_seconds][0] != bucket:
                        live[bucket_seconds] = bucket, [rule.fresh() for rule in rules]
                    for rule in live[bucket_seconds][1]:
                        alert = rule.evaluate(event)
                        if alert and not w:
                            found = {"rule": rule.name, "source_ip": event["source_ip"], "timestamp": us / MICROS, **alert}
                            kept = [event[c] for c in keep]
                            out += [(*kept, label, *[found.get(n) for n in names[len(keep) + 1 :]]) for label in labels]
            result = pd.DataFrame(out, columns=names)
            yield result.astype({"count": "Int64", "window_seconds": "Int64"})

    return laid_out.mapInPandas(run, T.StructType(fields))


@dataclass
class FailureStreak(StatefulRule):
    """`length` failed SSH logins of an address in a row, without a success
    between them; the next streak starts after the alert."""

    length: int = 10
    name: str = "failure_streak"
    _streak: int = field(default=0, repr=False)

    alert_schema = T.StructType(
        [
            T.StructField("rule", T.StringType()),
            T.StructField("source_ip", T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("timestamp", T.DoubleType()),
        ]
    )

    def params(self) -> dict:
        return {"length": self.length, "name": self.name}

    def evaluate(self, event: dict) -> dict | None:
        if event.get("source_type") != "ssh" or event.get("outcome") not in ("failure", "success"):
            return None
        self._streak = self._streak + 1 if event["outcome"] == "failure" else 0
        if self._streak < self.length:
            return None
        self._streak = 0
        return {"rule": self.name, "source_ip": event["source_ip"], "count": self.length, "timestamp": event["timestamp"]}


@dataclass
class SuccessAfterFailures(StatefulRule):
    """A successful SSH login from an address that failed at least
    `threshold` times in the trailing `window_seconds`: a guessed password.
    """

    threshold: int = 3
    window_seconds: float = 300.0
    name: str = "ssh_success_after_failures"
    _failures: list = field(default_factory=list, repr=False)

    alert_schema = T.StructType(
        [
            T.StructField("rule", T.StringType()),
            T.StructField("source_ip", T.StringType()),
            T.StructField("failures_before", T.LongType()),
            T.StructField("window_seconds", T.DoubleType()),
            T.StructField("timestamp", T.DoubleType()),
        ]
    )

    def params(self) -> dict:
        return {"threshold": self.threshold, "window_seconds": self.window_seconds, "name": self.name}

    @property
    def horizon_seconds(self) -> float:
        # Failures older than the window are dropped before any decision.
        return float(self.window_seconds)

    def evaluate(self, event: dict) -> dict | None:
        t = event.get("timestamp")
        if event.get("source_type") != "ssh" or t is None or pd.isna(t):
            return None
        while self._failures and self._failures[0] <= t - self.window_seconds:
            heapq.heappop(self._failures)
        outcome = event.get("outcome")
        if outcome == "failure":
            heapq.heappush(self._failures, t)
            return None
        if outcome == "success" and len(self._failures) >= self.threshold:
            return {
                "rule": self.name,
                "source_ip": event.get("source_ip"),
                "failures_before": len(self._failures),
                "window_seconds": float(self.window_seconds),
                "timestamp": float(t),
            }
        return None
