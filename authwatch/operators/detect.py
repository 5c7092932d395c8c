"""Rule sets applied under detection scopes, as one Spark plan.

`detect(events, rules, scope)` returns the alerts of every rule, each rule
keeping its own counts, with the scope's label as `strategy`. All rules and
scopes share one scan and one count for each distinct window. A scope with
buckets needs no count of its own: within a bucket, the trailing window holds
either the same failures or all since the bucket began, whichever are fewer.
So each failure's place in its bucket is enough. Labels are added after the
threshold filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.functions.timecols import MICROS, event_micros, micros_to_seconds
from authwatch.operators.custom import StatefulRule, run_rule_set
from authwatch.operators.filters import FAILURE, SUCCESS, failed_ssh_events, ssh_logins
from authwatch.operators.rules import FailureCountRule
from authwatch.operators.scopes import SERIAL, Scope
from authwatch.operators.trailing import DEFAULT_SPLIT_SECONDS, bucket_places, trailing_counts
from authwatch.session import FROM_SESSION, TIME_SPLIT_CONF, split_setting

ALERT_COLUMNS = ["strategy", "rule", "source_ip", "count", "window_seconds", "timestamp"]


def _alert_time(events: DataFrame, time_col: str) -> Column:
    dtype = events.schema[time_col].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(time_col).cast("double")
    return micros_to_seconds(F.col("_us"))


def _split_us(events: DataFrame, split_seconds) -> int | None:
    """Chunk length for hot keys, in microseconds (see `trailing_counts`)."""
    seconds = split_setting(events.sparkSession, TIME_SPLIT_CONF, split_seconds, DEFAULT_SPLIT_SECONDS)
    return None if seconds is None else seconds * MICROS


def _lookup(values: list, index: Column, dtype: str) -> Column:
    """values[index] from a literal array; index is 0-based."""
    if len(values) == 1:
        return F.lit(values[0]).cast(dtype)
    arr = F.array(*[F.lit(v).cast(dtype) for v in values])
    return F.element_at(arr, index + 1)


def detect_scopes(
    events: DataFrame,
    rules: Sequence[FailureCountRule | StatefulRule],
    scopes: Sequence[Scope],
    *,
    seq_col: str = "event_seq",
    time_col: str = "timestamp",
    split_seconds=FROM_SESSION,
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Alerts of every rule under every scope, labelled by scope.

    rules: rules that count failures, and rules with code of their own, mixed as
        needed; the latter run together in one pass (see `run_rule_set`).
    events: auth events with source_type, source_ip, outcome, a time column
        (float epoch seconds or TIMESTAMP) and a tie-break column `seq_col`.
    keep: extra input columns to carry onto each alert (e.g. the sequence).
    by: extra columns that keep separate state, such as a tenant or corpus;
        they are carried onto the alerts as well.

    The `keys` of a scope work like `by` for that scope. Scopes with other keys
    are planned apart, and their alerts have nulls in columns they don't use.
    """
    key_sets = list(dict.fromkeys(s.keys for s in scopes))
    if len(key_sets) > 1:
        options = dict(seq_col=seq_col, time_col=time_col, split_seconds=split_seconds, keep=keep, by=by)
        parts = [detect_scopes(events, rules, [s for s in scopes if s.keys == keys], **options) for keys in key_sets]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    by = list(dict.fromkeys([*by, *(key_sets[0] if key_sets else ())]))
    keep = list(dict.fromkeys([*by, *keep]))
    spark = events.sparkSession
    out_cols = list(keep) + ALERT_COLUMNS
    written = [r for r in rules if isinstance(r, StatefulRule)]
    if written and scopes:
        own = run_rule_set(events, written, scopes, seq_col=seq_col, time_col=time_col, keep=keep, by=by, split_seconds=split_seconds)
        counting = [r for r in rules if r not in written]
        if not counting:
            return own.select(*out_cols)
        options = dict(seq_col=seq_col, time_col=time_col, split_seconds=split_seconds, keep=keep, by=by)
        return detect_scopes(events, counting, scopes, **options).unionByName(own.select(*out_cols))
    if not rules or not scopes:
        schema = T.StructType(
            [events.schema[c] for c in keep]
            + [
                T.StructField("strategy", T.StringType()),
                T.StructField("rule", T.StringType()),
                T.StructField("source_ip", T.StringType()),
                T.StructField("count", T.LongType()),
                T.StructField("window_seconds", T.LongType()),
                T.StructField("timestamp", T.DoubleType()),
            ]
        )
        return spark.createDataFrame([], schema)

    # Distinct bucket settings, in first-seen order, each with its labels.
    settings: list[int | None] = []
    labels: list[list[str]] = []
    for s in scopes:
        if s.bucket_seconds not in settings:
            settings.append(s.bucket_seconds)
            labels.append([])
        labels[settings.index(s.bucket_seconds)].append(s.label)

    # Rules that share a window share one count; they differ only in the
    # threshold applied afterwards.
    windows = list(dict.fromkeys(r.window_seconds for r in rules))
    fan = [[r for r in rules if r.window_seconds == w] for w in windows]
    on_success = any(r.alerts_on == SUCCESS for r in rules)
    windows_us = [w * MICROS for w in windows]
    split_us = _split_us(events, split_seconds)

    carried = list(dict.fromkeys([seq_col, "source_ip", time_col, *keep]))
    logins = ssh_logins(events, time_col) if on_success else failed_ssh_events(events, time_col)
    failed = [(F.col("outcome") == FAILURE).alias("_failed")] if on_success else []
    logins = logins.select(*carried, event_micros(events, time_col).alias("_us"), *failed)
    buckets = [b * MICROS for b in settings if b is not None]
    if buckets:
        logins = bucket_places(
            logins,
            keys=["source_ip", *by],
            time_us="_us",
            tiebreak=seq_col,
            buckets_us=buckets,
            split_us=split_us,
            counted_if="_failed" if on_success else None,
        )
    logins = logins.withColumn("_wi", F.lit(0) if len(windows) == 1 else F.explode(F.array(*map(F.lit, range(len(windows))))))
    wi = F.col("_wi")
    if on_success:
        # A success matters only where a rule alerts on it.
        asked = [i for i, f in enumerate(fan) if any(r.alerts_on == SUCCESS for r in f)]
        logins = logins.where(F.col("_failed") | wi.isin(asked))

    counted = trailing_counts(
        logins,
        key="source_ip",
        time_us="_us",
        window_us=_lookup(windows_us, wi, "long"),
        tiebreak=seq_col,
        split_us=split_us,
        groups=("_wi", *by),
        max_window_us=max(windows_us),
        counted_if="_failed" if on_success else None,
    )
    enough = F.col("count") >= _lookup([min(r.threshold for r in f) for f in fan], wi, "long")
    alerts = counted.where(enough)
    if buckets:
        # Of the window and the bucket, the one that began later holds the rows to count.
        places = iter(range(len(buckets)))
        counts = [F.col("count") if b is None else F.least("count", F.col("_places")[next(places)]) for b in settings]
        scoped = F.array(*[F.struct(c.alias("count"), F.lit(i).alias("setting")) for i, c in enumerate(counts)])
        alerts = alerts.withColumn("_scoped", F.explode(scoped)).withColumn("count", F.col("_scoped.count")).where(enough)
    if not on_success and all(len(f) == 1 for f in fan):
        alerts = alerts.withColumn("_rule", _lookup([f[0].name for f in fan], wi, "string"))
    else:
        per_window = F.array(
            *[
                F.array(
                    *[
                        F.struct(
                            F.lit(r.name).alias("name"),
                            F.lit(r.threshold).cast("long").alias("threshold"),
                            F.lit(r.alerts_on == FAILURE).alias("failed"),
                        )
                        for r in f
                    ]
                )
                for f in fan
            ]
        )
        alerting = F.col("_r.failed") == F.col("_failed") if on_success else F.lit(True)
        alerts = (
            alerts.withColumn("_r", F.explode(F.element_at(per_window, wi + 1)))
            .where((F.col("count") >= F.col("_r.threshold")) & alerting)
            .withColumn("_rule", F.col("_r.name"))
        )
    setting = F.col("_scoped.setting") if buckets else F.lit(0)
    if all(len(lab) == 1 for lab in labels):
        strategy = _lookup([lab[0] for lab in labels], setting, "string")
    else:
        strategy = F.explode(F.element_at(F.array(*[F.array(*map(F.lit, lab)) for lab in labels]), setting + 1))
    return alerts.select(
        *keep,
        strategy.alias("strategy"),
        F.col("_rule").alias("rule"),
        "source_ip",
        "count",
        _lookup(windows, wi, "long").alias("window_seconds"),
        _alert_time(events, time_col).alias("timestamp"),
    ).select(*out_cols)


def detect(
    events: DataFrame,
    rules: Sequence[FailureCountRule | StatefulRule] | FailureCountRule | StatefulRule,
    scope: Scope = SERIAL,
    **kwargs,
) -> DataFrame:
    """Alerts of a rule set under one scope; see `detect_scopes`."""
    if isinstance(rules, (FailureCountRule, StatefulRule)):
        rules = [rules]
    return detect_scopes(events, rules, [scope], **kwargs)


def failure_counts(
    events: DataFrame,
    window_seconds: int,
    *,
    bucket_seconds: int | None = None,
    seq_col: str = "event_seq",
    time_col: str = "timestamp",
    split_seconds=FROM_SESSION,
    count_col: str = "count",
) -> DataFrame:
    """Every failed SSH login with its trailing-window count of failures."""
    failures = failed_ssh_events(events, time_col).select(
        seq_col, "source_ip", time_col, event_micros(events, time_col).alias("_us")
    )
    counted = trailing_counts(
        failures,
        key="source_ip",
        time_us="_us",
        window_us=window_seconds * MICROS,
        tiebreak=seq_col,
        bucket_us=None if bucket_seconds is None else bucket_seconds * MICROS,
        split_us=_split_us(events, split_seconds),
        count_col=count_col,
    )
    return counted.drop("_us")
