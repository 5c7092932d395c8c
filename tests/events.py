"""Small auth-event tables built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authwatch.schemas import AUTH_EVENTS_TABLE


def auth_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: (source_type, source_ip, outcome, timestamp) in arrival order."""
    data = [(i, st, ip, oc, None if t is None else float(t), None) for i, (st, ip, oc, t) in enumerate(rows)]
    return spark.createDataFrame(data, AUTH_EVENTS_TABLE.simpleString().replace("received_at:timestamp", "received_at:timestamp"))


def failures(spark: SparkSession, times, ip: str | None = "10.0.0.1") -> DataFrame:
    return auth_rows(spark, [("ssh", ip, "failure", t) for t in times])


def brute_force_counts(rows, window: float, bucket: float | None = None):
    """Reference counts by definition: for each failure (in list order, ties
    by position), failures of its address (and bucket) in (t - W, t]."""
    import math

    fails = [(i, ip, t) for i, (st, ip, oc, t) in enumerate(rows) if st == "ssh" and oc == "failure" and t is not None]
    us = {i: round(t * 1_000_000) for i, _, t in fails}
    w = round(window * 1_000_000)
    out = {}
    for i, ip, t in fails:
        n = 0
        for j, ip2, t2 in fails:
            if ip2 != ip:
                continue
            if bucket is not None and math.floor(us[j] / (bucket * 1e6)) != math.floor(us[i] / (bucket * 1e6)):
                continue
            if us[i] - w < us[j] and (us[j] < us[i] or (us[j] == us[i] and j <= i)):
                n += 1
        out[i] = n
    return out
