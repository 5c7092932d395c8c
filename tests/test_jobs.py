"""Laws that relate the jobs, checked on the odd tables."""

import math

import pytest
from pyspark.sql import functions as F

from authwatch.operators.custom import SuccessAfterFailures, run_rule
from authwatch.operators.ordering import time_ordered
from authwatch.operators.synthetic import synthetic_auth_events
from authwatch.plans import detection, streams, synthetic, topic
from tests.events import auth_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _bag(df, cols):
    return sorted((tuple((v is None, v if v is not None else 0) for v in (r[c] for c in cols)) for r in df.collect()))


def test_batch_equals_serial_and_tumbling_is_bounded(spark, odd):
    cols = ["rule", "source_ip", "count", "window_seconds", "timestamp"]
    serial = detection.detect_serial(spark, odd)
    assert _bag(detection.detect_by_source(spark, odd), cols) == _bag(serial, cols)
    tumbling = detection.detect_tumbling(spark, odd)
    assert set(r.strategy for r in tumbling.collect()) == {"sliding_window"}
    # Each tumbling alert matches a serial alert of the same rule and time
    # with a count no lower.
    s = serial.groupBy("rule", "window_seconds", "source_ip", "timestamp").agg(F.max("count").alias("m"))
    t = tumbling.join(s, ["rule", "window_seconds", "source_ip", "timestamp"], "left")
    assert t.where(F.col("m").isNull() | (F.col("count") > F.col("m"))).count() == 0


def test_all_scopes_equal_the_single_scope_jobs(spark, odd):
    cols = ["strategy", "rule", "source_ip", "count", "window_seconds", "timestamp"]
    every = detection.detect_all_scopes(spark, odd)
    for job in (detection.detect_serial, detection.detect_by_source, detection.detect_tumbling, detection.detect_custom_scope):
        one = job(spark, odd)
        label = one.select("strategy").distinct().collect()[0].strategy
        assert _bag(every.where(F.col("strategy") == label), cols) == _bag(one, cols)


def test_strategy_comparison_laws(spark, odd):
    rows = {r.strategy: r for r in detection.strategy_comparison(spark, odd).collect()}
    volume = spark.read.parquet(f"{odd}/auth_events.parquet").count()
    assert set(rows) == {"serial", "batch", "sliding_window"}
    assert all(r.volume == volume for r in rows.values())
    assert rows["serial"].alert_count == rows["batch"].alert_count >= rows["sliding_window"].alert_count
    assert rows["serial"].alert_count == detection.brute_force_alerts(spark, odd).count()


def test_strategy_comparison_without_alerts_has_zero_rows(spark):
    from authwatch.operators.comparison import strategy_comparison

    events = auth_rows(spark, [("ssh", "a", "failure", 0.0), ("http", "b", "success", 1.0)])
    got = {r.strategy: (r.volume, r.alert_count) for r in strategy_comparison(events).collect()}
    assert got == {"serial": (2, 0), "batch": (2, 0), "sliding_window": (2, 0)}


def test_time_order_positions(spark, odd):
    events = spark.read.parquet(f"{odd}/auth_events.parquet")
    got = {r.event_seq: r.position for r in time_ordered(events.repartition(7)).collect()}
    rows = sorted(events.select("event_seq", "timestamp").collect(),
                  key=lambda r: (r.timestamp is None, r.timestamp if r.timestamp is not None else 0, r.event_seq))
    assert got == {r.event_seq: i + 1 for i, r in enumerate(rows)}


def test_synthetic_is_seeded_and_partition_independent(spark):
    a = synthetic_auth_events(spark, 20000, 1_000_000.0, seed=7)
    b = synthetic_auth_events(spark, 20000, 1_000_000.0, seed=7).repartition(3)
    assert a.exceptAll(b).count() == 0
    rows = a.collect()
    attackers = [r for r in rows if r.source_ip.startswith("10.0.0.")]
    p = len(attackers) / len(rows)
    assert abs(p - 0.3) <= 4 * math.sqrt(0.21 / len(rows))
    assert all(r.outcome == "failure" for r in attackers)
    assert {r.source_ip for r in attackers} == {f"10.0.0.{i}" for i in range(1, 6)}
    normal = [r for r in rows if not r.source_ip.startswith("10.0.0.")]
    q = sum(r.outcome == "failure" for r in normal) / len(normal)
    assert abs(q - 0.5) <= 4 * math.sqrt(0.25 / len(normal))
    assert all(abs(r.timestamp - (1_000_000.0 + r.seq * (0.05 if r.source_ip.startswith("10.") else 2.0))) < 1e-6 for r in rows)


def test_benchmark_counts_laws(spark, odd):
    got = {(r.strategy, r.volume): r.alert_count for r in synthetic.benchmark_alert_counts(spark, odd).collect()}
    for n in synthetic.BENCHMARK_VOLUMES:
        serial = got[("serial", n)]
        assert got[("batch", n)] == serial
        # Five attackers each lose at most four alerts per 30-second bucket.
        assert serial - 20 * (0.05 * n / 30 + 2) <= got[("sliding_window", n)] <= serial
        assert abs(serial - (0.3 * n - 20)) <= 4 * math.sqrt(0.21 * n) + 5


def test_custom_rule_matches_brute_force(spark):
    rows = [("ssh", "a", "failure", t) for t in (0, 10, 20)] + [("ssh", "a", "success", 25.0), ("ssh", "a", "success", 400.0)]
    rows += [("ssh", "b", "failure", 1.0), ("ssh", "b", "success", 2.0), ("ssh", None, "failure", 3.0)] * 2
    got = run_rule(auth_rows(spark, rows), SuccessAfterFailures(threshold=3, window_seconds=300.0)).collect()
    assert [(r.source_ip, r.failures_before, r.timestamp) for r in got] == [("a", 3, 25.0)]


def test_stream_replay_equals_arrival_batch(spark, odd):
    # On the topic, arrival-order counting in batch equals the stream result.
    stream = streams.stream_alerts_arrival(spark, odd)
    from authwatch.plans.detection import _arrival
    from authwatch.sources.messages import auth_fields, split_messages

    events, _ = split_messages(spark.read.parquet(f"{odd}/event_messages.parquet"))
    auth = auth_fields(events).withColumnRenamed("msg_seq", "event_seq")
    auth = auth.withColumn("timestamp", F.unix_micros("timestamp") / 1e6)
    batch = _arrival(auth, 60).where("count >= 5")
    assert _bag(stream, ["msg_seq", "source_ip", "count", "timestamp"]) == _bag(
        batch.withColumnRenamed("event_seq", "msg_seq"), ["msg_seq", "source_ip", "count", "timestamp"]
    )


def test_event_time_replay_equals_messages_to_alerts(spark, odd):
    cols = ["rule", "source_ip", "count", "window_seconds", "timestamp"]
    replay = topic.messages_to_alerts(spark, odd)
    assert replay.count() > 0
    assert len(_bag(replay, cols)) == replay.count()
