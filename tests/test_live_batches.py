"""Live detection must not depend on how a topic is cut into micro-batches."""

import datetime as dt
import json
import os
import random
import tempfile
import time

import pytest

from authwatch import BruteForceRule
from authwatch.plans.streams import run_detection
from authwatch.schemas import MESSAGE
from authwatch.session import ARRIVAL_SPLIT_CONF
from authwatch.sources.topic import KAFKA_ORDER
from authwatch.streaming.batches import BatchLog
from authwatch.streaming.detection import LiveDetection, StreamPaths, read_stream_alerts

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
RULES = [BruteForceRule(4, 20), BruteForceRule(6, 60, name="slow")]
LATENESS = 10


def delivered(count: int = 400) -> list[tuple]:
    """(partition, offset, broker second, event second, address, outcome), made up, in broker order."""
    rng = random.Random(8)
    offsets, rows = [0, 0, 0], []
    for i in range(count):
        part = rng.choice((0, 0, 1, 2))
        event = i - rng.choice((0, 0, 0, 2, 5, 15, 40)) + rng.random()
        rows.append((part, offsets[part], float(i), round(event, 3), rng.choice(("hot", "hot", "hot", "b", None)), rng.choice(("failure", "failure", "success"))))
        offsets[part] += 1
    return rows


def files(spark, rows: list[tuple], batches: int) -> str:
    """The topic as one file a micro-batch, each with the next messages of every partition."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topic"
    by_part = {p: [r for r in rows if r[0] == p] for p in {r[0] for r in rows}}
    for n in range(batches):
        taken = [r for part in by_part.values() for r in part[n * len(part) // batches : (n + 1) * len(part) // batches]]
        messages = []
        for part, offset, broker, event, ip, outcome in taken:
            value = {"timestamp": START.timestamp() + event, "source_type": "ssh", "source_ip": ip, "outcome": outcome}
            messages.append((None, "ids-events", part, offset, START + dt.timedelta(seconds=broker), json.dumps(value)))
        spark.createDataFrame(messages, MESSAGE).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return folder


def paths() -> StreamPaths:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return StreamPaths(*(os.path.join(root, x) for x in ("alerts", "rejects", "checkpoint")))


def found(alerts) -> list[tuple]:
    return sorted((r["rule"], r["source_ip"] or "", round(r["timestamp"] - START.timestamp(), 3), r["count"]) for r in alerts.collect())


def on_arrival(rows: list[tuple]) -> list[tuple]:
    alerts = []
    for rule in RULES:
        live: dict = {}
        for *_, event, ip, outcome in rows:
            if outcome == "failure":
                live[ip] = [t for t in [*live.get(ip, []), event] if t > event - rule.window_seconds]
                if len(live[ip]) >= rule.threshold:
                    alerts.append((rule.name, ip or "", event, len(live[ip])))
    return sorted(alerts)


def by_event_time(rows: list[tuple]) -> list[tuple]:
    newest, kept = float("-inf"), []
    for *_, event, ip, outcome in rows:
        if event > newest - LATENESS and outcome == "failure":
            kept.append((event, ip))
        newest = max(newest, event)
    alerts = []
    for rule in RULES:
        for event, ip in kept:
            count = sum(1 for t, x in kept if x == ip and event - rule.window_seconds < t <= event)
            if count >= rule.threshold and event <= newest - LATENESS:
                alerts.append((rule.name, ip or "", event, count))
    return sorted(alerts)


@pytest.mark.parametrize("batches", [1, 4, 8])
@pytest.mark.parametrize(("lateness", "expected"), [(None, on_arrival), (LATENESS, by_event_time)])
def test_batches_agree_with_counting_one_by_one(spark, batches, lateness, expected):
    rows = delivered()
    # A hot address is counted in many chunks of the sequence.
    spark.conf.set(ARRIVAL_SPLIT_CONF, "30")
    try:
        topic = files(spark, rows, batches)
        alerts = run_detection(spark, topic, RULES, paths(), max_files_per_trigger=1, order=KAFKA_ORDER, lateness_seconds=lateness)
        assert found(alerts) == expected(rows)
    finally:
        spark.conf.unset(ARRIVAL_SPLIT_CONF)


def test_a_batch_that_fails_and_runs_again_counts_once(spark, monkeypatch):
    messages = spark.read.schema(MESSAGE).parquet(files(spark, delivered(60), 1))
    numbered = messages.withColumn("msg_seq", messages["kafka_offset"] * 3 + messages["kafka_partition"])
    job = LiveDetection(RULES, paths())
    with monkeypatch.context() as broken:
        broken.setattr(BatchLog, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.process(numbered, 0)
    assert read_stream_alerts(spark, job.paths).isEmpty()
    job.process(numbered, 0)
    once = found(read_stream_alerts(spark, job.paths))
    job.process(numbered, 0)
    assert once and found(read_stream_alerts(spark, job.paths)) == once


def test_a_clock_far_ahead_makes_nobody_late(spark):
    rows = [(0, i, float(i), 4e7 if i == 2 else float(i), "a", "failure") for i in range(40)]
    alerts = run_detection(spark, files(spark, rows, 2), RULES[:1], paths(), max_files_per_trigger=1, order=KAFKA_ORDER, lateness_seconds=LATENESS)
    assert [t for _, _, t, _ in found(alerts)] == [float(t) for t in range(4, 30)]
