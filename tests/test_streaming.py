"""Continuous detection over a folder of message files, one file per
micro-batch, including stops and restarts from the checkpoint."""

import datetime as dt
import json
import os
import tempfile
import time

from authwatch import BruteForceRule
from authwatch.plans.streams import run_detection
from authwatch.schemas import MESSAGE
from authwatch.streaming.detection import StreamPaths
from authwatch.streaming.ingest import raw_results_stream, start_ingest
from authwatch.streaming.detection import run_until_drained

RULE = BruteForceRule(5, 60)


class Topic:
    """A topic folder that receives one Parquet file per batch."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folder = os.path.join(root, "topic")
        self.seq = 0

    def send(self, events):
        rows = []
        for ev in events:
            if isinstance(ev, str):
                value = ev
            else:
                t, ip, outcome = ev
                value = json.dumps({"timestamp": t, "source_type": "ssh", "source_ip": ip, "outcome": outcome})
            rows.append((self.seq, "ids-events", 0, self.seq, dt.datetime(2026, 3, 2), value))
            self.seq += 1
        self.spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(self.folder)
        time.sleep(0.05)


def _paths(root):
    return StreamPaths(os.path.join(root, "alerts"), os.path.join(root, "rejects"), os.path.join(root, "ckpt"))


def _fail(times, ip="a"):
    return [(t, ip, "failure") for t in times]


def _alerts(df):
    return sorted((r["timestamp"], r["count"]) for r in df.collect())


def test_state_survives_restarts_between_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, paths = Topic(spark, root), _paths(root)
    topic.send(_fail([0, 1, 2]))
    assert _alerts(run_detection(spark, topic.folder, [RULE], paths, max_files_per_trigger=1)) == []
    topic.send(_fail([3, 4]))
    assert _alerts(run_detection(spark, topic.folder, [RULE], paths, max_files_per_trigger=1)) == [(4.0, 5)]
    topic.send(_fail([5, 6]))
    got = run_detection(spark, topic.folder, [RULE], paths, max_files_per_trigger=1)
    assert _alerts(got) == [(4.0, 5), (5.0, 6), (6.0, 7)]
    assert sorted(r.msg_seq for r in got.collect()) == [4, 5, 6]


def test_late_row_counts_newer_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, paths = Topic(spark, root), _paths(root)
    topic.send(_fail([100, 101, 102, 103]))
    topic.send(_fail([0]))
    assert _alerts(run_detection(spark, topic.folder, [RULE], paths, max_files_per_trigger=1)) == [(0.0, 5)]


def test_batch_boundaries_do_not_change_results(spark):
    times = [0, 1, 2, 3, 4, 5, 30, 31, 32, 33, 34, 90, 91, 92, 93, 94, 95]
    results = []
    for split in ([len(times)], [3, 5, 9], [1] * len(times)):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        topic, paths = Topic(spark, root), _paths(root)
        i = 0
        for n in split:
            topic.send(_fail(times[i : i + n]))
            i += n
        results.append(_alerts(run_detection(spark, topic.folder, [RULE], paths, max_files_per_trigger=1)))
    assert results[0] == results[1] == results[2] and results[0]


def test_rules_keep_their_own_state_and_rejects_are_kept(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, paths = Topic(spark, root), _paths(root)
    topic.send(_fail([0, 1, 2]) + ["{bad"])
    topic.send(_fail([3, 4]) + _fail([4.5], ip=None) + ['{"timestamp": null}'])
    rules = [BruteForceRule(4, 60, name="four"), BruteForceRule(5, 60), BruteForceRule(5, 60)]
    got = run_detection(spark, topic.folder, rules, paths, max_files_per_trigger=1).collect()
    assert sorted((r.rule, r.timestamp, r["count"]) for r in got) == [
        ("four", 3.0, 4), ("four", 4.0, 5), ("ssh_brute_force", 4.0, 5), ("ssh_brute_force", 4.0, 5),
    ]
    rejects = spark.read.parquet(paths.rejects).collect()
    assert sorted(r.value for r in rejects) == ['{"timestamp": null}', "{bad"]


def test_ingest_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(root, "results")
    schema = "result_id long, captured_at timestamp, feed string, returncode int"
    topic = os.path.join(root, "topic")
    ckpt = os.path.join(root, "ckpt")
    for batch in ([0, 1, 2], [3, 4]):
        rows = [(i, dt.datetime(2026, 3, 2, 0, 0, i), "brute_force", 5) for i in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        run_until_drained([start_ingest(raw_results_stream(spark, source, max_files_per_trigger=1), topic, ckpt)])
    out = spark.read.parquet(topic).collect()
    assert sorted(r.result_id for r in out) == [0, 1, 2, 3, 4]
    assert len({json.loads(r.value)["event_id"] for r in out}) == 5
    assert all(json.loads(r.value)["source_ip"] == "127.0.0.1" for r in out)


BASE = 1_772_409_600.0


def _event_time(spark, batches):
    """Times are seconds after BASE; results are reported the same way."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, paths = Topic(spark, root), _paths(root)
    for b in batches:
        topic.send([(BASE + t, ip, oc) for t, ip, oc in b])
    got = run_detection(spark, topic.folder, [RULE], paths, max_files_per_trigger=1, lateness_seconds=10)
    return sorted((r["source_ip"], r["timestamp"] - BASE, r["count"]) for r in got.collect())


SENTINEL = [(1000.0, "z", "failure")]


def test_event_time_disorder_within_lateness(spark):
    assert _event_time(spark, [_fail([0, 1, 4]), _fail([2, 3]), SENTINEL]) == [("a", 4.0, 5)]


def test_event_time_too_late_rows_are_dropped(spark):
    assert _event_time(spark, [_fail([0, 1, 2, 3]), SENTINEL, SENTINEL, _fail([4])]) == []
    assert _event_time(spark, [_fail([0, 1, 2, 3]), SENTINEL, _fail([4])]) == []


def test_event_time_success_advances_the_watermark(spark):
    assert _event_time(spark, [_fail([0, 1, 4]), _fail([2, 3]), [(1000.0, "a", "success")]]) == [("a", 4.0, 5)]
