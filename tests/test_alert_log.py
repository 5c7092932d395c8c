"""The alert log: appends, read-back and line parsing."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import functions as F

from authwatch import BruteForceRule, detect
from authwatch.sources.alert_log import (
    alerts_for_source,
    alerts_per_source,
    append_alerts,
    parse_log_lines,
    read_alert_log,
    read_log_lines,
)
from tests.events import failures


def test_two_appends_read_back_in_full(spark, scratch):
    log = os.path.join(scratch, "log-two-appends")
    alerts = detect(failures(spark, [0, 1, 2, 3, 4, 5, 6]), BruteForceRule(5, 60)).drop("strategy")
    first = append_alerts(alerts, log, "serial", logged_at=100.0)
    second = append_alerts(alerts, log, "batch", logged_at=200.0)
    assert first.count() == 3 and second.count() == 3
    back = read_alert_log(spark, log)
    assert back.count() == 6
    assert sorted(r.strategy for r in back.collect()) == ["batch"] * 3 + ["serial"] * 3
    assert {r.logged_at for r in back.collect()} == {100.0, 200.0}
    assert alerts_for_source(back, "10.0.0.1").count() == 6
    assert [(r.source_ip, r.alert_count) for r in alerts_per_source(back).collect()] == [("10.0.0.1", 6)]


def test_no_alerts_writes_no_file(spark, scratch):
    log = os.path.join(scratch, "log-empty")
    alerts = detect(failures(spark, [0, 1]), BruteForceRule(5, 60))
    assert append_alerts(alerts, log, "serial").count() == 0
    files = [f for _, _, names in os.walk(log) for f in names if not f.startswith((".", "_"))]
    assert files == []
    assert read_alert_log(spark, log).count() == 0


def test_appends_at_the_same_time_keep_all_rows(spark, scratch):
    log = os.path.join(scratch, "log-together")

    def append(job: int) -> tuple[int, int]:
        rows = spark.range(20_000).select(F.lit(float(job)).alias("logged_at"), F.lit(f"job{job}").alias("strategy"))
        got = append_alerts(rows.repartition(8), log)
        return got.count(), got.where(F.col("strategy") == f"job{job}").count()

    with ThreadPoolExecutor(4) as jobs:
        assert list(jobs.map(append, range(8))) == [(20_000, 20_000)] * 8
    assert read_alert_log(spark, log).count() == 160_000


def test_null_fields_are_written(spark, scratch):
    log = os.path.join(scratch, "log-nulls")
    alerts = detect(failures(spark, [0, 1, 2, 3, 4], ip=None), BruteForceRule(5, 60))
    append_alerts(alerts, log, "serial", logged_at=1.0)
    lines = [r.line for r in read_log_lines(spark, log).collect()]
    assert len(lines) == 1 and '"source_ip":null' in lines[0]


def test_alert_field_wins_over_stamp(spark, scratch):
    log = os.path.join(scratch, "log-own-strategy")
    alerts = detect(failures(spark, [0, 1, 2, 3, 4]), BruteForceRule(5, 60)).withColumn("strategy", F.lit("mine"))
    got = append_alerts(alerts, log, "serial").collect()
    assert [r.strategy for r in got] == ["mine"]


def test_line_parsing(spark):
    lines = [
        '{"logged_at": 1.5, "strategy": "serial", "rule": "r", "source_ip": "a", "count": 5, "window_seconds": 60, "timestamp": 2.5}',
        '{"logged_at": 1.5, "strategy": "serial", "rule": "r", "source_ip": "a", "count": 5, "window_seconds": 60, "timestamp": 2.5}',
        '{"source_ip": null}',
        "{}",
        "",
        '{"logged_at": 17724708',
        "[1]",
        '{"source_ip": "a"}{"source_ip": "b"}',
        '{"source_ip": "a"} and more',
        "{'source_ip': 'a'}",
        '{"source_ip": "a"}]}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    good, bad = parse_log_lines(df)
    assert sorted(r.line_id for r in good.collect()) == [0, 1, 2, 3]
    assert sorted(r.line_id for r in bad.collect()) == [4, 5, 6, 7, 8, 9, 10]
    first = good.where("line_id = 0").collect()[0]
    assert (first["count"], first.window_seconds, first.timestamp) == (5, 60, 2.5)


def test_log_stays_small_with_many_alerts_for_each_login(spark, scratch):
    log_dir = f"{scratch}/many-alerts"
    alerts = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "'daily' AS strategy", "'ssh_brute_force' AS rule", "'203.0.113.9' AS source_ip", "id AS count",
        "60L AS window_seconds", "CAST(id AS DOUBLE) AS timestamp",
    )
    appended = append_alerts(alerts, log_dir)
    assert appended.count() == read_alert_log(spark, log_dir).count() == 20_000
    text = read_log_lines(spark, log_dir).selectExpr("sum(length(line))").first()[0]
    files = [p for p in Path(log_dir).rglob("*") if p.is_file()]
    assert sum(p.stat().st_size for p in files) * 8 < text
