"""Normalization of captured results, the SSH preset and feed merging."""

from pyspark.sql import functions as F

from authwatch.operators.normalize import merge_feeds, normalize_results, ssh_events
from authwatch.schemas import EVENT

RAW = "result_id long, captured_at timestamp, stdout string, stderr string, returncode int, source_ip string"


def _one(spark, rows, schema=RAW, **kw):
    return normalize_results(spark.createDataFrame(rows, schema), source_type="ssh", **kw).orderBy("result_id").collect()


def test_exit_code_and_output_cases(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 3, 31, 24)
    rows = [(1, t, "ok", "", 0, "a"), (2, t, "", "denied", 5, "a"), (3, t, None, None, None, None), (4, t, "x", "y", 255, "b")]
    got = _one(spark, rows)
    assert [(r.raw_stdout, r.exit_code, r.metadata.success, r.outcome) for r in got] == [
        ("ok", 0, True, "success"),
        ("", 5, False, "failure"),
        (None, None, False, "failure"),
        ("x", 255, False, "failure"),
    ]
    assert all(r.severity == "low" and r.event_type == "SSH" and r.metadata.simulated for r in got)
    assert len({r.event_id for r in got}) == 4


def test_absent_output_columns_read_as_empty_text(spark):
    got = normalize_results(spark.createDataFrame([(1,)], "result_id long"), source_type="ssh").collect()[0]
    assert (got.raw_stdout, got.raw_stderr, got.exit_code, got.metadata.success) == ("", "", None, False)


def test_schema_is_the_event_schema(spark):
    df = normalize_results(spark.createDataFrame([(1,)], "result_id long"), source_type="http")
    assert [f.name for f in df.schema.fields] == ["result_id"] + [f.name for f in EVENT.fields]
    assert df.collect()[0].event_type == "HTTP"


def test_event_ids_are_stable_across_runs(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "result_id long")
    a = {r.result_id: r.event_id for r in normalize_results(df, source_type="ssh").collect()}
    b = {r.result_id: r.event_id for r in normalize_results(df.repartition(3), source_type="ssh").collect()}
    assert a == b and len(set(a.values())) == 50


def test_ssh_preset_fills_only_missing_context(spark):
    schema = "result_id long, feed string, source_type string, source_ip string, dest_port int, attack_type string"
    df = spark.createDataFrame([(1, "brute_force", None, None, None, None), (2, "random_password", "SSH", "10.1.1.1", 22, "x")], schema)
    got = ssh_events(df).orderBy("result_id").collect()
    first, second = got
    assert (first.source_type, first.event_type, first.source_ip, first.source_host, first.dest_ip, first.dest_port) == (
        "ssh", "SSH", "127.0.0.1", "attacker", "ssh-server", 2222,
    )
    assert (first.metadata.command, first.metadata.attack_type) == ("SSH authentication attempt", "brute_force")
    assert (second.source_type, second.event_type, second.source_ip, second.dest_port, second.metadata.attack_type) == (
        "SSH", "SSH", "10.1.1.1", 22, "x",
    )


def test_merge_feeds_keeps_repeats_and_labels(spark):
    a = spark.createDataFrame([(1, 5), (1, 5)], "result_id long, returncode int")
    b = spark.createDataFrame([(2, 0)], "result_id long, returncode int")
    merged = ssh_events(merge_feeds({"brute_force": a, "random_password": b}))
    got = sorted((r.result_id, r.metadata.attack_type) for r in merged.collect())
    assert got == [(1, "brute_force"), (1, "brute_force"), (2, "random_password")]


def test_whole_table_keeps_every_row(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/raw_results.parquet")
    events = ssh_events(raw)
    assert events.count() == raw.count()
    assert events.where(F.col("source_type").isNull() | F.col("source_ip").isNull()).count() == 0
