"""Decoding and encoding topic messages."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from authwatch.functions.timecols import iso_utc
from authwatch.operators.normalize import ssh_events
from authwatch.sources.messages import encode_events, flag_messages, split_messages

MSG = "msg_seq long, value string"


def _split(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), MSG)
    return split_messages(df)


def test_time_forms_agree_to_the_microsecond(spark):
    events, rejects = _split(
        spark,
        ['{"timestamp": 1755321000.05}', '{"timestamp": "2025-08-16T05:10:00.050000+00:00"}',
         '{"timestamp": "2025-08-16T05:10:00Z"}', '{"timestamp": "2025-08-16T05:10:00+00:00"}',
         '{"timestamp": 1773173436.593849}'],
    )
    got = {r.msg_seq: r.us for r in events.select("msg_seq", F.unix_micros("timestamp").alias("us")).collect()}
    assert got == {0: 1755321000050000, 1: 1755321000050000, 2: 1755321000000000, 3: 1755321000000000,
                   4: 1773173436593849}
    assert rejects.count() == 0


@pytest.mark.parametrize(
    "value",
    ["{bad", "", "[1, 2]", '"text"', "42", '{"timestamp": null}', '{"source_ip": "a"}',
     '{"timestamp": "yesterday"}', '{"timestamp": "2026-03-02T00:09:13.79', None],
)
def test_rejects(spark, value):
    events, rejects = _split(spark, [value])
    assert events.count() == 0
    assert [r.value for r in rejects.collect()] == [value]


def test_fields_outcome_and_missing_keys(spark):
    values = [
        '{"timestamp": 1, "source_ip": "büro", "metadata": {"success": true}, "unknown": [1]}',
        '{"timestamp": 2, "metadata": {"success": false}, "outcome": "failure", "exit_code": null}',
        '{"timestamp": 3, "metadata": null, "raw_stdout": "a\\r\\nb"}',
        '{"timestamp": 4, "outcome": null, "metadata": {"success": true}}',
    ]
    events, _ = _split(spark, values)
    got = {r.msg_seq: r for r in events.collect()}
    assert (got[0].source_ip, got[0].outcome, got[0].raw_stdout) == ("büro", "success", None)
    assert (got[1].outcome, got[1].exit_code) == ("failure", None)
    assert (got[2].metadata, got[2].outcome, got[2].raw_stdout) == (None, None, "a\r\nb")
    assert got[3].outcome == "success"


def test_encode_then_decode_round_trip(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/raw_results.parquet")
    events = ssh_events(raw)
    messages = encode_events(events)
    assert messages.select("topic").distinct().collect()[0].topic == "ids-events"
    assert messages.where(F.col("msg_key").isNotNull()).count() == 0
    back, rejects = split_messages(messages.withColumnRenamed("result_id", "msg_seq"), keep=("msg_seq",))
    assert rejects.count() == 0
    original = events.withColumnRenamed("result_id", "msg_seq")
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_encoding_keeps_null_keys(spark):
    df = spark.createDataFrame([(1,)], "result_id long")
    events = ssh_events(df)
    value = encode_events(events).collect()[0].value
    assert '"raw_stdout":""' in value and '"exit_code":null' in value
    assert value.count('"timestamp":"') == 1 and "+00:00" in value


def test_every_message_lands_once(spark, data_root):
    messages = spark.read.parquet(f"{data_root}/odd/event_messages.parquet")
    events, rejects = split_messages(messages)
    assert events.count() + rejects.count() == messages.count()
    assert events.select("msg_seq").intersect(rejects.select("msg_seq")).count() == 0


def test_truncated_after_a_readable_time_is_a_reject_on_both_paths(spark):
    # Made-up message, cut off inside its nested object on purpose: the time
    # is readable, but the message is not one complete JSON object.
    value = '{"timestamp": 1773839553.075832, "source_ip": "10.0.0.9", "metadata": {"command": "x", "attack_type": '
    df = spark.createDataFrame([(0, value), (1, '{"timestamp": 1773839553.5}')], MSG)
    events, rejects = split_messages(df)
    assert [r.msg_seq for r in events.collect()] == [1]
    assert [r.msg_seq for r in rejects.collect()] == [0]
    flagged = {r.msg_seq: r._ok for r in flag_messages(df).collect()}
    assert flagged == {0: False, 1: True}


def test_a_field_of_the_wrong_type_reads_as_null_on_its_own(spark):
    # Made-up messages, each with one field of the wrong type.
    values = ['{"timestamp": 1773839553.5, "dest_port": "2222", "source_ip": "10.0.0.9"}',
              '{"timestamp": 1773839553.5, "exit_code": true, "source_ip": "10.0.0.9"}']
    events, rejects = _split(spark, values)
    got = sorted((r.msg_seq, r.dest_port, r.exit_code, r.source_ip) for r in events.collect())
    assert got == [(0, None, None, "10.0.0.9"), (1, None, None, "10.0.0.9")]
    assert rejects.count() == 0


def test_only_whole_objects_with_a_full_time_are_events(spark):
    # Made-up messages; only the first four are valid.
    values = [
        '{"timestamp": 1772000000.25}',
        '{"timestamp": "2026-03-08T02:30:00.5+00:00"}',
        '{"timestamp": "2026-03-08T02:30:00Z", "source_ip": 5}',
        '{"timestamp": "2026-03-08T02:30:00-05:00"}',
        '{"timestamp": 1772000000} trailing',
        '{"timestamp": 1772000000}{"timestamp": 1772000000}',
        "{'timestamp': 1772000000}",
        '{"timestamp": "1772000000"}',
        '{"timestamp": "2024"}',
        '{"timestamp": "12:30"}',
        '{"timestamp": "2026-03-08T02:30:00"}',
    ]
    messages = spark.createDataFrame(list(enumerate(values)), "msg_seq long, value string")
    events, rejects = split_messages(messages)
    assert sorted(r.msg_seq for r in events.collect()) == [0, 1, 2, 3]
    assert sorted(r.msg_seq for r in rejects.collect()) == list(range(4, len(values)))


def test_times_are_written_in_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The hour that New York's clocks skip, and the one they repeat.
        times = [1772937000, 1793511000, 1793514600]
        df = spark.createDataFrame([(t,) for t in times], "t long").select(iso_utc(F.timestamp_seconds("t")).alias("t"))
        got = [r.t for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = [datetime.fromtimestamp(t, timezone.utc).isoformat(timespec="microseconds") for t in times]
    assert got == expected
