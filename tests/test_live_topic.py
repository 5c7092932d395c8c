"""The live alert log in broker order, and the event archive."""

import tempfile

from pyspark.sql import functions as F

from authwatch.plans.streams import live_alert_log
from authwatch.plans.topic import event_archive, messages_to_auth_events, search_documents
from authwatch.sources.tables import read_table


def test_live_alerts_follow_broker_order(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = read_table(spark, data_dir, "event_messages")
    # As read from a broker: without a sequence of their own.
    messages.withColumn("msg_seq", F.lit(None).cast("long")).write.parquet(f"{folder}/topic")
    log = live_alert_log(spark, data_dir, folder, f"{folder}/topic").toPandas()

    live, expected = {}, []
    decoded = messages_to_auth_events(spark, data_dir).join(messages, "msg_seq")
    rows = decoded.where("source_type = 'ssh' AND outcome = 'failure'").withColumn("us", F.unix_micros(decoded["timestamp"]))
    for r in rows.orderBy("kafka_ts", "kafka_partition", "kafka_offset").select("source_ip", "us").collect():
        times = live[r.source_ip] = [t for t in [*live.get(r.source_ip, []), r.us] if t > r.us - 60_000_000]
        if len(times) >= 5:
            expected.append((r.source_ip or "", len(times), r.us / 1e6))
    assert expected
    found = zip(log["source_ip"].fillna(""), log["count"], log["timestamp"])
    assert sorted(found) == sorted(expected)
    assert log["logged_at"].notna().all() and set(log["strategy"]) == {"serial"}


def test_archiving_again_adds_nothing(spark, data_root):
    data_dir = f"{data_root}/odd"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = event_archive(spark, data_dir, folder, archive=f"{folder}/archive")
    first = once.count()
    ids = once.where("event_id IS NOT NULL").select("event_id")
    assert first and ids.distinct().count() == ids.count()
    assert event_archive(spark, data_dir, folder, archive=f"{folder}/archive").count() == first
    assert once.where("event_date != to_date(timestamp)").isEmpty()


def _from_broker(spark, data_dir: str, folder: str) -> str:
    """The topic without a sequence of its own, as a broker delivers it."""
    messages = read_table(spark, data_dir, "event_messages")
    messages.withColumn("msg_seq", F.lit(None).cast("long")).write.parquet(f"{folder}/unnumbered")
    return f"{folder}/unnumbered"


def test_archiving_a_broker_topic_again_adds_nothing(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = _from_broker(spark, f"{data_root}/odd", folder)
    first, again = (event_archive(spark, "", folder, topic, f"{folder}/archive").count() for _ in range(2))
    assert first == again > 0


def test_forwarding_again_adds_no_documents(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = _from_broker(spark, f"{data_root}/odd", folder)
    first = search_documents(spark, "", folder, topic, f"{folder}/store").toPandas()
    again = search_documents(spark, "", folder, topic, f"{folder}/store").toPandas()
    assert len(first) == len(again) == first["doc_id"].nunique() > 0
    assert (first["index_name"] == "ids-events-" + first["timestamp"].dt.strftime("%Y.%m.%d")).all()
