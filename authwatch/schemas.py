"""Schemas of the records that flow through authwatch."""

from pyspark.sql import types as T

METADATA = T.StructType(
    [
        T.StructField("command", T.StringType()),
        T.StructField("attack_type", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("simulated", T.BooleanType()),
    ]
)

# The thirteen fields of a normalized event, in wire order.
EVENT_FIELDS = [
    "event_id",
    "timestamp",
    "event_type",
    "source_type",
    "source_ip",
    "source_host",
    "dest_ip",
    "dest_port",
    "severity",
    "raw_stdout",
    "raw_stderr",
    "exit_code",
    "metadata",
]

# Normalized event as a DataFrame; `outcome` is derived from the success flag
# when a producer does not set it.
EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("source_host", T.StringType()),
        T.StructField("dest_ip", T.StringType()),
        T.StructField("dest_port", T.IntegerType()),
        T.StructField("severity", T.StringType()),
        T.StructField("raw_stdout", T.StringType()),
        T.StructField("raw_stderr", T.StringType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("metadata", METADATA),
        T.StructField("outcome", T.StringType()),
    ]
)

# The four fields that detection rules read.
AUTH_EVENT = T.StructType(
    [
        T.StructField("source_type", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

ALERT = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("window_seconds", T.LongType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

# One line of the alert log: the stamp fields, then the alert.
LOGGED_ALERT = T.StructType(
    [
        T.StructField("logged_at", T.DoubleType()),
        T.StructField("strategy", T.StringType()),
    ]
    + ALERT.fields
)

LOGGED_ALERT_FIELDS = [f.name for f in LOGGED_ALERT.fields]

RULE_SPEC = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule", T.StringType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("window_seconds", T.LongType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

SCOPE_PRESET = T.StructType(
    [
        T.StructField("scope_id", T.LongType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("by_source", T.BooleanType()),
        T.StructField("bucket_seconds", T.LongType()),
    ]
)

# A message as it sits on the topic (Kafka's columns plus our sequence).
MESSAGE = T.StructType(
    [
        T.StructField("msg_seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

RAW_RESULT = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("stdout", T.StringType()),
        T.StructField("stderr", T.StringType()),
        T.StructField("returncode", T.IntegerType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("source_host", T.StringType()),
        T.StructField("dest_ip", T.StringType()),
        T.StructField("dest_port", T.IntegerType()),
        T.StructField("command", T.StringType()),
        T.StructField("attack_type", T.StringType()),
    ]
)

AUTH_EVENTS_TABLE = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ALERT_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
