"""JSON messages of the event topic: decode into events, encode from events.

A missing key and a JSON null both read as null. A message that is not exactly
one JSON object, or whose event time is missing or unreadable,
cannot be placed in any window and goes to the rejects instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.functions.columns import is_json_object, outcome_from_success
from authwatch.functions.timecols import iso_utc, seconds_to_micros
from authwatch.schemas import EVENT, EVENT_FIELDS

TOPIC = "ids-events"
MESSAGE_ID_COLUMNS = ("msg_seq", "kafka_partition", "kafka_offset")

# The wire object as one struct: fields are read by name, unknown keys are
# ignored, and a field of the wrong type reads as null on its own. The time
# is read as text, since it may be a number or ISO-8601 text.
WIRE_EVENT = T.StructType(
    [T.StructField("timestamp", T.StringType()) if f.name == "timestamp" else f for f in EVENT.fields]
)

# A JSON number that is epoch seconds (optionally signed, with a fraction or
# an exponent).
EPOCH_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


# Text times carry date, time and offset; less would depend on the reader's day.
ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)$"


def wire_time(message: Column, text: Column) -> Column:
    """The `timestamp` field: a JSON number is epoch seconds, text is ISO-8601
    with an offset or Z. Anything else, such as a number in quotes, is null.

    text: the field as the message's text parser reads it. A number reaches us
    through a double, whose spacing near today's epoch is about 0.24
    microseconds, so rounding to the nearest microsecond recovers a time
    written with up to six decimals exactly.
    """
    number = F.from_json(message, "timestamp double")["timestamp"]
    as_number = F.timestamp_micros(seconds_to_micros(number))
    return F.when(text.rlike(EPOCH_NUMBER), as_number).when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def _wire(messages: DataFrame, value_col: str) -> DataFrame:
    """Adds `_w`, the message as a wire struct, and `_t`, its event time:
    null unless the message is one complete JSON object with a readable time.

    The object test reads the whole text, so a message cut off after its time
    or followed by anything else is a reject. A field of the wrong type only
    reads as null.
    """
    text = F.col(value_col).cast("string")
    time = F.when(is_json_object(text), wire_time(text, F.col("_w.timestamp")))
    return messages.withColumn("_w", F.from_json(text, WIRE_EVENT)).withColumn("_t", time)


def _event_columns() -> list[Column]:
    w = F.col("_w")
    cols = []
    for f in EVENT.fields:
        if f.name == "timestamp":
            cols.append(F.col("_t").alias("timestamp"))
        elif f.name == "outcome":
            cols.append(F.coalesce(w["outcome"], outcome_from_success(w["metadata"]["success"])).alias("outcome"))
        else:
            cols.append(w[f.name].alias(f.name))
    return cols


EVENT_OUTPUT = [f.name for f in EVENT.fields]


def flag_messages(
    messages: DataFrame, *, value_col: str = "value", keep: tuple[str, ...] = MESSAGE_ID_COLUMNS
) -> DataFrame:
    """Every message once: `keep`, the decoded event fields, the raw value
    and `_ok`, true when the message is a JSON object with a usable time.
    One parse per message."""
    keep = tuple(c for c in keep if c in messages.columns)
    return _wire(messages, value_col).select(
        *keep, *_event_columns(), F.col(value_col), F.col("_t").isNotNull().alias("_ok")
    )


def split_messages(
    messages: DataFrame, *, value_col: str = "value", keep: tuple[str, ...] = MESSAGE_ID_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) from a table or stream of topic messages.

    events: `keep` columns, then the normalized event fields and `outcome`
        (the message's own, else derived from `metadata.success`).
    rejects: the input rows, unchanged, that cannot become events.
    Each message lands in exactly one of the two.
    """
    keep = tuple(c for c in keep if c in messages.columns)
    flagged = _wire(messages, value_col)
    events = flagged.where(F.col("_t").isNotNull()).select(*keep, *_event_columns())
    rejects = flagged.where(F.col("_t").isNull()).drop("_w", "_t")
    return events, rejects


def decode_messages(messages: DataFrame, **kwargs) -> DataFrame:
    return split_messages(messages, **kwargs)[0]


def message_rejects(messages: DataFrame, **kwargs) -> DataFrame:
    return split_messages(messages, **kwargs)[1]


def auth_fields(events: DataFrame, keep: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """The four fields detection rules read, with no filtering."""
    keep = tuple(c for c in keep if c in events.columns)
    return events.select(*keep, "source_type", "source_ip", "outcome", "timestamp")


def encode_events(events: DataFrame, *, keep: tuple[str, ...] = ("result_id",), topic: str = TOPIC) -> DataFrame:
    """Topic messages from normalized events: one JSON object per event.

    Every one of the thirteen fields is written, nulls as JSON null; the time
    is ISO-8601 UTC text with microseconds. Messages are unkeyed.
    """
    keep = tuple(c for c in keep if c in events.columns)
    fields = [iso_utc(F.col("timestamp")).alias("timestamp") if f == "timestamp" else F.col(f) for f in EVENT_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select(
        *keep,
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        value.alias("value"),
    )
