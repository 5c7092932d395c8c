"""Event-time expressions.

Inside the engine time is integer microseconds since the epoch, so window
arithmetic is exact and independent of the session time zone. Sinks convert
back to float epoch seconds or ISO-8601 text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS = 1_000_000


def seconds_to_micros(seconds: Column) -> Column:
    """Float epoch seconds to integer microseconds, rounded to the nearest."""
    return F.round(seconds * F.lit(float(MICROS))).cast("long")


def event_micros(events: DataFrame, time_col: str = "timestamp") -> Column:
    """Event time in microseconds, from float epoch seconds or a TIMESTAMP."""
    if isinstance(events.schema[time_col].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(time_col).cast("timestamp"))
    return seconds_to_micros(F.col(time_col).cast("double"))


def micros_to_seconds(us: Column) -> Column:
    """Integer microseconds to float epoch seconds."""
    return (us / F.lit(float(MICROS))).cast("double")


def timestamp_to_seconds(ts: Column) -> Column:
    """A TIMESTAMP as float epoch seconds."""
    return micros_to_seconds(F.unix_micros(ts))


def floor_div(value: Column, divisor) -> Column:
    """Floor division of longs that also floors below zero.

    Spark's `div` truncates toward zero (-1 div 30 is 0; the floor is -1).
    `value - pmod(value, d)` is an exact multiple of `d`, so dividing it with
    `div` is exact and stays in long arithmetic.
    """
    d = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, d), d)


def floor_bucket(value: Column, divisor) -> Column:
    """Integer index of the epoch-aligned bucket that holds `value`."""
    return floor_div(value, divisor).cast("long")


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text in UTC with microseconds and a '+00:00' offset."""
    # The JSON writer takes its own time zone. A detour through the session's
    # local time would be an hour off where clocks change.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.get_json_object(F.to_json(F.struct(ts.alias("t")), options), "$.t")
