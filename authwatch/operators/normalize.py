"""Normalization of captured command results into the common event schema.

A captured result has optional `stdout`, `stderr` and `returncode` plus
context columns (`source_ip`, `source_host`, `dest_ip`, `dest_port`,
`command`, `attack_type`). Normalization is one projection; a source preset
only fills missing context before it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions.columns import column_or, outcome_from_success, stable_uuid, succeeded
from authwatch.schemas import EVENT

# Context the SSH collector presets: source type, command label, attacking
# host, and the lab's SSH server and port.
SSH_PRESET = {
    "source_type": "ssh",
    "command": "SSH authentication attempt",
    "source_ip": "127.0.0.1",
    "source_host": "attacker",
    "dest_ip": "ssh-server",
    "dest_port": 2222,
}

CONTEXT_TYPES = {
    "source_type": "string",
    "source_ip": "string",
    "source_host": "string",
    "dest_ip": "string",
    "dest_port": "int",
    "command": "string",
    "attack_type": "string",
}


def with_preset(results: DataFrame, preset: Mapping[str, object], attack_type: Column | str | None = None) -> DataFrame:
    """Fill null or absent context with preset values; given values win.

    attack_type: the feed label used when a row has no attack type, a
        literal or a column (for example the `feed` a row came from).
    """
    filled = {}
    defaults = dict(preset)
    if attack_type is not None:
        defaults["attack_type"] = attack_type
    for name, value in defaults.items():
        dtype = CONTEXT_TYPES[name]
        default = value if isinstance(value, Column) else F.lit(value)
        current = column_or(results, name, None, dtype)
        filled[name] = F.coalesce(current, default.cast(dtype))
    return results.withColumns(filled)


def normalize_results(
    results: DataFrame,
    *,
    source_type: str | None = None,
    time_col: str | None = "captured_at",
    id_cols: tuple[str, ...] = ("result_id",),
    keep: tuple[str, ...] = ("result_id",),
    simulated: bool = True,
) -> DataFrame:
    """One normalized event per captured result.

    source_type: used when the input has no `source_type` column.
    time_col: the capture time; without one, the query's current time.
    id_cols: columns that identify a result; `event_id` is derived from them
        so it is stable across retries. Without them a random UUID is drawn.
    keep: input columns carried in front of the event fields.
    """
    if "source_type" in results.columns:
        stype = F.col("source_type").cast("string")
    else:
        stype = F.lit(source_type).cast("string")
    if id_cols and all(c in results.columns for c in id_cols):
        event_id = stable_uuid(*[F.col(c) for c in id_cols])
    else:
        event_id = F.expr("uuid()")
    if time_col and time_col in results.columns:
        ts = F.col(time_col).cast("timestamp")
    else:
        ts = F.current_timestamp()
    success = succeeded(column_or(results, "returncode", None, "int"))
    fields = {
        "event_id": event_id,
        "timestamp": ts,
        "event_type": F.upper(stype),
        "source_type": stype,
        "source_ip": column_or(results, "source_ip", None, "string"),
        "source_host": column_or(results, "source_host", None, "string"),
        "dest_ip": column_or(results, "dest_ip", None, "string"),
        "dest_port": column_or(results, "dest_port", None, "int"),
        "severity": F.lit("low"),
        "raw_stdout": column_or(results, "stdout", "", "string"),
        "raw_stderr": column_or(results, "stderr", "", "string"),
        "exit_code": column_or(results, "returncode", None, "int"),
        "metadata": F.struct(
            column_or(results, "command", None, "string").alias("command"),
            column_or(results, "attack_type", None, "string").alias("attack_type"),
            success.alias("success"),
            F.lit(simulated).alias("simulated"),
        ),
        "outcome": outcome_from_success(success),
    }
    return results.select(*[F.col(c) for c in keep if c in results.columns],
                          *[fields[f.name].cast(f.dataType).alias(f.name) for f in EVENT.fields])


def ssh_events(results: DataFrame, *, feed_col: str | None = "feed", **kwargs) -> DataFrame:
    """Normalize SSH results with the SSH preset filling missing context.

    The attack type defaults to the feed each row came from.
    """
    label = F.col(feed_col) if feed_col and feed_col in results.columns else None
    return normalize_results(with_preset(results, SSH_PRESET, attack_type=label), **kwargs)


def merge_feeds(feeds: Mapping[str, DataFrame], feed_col: str = "feed") -> DataFrame:
    """Union labelled feeds of captured results, keeping repeats.

    Each feed's rows are tagged with its label in `feed_col`, which the SSH
    preset then uses as the default attack type.
    """
    tagged = [df.withColumn(feed_col, F.lit(label)) for label, df in feeds.items()]
    merged = tagged[0]
    for df in tagged[1:]:
        merged = merged.unionByName(df, allowMissingColumns=True)
    return merged
