"""What banning detected attackers would have stopped."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions.timecols import MICROS, event_micros
from authwatch.operators.filters import FAILURE, ssh_logins
from authwatch.operators.sessions import with_sessions


def ban_replay(
    events: DataFrame,
    *,
    threshold: int = 5,
    window_seconds: int = 60,
    ban_seconds: int = 600,
    seq_col: str = "event_seq",
    time_col: str = "timestamp",
) -> DataFrame:
    """One row per ban: source_ip, banned_at, blocked_failures, blocked_successes.

    An address is banned for `ban_seconds` by the failure that is at least its
    `threshold`-th in the trailing window. Logins during a ban are blocked and
    count toward no other ban. A null address is one address.

    Whether a login is blocked depends on all before it, but a quiet time as
    long as ban and window ends that. So each address is cut there, and its
    stretches are replayed apart.
    """
    window_us, ban_us = window_seconds * MICROS, ban_seconds * MICROS
    logins = ssh_logins(events, time_col).select(
        "source_ip", seq_col, F.col(time_col).alias("_time"), event_micros(events, time_col).alias("_us"), (F.col("outcome") == FAILURE).alias("_failed")
    )
    stretches = with_sessions(logins, ["source_ip"], "_us", max(window_us, ban_us) - 1)
    keys = ["_unnamed", "source_ip", "_session"]
    in_order = (
        stretches.withColumns({"_unnamed": F.col("source_ip").isNull(), "source_ip": F.coalesce("source_ip", F.lit(""))})
        .repartition(*keys)
        .sortWithinPartitions(*keys, "_us", seq_col)
    )

    def replay(batches):
        current, until, recent, ban = None, None, deque(), None
        columns = ["source_ip", "banned_at", "blocked_failures", "blocked_successes"]
        for pdf in batches:
            done = []
            groups = zip(*[pdf[k].tolist() for k in keys])
            for group, time, us, failed in zip(groups, pdf["_time"].tolist(), pdf["_us"].tolist(), pdf["_failed"].tolist()):
                if group != current:
                    if ban:
                        done.append(ban)
                    current, until, recent, ban = group, None, deque(), None
                if until is not None and us < until:
                    ban[2 if failed else 3] += 1
                    continue
                if not failed:
                    continue
                recent.append(us)
                while recent[0] <= us - window_us:
                    recent.popleft()
                if len(recent) >= threshold:
                    if ban:
                        done.append(ban)
                    ban, until = [None if group[0] else group[1], time, 0, 0], us + ban_us
            yield pd.DataFrame(done, columns=columns)
        if ban:
            yield pd.DataFrame([ban], columns=columns)

    time_type = logins.schema["_time"].dataType.simpleString()
    return in_order.mapInPandas(replay, f"source_ip string, banned_at {time_type}, blocked_failures long, blocked_successes long")
