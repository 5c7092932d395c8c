"""Trailing counts in arrival order, as a live consumer sees them.

Per key, rows are taken in sequence order with a list of times: add the
row's time, then drop every time at or before `t - W`, permanently. The count
is the list length. On time-ordered input this equals the event-time count;
on late input a late row counts newer rows that arrived before it and misses
rows already dropped.

Skew. The count depends on the key's whole arrival history, but only through
the rows still live, so a hot key can be cut into chunks of the sequence
(`seq div split_seq`) and counted chunk by chunk in parallel:

* Within a chunk the live list depends only on the chunk's own rows, so a
  local count runs per (key, chunk).
* A row that is still live at the end of its chunk (no later row of the chunk
  reaches `t + W`) is the only thing that crosses a boundary. It dies in the
  first later chunk whose largest time reaches `t + W`, or never.
* Most leftovers die in the very next chunk: an equi-join on (key, chunk + 1)
  with the per-chunk maxima settles those in parallel.
* A per-key pass over the per-chunk maxima and the few leftovers that outlive
  their next chunk works out, for every chunk, how many earlier rows live
  through it (a constant added to each count) and which ones die inside it
  (preloaded into the chunk's live list). Its input is one row per chunk plus
  those leftovers, not the key's rows.

Leftovers are about W / (event time a chunk spans) of the rows, so a chunk
should span several windows of event time.

The carry comes back as plain rows (one "live through the chunk" count per
chunk and one row per entry that dies inside it), sorted ahead of the
chunk's own rows in the counting pass. Finding the leftovers costs one extra
shuffle of (key, sequence, time); counting shuffles the rows once. Every
part is exact.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import IntegralType

from authwatch.functions.timecols import floor_bucket
from authwatch.session import ARRIVAL_SPLIT_CONF, FROM_SESSION, split_setting

# Default chunk of the arrival sequence for splitting hot keys: about four
# million arrivals, so a key holding a third of all rows gets a task per
# 1.4 million of its rows.
DEFAULT_SPLIT_SEQ = 1 << 22


def _group_keys(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return list(zip(*[pdf[c].tolist() for c in cols]))


# Row kinds of the counting pass, in their sort order within a chunk.
_LIVE_THROUGH, _DIES_INSIDE, _DATA = 0, 1, 2


def _arrival_counter(columns, part_cols, window_col, time_col, count_col, fixed_window, carried):
    """Count a partition sorted by (key, chunk[, kind], seq).

    With carries, each chunk may start with `_LIVE_THROUGH` rows (`_n`
    earlier entries that outlive the chunk) and `_DIES_INSIDE` rows (an
    earlier entry's time, preloaded into the live list).
    """

    def run(batches):
        current = None
        live: list[int] = []
        base = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            times = pdf[time_col].tolist()
            windows = [fixed_window] * n if fixed_window is not None else pdf[window_col].tolist()
            keys = _group_keys(pdf, part_cols)
            kinds = pdf["_kind"].tolist() if carried else [_DATA] * n
            extra = pdf["_n"].tolist() if carried else None
            counts = [0] * n
            for i in range(n):
                if keys[i] != current:
                    current = keys[i]
                    live, base = [], 0
                kind = kinds[i]
                if kind == _LIVE_THROUGH:
                    base += extra[i]
                    continue
                t = times[i]
                heapq.heappush(live, t)
                if kind == _DIES_INSIDE:
                    continue
                edge = t - windows[i]
                while live and live[0] <= edge:
                    heapq.heappop(live)
                counts[i] = len(live) + base
            out = pdf[columns].copy()
            out[count_col] = pd.Series(counts, dtype="int64", index=out.index)
            if carried:
                out = out[pdf["_kind"].to_numpy() == _DATA]
            yield out

    return run


def _carry_pass(state_cols):
    """Per key, chunks in order: the rows live on entry to each chunk.

    Input rows are a chunk summary (kind 0, `_x` = the chunk's largest time)
    followed by the chunk's leftovers (kind 1, `_x` = t + W, `_t` = t). An
    entry dies in the first chunk whose largest time reaches its `t + W`.
    Output: per chunk, one `_LIVE_THROUGH` row counting the entries that
    outlive it, and one `_DIES_INSIDE` row per entry that dies inside it.
    """

    def run(batches):
        current = None
        live: list[tuple[int, int]] = []
        for pdf in batches:
            if len(pdf) == 0:
                continue
            keys = _group_keys(pdf, state_cols)
            kinds = pdf["_kind"].tolist()
            xs = pdf["_x"].tolist()
            ts = pdf["_t"].tolist()
            rows, out_kind, out_n, out_t = [], [], [], []
            for i in range(len(pdf)):
                if keys[i] != current:
                    current = keys[i]
                    live = []
                if kinds[i] == 0:
                    while live and live[0][0] <= xs[i]:
                        rows.append(i)
                        out_kind.append(_DIES_INSIDE)
                        out_n.append(0)
                        out_t.append(heapq.heappop(live)[1])
                    if live:
                        rows.append(i)
                        out_kind.append(_LIVE_THROUGH)
                        out_n.append(len(live))
                        out_t.append(0)
                else:
                    heapq.heappush(live, (xs[i], ts[i]))
            out = pdf.iloc[rows][[*state_cols, "_c"]].reset_index(drop=True)
            out["_kind"] = pd.Series(out_kind, dtype="int32")
            out["_n"] = pd.Series(out_n, dtype="int64")
            out["_t"] = pd.Series(out_t, dtype="int64")
            yield out

    return run


def arrival_counts(
    df: DataFrame,
    *,
    key: str,
    time_us: str,
    window_us,
    seq: str,
    groups: tuple[str, ...] = (),
    count_col: str = "count",
    split_seq=FROM_SESSION,
) -> DataFrame:
    """Add `count_col`, the arrival-order trailing count of each row.

    time_us: a non-null long (microseconds). seq: the arrival order, unique.
    window_us: an int, or the name of a per-row long column (constant within
        a group, as for a rule index in `groups`).
    split_seq: length of the sequence chunks that split hot keys; None keeps
        one task per key. By default the session setting
        `authwatch.split.arrivals`, else DEFAULT_SPLIT_SEQ.
    """
    split_seq = split_setting(df.sparkSession, ARRIVAL_SPLIT_CONF, split_seq, DEFAULT_SPLIT_SEQ)
    fixed = None if isinstance(window_us, str) else int(window_us)
    w = F.lit(fixed).cast("long") if fixed is not None else F.col(window_us).cast("long")
    chunk = F.lit(0).cast("long") if split_seq is None else floor_bucket(F.col(seq), int(split_seq))
    state = [*groups, "_kn", "_kv"]
    part = [*state, "_c"]
    prepared = df.withColumns(
        {"_kn": F.col(key).isNull(), "_kv": F.coalesce(F.col(key), F.lit("")), "_c": chunk}
    )
    schema = T.StructType(df.schema.fields + [T.StructField(count_col, T.LongType())])
    window_col = None if fixed is not None else window_us

    if split_seq is None:
        laid_out = prepared.repartition(*part).sortWithinPartitions(*part, seq)
        run = _arrival_counter(df.columns, part, window_col, time_us, count_col, fixed, carried=False)
        return laid_out.mapInPandas(run, schema)

    t = F.col(time_us)
    # Latest arrivals first: the largest time after a row is a growing
    # running frame (linear; a frame running to the partition's end would be
    # re-aggregated for every row).
    newest_first = Window.partitionBy(*part).orderBy(F.col(seq).desc())
    after = F.max(t).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    leftovers = (
        prepared.select(*part, seq, time_us, w.alias("_w"))
        .withColumn("_after", after)
        .where(F.col("_after").isNull() | (t + F.col("_w") > F.col("_after")))
        .select(*state, "_c", F.lit(1).alias("_kind"), (t + F.col("_w")).alias("_x"), t.alias("_t"))
    )
    summaries = prepared.groupBy(*part).agg(F.max(t).alias("_m"))
    next_max = summaries.select(*state, (F.col("_c") - 1).alias("_c"), F.col("_m").alias("_m_next"))
    checked = leftovers.join(next_max, [*state, "_c"], "left")
    dies_next = checked.where(F.col("_m_next") >= F.col("_x")).select(
        *state,
        (F.col("_c") + 1).alias("_c"),
        F.lit(_DIES_INSIDE).alias("_kind"),
        F.lit(0).cast("long").alias("_n"),
        "_t",
    )
    outlive_next = checked.where(F.col("_m_next").isNull() | (F.col("_m_next") < F.col("_x"))).select(
        *state, "_c", "_kind", "_x", "_t"
    )
    chunk_rows = summaries.select(*state, "_c", F.lit(0).alias("_kind"), F.col("_m").alias("_x"), F.col("_m").alias("_t"))
    carry_schema = T.StructType(
        [prepared.schema[c] for c in part]
        + [
            T.StructField("_kind", T.IntegerType()),
            T.StructField("_n", T.LongType()),
            T.StructField("_t", T.LongType()),
        ]
    )
    carries = (
        chunk_rows.unionByName(outlive_next)
        .repartition(*state)
        .sortWithinPartitions(*state, "_c", "_kind")
        .mapInPandas(_carry_pass(state), carry_schema)
        .unionByName(dies_next)
    )

    # Carry rows take the data rows' shape. Columns the counting pass reads
    # get real values; integral payload columns get 0 rather than null, so a
    # batch holding carry rows keeps them integral in pandas.
    def filler(field: T.StructField):
        if field.name in groups:
            return F.col(field.name)
        if field.name == time_us:
            return F.col("_t")
        if field.name == seq or isinstance(field.dataType, IntegralType):
            return F.lit(0).cast(field.dataType)
        if field.name == window_col:
            return F.lit(0).cast(field.dataType)
        return F.lit(None).cast(field.dataType)

    own = [c for c in part if c not in groups]
    carry_rows = carries.select(*[filler(f).alias(f.name) for f in df.schema.fields], *own, "_kind", "_n")
    data_rows = prepared.select(*df.columns, *own, F.lit(_DATA).alias("_kind"), F.lit(0).cast("long").alias("_n"))
    laid_out = (
        data_rows.unionByName(carry_rows)
        .repartition(*part)
        .sortWithinPartitions(*part, "_kind", seq)
    )
    run = _arrival_counter(df.columns, part, window_col, time_us, count_col, fixed, carried=True)
    return laid_out.mapInPandas(run, schema)


def still_live(
    df: DataFrame, *, key: str, time_us: str, window_us: int, seq: str, split_seq=FROM_SESSION
) -> DataFrame:
    """The rows that later arrivals of their key still count.

    A row is gone once a later one of its key is `window_us` or more ahead of
    it. Counting goes on from these rows as it would from all of them: the
    latest time of a key is always among them. Split like `arrival_counts`.
    """
    split_seq = split_setting(df.sparkSession, ARRIVAL_SPLIT_CONF, split_seq, DEFAULT_SPLIT_SEQ)
    chunk = F.lit(0).cast("long") if split_seq is None else floor_bucket(F.col(seq), int(split_seq))
    state, t = ["_key"], F.col(time_us)
    placed = df.withColumns({"_key": F.struct(key), "_c": chunk})
    ahead = Window.unboundedPreceding, -1
    later = F.max("_m").over(Window.partitionBy(*state).orderBy(F.desc("_c")).rowsBetween(*ahead))
    chunks = placed.groupBy(*state, "_c").agg(F.max(t).alias("_m")).select(*state, "_c", later.alias("_later"))
    after = F.max(t).over(Window.partitionBy(*state, "_c").orderBy(F.desc(seq)).rowsBetween(*ahead))
    newest = F.greatest("_after", "_later")
    live = newest.isNull() | (t + int(window_us) > newest)
    return placed.withColumn("_after", after).join(chunks, [*state, "_c"]).where(live).select(*df.columns)
