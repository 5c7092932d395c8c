"""Trailing-window counts per key in event-time order.

For every row we want the number of rows of the same key whose time lies in
`(t - W, t]`, counting the row itself and, among equal times, only the rows
ordered up to it, so ties count one by one.

The count is a running sum. Each row contributes `+1` at its own time and
`-1` at `t + W`; sorting a key's contributions by `(time, delta, tiebreak)`
puts an expiry before an arrival at the same instant, which makes the lower
edge exclusive, and a `ROWS` frame counts ties one at a time. A `RANGE` frame
would count all ties at once, and its cost grows with the rows in the window.

Skew. An attacking address is a hot key by nature and may hold a large share
of all rows, so a window partitioned by the key alone would put it in one
task. We cut each key's timeline into epoch-aligned chunks of length `C` and
partition by `(key, chunk)`. Contributions go to the chunk of their own time,
so the running sum of a row in chunk `c` is the local running sum plus the
carry `carry(c)`: the number of rows with time in `[cC - W, cC)`, the rows
still live when the chunk starts. With `k = W div C` whole chunks and a
remainder `r = W - kC` inside the window:

* the rows of the last `r` seconds before chunk `c - k` starts are copied
  into chunk `c` as narrow `+1` carry rows ordered before everything else;
* when `k > 0`, the rows of chunks `c - k .. c - 1` are added from a table of
  per-chunk counts (one row per key and chunk), joined on the window's own
  partitioning, so the large side is not shuffled again.

For windows up to the chunk length (`C = max(W, split)`) only the carry rows
are needed: one shuffle, no join, and about `W / C` of the rows copied. For
longer windows the chunk stays at the split length, so a hot key spreads over
one task per chunk however long the window is. Both parts are exact.

Buckets. When state resets at epoch-aligned buckets, the bucket of a row is
taken from its own time before the expansion, so its expiry stays in its
bucket; expiries and carries that would cross into another bucket are
dropped. Buckets no longer than a chunk need no chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions.timecols import MICROS, floor_bucket

# Default chunk length for splitting hot keys: one hour.
DEFAULT_SPLIT_SECONDS = 3600


def _as_col(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(int(value)).cast("long")


def trailing_counts(
    df: DataFrame,
    *,
    key: str,
    time_us: str,
    window_us,
    tiebreak: str,
    bucket_us=None,
    split_us: int | None = DEFAULT_SPLIT_SECONDS * MICROS,
    groups: tuple[str, ...] = (),
    count_col: str = "count",
    max_window_us: int | None = None,
    counted_if: str | None = None,
) -> DataFrame:
    """Add `count_col`: rows of the same key and groups in the trailing window.

    df: the rows to count; `time_us` must be a non-null long (microseconds).
    key: the state key; a null key is one key of its own.
    window_us: window length, an int or a per-row long column (for rule sets).
    tiebreak: a column that orders rows with equal times.
    bucket_us: epoch-aligned bucket length at which state resets; an int, a
        per-row column (null meaning no buckets), or None.
    split_us: chunk length used to split hot keys; None keeps one partition
        per key and bucket.
    groups: extra columns that keep independent state, such as a rule index.
    max_window_us: the longest window when `window_us` is a column; it decides
        whether the per-chunk count table is needed. Unknown means it is.
    counted_if: a non-null boolean column; rows where it is false get a count
        but are not counted themselves. By default every row counts.
    """
    if not isinstance(window_us, (Column, str)):
        max_window_us = int(window_us)
    w = _as_col(window_us)
    b_len = _as_col(bucket_us)
    if b_len is None:
        b_len = F.lit(None).cast("long")
    us = F.col(time_us)
    zero = F.lit(0).cast("long")

    bucket = F.when(b_len.isNull(), zero).otherwise(floor_bucket(us, b_len))
    if split_us is None:
        chunk_len = F.lit(None).cast("long")
    else:
        split = F.lit(int(split_us)).cast("long")
        chunk_len = F.when(w > split, split).otherwise(F.greatest(w, split))
        chunk_len = F.when(b_len.isNull() | (b_len > chunk_len), chunk_len)
    whole = F.when(chunk_len.isNull() | (w <= chunk_len), zero).otherwise(F.call_function("div", w, chunk_len))
    with_table = split_us is not None and (max_window_us is None or max_window_us > int(split_us))

    # Columns rebuilt after the window (key, tiebreak, time, groups) are not
    # shipped twice; the rest travel as one struct on the +1 rows only.
    rebuilt = {key, tiebreak, time_us, *groups}
    payload_cols = [c for c in df.columns if c not in rebuilt]
    payload = F.struct(*[F.col(c) for c in payload_cols])
    payload_type = df.select(payload.alias("p")).schema["p"].dataType
    no_payload = F.lit(None).cast(payload_type)

    # A null inside a struct equals another one, in joins too.
    boxed = {g for g in groups if df.schema[g].nullable}
    one = F.lit(1) if counted_if is None else F.col(counted_if).cast("int")

    # Per-row quantities are computed once in a projection; the contributions
    # are then generated and filtered with plain expressions (no higher-order
    # function), so the stage stays in generated code.
    prepared = df.select(
        *[(F.struct(g) if g in boxed else F.col(g)).alias(g) for g in groups],
        F.col(key).isNull().alias("_kn"),
        F.coalesce(F.col(key), F.lit("")).alias("_kv"),
        F.col(tiebreak).alias("_tb"),
        us.alias("_u"),
        w.alias("_w"),
        b_len.alias("_bl"),
        chunk_len.alias("_cl"),
        whole.alias("_k"),
        bucket.alias("_b"),
        payload.alias("_p"),
        one.alias("_one"),
    ).withColumn(
        "_c", F.when(F.col("_cl").isNull(), zero).otherwise(floor_bucket(F.col("_u"), F.col("_cl")))
    )
    u, wl, bl, cl, k, b, c = (F.col(x) for x in ("_u", "_w", "_bl", "_cl", "_k", "_b", "_c"))
    partial = wl - k * cl
    target = c + k + 1
    target_start = target * cl
    expiry = u + wl

    counts = F.col("_one") > 0

    def same_bucket(t: Column) -> Column:
        return bl.isNull() | (floor_bucket(t, bl) == b)

    contributions = F.array(
        F.struct(u.alias("t"), F.col("_one").alias("d"), c.alias("c"), F.lit(True).alias("ok"), F.col("_p").alias("p")),
        F.struct(
            expiry.alias("t"), F.lit(-1).alias("d"),
            F.when(cl.isNull(), zero).otherwise(floor_bucket(expiry, cl)).alias("c"),
            (counts & same_bucket(expiry)).alias("ok"), no_payload.alias("p"),
        ),
        F.struct(
            (target_start - 1).alias("t"), F.lit(1).alias("d"), target.alias("c"),
            F.coalesce(
                counts & cl.isNotNull() & (partial > 0) & (u >= (c + 1) * cl - partial) & same_bucket(target_start),
                F.lit(False),
            ).alias("ok"),
            no_payload.alias("p"),
        ),
    )
    state_keys = [*groups, "_kn", "_kv", "_b", "c"]
    expanded = (
        prepared.select(*[F.col(g) for g in groups], "_kn", "_kv", "_b", "_tb", F.inline(contributions))
        .where(F.col("ok"))
        .drop("ok")
    )
    frame = (
        Window.partitionBy(*state_keys)
        .orderBy("t", F.col("d") >= 0, "_tb")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = expanded.withColumn("_local", F.sum("d").over(frame)).where(F.col("p").isNotNull())

    if with_table:
        carried = counted.join(_whole_chunk_carry(prepared, groups), state_keys, "left")
        total = F.col("_local") + F.coalesce(F.col("_carry"), zero)
    else:
        carried = counted
        total = F.col("_local")

    restored = {
        key: F.when(F.col("_kn"), F.lit(None).cast(df.schema[key].dataType)).otherwise(F.col("_kv")),
        tiebreak: F.col("_tb"),
        time_us: F.col("t"),
        **{g: F.col(g)[g] if g in boxed else F.col(g) for g in groups},
        **{name: F.col("p")[name] for name in payload_cols},
    }
    return carried.select(*[restored[name].alias(name) for name in df.columns], total.cast("long").alias(count_col))


def _whole_chunk_carry(prepared: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Per (key, bucket, chunk): rows of the key's `k` preceding whole chunks.

    From the per-chunk counts `n`, each chunk adds `+n` from the next chunk
    on and `-n` from `k + 1` chunks later; a running sum read at each chunk's
    own marker row gives the carry. The table has at most three rows per key
    and chunk, so a hot key's share is bounded by its time span, not by its
    rows.
    """
    keys = [*groups, "_kn", "_kv", "_b"]
    per_chunk = (
        prepared.where(F.col("_k") > 0)
        .groupBy(*keys, "_c", "_k")
        .agg(F.sum("_one").alias("_n"))
    )
    n, c, k = F.col("_n"), F.col("_c"), F.col("_k")
    steps = F.array(
        F.struct(c.alias("c"), F.lit(1).alias("marker"), F.lit(0).cast("long").alias("delta")),
        F.struct((c + 1).alias("c"), F.lit(0).alias("marker"), n.alias("delta")),
        F.struct((c + k + 1).alias("c"), F.lit(0).alias("marker"), (-n).alias("delta")),
    )
    running = (
        per_chunk.select(*keys, F.inline(steps))
        .withColumn(
            "_carry",
            F.sum("delta").over(
                Window.partitionBy(*keys).orderBy("c", "marker").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    return running.where(F.col("marker") == 1).select(*keys, "c", "_carry")


def bucket_places(
    df: DataFrame,
    *,
    keys: list[str],
    time_us: str,
    tiebreak: str,
    buckets_us: list[int],
    split_us: int | None = DEFAULT_SPLIT_SECONDS * MICROS,
    counted_if: str | None = None,
) -> DataFrame:
    """Add `_places`: for each bucket length, the rows of the same keys from the
    start of the row's epoch-aligned bucket up to the row.

    Hot keys are split by time like in `trailing_counts`; a bucket longer than
    a chunk adds up the counts of its earlier chunks, one row for each.
    """
    us = F.col(time_us)
    chunk = F.lit(0).cast("long") if split_us is None else floor_bucket(us, int(split_us))
    one = F.lit(1) if counted_if is None else F.col(counted_if).cast("int")
    placed = df.withColumns({"_of": F.struct(*keys), "_c": chunk, "_one": one})
    places = []
    for i, length in enumerate(buckets_us):
        bucket, place = f"_b{i}", f"_p{i}"
        placed = placed.withColumn(bucket, floor_bucket(us, length))
        so_far = Window.partitionBy("_of", "_c", bucket).orderBy(time_us, tiebreak)
        placed = placed.withColumn(place, F.sum("_one").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        if split_us is not None and int(split_us) % length:
            before = Window.partitionBy("_of", bucket).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
            sums = placed.groupBy("_of", bucket, "_c").agg(F.sum("_one").alias("_n")).withColumn("_before", F.sum("_n").over(before))
            placed = placed.join(sums.drop("_n"), ["_of", bucket, "_c"])
            placed = placed.withColumn(place, F.col(place) + F.coalesce("_before", F.lit(0))).drop("_before")
        places.append(F.col(place))
    return placed.select(*df.columns, F.array(*places).alias("_places"))
