"""Stable, gapless event-time positions for export and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.session import ensure_checkpoint_dir


def with_positions(df: DataFrame, order, position_col: str = "position") -> DataFrame:
    """Add `position` = 1..N in the given total order, with no gaps.

    The sort is a range-partitioned distributed sort. It is checkpointed to
    the shared checkpoint folder so its partitions are fixed; each row's
    position is then the rows of earlier partitions plus its index within its
    own. The per-partition counts table has one row per partition, so its
    size is bounded by the partition count, not the data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    indexed = ordered.withColumns(
        {"_pid": pid, "_idx": F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)}
    )
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    positioned = indexed.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn(position_col, (F.col("_off") + F.col("_idx") + 1).cast("long")).drop(
        "_pid", "_idx", "_off"
    )


def time_ordered(events: DataFrame, time_col: str = "timestamp", seq_col: str = "event_seq") -> DataFrame:
    """Events with positions by ascending time, ties by sequence; rows without
    a time come last, in sequence order."""
    return with_positions(events, [F.col(time_col).asc_nulls_last(), F.col(seq_col).asc()])
