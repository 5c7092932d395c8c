"""Row filters that detection applies before counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SSH = "ssh"
FAILURE = "failure"
SUCCESS = "success"


def is_failed_ssh(source_type: str = "source_type", outcome: str = "outcome") -> Column:
    """Exact, case-sensitive test; a null field never matches.

    In a filter a null result drops the row; use `F.coalesce(..., False)` to
    carry it as a flag. Left bare, both equalities reach the Parquet scan as
    pushed filters.
    """
    return (F.col(source_type) == F.lit(SSH)) & (F.col(outcome) == F.lit(FAILURE))


def failed_ssh_events(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """The failed SSH logins that brute-force detection counts.

    A failure needs a time to be placed in a window, so rows without one are
    left out here and reported by `untimed_events`.
    """
    return events.where(is_failed_ssh() & F.col(time_col).isNotNull())


def ssh_logins(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """The failed and the successful SSH logins that have a time."""
    known = F.col("outcome").isin(FAILURE, SUCCESS)
    return events.where((F.col("source_type") == F.lit(SSH)) & known & F.col(time_col).isNotNull())


def untimed_events(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Rows that no window can place: their event time is null."""
    return events.where(F.col(time_col).isNull())
