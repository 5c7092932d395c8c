"""Shared pieces of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.session import new_run_dir, output_root
from authwatch.sources.tables import read_table

STATUS_COL = "status"


def auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auth_events")


def alert_log_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """The shared alert log folder that batch jobs append to."""
    return f"{(out_dir or output_root(spark)).rstrip('/')}/alert_log"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_flagged(
    flagged: DataFrame, ok_col: str, path: str, good_cols: list[str], bad_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Write the good and the rejected rows of one flagged input in one pass.

    flagged: every input row once, with the columns of both outputs and a
        boolean `ok_col`. It is written once under a `status` partition
        (`status=ok`, `status=rejected`), so the input is read and parsed a
        single time. Returns (good, rejected), read back.
    """
    spark = flagged.sparkSession
    cols = list(dict.fromkeys([*good_cols, *bad_cols]))
    status = F.when(F.col(ok_col), F.lit("ok")).otherwise(F.lit("rejected"))
    rows = flagged.select(*cols, status.alias(STATUS_COL))
    rows.write.mode("errorifexists").partitionBy(STATUS_COL).parquet(path)
    # An empty input leaves no file to take the schema from.
    back = spark.read.schema(rows.schema).parquet(path)
    good = back.where(F.col(STATUS_COL) == "ok").select(*good_cols)
    bad = back.where(F.col(STATUS_COL) == "rejected").select(*bad_cols)
    return good, bad


def run_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return new_run_dir(spark, name, out_dir)
