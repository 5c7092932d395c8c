"""Committed micro-batches of a streaming job.

Each attempt at a micro-batch writes to folders of its own. An empty file, created
last and in one step, names the attempt that counts. An attempt that broke off
left no such file: its output is never read, and the batch may run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from authwatch.session import create_marker, list_names

FINISHED = ".end"


def batch_name(batch_id: int) -> str:
    """A name that sorts by batch; what follows a batch may add FINISHED."""
    return f"{batch_id:012d}"


def new_attempt(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:12]}"


class BatchLog:
    """The folder of marker files of one job."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def attempts(self) -> list[str]:
        """The attempts that count, in order of their batches."""
        return sorted(list_names(self._spark, self._folder))

    def commit(self, attempt: str) -> None:
        create_marker(self._spark, f"{self._folder}/{attempt}")


def committed_folders(spark: SparkSession, log_folder: str, output: str) -> list[str]:
    return [f"{output}/batch={attempt}" for attempt in BatchLog(spark, log_folder).attempts()]


def read_committed(spark: SparkSession, log_folder: str, output: str, schema) -> DataFrame:
    """JSON output of the batches that count."""
    folders = committed_folders(spark, log_folder, output)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(folders)
