"""Pieces that the corpus operators share: words, work tables, table access."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.session import checkpoint_root
from authwatch.sources.tables import read_table

# A word is a run of characters other than space and the controls tab to
# carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def words(text: Column) -> Column:
    """The words of `text` in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path inside the checkpoint folder that all executors share."""
    return f"{checkpoint_root(spark)}/authwatch-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and return the written table.

    Cuts the lineage: a lost executor costs only the tasks that read from it.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, by: list[str], rows: int, count: int, seed: int) -> DataFrame:
    """About `rows` of the `count` rows of `df`, or all if there are no more.

    Each row is judged alone, by a hash of the columns `by`, so nothing is
    sorted or gathered and reruns agree.
    """
    if count <= rows:
        return df
    steps = 1 << 40
    return df.where(F.pmod(F.xxhash64(F.lit(seed), *by), F.lit(steps)) < int(steps * rows / count))


def bind(value: Column, body) -> Column:
    """`body(value)` with `value` computed once per row, however often body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """`docs` with a new `text`, and `n_chars` kept in step where it exists."""
    out = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
