"""Synthetic corpora sized and timed after the real auth events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators.comparison import strategy_comparison_by
from authwatch.operators.synthetic import synthetic_auth_events as generate, synthetic_rows
from authwatch.plans.common import auth_events

# Corpus sizes of the strategy benchmark.
BENCHMARK_VOLUMES = (1_000, 5_000, 10_000, 50_000, 100_000)


def _base(events: DataFrame):
    """Smallest event time, as a scalar subquery."""
    return events.select(F.min("timestamp")).scalar()


def synthetic_auth_events(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded synthetic corpus with as many rows as the auth events, starting
    at their earliest time."""
    events = auth_events(spark, data_dir)
    n = events.count()
    return generate(spark, n, _base(events), seed=seed)


def benchmark_alert_counts(
    spark: SparkSession, data_dir: str, volumes=BENCHMARK_VOLUMES, seed: int = 42
) -> DataFrame:
    """Alert counts of the three strategies on synthetic corpora of each volume.

    The N-row corpus is the first N rows of the largest one, so all corpora
    come from one generated range, each kept as separate state.
    """
    events = auth_events(spark, data_dir)
    top = max(volumes)
    index = spark.range(top).withColumn("volume", F.explode(F.array(*[F.lit(v).cast("long") for v in volumes])))
    index = index.where(F.col("id") < F.col("volume"))
    corpus = synthetic_rows(index, _base(events), seed=seed)
    return strategy_comparison_by(corpus, "volume", seq_col="seq")
