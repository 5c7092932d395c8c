"""Side-by-side alert counts of detection strategies over one input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.operators.detect import detect_scopes
from authwatch.operators.rules import BruteForceRule
from authwatch.operators.scopes import BATCH, SERIAL, SLIDING_WINDOW, Scope

STRATEGIES = (SERIAL, BATCH, SLIDING_WINDOW)


def strategy_comparison(
    events: DataFrame,
    rule: BruteForceRule = BruteForceRule(5, 60),
    scopes: Sequence[Scope] = STRATEGIES,
    **kwargs,
) -> DataFrame:
    """One row per strategy: input volume and the number of alerts.

    volume counts every input row. A strategy with no alerts still has a row.
    All strategies come from one detection plan; the per-strategy counts are
    one conditional aggregation and the volume a scalar subquery.
    """
    alerts = detect_scopes(events, [rule], list(scopes), **kwargs)
    labels = list(dict.fromkeys(s.label for s in scopes))
    counts = alerts.agg(*[F.count_if(F.col("strategy") == F.lit(lab)).alias(f"_n{i}") for i, lab in enumerate(labels)])
    volume = events.select(F.count(F.lit(1))).scalar()
    rows = F.array(
        *[F.struct(F.lit(lab).alias("strategy"), F.col(f"_n{i}").alias("alert_count")) for i, lab in enumerate(labels)]
    )
    return counts.select(F.inline(rows)).select(
        "strategy", volume.cast("long").alias("volume"), F.col("alert_count").cast("long")
    )


def strategy_comparison_by(
    events: DataFrame,
    by: str,
    rule: BruteForceRule = BruteForceRule(5, 60),
    scopes: Sequence[Scope] = STRATEGIES,
    **kwargs,
) -> DataFrame:
    """Alert counts per (strategy, value of `by`), zeros included.

    `by` splits the input into independent corpora, e.g. benchmark volumes.
    Zero rows come from the corpora themselves, so no strategy or corpus is
    missing even when it raised no alert.
    """
    alerts = detect_scopes(events, [rule], list(scopes), by=(by,), **kwargs)
    labels = list(dict.fromkeys(s.label for s in scopes))
    per_corpus = alerts.groupBy(by).agg(
        *[F.count_if(F.col("strategy") == F.lit(lab)).alias(f"_n{i}") for i, lab in enumerate(labels)]
    )
    corpora = events.select(by).distinct()
    joined = corpora.join(per_corpus, by, "left")
    rows = F.array(
        *[
            F.struct(F.lit(lab).alias("strategy"), F.coalesce(F.col(f"_n{i}"), F.lit(0)).alias("alert_count"))
            for i, lab in enumerate(labels)
        ]
    )
    return joined.select(by, F.inline(rows)).select("strategy", by, F.col("alert_count").cast("long"))
