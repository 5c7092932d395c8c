"""Seeded synthetic auth events for benchmarks and scale tests.

About `attack_ratio` of the rows are rapid failures from a few attacker
addresses (one every `attack_step` seconds of row index), the rest slow
background logins from normal addresses with mixed outcomes. Every draw is a
hash of (seed, row index, draw number), so the rows do not depend on the
partition count, and the first N rows of a larger corpus are the N-row
corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNIT = 2**53


def _uniform(seed: int, index: Column, draw: int) -> Column:
    """A uniform draw in [0, 1) from (seed, index, draw)."""
    return F.pmod(F.xxhash64(F.lit(seed), index, F.lit(draw)), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def _pick(seed: int, index: Column, draw: int, n: int) -> Column:
    """A uniform integer in 1..n."""
    return F.pmod(F.xxhash64(F.lit(seed), index, F.lit(draw)), F.lit(n)) + 1


def synthetic_rows(
    index: DataFrame,
    base: Column,
    *,
    seed: int = 42,
    num_attacker_ips: int = 5,
    num_normal_ips: int = 50,
    attack_ratio: float = 0.3,
    attack_step: float = 0.05,
    normal_step: float = 2.0,
    index_col: str = "id",
) -> DataFrame:
    """Synthetic auth events for the row indices in `index_col`."""
    i = F.col(index_col)
    attacker = _uniform(seed, i, 1) < F.lit(attack_ratio)
    ip = F.when(attacker, F.concat(F.lit("10.0.0."), _pick(seed, i, 2, num_attacker_ips).cast("string"))).otherwise(
        F.concat(F.lit("192.168.1."), _pick(seed, i, 3, num_normal_ips).cast("string"))
    )
    step = F.when(attacker, F.lit(attack_step)).otherwise(F.lit(normal_step))
    outcome = F.when(attacker | (_uniform(seed, i, 4) < F.lit(0.5)), F.lit("failure")).otherwise(F.lit("success"))
    others = [c for c in index.columns if c != index_col]
    return index.select(
        *others,
        i.cast("long").alias("seq"),
        F.lit("ssh").alias("source_type"),
        ip.alias("source_ip"),
        outcome.alias("outcome"),
        (base.cast("double") + i.cast("double") * step).alias("timestamp"),
    )


def synthetic_auth_events(spark: SparkSession, num_events: int, base: Column | float, **kwargs) -> DataFrame:
    """`num_events` synthetic rows starting at epoch time `base`."""
    base_col = base if isinstance(base, Column) else F.lit(float(base))
    return synthetic_rows(spark.range(int(num_events)), base_col, **kwargs)
