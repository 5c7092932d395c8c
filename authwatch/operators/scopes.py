"""Detection scopes: which events share rule state.

A scope is a label written on its alerts plus the columns that split rule
state. State is always kept per source address, because the rule keys on the
address; a scope may also reset state at epoch-aligned time buckets, and keep
it apart by further columns, such as the attacked service.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Scope:
    label: str
    by_source: bool = True
    bucket_seconds: int | None = None
    keys: tuple[str, ...] = ()

    def __post_init__(self):
        b = self.bucket_seconds
        if b is not None and (isinstance(b, bool) or not isinstance(b, int) or b < 1):
            raise ValueError(f"bucket_seconds must be a positive integer or None, got {b!r}")


# Presets. `sliding_window` is the historical name of the 30-second tumbling
# bucket scope; it under-counts bursts that straddle a bucket edge.
SERIAL = Scope("serial", by_source=False)
BATCH = Scope("batch", by_source=True)
SLIDING_WINDOW = Scope("sliding_window", by_source=True, bucket_seconds=30)
DAILY = Scope("daily", by_source=True, bucket_seconds=86400)


def scopes_from_presets(presets: DataFrame) -> list[Scope]:
    """Scopes from a preset table (configuration, a handful of rows)."""
    rows = presets.orderBy("scope_id").select("strategy", "by_source", "bucket_seconds").collect()
    return [
        Scope(
            r["strategy"],
            by_source=bool(r["by_source"]),
            bucket_seconds=None if r["bucket_seconds"] is None else int(r["bucket_seconds"]),
        )
        for r in rows
    ]
