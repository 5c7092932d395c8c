"""Detection rules and the configured rule list."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.operators.filters import FAILURE, SUCCESS

# The brute-force rule's own defaults: 5 failures within 10 seconds.
DEFAULT_THRESHOLD = 5
DEFAULT_WINDOW_SECONDS = 10
RULE_NAME = "ssh_brute_force"


@dataclass(frozen=True)
class FailureCountRule:
    """A rule that counts an address's failed SSH logins in the trailing
    `window_seconds` and alerts on a login when they reach `threshold`.

    A rule only declares its parameters; `detect` turns a list of rules into
    one Spark plan. The same rule may appear several times with different
    parameters, and each copy keeps its own counts.
    """

    threshold: int
    window_seconds: int
    name: str

    # Outcome of the logins that can alert.
    alerts_on: ClassVar[str] = FAILURE

    def __post_init__(self):
        for field in ("threshold", "window_seconds"):
            value = getattr(self, field)
            if isinstance(value, bool) or not isinstance(value, int) or value < 1:
                raise ValueError(f"{field} must be a positive integer, got {value!r}")


@dataclass(frozen=True)
class BruteForceRule(FailureCountRule):
    """Alerts on every failure that is at least the `threshold`-th of its
    address in the window, counting itself (no cooldown)."""

    threshold: int = DEFAULT_THRESHOLD
    window_seconds: int = DEFAULT_WINDOW_SECONDS
    name: str = RULE_NAME


@dataclass(frozen=True)
class GuessedPasswordRule(FailureCountRule):
    """Alerts on every successful SSH login that follows at least `threshold`
    failures of its address in the window. A success clears nothing."""

    threshold: int = 3
    window_seconds: int = 300
    name: str = "success_after_failures"
    alerts_on: ClassVar[str] = SUCCESS


def rule_spec_is_valid(threshold: Column, window_seconds: Column) -> Column:
    """True exactly when both parameters are non-null and at least 1."""
    return F.coalesce((threshold >= 1) & (window_seconds >= 1), F.lit(False))


def validate_rule_specs(specs: DataFrame) -> DataFrame:
    """Every rule spec row with a `valid` flag; repeated names are fine."""
    return specs.select(
        "rule_id",
        "rule",
        "threshold",
        "window_seconds",
        "enabled",
        rule_spec_is_valid(F.col("threshold"), F.col("window_seconds")).alias("valid"),
    )


def rules_from_specs(specs: DataFrame) -> list[BruteForceRule]:
    """The rules a detection job applies: valid and enabled specs.

    The rule list is configuration, a handful of rows, and becomes literals
    in the detection plan; it is ordered by rule_id for stable plans.
    """
    usable = (
        validate_rule_specs(specs)
        .where(F.col("valid") & F.coalesce(F.col("enabled"), F.lit(False)))
        .orderBy("rule_id")
        .select("rule", "threshold", "window_seconds")
    )
    return [
        BruteForceRule(threshold=int(r["threshold"]), window_seconds=int(r["window_seconds"]), name=r["rule"])
        for r in usable.collect()
    ]
