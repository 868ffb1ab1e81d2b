"""Threshold scales that map numeric values to congestion levels or dashboard colours."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ThresholdScale:
    """Ascending (threshold, label) pairs. Nulls and values below the first threshold map to `base`."""

    base: str
    steps: tuple[tuple[int, str], ...]

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels in ascending threshold order."""
        return (self.base, *(label for _, label in self.steps))

    def start_of(self, label: str) -> int:
        """Return the inclusive lower bound for a label in `steps`."""
        return {name: threshold for threshold, name in self.steps}[label]

    def sql(self, value_expr: str) -> str:
        """Build a SQL CASE expression that maps `value_expr` to its label."""
        when_clauses = " ".join(
            f"WHEN {value_expr} >= {threshold} THEN {label!r}"
            for threshold, label in reversed(self.steps)
        )
        return f"CASE {when_clauses} ELSE {self.base!r} END"

    def of(self, value_expr: str) -> Column:
        """Return the label column for the SQL expression `value_expr`."""
        return F.expr(self.sql(value_expr))


LEVELS = ThresholdScale("LOW", ((40, "MODERATE"), (60, "HIGH"), (80, "CRITICAL")))

# Colour thresholds for dashboard tiles and gauges.
SCORE_COLOURS = ThresholdScale("green", ((40, "yellow"), (60, "orange"), (80, "red")))
MEAN_SCORE_COLOURS = ThresholdScale("green", ((40, "yellow"), (70, "red")))
UTILISATION_COLOURS = ThresholdScale("green", ((70, "yellow"), (90, "red")))
DELAY_RATE_COLOURS = ThresholdScale("green", ((30, "yellow"), (60, "red")))
PENDING_ALERT_COLOURS = ThresholdScale("green", ((1, "red"),))


def score_to_level(score: str) -> Column:
    """Map a score column or expression to LOW, MODERATE, HIGH or CRITICAL."""
    return LEVELS.of(score)


def register_sql_functions(spark: SparkSession) -> None:
    """Register `score_to_level(score)` as a SQL function. Spark inlines it, so there is no call overhead."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION score_to_level(score DOUBLE) RETURNS STRING "
        f"RETURN {LEVELS.sql('score')}"
    )
