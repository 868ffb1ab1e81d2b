"""Congestion history per port: SCD Type 2 versions, time spent at each level and congestion episodes.

Window partitions here hold one row per hour for a port, so their size depends only on the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.functions.levels import LEVELS
from quaywatch.schemas import LEVEL_HISTORY

# A change in a tracked column opens a new version; passthrough columns are only recorded with it.
TRACKED_COLUMNS = ("congestion_score", "congestion_level")
PASSTHROUGH_COLUMNS = ("berth_utilisation_pct", "active_vessels")

_STATE = f"struct({', '.join(TRACKED_COLUMNS)})"
_PORT_HOUR_WINDOW = "OVER (PARTITION BY port_code ORDER BY score_hour)"


def compute_scd2_changes(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the history rows to upsert for one hour's scores: the closed versions and the new ones.

    Ports missing from the snapshot keep their current version. A snapshot no newer than a port's current
    version is ignored for that port, so applying a snapshot is idempotent.
    """
    current_versions = history.filter("is_current").selectExpr(
        "port_code",
        f"{_STATE} AS held_state",
        f"struct({', '.join(LEVEL_HISTORY)}) AS held",
    )
    new_version = F.expr(
        f"""struct(port_code, score_hour AS valid_from, timestamp(NULL) AS valid_to, true AS is_current,
                   {', '.join(TRACKED_COLUMNS + PASSTHROUGH_COLUMNS)})"""
    )
    closed_version = (
        F.col("held")
        .withField("valid_to", F.col("score_hour"))
        .withField("is_current", F.lit(False))
    )
    return (
        snapshot.join(current_versions, "port_code", "left")
        .filter(
            f"held IS NULL OR (score_hour > held.valid_from AND NOT held_state <=> {_STATE})"
        )
        .select(F.inline(F.array_compact(F.array(closed_version, new_version))))
    )


def level_history(scores: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 history from all scores, equivalent to applying each hourly snapshot in order."""
    return (
        scores.selectExpr(
            "*", f"NOT {_STATE} <=> lag({_STATE}) {_PORT_HOUR_WINDOW} AS opens_version"
        )
        .filter("opens_version")
        .selectExpr(
            "*",
            "score_hour AS valid_from",
            f"lead(score_hour) {_PORT_HOUR_WINDOW} AS valid_to",
        )
        .withColumn("is_current", F.expr("valid_to IS NULL"))
        .selectExpr(*LEVEL_HISTORY)
    )


def _with_streak_id(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `spell`, a streak id shared by rows with the same keys in consecutive hours (gaps and islands)."""
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY score_hour)"
    )
    return scores.withColumn(
        "spell", clock.epoch_hour("score_hour") - F.expr(row_number)
    )


def compute_level_durations(
    scores: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute the total hours and the longest streak per port and level between `start` and `end`."""
    overlap_us = (
        f"least(unix_micros(score_hour) + {clock.HOUR_US}, {clock.to_micros(end)})"
        f" - greatest(unix_micros(score_hour), {clock.to_micros(start)})"
    )
    keys = ["port_code", "congestion_level"]
    return (
        _with_streak_id(
            scores.selectExpr("*", f"{overlap_us} AS inside_us").filter(
                "inside_us > 0"
            ),
            keys,
        )
        .groupBy(*keys, "spell")
        .agg(F.expr("sum(inside_us) AS spell_us"))
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(spell_us) / {clock.HOUR_US} AS hours"),
            F.expr(f"max(spell_us) / {clock.HOUR_US} AS longest_spell_hours"),
        )
    )


def find_congestion_episodes(
    scores: DataFrame, alert_log: DataFrame, as_of: datetime, level: str = "HIGH"
) -> DataFrame:
    """Find each streak of consecutive hours a port spent at or above `level`, with its peak and alert count."""
    alert_counts = alert_log.groupBy(
        "port_code", clock.epoch_hour("triggered_at").alias("hour")
    ).agg(F.expr("count(*) AS alerts"))
    congested_hours = (
        scores.filter(f"congestion_score >= {LEVELS.start_of(level)}")
        .withColumn("hour", clock.epoch_hour("score_hour"))
        .join(alert_counts, ["port_code", "hour"], "left")
    )
    return (
        _with_streak_id(congested_hours, ["port_code"])
        .groupBy("port_code", "spell")
        .agg(
            F.expr("min(score_hour) AS started_at"),
            clock.epoch_hour_to_timestamp("max(hour) + 1").alias("ended_at"),
            F.expr("count(*) AS hours"),
            F.expr("max(congestion_score) AS peak_score"),
            F.expr("max_by(score_hour, struct(congestion_score, -hour)) AS peak_hour"),
            F.expr(f"max(hour) = {clock.floor_hour(as_of)} AS ongoing"),
            F.expr("coalesce(sum(alerts), 0) AS alerts_logged"),
        )
        .drop("spell")
    )
