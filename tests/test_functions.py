"""Tests for the rounding, date/time, congestion level and identifier functions."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quaywatch.functions import clock, exact, levels
from quaywatch.functions.identifiers import stable_uuid
from tests.rows import make_timestamp, make_df, values


@pytest.mark.parametrize("places", [1, 2])
def test_ratios_round_half_away_from_zero(spark, places):
    fractions = [
        {"a": a, "b": b}
        for a in (*range(-60, 61), 10**12 + 5)
        for b in (-200, -8, 3, 20, 40, 200)
    ]
    df = make_df(spark, {"a": "bigint", "b": "bigint"}, *fractions)
    for row in df.withColumn("ratio", exact.rounded_ratio("a", "b", places)).collect():
        assert row.ratio == (Decimal(row.a) / row.b).quantize(
            Decimal(10) ** -places, ROUND_HALF_UP
        )


def test_division_by_zero_returns_null(spark):
    ratios = spark.range(1).select(
        exact.rounded_ratio("1", "id", 2), exact.rounded_quotient("1", "id")
    )
    assert ratios.first() == (None, None)


def test_hours_round_half_away_from_zero_at_eighteen_seconds(spark):
    df = make_df(
        spark,
        {"us": "bigint"},
        *({"us": us} for us in (-18_000_000, -17_999_999, 17_999_999, 18_000_000)),
    )
    assert values(df.withColumn("hours", exact.rounded_hours("us", 2)), "hours") == [
        -0.01,
        0,
        0,
        0.01,
    ]


@pytest.mark.parametrize(
    "instant, utc, local",
    [
        (
            make_timestamp(16, microseconds=-1),
            (date(2025, 3, 3), 15),
            (date(2025, 3, 3), 23),
        ),
        (make_timestamp(16), (date(2025, 3, 3), 16), (date(2025, 3, 4), 0)),
        (
            datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
            (date(1969, 12, 31), 23),
            (date(1970, 1, 1), 7),
        ),
    ],
)
def test_dates_and_hours_ignore_session_time_zone(strict_spark, instant, utc, local):
    df = make_df(strict_spark, {"t": "timestamp"}, {"t": instant})
    assert df.select(clock.utc_date("t"), clock.utc_hour_of_day("t")).first() == utc
    assert (
        df.select(clock.local_date("t"), clock.local_hour_of_day("t")).first() == local
    )
    assert df.select(clock.epoch_hour("t")).first()[0] == clock.floor_hour(instant)


def test_level_lower_bounds_are_inclusive_in_python_and_sql(spark):
    expected = {
        "LOW": [None, 39.99],
        "MODERATE": [40, 59.99],
        "HIGH": [60, 79.99],
        "CRITICAL": [80, 100],
    }
    cases = (
        {"score": score, "level": level}
        for level, scores in expected.items()
        for score in scores
    )
    df = make_df(spark, {"score": "decimal(5,2)", "level": "string"}, *cases)
    levels.register_sql_functions(spark)
    result_df = df.selectExpr("*", "score_to_level(score) by_sql").withColumn(
        "by_python", levels.score_to_level("score")
    )
    assert all(row.level == row.by_python == row.by_sql for row in result_df.collect())


def test_stable_uuids_are_well_formed_unique_and_deterministic(spark):
    df = spark.range(100).withColumn("key", stable_uuid("alert", "id"))
    keys = values(df, "key")
    assert len({str(uuid.UUID(key)) for key in keys} & set(keys)) == 100
    assert values(df.repartition(3), "key") == keys
