"""Tests for window functions that split large groups into slices to avoid skew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quaywatch.operators import ordered
from quaywatch.operators.ordered import (
    group_total,
    preceding_max,
    next_row,
    previous_row,
    preceding_sum,
    with_window_columns,
)
from tests.rows import make_df

SCHEMA = {"key": "string", "time": "int", "id": "int", "amount": "int"}
LOOKUPS = {
    "total": preceding_sum("amount"),
    "most": preceding_max("amount"),
    "before": previous_row("id"),
    "after": next_row("id"),
    "size": group_total("1"),
}


@pytest.mark.parametrize("session", ["spark", "strict_spark"])
@pytest.mark.parametrize("times", [1, 40])
def test_window_columns_match_python_reference(request, session, times):
    rng = random.Random(times)
    rows = [
        {
            "key": rng.choice(["hot", "hot", "warm", None, f"cold {row_id % 50}"]),
            "time": rng.choice([None, *range(times)]),
            "id": row_id,
            "amount": rng.choice([None, rng.randint(-999, 999)]),
        }
        for row_id in range(1500)
    ]
    result_df = with_window_columns(
        make_df(request.getfixturevalue(session), SCHEMA, *rows),
        ["key"],
        ["time", "id"],
        LOOKUPS,
    )

    expected = {}
    for key in {row["key"] for row in rows}:
        group = [row for row in rows if row["key"] == key]
        group.sort(key=lambda row: -1 if row["time"] is None else row["time"])
        padded_ids = [None, *((row["id"],) for row in group), None]
        for index, row in enumerate(group):
            amounts = [
                preceding_row["amount"]
                for preceding_row in group[:index]
                if preceding_row["amount"] is not None
            ]
            expected[row["id"]] = (
                sum(amounts),
                max(amounts, default=None),
                padded_ids[index],
                padded_ids[index + 2],
                len(group),
            )
    assert sorted((row.id, row[-5:]) for row in result_df.collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("time", ["id", "0"])
def test_skewed_group_is_split_across_partitions(spark, time):
    session = spark.newSession()
    session.conf.set(ordered.MIN_SPLIT_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(200_000).selectExpr(
        "if(id % 2 = 0, -1, id div 10) AS key", f"{time} AS time", "id"
    )
    numbered_df = with_window_columns(
        df, ["key"], ["time", "id"], {"earlier": preceding_sum("1")}
    )
    by_partition = numbered_df.groupBy(F.spark_partition_id())
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), F.max("earlier").alias("last")
    ).collect()
    assert max(stats.last for stats in partition_stats) == 99_999
    assert max(stats.rows for stats in partition_stats) < 200_000 / 10


def test_plan_stays_small_with_many_split_points(spark, capsys):
    session = spark.newSession()
    session.conf.set(ordered.MIN_SPLIT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(400_000).selectExpr("id % 2 AS key", "id")
    numbered_df = with_window_columns(
        df, ["key"], ["id"], {"earlier": preceding_sum("1")}
    )
    mismatched_df = numbered_df.filter("earlier != id div 2")
    mismatched_df.explain()
    assert len(capsys.readouterr().out) < 30_000
    assert mismatched_df.isEmpty()


def test_small_groups_use_one_shuffle_and_no_join(strict_spark, capsys):
    df = strict_spark.range(50_000).selectExpr("id div 5 AS key", "id")
    with_window_columns(df, ["key"], ["id"], {"earlier": preceding_sum("1")}).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
