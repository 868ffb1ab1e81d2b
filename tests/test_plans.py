"""Tests for the physical plan properties that determine whether queries scale to large data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from quaywatch.jobs.staging import merge_into_staging
from quaywatch.operators import history, panels
from quaywatch.operators.activity import compute_activity_from_pairs
from quaywatch.operators.joins import fingerprints
from quaywatch.operators.ordered import MIN_SPLIT_ROWS_SETTING
from quaywatch.operators.visits import VESSEL_PORT_KEY
from quaywatch.plans.common import derive_models
from quaywatch.sources.scratch import materialize
from quaywatch.streaming.live import read_matching_partitions
from quaywatch.warehouse import Warehouse
from tests.rows import make_arrival, make_timestamp, make_df, make_raw_events_df


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def models(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return derive_models(session, small_data)


def steps(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_events_are_partially_deduplicated_before_shuffle(plan, models):
    operators = steps(plan(models.events))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_activity_uses_one_pruned_scan_three_shuffles_and_no_join(plan, models):
    plan_text = plan(compute_activity_from_pairs(models.pairs))
    assert (steps(plan_text).count("Scan"), steps(plan_text).count("Exchange")) == (
        1,
        3,
    )
    assert "Join" not in plan_text and "shipping_line" not in plan_text
    assert "GreaterThan(gross_tonnage,0)" in plan_text


def test_small_groups_shuffle_once_after_staging_when_skewed_vessel_is_split(
    spark, awkward_data, capsys
):
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS_SETTING, "3")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    compute_activity_from_pairs(derive_models(session, awkward_data).pairs).explain()
    plan_above_union, _, branches = capsys.readouterr().out.partition("Union")
    small_groups_plan, _, large_groups_plan = branches.partition("FileScan")
    assert (plan_above_union + small_groups_plan).count(
        "Exchange hashpartitioning"
    ) == 3 and "_slice" not in small_groups_plan
    assert re.search(r"ReusedExchange .* hashpartitioning\(event_id", large_groups_plan)


@pytest.mark.parametrize("key", [["event_id"], VESSEL_PORT_KEY])
def test_lookup_filters_stored_rows_before_any_shuffle(models, tmp_path, capsys, key):
    session = models.raw.sparkSession
    warehouse = Warehouse(session, tmp_path)
    for n in range(2):
        merge_into_staging(
            warehouse, make_raw_events_df(session, make_arrival(n)), make_timestamp(1)
        )
    key_filter = materialize(
        fingerprints(make_raw_events_df(session, make_arrival(0)), key)
    )
    warehouse.staged_events.lookup(key_filter, key).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )


@pytest.mark.parametrize(
    "name, time",
    [("hourly_counts", "event_hour_start"), ("confirmed_deliveries", "attempted_at")],
)
def test_live_table_reads_prune_partitions_to_batch_dates(
    plan, spark, warehouse, name, time
):
    table = warehouse.tables()[name]
    daily_rows = [
        {
            "port_code": "AAA",
            time: make_timestamp(hours),
            "utc_date": make_timestamp(hours).date(),
        }
        for hours in (0, 24)
    ]
    table.append(make_df(spark, table.columns, *daily_rows))
    result_df = read_matching_partitions(
        table, make_df(spark, table.columns, daily_rows[1]), ["port_code"], time
    )
    assert re.search(r"PartitionFilters: .*utc_date.* = 2025-03-04", plan(result_df))
    assert result_df.count() == 1


def test_level_history_reuses_score_partitioning(plan, models):
    scores = models.scores()
    assert steps(plan(history.level_history(scores))).count("Exchange") == steps(
        plan(scores)
    ).count("Exchange")


def test_rank_ports_does_not_force_broadcast(plan, models):
    assert "Broadcast" not in plan(
        panels.rank_ports(models.scores(), models.ports, models.as_of)
    )


def test_time_filter_is_pushed_down_and_top_n_avoids_full_sort(plan, models):
    assert "GreaterThanOrEqual(event_timestamp" in plan(
        panels.count_movements_by_hour(models.raw, models.as_of)
    )
    assert "TakeOrderedAndProject" in steps(plan(panels.get_latest_events(models.raw)))
