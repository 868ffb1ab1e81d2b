"""Tests that a step broadcasts each key filter once and never broadcasts stored rows, regardless of batch count."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from quaywatch.derived import DerivedModels
from quaywatch.jobs import marts, staging
from quaywatch.schemas import SCORES, VISITS
from quaywatch.sources.table import Table
from quaywatch.warehouse import Warehouse
from tests.comparison import assert_tables_equal
from tests.rows import (
    make_arrival,
    make_timestamp,
    make_departure,
    port,
    make_ports_df,
    make_raw_events_df,
)


@pytest.fixture
def broadcasts(capsys, monkeypatch):
    """Return a function that executes a DataFrame and counts its broadcasts. Forces the large-table read path."""
    monkeypatch.setattr("quaywatch.sources.table.MIN_SPLIT_BYTES", 0)

    def count_broadcasts(df: DataFrame) -> int:
        df.collect()
        capsys.readouterr()
        df.explain()
        broadcast_pattern = (
            r"BroadcastQueryStage \d+\n[ :+-]*BroadcastExchange .*plan_id=(\d+)"
        )
        return len(set(re.findall(broadcast_pattern, capsys.readouterr().out)))

    return count_broadcasts


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, tmp_path)


def stage_batch(warehouse: Warehouse, batch_index: int) -> None:
    """Stage a batch that corrects the first arrival and adds a visit."""
    corrected_arrival = make_arrival(
        1,
        1,
        expected_duration_hrs=5 + batch_index,
        ingested_at=make_timestamp(4 + batch_index),
    )
    raw_events = make_raw_events_df(
        warehouse.spark,
        corrected_arrival,
        make_departure(10 + batch_index, 2 + batch_index),
        make_arrival(20 + batch_index, 3 + batch_index),
    )
    staging.merge_into_staging(warehouse, raw_events, make_timestamp(4 + batch_index))


def count_broadcasts_per_upsert(table: Table, count_broadcasts) -> list[int]:
    counts, original_upsert = [], table.upsert

    def count_and_upsert(df: DataFrame, **progress: int) -> None:
        counts.append(count_broadcasts(df))
        original_upsert(df, **progress)

    table.upsert = count_and_upsert
    return counts


def test_incremental_batch_broadcasts_two_filters_per_table_read(warehouse, broadcasts):
    event_broadcasts, activity_broadcasts = (
        count_broadcasts_per_upsert(table, broadcasts)
        for table in (warehouse.staged_events, warehouse.activity)
    )
    for batch_index in range(3):
        stage_batch(warehouse, batch_index)
        marts.refresh_visits(warehouse, make_timestamp(4 + batch_index))
        marts.refresh_activity(warehouse)
    assert (event_broadcasts[-1], activity_broadcasts[-1]) == (2, 4)


def test_score_refresh_broadcasts_only_score_table_filters(warehouse, broadcasts):
    score_broadcasts = count_broadcasts_per_upsert(warehouse.scores, broadcasts)
    ports = make_ports_df(warehouse.spark, port())
    for batch_index in range(3):
        stage_batch(warehouse, batch_index)
        marts.refresh_scores(warehouse, ports, make_timestamp(4 + batch_index))
    assert score_broadcasts[-1] == 2


def test_upserted_keys_are_not_broadcast_even_for_small_files(
    spark, tmp_path, broadcasts
):
    table = Table(spark, tmp_path, {"id": "bigint", "amount": "int"}, ["id"])
    table.replace(spark.range(100).selectExpr("id", "1 AS amount"))
    table.upsert(spark.range(50).selectExpr("id", "2 AS amount"))
    assert broadcasts(table.read()) == 1


def test_batch_affecting_most_ports_skips_vessel_and_port_filters(warehouse):
    spark = warehouse.spark
    port_calls = {
        n: {"port_code": f"P{n}", "imo_number": f"IMO{n}"} for n in range(1200)
    }
    ports = make_ports_df(
        spark, *(port(port_call["port_code"]) for port_call in port_calls.values())
    )
    initial_events = [
        make_arrival(n, 1, **port_call) for n, port_call in port_calls.items()
    ]
    corrected_arrival = make_arrival(
        1199, 1, ingested_at=make_timestamp(4), **port_calls[0]
    )
    new_events = [
        corrected_arrival,
        *(make_departure(2000 + n, 3, **port_calls[n]) for n in range(1100)),
    ]
    staging.merge_into_staging(
        warehouse, make_raw_events_df(spark, *initial_events), make_timestamp(2)
    )
    marts.refresh_scores(warehouse, ports, make_timestamp(2))
    staging.merge_into_staging(
        warehouse, make_raw_events_df(spark, *new_events), make_timestamp(4)
    )
    with patch.object(
        marts, "fingerprints", wraps=marts.fingerprints
    ) as fingerprints_spy:
        marts.refresh_scores(warehouse, ports, make_timestamp(4))
    assert [call.args[1] for call in fingerprints_spy.call_args_list] == [
        warehouse.activity.key
    ]
    assert warehouse.visits.upserted_since(1).count() == len(new_events)
    full_refresh = DerivedModels(
        make_raw_events_df(spark, *initial_events, *new_events),
        ports,
        make_timestamp(4),
    )
    assert_tables_equal(
        warehouse.visits.read().select(*VISITS), full_refresh.visits.select(*VISITS)
    )
    assert_tables_equal(warehouse.scores.read().select(*SCORES), full_refresh.scores())


def test_large_write_triggers_full_jvm_gc(spark, tmp_path):
    java = spark._jvm.java
    table = Table(spark, tmp_path, {"name": "string"}, ["name"])
    jvm_object = java.lang.Object()
    weak_ref = java.lang.ref.WeakReference(jvm_object)
    # Promote the object to the old generation, like the broadcasts of a long-running query, so minor GCs skip it.
    java.lang.System.gc()
    spark.sparkContext._gateway.detach(jvm_object)
    table.upsert(spark.range(1_000_000).selectExpr("sha2(string(id), 256) AS name"))
    assert weak_ref.get() is None
