"""Tests that bulk loads produce the same tables as small loads without shuffling most of their rows."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.jobs import ingest, marts, staging
from quaywatch.operators.feed import classify_lines
from quaywatch.operators.joins import fingerprints
from quaywatch.operators.merge import differences
from quaywatch.operators.quality import run_tests
from quaywatch.operators.staging import stage_events
from quaywatch.operators.visits import pair_visits
from quaywatch.schemas import SCORES, STAGED_EVENTS, VISITS
from quaywatch.sources.scratch import materialize
from quaywatch.sources.table import Table, estimate_direct_write_tasks
from quaywatch.warehouse import Warehouse
from tests.comparison import assert_tables_equal
from tests.rows import (
    make_arrival,
    make_timestamp,
    make_departure,
    event_id,
    port,
    make_ports_df,
    make_raw_events_df,
    values,
)

NUM_EVENTS = 60_000

# Lower bound on the size of a shuffle of all events, since the random IDs do not compress.
TOTAL_ID_BYTES = 32 * NUM_EVENTS


@pytest.fixture(scope="module")
def reports(spark) -> DataFrame:
    """Generate synthetic arrivals. Every 100th also has a correction that moves it to another day and to port ZZZ."""
    ids = spark.range(NUM_EVENTS, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS event_id"
    )
    original_events = ids.crossJoin(
        F.broadcast(make_raw_events_df(spark, make_arrival(0)).drop("event_id"))
    )
    corrections = {
        "ingested_at": F.lit(make_timestamp(31)),
        "event_timestamp": F.lit(make_timestamp(30)),
        "port_code": F.lit("ZZZ"),
    }
    all_events = original_events.union(
        original_events.filter("id % 100 = 0").withColumns(corrections)
    )
    return materialize(all_events.select(*make_arrival(0)).coalesce(1))


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def test_initial_load_shuffles_only_duplicate_events(spark, warehouse, reports):
    assert (
        0
        < measure_shuffle_bytes(
            spark,
            lambda: staging.merge_into_staging(warehouse, reports, make_timestamp(40)),
        )
        < TOTAL_ID_BYTES
    )
    assert_tables_equal(
        warehouse.staged_events.read().select(*STAGED_EVENTS), stage_events(reports)
    )


def test_input_with_many_partitions_is_written_to_few_files(warehouse, reports):
    staging.merge_into_staging(warehouse, reports.repartition(16), make_timestamp(40))
    assert len(warehouse.staged_events.read().inputFiles()) == 2


def test_diff_skips_closed_visits_unless_affected_by_late_event(
    spark, warehouse, monkeypatch
):
    other_vessel = {"imo_number": "IMO2000002"}
    initial_events = [
        make_arrival(1, 1),
        make_departure(2, 2),
        make_arrival(3, 3),
        make_arrival(4, 1, **other_vessel),
        make_departure(5, 2, **other_vessel),
    ]
    new_events = [
        make_arrival(6, 0, **other_vessel),
        make_departure(7, 9),
        *(make_arrival(100 + n, 9, imo_number=f"IMO{n}") for n in range(60)),
    ]
    staging.merge_into_staging(
        warehouse, make_raw_events_df(spark, *initial_events), make_timestamp(4)
    )
    marts.refresh_visits(warehouse, make_timestamp(4))
    staging.merge_into_staging(
        warehouse, make_raw_events_df(spark, *new_events), make_timestamp(10)
    )
    monkeypatch.setattr(marts, "MIN_BULK_CHANGES", 1)
    with patch.object(marts, "differences", wraps=marts.differences) as differences_spy:
        marts.refresh_visits(warehouse, make_timestamp(10))
    assert values(differences_spy.call_args.args[0], "arrival_event_id") == [
        event_id(3),
        event_id(4),
    ]
    assert_tables_equal(
        warehouse.visits.read().select(*VISITS),
        pair_visits(warehouse.staged_events.read()),
    )


def test_large_table_read_shuffles_only_replaced_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Table(
        session,
        tmp_path,
        {"name": "string", "amount": "bigint"},
        ["name"],
        remembered=["amount"],
    )

    def make_snapshot(step: int) -> DataFrame:
        """Build a snapshot that inserts, updates and deletes keys, and restores those deleted in the previous step."""
        ids = session.range(NUM_EVENTS * (step + 1)).filter(f"id % 500 != {step}")
        return ids.selectExpr(
            "md5(string(id)) AS name", f"if(id % 500 = 9, {step}, id % 7) AS amount"
        )

    table.replace(make_snapshot(0))
    for step in (1, 2):
        table.upsert(
            differences(table.read(), make_snapshot(step), table.key, table.columns)
        )
    assert (
        0
        < measure_shuffle_bytes(
            session, lambda: assert_tables_equal(table.read(), make_snapshot(2))
        )
        < TOTAL_ID_BYTES
    )
    matching_rows = make_snapshot(2).filter("amount = 1")
    assert_tables_equal(
        table.lookup(fingerprints(matching_rows, ["amount"]), ["amount"]), matching_rows
    )
    assert_tables_equal(table.read(2), make_snapshot(1))


def test_quarantine_shuffles_only_events_with_unknown_ports(spark, warehouse, reports):
    warehouse.raw_events.append(reports)
    ports = make_ports_df(spark, port())
    events = stage_events(reports)
    assert (
        0
        < measure_shuffle_bytes(
            spark,
            lambda: staging.rebuild_staging_with_quarantine(
                warehouse, ports, make_timestamp(40)
            ),
        )
        < TOTAL_ID_BYTES
    )
    for table, port_code in (
        (warehouse.staged_events, "AAA"),
        (warehouse.quarantined_events, "ZZZ"),
    ):
        assert_tables_equal(
            table.read().select(*STAGED_EVENTS),
            events.filter(F.col("port_code") == port_code),
        )


def test_stored_events_compress_below_raw_id_size(warehouse, reports):
    warehouse.raw_events.append(reports)
    assert (
        sum(
            file.stat().st_size
            for file in Path(warehouse.raw_events.path).rglob("*.parquet")
        )
        < 0.7 * TOTAL_ID_BYTES
    )


def test_bulk_classification_shuffles_payloads_only_for_duplicate_event_ids(
    spark, reports
):
    line_exprs = [
        "unix_seconds(ingested_at) AS line_id",
        "ingested_at AS received_at",
        "sha2(event_id, 512) AS payload",
    ]
    parsed_lines = reports.selectExpr(
        "*", *line_exprs, "string(NULL) AS reason", "string(NULL) AS field"
    ).hint("merge")
    stored_events = reports.filter("event_id LIKE '00%'")
    results = {}

    def measure_classification_shuffle(bulk: bool) -> int:
        return measure_shuffle_bytes(
            spark,
            lambda: results.update(
                {bulk: classify_lines(parsed_lines, stored_events, bulk).toArrow()}
            ),
        )

    assert (
        measure_classification_shuffle(True) < measure_classification_shuffle(False) / 2
    )
    assert_tables_equal(results[True], results[False])
    assert set(results[True]["reason"].to_pylist()) == {
        None,
        "repeated",
        "already_stored",
    }


def test_pairing_does_not_shuffle_departure_attributes(spark, reports):
    def measure_pairing_shuffle(vessel_name_expr: str) -> int:
        events = reports.withColumns(
            {"event_type": F.lit("DEPARTURE"), "vessel_name": F.expr(vessel_name_expr)}
        )
        return measure_shuffle_bytes(spark, pair_visits(materialize(events)).toArrow)

    assert (
        0
        < measure_pairing_shuffle("sha2(event_id, 256)")
        < measure_pairing_shuffle("'MV Example'") + TOTAL_ID_BYTES / 10
    )


def test_uniqueness_check_does_not_shuffle_all_ids(spark, reports):
    failed_tests = run_tests(
        {"vessel_events": reports}, make_ports_df(spark, port())
    ).filter("NOT passed")
    failure_counts = []
    assert (
        0
        < measure_shuffle_bytes(
            spark,
            lambda: failure_counts.extend(values(failed_tests, "test", "failures")),
        )
        < TOTAL_ID_BYTES
    )
    assert failure_counts == [
        ("relationships", NUM_EVENTS // 100),
        ("unique", NUM_EVENTS // 100),
    ]


def test_large_merge_shuffles_only_duplicate_or_existing_events(
    spark, warehouse, reports
):
    in_first_batch = F.expr("xxhash64(event_id, ingested_at) % 10 = 0")
    staging.merge_into_staging(
        warehouse, reports.filter(in_first_batch), make_timestamp(40)
    )
    second_batch = reports.filter(~in_first_batch)
    assert (
        0
        < measure_shuffle_bytes(
            spark,
            lambda: staging.merge_into_staging(
                warehouse, second_batch, make_timestamp(41)
            ),
        )
        < TOTAL_ID_BYTES
    )
    assert_tables_equal(
        warehouse.staged_events.read().select(*STAGED_EVENTS), stage_events(reports)
    )


def test_ingest_does_not_shuffle_payloads_of_replayed_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session, tmp_path)
    num_lines = ingest.MIN_BULK_LINES
    # Synthetic 128-character payloads that are incompressible and unparseable.
    line_exprs = [
        "id AS line_id",
        "timestamp_seconds(id) AS received_at",
        "sha2(string(id), 512) AS payload",
    ]
    lines = materialize(session.range(num_lines).selectExpr(*line_exprs))
    ingest.ingest_feed(warehouse, lines.filter("line_id % 100 != 7"))
    assert (
        0
        < measure_shuffle_bytes(session, lambda: ingest.ingest_feed(warehouse, lines))
        < 128 * num_lines
    )
    assert values(warehouse.refused_lines.read(), "line_id") == values(lines, "line_id")


def test_large_initial_build_writes_visits_without_extra_shuffle(
    spark, warehouse, reports, monkeypatch
):
    monkeypatch.setattr(marts, "VISITS_PER_TASK", NUM_EVENTS // 2, raising=False)
    staging.merge_into_staging(
        warehouse,
        reports.withColumn("imo_number", F.expr("left(event_id, 3)")),
        make_timestamp(40),
    )
    expected = pair_visits(warehouse.staged_events.read())
    pairing_bytes = measure_shuffle_bytes(spark, expected.toArrow)
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: marts.refresh_visits(warehouse, make_timestamp(40))
        )
        < pairing_bytes + TOTAL_ID_BYTES / 2
    )
    assert_tables_equal(warehouse.visits.read().select(*VISITS), expected)


def test_direct_write_is_skipped_for_small_inputs_and_long_date_ranges(spark):
    assert estimate_direct_write_tasks(spark, 1000, 1, 400_000) is None
    assert estimate_direct_write_tasks(spark, 4 * 10**9, 365, 400_000) is None
    assert estimate_direct_write_tasks(spark, 4 * 10**9, 30, 400_000) == 10_000


def test_pairing_does_not_shuffle_departure_ids(spark, reports):
    departures = materialize(reports.withColumn("event_type", F.lit("DEPARTURE")))
    assert (
        0
        < measure_shuffle_bytes(spark, pair_visits(departures).toArrow)
        < TOTAL_ID_BYTES / 2
    )


def test_departures_with_same_timestamp_each_close_a_visit(strict_spark):
    arrivals = [make_arrival(number, number) for number in range(1, 10)]
    departures = [
        *(make_departure(number, 12) for number in range(11, 18)),
        make_departure(10, 13),
    ]
    visits = pair_visits(make_raw_events_df(strict_spark, *arrivals, *departures))
    assert values(visits, "visit_rank", "departed_at") == list(
        enumerate([*[make_timestamp(12)] * 7, make_timestamp(13), None], start=1)
    )


def test_large_initial_build_writes_scores_without_shuffling_them(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(marts, "SCORES_PER_TASK", NUM_EVENTS // 2, raising=False)
    ports = make_ports_df(
        spark, port(), *(port(f"P{number}") for number in range(1, NUM_EVENTS // 60))
    )
    staging.merge_into_staging(
        warehouse,
        make_raw_events_df(spark, make_arrival(1, 0), make_departure(2, 30)),
        make_timestamp(59),
    )
    expected = marts.compute_scores_from_activity(warehouse, ports, make_timestamp(59))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: marts.refresh_scores(warehouse, ports, make_timestamp(59))
        )
        < 4 * NUM_EVENTS
    )
    assert warehouse.scores.read().count() == NUM_EVENTS
    assert_tables_equal(warehouse.scores.read().select(*SCORES), expected)
