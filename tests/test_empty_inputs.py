"""Tests that every query handles a new installation, which has ports but no events yet."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from quaywatch.plans.catalog import QUERIES
from tests.rows import port, write_inputs

EMPTY_INPUT_ROW_COUNTS = {
    "alert_threshold_sweep": 11,
    "dashboard_refresh": 11,
    "departure_outlook": 1,
    "dq_report": 33,
    "dq_table_constraints": 26,
    "kpi_tiles_today": 1,
    "port_choices": 1,
    "port_dimension_load": 1,
    "port_network_rank": 1,
    "port_trade_groups": 1,
    "scheduled_cycle": 6,
    "scheduled_cycle_resume": 1,
    "stream_feed_to_dashboard": 1,
    "traffic_by_local_hour": 24,
    "unresolved_alerts": 1,
}


def test_every_query_runs_without_any_events(spark, tmp_path):
    folder = write_inputs(tmp_path, ports=[port()])
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda query_fn: query_fn(spark, folder).collect(), query)
            for name, query in QUERIES.items()
        }
    results = {
        name: future.exception() or len(future.result())
        for name, future in futures.items()
    }
    assert {
        name: result for name, result in results.items() if result
    } == EMPTY_INPUT_ROW_COUNTS
