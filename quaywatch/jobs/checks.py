"""Full and incremental data quality tests for warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quaywatch.operators.joins import fingerprints
from quaywatch.operators.merge import DELETED, deduplicate_by_key
from quaywatch.operators.quality import update_test_results, hash_port_codes, run_tests
from quaywatch.sources.table import Table
from quaywatch.warehouse import Warehouse


@dataclass(frozen=True)
class QualityReport:
    """The stored results of a data quality test run."""

    results: DataFrame

    @property
    def failed(self) -> DataFrame:
        """The tests with at least one failure."""
        return self.results.filter("NOT passed")

    def passed(self) -> bool:
        """Return whether all tests passed."""
        return self.failed.isEmpty()


def _get_model_tables(warehouse: Warehouse) -> dict[str, Table]:
    return {
        "stg_vessel_events": warehouse.staged_events,
        "vessel_turnaround": warehouse.visits,
        "congestion_scores": warehouse.scores,
    }


def _get_input_versions(warehouse: Warehouse, ports: DataFrame) -> dict[str, int]:
    return {"ports": hash_port_codes(ports)} | {
        name: table.version for name, table in _get_model_tables(warehouse).items()
    }


def run_data_tests(
    warehouse: Warehouse, ports: DataFrame, include_sources: bool = False
) -> QualityReport:
    """Run all tests on the staging, visit and score tables, and optionally their sources, and store the results."""
    source_dfs = (
        {"vessel_events": warehouse.raw_events.read(), "ports": ports}
        if include_sources
        else {}
    )
    model_dfs = {
        name: table.read() for name, table in _get_model_tables(warehouse).items()
    }
    input_versions = {} if include_sources else _get_input_versions(warehouse, ports)
    warehouse.test_results.replace(
        run_tests(source_dfs | model_dfs, ports), **input_versions
    )
    return QualityReport(warehouse.test_results.read())


def refresh_data_tests(warehouse: Warehouse, ports: DataFrame) -> QualityReport:
    """Compute the results of `run_data_tests` incrementally, testing only keys upserted since the last run.

    Failure counts are additive across keys because each model's unique column is derived from its key.
    Falls back to a full run when counts are not additive: after a rebuild, a change to the port list, or a
    failure that counts distinct values. A model with no previous failures has nothing to subtract, so its
    previous rows are not read.
    """
    results_table = warehouse.test_results
    model_tables = _get_model_tables(warehouse)
    tested_versions = warehouse.test_results.progress
    if not tested_versions:
        return run_data_tests(warehouse, ports)
    input_versions = _get_input_versions(warehouse, ports)
    upserts = {
        name: table.upserted_since(tested_versions[name])
        for name, table in model_tables.items()
    }
    failed_tests = QualityReport(results_table.read()).failed.collect()
    if (
        input_versions["ports"] != tested_versions["ports"]
        or any(df is None for df in upserts.values())
        or any(result.test == "accepted_values" for result in failed_tests)
    ):
        return run_data_tests(warehouse, ports)

    previous_dfs, updated_dfs = {}, {}
    for name, table in model_tables.items():
        if not upserts[name].inputFiles():
            continue
        updated_dfs[name] = deduplicate_by_key(
            upserts[name], table.key, "_version DESC"
        ).filter(f"NOT {DELETED}")
        if any(result.model == name for result in failed_tests):
            candidates_df = table.lookup(
                fingerprints(upserts[name], table.key), table.key, tested_versions[name]
            )
            previous_dfs[name] = candidates_df.join(
                upserts[name], list(table.key), "left_semi"
            )
    if updated_dfs:
        results_table.replace(
            update_test_results(results_table.read(), previous_dfs, updated_dfs, ports),
            **input_versions,
        )
    return QualityReport(results_table.read())
