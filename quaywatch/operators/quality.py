"""Data tests and constraint checks for the keys, accepted values and ranges that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.functions.levels import LEVELS
from quaywatch.operators.joins import (
    fingerprints,
    join_salted,
    narrow_to,
    find_duplicate_fingerprints,
)
from quaywatch.operators.ordered import previous_row, with_window_columns
from quaywatch.schemas import (
    EVENT_MAX_LENGTHS,
    EVENT_POSITIVE_COLUMNS,
    EVENT_ACCEPTED_VALUES,
    VESSEL_EVENTS_SCHEMA,
    build_in_predicate,
)
from quaywatch.sources.scratch import materialize

TEST_RESULTS_SCHEMA = {
    "model": "string",
    "test": "string",
    "column_name": "string",
    "failures": "bigint",
    "passed": "boolean",
}


@dataclass(frozen=True)
class DataTest:
    """A single-column data test. `suspect` is a SQL predicate that selects candidate failures."""

    kind: str
    column: str
    suspect: str

    @property
    def name(self) -> str:
        """The test identifier used in reports and quarantine tables."""
        return f"{self.kind}:{self.column}"


def unique(column: str) -> DataTest:
    """Build a test that counts one failure per duplicated value."""
    return DataTest("unique", column, f"{column} IS NOT NULL")


def not_null(*columns: str) -> list[DataTest]:
    """Build a test for each column that counts one failure per null."""
    return [DataTest("not_null", column, f"{column} IS NULL") for column in columns]


def accepted_values(column: str, values: Iterable[str]) -> DataTest:
    """Build a test that counts one failure per distinct value not in `values`."""
    return DataTest(
        "accepted_values", column, f"NOT {build_in_predicate(column, values)}"
    )


KNOWN_PORT = DataTest("relationships", "port_code", "port_code IS NOT NULL")
POSITIVE_STAY = DataTest("positive", "actual_duration_hrs", "actual_duration_hrs <= 0")
SCORE_IN_RANGE = DataTest(
    "in_range", "congestion_score", "congestion_score NOT BETWEEN 0 AND 100"
)

_TYPE_TESTS = [
    accepted_values(column, values) for column, values in EVENT_ACCEPTED_VALUES.items()
]
_EVENT_TESTS = [
    unique("event_id"),
    *not_null("event_id", "port_code"),
    *_TYPE_TESTS,
    KNOWN_PORT,
]

DATA_TESTS: Mapping[str, Sequence[DataTest]] = {
    "vessel_events": _EVENT_TESTS,
    "ports": [unique("port_code"), *not_null("port_code")],
    "stg_vessel_events": [
        *_EVENT_TESTS,
        *not_null(
            "event_type",
            "cargo_type",
            "event_hour",
            "is_peak_hour",
            "gross_tonnage",
            "expected_duration_hrs",
        ),
    ],
    "vessel_turnaround": [
        unique("turnaround_id"),
        *not_null("turnaround_id", "port_code", "imo_number", "arrived_at"),
        KNOWN_PORT,
        POSITIVE_STAY,
    ],
    "congestion_scores": [
        unique("score_id"),
        *not_null("score_id", "port_code", "congestion_score"),
        accepted_values("congestion_level", LEVELS.labels),
        SCORE_IN_RANGE,
    ],
}


def _find_candidate_failures(df: DataFrame, tests: Mapping[int, DataTest]) -> DataFrame:
    """Return the test index and column value for every test predicate each row matches, in a single scan."""
    candidates_sql = ", ".join(
        f"if({test.suspect}, struct({index} AS number, string({test.column}) AS value), NULL)"
        for index, test in tests.items()
    )
    return df.selectExpr(f"inline(array({candidates_sql}))").filter(
        "number IS NOT NULL"
    )


def run_tests(
    models: Mapping[str, DataFrame],
    ports: DataFrame,
    tests: Mapping[str, Sequence[DataTest]] = DATA_TESTS,
) -> DataFrame:
    """Run the given models' tests and return one row per test. All tests share the same shuffles.

    Uniqueness tests count hashes first, then get exact counts for candidate duplicates only, so the
    remaining values are never shuffled as strings.
    """
    indexed_tests = dict(
        enumerate((model, test) for model in models for test in tests[model])
    )
    candidate_dfs, key_dfs = [], []
    for model, df in models.items():
        model_tests = {
            index: test
            for index, (test_model, test) in indexed_tests.items()
            if test_model == model
        }
        if uniqueness_tests := {
            index: test for index, test in model_tests.items() if test.kind == "unique"
        }:
            key_dfs.append(_find_candidate_failures(df, uniqueness_tests))
        if other_tests := {
            index: test for index, test in model_tests.items() if test.kind != "unique"
        }:
            candidate_dfs.append(_find_candidate_failures(df, other_tests))
    if key_dfs:
        key_values = reduce(DataFrame.union, key_dfs)
        key_columns = ["number", "value"]
        candidate_dfs.append(
            narrow_to(
                key_values,
                find_duplicate_fingerprints(key_values, key_columns),
                key_columns,
            )
        )
    metadata_sql = ", ".join(
        f"struct({model!r} AS model, {test.kind!r} AS test, {test.column!r} AS column_name)"
        for model, test in indexed_tests.values()
    )
    failures_sql = """CASE WHEN test IN ('unique', 'accepted_values') THEN 1
                       WHEN test = 'relationships' AND is_port THEN 0 ELSE occurrences END"""
    candidate_counts = (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy("number", "value")
        .agg(F.expr("count(*) AS occurrences"))
        .withColumn("test", F.expr(f"array({metadata_sql})[number].test"))
        .filter("test != 'unique' OR occurrences > 1")
        .join(
            ports.selectExpr("port_code AS value", "true AS is_port").distinct(),
            "value",
            "left",
        )
    )
    totals_sql = ", ".join(
        f"coalesce(sum(failures) FILTER (WHERE number = {index}), 0)"
        for index in indexed_tests
    )
    return (
        candidate_counts.selectExpr("number", f"{failures_sql} AS failures")
        .selectExpr(f"array({totals_sql}) AS totals")
        .selectExpr("posexplode(totals) AS (number, failures)")
        .selectExpr(f"array({metadata_sql})[number] AS declared", "failures")
        .selectExpr("declared.*", "failures", "failures = 0 AS passed")
    )


def update_test_results(
    results: DataFrame,
    replaced: Mapping[str, DataFrame],
    written: Mapping[str, DataFrame],
    ports: DataFrame,
) -> DataFrame:
    """Update test results incrementally: add failures in newly written rows and subtract those in replaced rows."""
    results = results.unionByName(run_tests(written, ports))
    if replaced:
        results = results.unionByName(
            run_tests(replaced, ports).withColumn("failures", -F.col("failures"))
        )
    return results.groupBy("model", "test", "column_name").agg(
        F.expr("sum(failures) AS failures"), F.expr("sum(failures) = 0 AS passed")
    )


def hash_port_codes(ports: DataFrame) -> int:
    """Return a checksum of the distinct port codes, used to detect added or removed ports."""
    return (
        ports.select("port_code")
        .distinct()
        .selectExpr("coalesce(bit_xor(xxhash64(port_code)), 0)")
        .first()[0]
    )


def find_duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Return event IDs with multiple raw rows, flagging those whose rows differ in more than `ingested_at`.

    Rows are compared by a 64-bit hash to avoid shuffling their contents. Only rows with the same ID
    are compared, so the chance of missing a conflict is 2^-64 per ID regardless of table size.
    """
    content_columns = (
        name for name in VESSEL_EVENTS_SCHEMA if name not in ("event_id", "ingested_at")
    )
    content_hash_sql = f"xxhash64({', '.join(f'{name}, isnull({name})' for name in content_columns)}) AS content"
    return (
        raw.groupBy("event_id", "ingested_at", F.expr(content_hash_sql))
        .count()
        .groupBy("event_id")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS sendings"),
            F.expr("min(ingested_at) AS first_ingested_at"),
            F.expr("max(ingested_at) AS last_ingested_at"),
            F.expr("min(content) != max(content) AS conflicting"),
        )
        .filter("row_count > 1")
    )


def summarize_corrections(raw: DataFrame) -> DataFrame:
    """Count value changes in resent events per source and column, with the time since the previous version."""
    fields = [
        name
        for name in VESSEL_EVENTS_SCHEMA
        if name not in ("event_id", "source", "ingested_at")
    ]
    changed_columns_sql = ", ".join(
        f"if({name} <=> earlier.{name}, NULL, {name!r})" for name in fields
    )
    window_columns = {"earlier": previous_row("ingested_at", *fields)}
    resent_ids = (
        raw.groupBy("event_id")
        .agg(F.expr("min(ingested_at) < max(ingested_at) AS resent"))
        .filter("resent")
    )
    event_versions = materialize(
        narrow_to(raw, fingerprints(resent_ids, ["event_id"]), ["event_id"]).distinct()
    )
    return (
        with_window_columns(
            event_versions, ["event_id"], ["ingested_at"], window_columns
        )
        .filter("earlier IS NOT NULL")
        .withColumn(
            "after_s", clock.seconds_between("earlier.ingested_at", "ingested_at")
        )
        .selectExpr(
            "source", "after_s", f"explode(array({changed_columns_sql})) AS column_name"
        )
        .filter("column_name IS NOT NULL")
        .groupBy("source", "column_name")
        .agg(
            F.expr("count(*) AS corrections"),
            F.expr("avg(after_s) / 3600 AS avg_after_hrs"),
            F.expr("max(after_s) / 3600 AS max_after_hrs"),
        )
    )


def count_invalid_values(
    df: DataFrame, tests: Sequence[DataTest] = tuple(_TYPE_TESTS)
) -> DataFrame:
    """Count the rows for each value that fails an `accepted_values` test."""
    column_names_sql = ", ".join(repr(test.column) for test in tests)
    return (
        _find_candidate_failures(df, dict(enumerate(tests)))
        .groupBy("number", "value")
        .count()
        .selectExpr(
            f"array({column_names_sql})[number] AS column_name",
            "value AS bad_value",
            "count AS row_count",
        )
    )


def count_unknown_ports(df: DataFrame, ports: DataFrame) -> DataFrame:
    """Count rows per `model` for each `port_code` missing from the ports dimension."""
    return (
        df.filter(KNOWN_PORT.suspect)
        .groupBy("model", "port_code")
        .count()
        .join(ports, "port_code", "left_anti")
        .selectExpr("model", "port_code", "count AS row_count")
    )


def flag_unknown_ports(events: DataFrame, ports: DataFrame) -> DataFrame:
    """Add `failed_test`, which is null unless the row's port is missing from the dimension. `events` is read twice."""
    known_ports = ports.selectExpr("port_code", "true AS is_port")
    flagged = join_salted(
        events, known_ports, "port_code", spread_by="event_id", how="left"
    )
    return flagged.selectExpr(
        *events.columns, f"if(is_port, NULL, {KNOWN_PORT.name!r}) AS failed_test"
    )


def flag_impossible_stays(visits: DataFrame) -> DataFrame:
    """Add `failed_test`, which is null unless the visit's duration is zero or negative."""
    return visits.selectExpr(
        "*", f"if({POSITIVE_STAY.suspect}, {POSITIVE_STAY.name!r}, NULL) AS failed_test"
    )


def count_constraint_violations(raw: DataFrame) -> DataFrame:
    """Count the raw rows that violate each not-null, length, check and primary key constraint."""
    violation_predicates = {
        **{
            ("not_null", name): f"{name} IS NULL"
            for name in VESSEL_EVENTS_SCHEMA
            if name != "shipping_line"
        },
        **{
            ("max_length", name): f"length({name}) > {limit}"
            for name, limit in EVENT_MAX_LENGTHS.items()
        },
        **{("check", test.column): test.suspect for test in _TYPE_TESTS},
        **{("check", name): f"{name} <= 0" for name in EVENT_POSITIVE_COLUMNS},
    }
    counts_sql = ", ".join(
        f"struct({rule!r} AS rule, {name!r} AS column_name, count_if({predicate}) AS violations)"
        for (rule, name), predicate in violation_predicates.items()
    )
    row_violations = raw.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        "inline(counts)"
    )
    # Aggregate separately so that the distinct count shuffles only the IDs.
    primary_key_violations = raw.selectExpr(
        "'primary_key' AS rule",
        "'event_id' AS column_name",
        "count(*) - count(DISTINCT event_id) AS violations",
    )
    return row_violations.union(primary_key_violations).selectExpr(
        "*", "violations = 0 AS passed"
    )
