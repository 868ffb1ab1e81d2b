"""Full and incremental refreshes of the visit, activity, score and history tables.

Each incremental table checkpoints the versions of its upstream tables and processes only the changes
since then. An up-to-date step is therefore a no-op, and a skipped or failed step catches up
on its next run.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.jobs.staging import is_quarantine_enabled
from quaywatch.operators.activity import compute_hourly_activity, apply_activity_delta
from quaywatch.operators.history import compute_scd2_changes
from quaywatch.operators.joins import fingerprints, filter_by_keys_or_condition
from quaywatch.operators.merge import (
    DELETED,
    REPLACED,
    differences,
    to_weighted_deltas,
    with_replaced_row,
)
from quaywatch.operators.quality import flag_impossible_stays
from quaywatch.operators.scores import (
    filter_stale_activity,
    build_port_hours,
    port_hours_from,
    score,
    score_basis,
    rebuild_stale_port_hours,
    find_stale_ports,
    rescore_with_new_rate,
)
from quaywatch.operators.visits import VESSEL_PORT_KEY, pair_visits
from quaywatch.schemas import SCORES, VISITS
from quaywatch.sources.scratch import cached, materialize, materialized
from quaywatch.sources.table import Table, estimate_direct_write_tasks
from quaywatch.warehouse import Warehouse

_PORT_KEY = ["port_code"]

# Minimum number of changed events at which unaffected visits are filtered out before diffing against the table.
MIN_BULK_CHANGES = 20_000

# The earliest fraction of a batch's changes is treated as late. This only affects how many visits are filtered out.
_LATE_FRACTION = 0.05

# Changes that reach both this row count and this fraction of a table touch the vessels and ports of most rows. A key
# filter would add a multi-megabyte broadcast to every query and prune almost nothing, so a full scan is used instead.
MIN_FULL_SCAN_ROWS = 1_000
_FULL_SCAN_FRACTION = 0.2

# The equivalent fraction for tables with one row per port.
_FULL_SCAN_PORT_FRACTION = 0.75

# Rows that each task sorts by date and writes during a large initial load (100 to 200 MB).
VISITS_PER_TASK = 400_000
SCORES_PER_TASK = 1_000_000


def add_visit_metadata(visits: DataFrame, run_time: datetime) -> DataFrame:
    """Add the ID, computation timestamp and partition date columns to visits."""
    return visits.withColumns(
        {
            "turnaround_id": F.expr("arrival_event_id"),
            "computed_at": F.lit(run_time),
            "arrival_date": clock.utc_date("arrived_at"),
        }
    )


def add_score_metadata(scores: DataFrame, run_time: datetime) -> DataFrame:
    """Add the ID, computation timestamp and partition date columns to scores."""
    return scores.withColumns(
        {
            "score_id": F.expr("concat(port_code, '@', unix_seconds(score_hour))"),
            "computed_at": F.lit(run_time),
            "score_date": clock.utc_date("score_hour"),
        }
    )


def read_scores(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Read scores from the UTC date of `since` onward, pruning earlier partitions."""
    return warehouse.scores.read().filter(
        F.col("score_date") >= since.astimezone(UTC).date()
    )


def _read_changes_since(source: Table, version: int | None) -> DataFrame | None:
    """Return the rows added and removed after `version` as weighted deltas, or None if unavailable."""
    upserts = None if version is None else source.upserted_since(version)
    return None if upserts is None else to_weighted_deltas(upserts, source.remembered)


def _should_full_scan(
    changed: int, table: Table, min_fraction: float = _FULL_SCAN_FRACTION
) -> bool:
    """Return whether enough rows have changed to justify a full table scan."""
    return (
        changed >= MIN_FULL_SCAN_ROWS
        and changed >= min_fraction * table.unmerged().count()
    )


def _changed_ports_filter(
    changed: DataFrame, table: Table, min_fraction: float
) -> AbstractContextManager[DataFrame | None]:
    """Return a context manager yielding a key filter for the changed ports, or None if a full scan is preferable."""
    return (
        nullcontext()
        if _should_full_scan(changed.count(), table, min_fraction)
        else materialized(fingerprints(changed, _PORT_KEY))
    )


def refresh_visits(warehouse: Warehouse, run_time: datetime) -> None:
    """Update the visit table to match a full recompute from staging, writing only the changed rows.

    A late event renumbers all later visits of its vessel at its port, so each vessel-port key with an
    added or removed event is recomputed from its first event. For large change sets, all keys are recomputed.
    """
    staging_table = warehouse.staged_events
    processed_version = warehouse.visits.progress.get("staging_version")
    if processed_version == staging_table.version:
        return
    changed = _read_changes_since(staging_table, processed_version)
    if changed is None:
        num_tasks = _estimate_visit_writers(staging_table)
        _write_visits(
            warehouse,
            pair_visits(staging_table.read(), tasks=num_tasks),
            None,
            run_time,
            replace=True,
            gather=not num_tasks,
        )
        return
    cutoff_expr = (
        f"percentile_approx(unix_micros(event_timestamp), {_LATE_FRACTION}, 1000)"
    )
    change_count, cutoff = changed.selectExpr("count(*)", cutoff_expr).first()
    if not change_count:
        warehouse.visits.record(staging_version=staging_table.version)
        return
    is_bulk = change_count >= MIN_BULK_CHANGES
    filter_affected = (
        partial(_filter_affected_visits, changed=changed, cut=cutoff)
        if is_bulk
        else None
    )
    if _should_full_scan(change_count, staging_table):
        _write_visits(
            warehouse,
            pair_visits(staging_table.read(), like=staging_table.unmerged()),
            None,
            run_time,
            filter_affected,
        )
        return
    changed_fingerprints = fingerprints(changed, VESSEL_PORT_KEY)
    with (
        # As in staging, a bulk load's key filter stays materialized for the lifetime of the application.
        (
            nullcontext(materialize(changed_fingerprints))
            if is_bulk
            else materialized(changed_fingerprints)
        ) as key_filter,
        cached(staging_table.lookup(key_filter, VESSEL_PORT_KEY)) as affected_events,
    ):
        _write_visits(
            warehouse,
            pair_visits(affected_events),
            key_filter,
            run_time,
            filter_affected,
        )


def _estimate_visit_writers(staging_table: Table) -> int | None:
    """Estimate the direct write tasks for all visits. Dates are weighted by arrivals, so outliers have little effect."""
    arrivals_per_date = (
        staging_table.read()
        .filter("event_type = 'ARRIVAL'")
        .groupBy(staging_table.partition)
        .count()
    )
    visit_count, effective_date_count = arrivals_per_date.selectExpr(
        "sum(count)", "pow(sum(count), 2) / sum(pow(count, 2))"
    ).first()
    return (
        estimate_direct_write_tasks(
            staging_table.spark, visit_count, effective_date_count, VISITS_PER_TASK
        )
        if visit_count
        else None
    )


def _filter_affected_visits(
    visits: DataFrame, changed: DataFrame, cut: int
) -> DataFrame:
    """Return the visits that the changed events may affect. `cut` is any cutoff in epoch microseconds.

    If a vessel-port key has no changes before the cutoff, its earlier events keep their ranks. Any of its
    visits that started and ended before the cutoff is therefore identical in the stored and recomputed data.
    """
    late_key_filter = fingerprints(
        changed.filter(f"unix_micros(event_timestamp) < {cut}"), VESSEL_PORT_KEY
    )
    reaches_cutoff = F.expr(
        f"departed_at IS NULL OR unix_micros(greatest(arrived_at, departed_at)) >= {cut}"
    )
    return filter_by_keys_or_condition(
        visits, late_key_filter, VESSEL_PORT_KEY, reaches_cutoff
    )


def _write_visits(
    warehouse: Warehouse,
    visits: DataFrame,
    key_filter: DataFrame | None,
    run_time: datetime,
    filter_affected: Callable[[DataFrame], DataFrame] | None = None,
    *,
    replace: bool = False,
    gather: bool = True,
) -> None:
    """Replace the visits for the vessel-port keys in `key_filter`, or for all keys if it is None.

    `filter_affected` selects which stored and new visits to diff. `replace` skips the diff and overwrites
    the table. With `gather=False`, the tasks that paired the visits write them directly.
    """

    def write_table(table: Table, rows: DataFrame) -> None:
        version = warehouse.staged_events.version
        if replace:
            table.replace(
                add_visit_metadata(rows, run_time),
                gather=gather,
                staging_version=version,
            )
        else:
            existing = table.lookup(key_filter, VESSEL_PORT_KEY)
            if filter_affected:
                existing = filter_affected(existing)
                rows = filter_affected(rows)
            changes = differences(existing, rows, table.key, VISITS)
            table.upsert(add_visit_metadata(changes, run_time), staging_version=version)

    if not is_quarantine_enabled(warehouse):
        write_table(warehouse.visits, visits)
        return
    with cached(flag_impossible_stays(visits)) as flagged:
        write_table(
            warehouse.quarantined_visits, flagged.filter("failed_test IS NOT NULL")
        )
        write_table(warehouse.visits, flagged.filter("failed_test IS NULL"))


def refresh_activity(warehouse: Warehouse) -> None:
    """Apply changes from the staging and visit tables to the affected port-hours."""
    staging_table = warehouse.staged_events
    visits = warehouse.visits
    table = warehouse.activity
    checkpoint = table.progress
    versions = {
        "staging_version": staging_table.version,
        "visits_version": visits.version,
    }
    if checkpoint == versions:
        return
    event_deltas = _read_changes_since(staging_table, checkpoint.get("staging_version"))
    visit_deltas = _read_changes_since(visits, checkpoint.get("visits_version"))
    if event_deltas is None or visit_deltas is None:
        table.replace(
            compute_hourly_activity(staging_table.read(), visits.read()), **versions
        )
        return
    if event_deltas.isEmpty() and visit_deltas.isEmpty():
        table.record(**versions)
        return
    with (
        materialized(
            compute_hourly_activity(event_deltas, visit_deltas)
        ) as activity_delta,
        materialized(fingerprints(activity_delta, table.key)) as port_hour_filter,
        _changed_ports_filter(
            activity_delta, table, _FULL_SCAN_FRACTION
        ) as port_filter,
    ):
        existing = table.lookup(port_hour_filter, table.key)
        dates = clock.collect_distinct_dates(
            activity_delta.select(clock.epoch_hour_to_timestamp("hour").alias("start")),
            "start",
        )
        affected_visits = visits.lookup(port_filter, _PORT_KEY).filter(
            F.col("arrival_date").isin(dates)
        )
        table.upsert(
            apply_activity_delta(existing, activity_delta, affected_visits), **versions
        )


def compute_scores_from_activity(
    warehouse: Warehouse,
    ports: DataFrame,
    as_of: datetime,
    since: datetime | None = None,
) -> DataFrame:
    """Refresh the visit and activity tables from staging, then compute the scores at `as_of`."""
    refresh_visits(warehouse, as_of)
    refresh_activity(warehouse)
    return score(build_port_hours(warehouse.activity.read(), ports, as_of, since))


def refresh_scores(warehouse: Warehouse, ports: DataFrame, as_of: datetime) -> None:
    """Update the score table to match a full recompute at `as_of`, writing only the changed hours.

    The table checkpoints its basis and activity versions, so only ports with changes in those inputs are
    rescored. All hours are diffed if the first hour has changed, if `as_of` has moved to an earlier hour, or
    if another job has since written scores, which resets `basis_version`.
    """
    refresh_visits(warehouse, as_of)
    refresh_activity(warehouse)
    table = warehouse.scores
    activity = warehouse.activity
    basis = warehouse.score_basis
    basis.replace(score_basis(activity.read(), ports, as_of))
    checkpoint = table.progress
    last_hour = clock.floor_hour(as_of)
    first_hour, port_count = (
        basis.read()
        .selectExpr(f"least(min(first_hour), {last_hour + 1})", "count(berth_capacity)")
        .first()
    )
    progress = {
        "activity_version": activity.version,
        "basis_version": basis.version,
        "first": first_hour,
        "last": last_hour,
    }

    can_resume = (
        checkpoint.get("basis_version")
        and checkpoint["first"] == first_hour
        and checkpoint["last"] <= last_hour
    )
    activity_changes = (
        activity.upserted_since(checkpoint["activity_version"]) if can_resume else None
    )
    if activity_changes is not None:
        scored_hours = range(first_hour, checkpoint["last"] + 1)
        stale_ports = find_stale_ports(
            basis.read(),
            basis.read(checkpoint["basis_version"]),
            activity_changes,
            scored_hours,
        )
        with materialized(
            stale_ports.filter(f"rate_moved OR start <= {last_hour}")
        ) as stale_ports:
            if stale_ports.isEmpty():
                table.record(**progress)
            else:
                _rescore_stale_ports(
                    warehouse, stale_ports, checkpoint["last"], as_of, progress
                )
        return
    hour_count = last_hour + 1 - first_hour
    num_tasks = (
        None
        if table.version
        else estimate_direct_write_tasks(
            warehouse.spark, port_count * hour_count, hour_count / 24, SCORES_PER_TASK
        )
    )
    new_scores = score(
        port_hours_from(activity.read(), ports, as_of, first_hour, num_tasks)
    )
    if table.version:
        table.upsert(
            add_score_metadata(
                differences(table.read(), new_scores, table.key, SCORES), as_of
            ),
            **progress,
        )
    else:
        table.replace(
            add_score_metadata(new_scores, as_of), gather=not num_tasks, **progress
        )


def _get_stale_activity(
    activity: Table,
    stale_ports: DataFrame,
    port_filter: DataFrame | None,
    last_scored_hour: int,
) -> DataFrame:
    """Return each stale port's activity from its `start` hour. Only ports in `port_filter` start in a scored hour."""
    if port_filter is None:
        return filter_stale_activity(activity.read(), stale_ports)
    scored_activity = activity.lookup(port_filter, _PORT_KEY).filter(
        f"hour <= {last_scored_hour}"
    )
    return filter_stale_activity(
        scored_activity.union(activity.read().filter(f"hour > {last_scored_hour}")),
        stale_ports,
    )


def _get_affected_scores(
    scores: Table, stale_ports: DataFrame, port_filter: DataFrame | None
) -> DataFrame:
    """Return the stored scores that may be stale, joined to their port's current score basis."""
    return (
        scores.lookup(port_filter, _PORT_KEY)
        .select(*SCORES, clock.epoch_hour("score_hour").alias("hour"))
        .join(stale_ports.drop("berth_capacity"), "port_code")
        .filter("hour >= start OR rate_moved AND arrivals_count > 0")
    )


def _rescore_stale_ports(
    warehouse: Warehouse,
    stale_ports: DataFrame,
    last_scored_hour: int,
    as_of: datetime,
    progress: dict,
) -> None:
    """Rescore each stale port from its `start` hour. If its rate changed, also update earlier hours with arrivals."""
    table = warehouse.scores
    basis = warehouse.score_basis
    needs_backfill = f"start <= {last_scored_hour}"
    with (
        _changed_ports_filter(
            stale_ports.filter(needs_backfill), basis, _FULL_SCAN_PORT_FRACTION
        ) as backfill_port_filter,
        _changed_ports_filter(
            stale_ports.filter(f"rate_moved OR {needs_backfill}"),
            basis,
            _FULL_SCAN_PORT_FRACTION,
        ) as affected_port_filter,
        materialized(
            _get_stale_activity(
                warehouse.activity, stale_ports, backfill_port_filter, last_scored_hour
            )
        ) as recent_activity,
        cached(
            _get_affected_scores(table, stale_ports, affected_port_filter)
        ) as affected_scores,
    ):
        new_scores = score(
            rebuild_stale_port_hours(recent_activity, stale_ports, as_of)
        )
        old_values_expr = f"struct({', '.join(name for name in SCORES if name not in table.key)}) AS {REPLACED}"
        rate_updates = (
            rescore_with_new_rate(
                affected_scores.filter("hour < start").selectExpr("*", old_values_expr)
            )
            .filter(f"congestion_score != {REPLACED}.congestion_score")
            .selectExpr(*SCORES, REPLACED, f"false AS {DELETED}")
        )
        changes = differences(
            affected_scores.filter("hour >= start"), new_scores, table.key, SCORES
        ).unionByName(rate_updates)
        table.upsert(add_score_metadata(changes, as_of), **progress)


def extend_scores(warehouse: Warehouse, ports: DataFrame, as_of: datetime) -> None:
    """Score from the last stored hour, which was incomplete, through `as_of`. Earlier hours are unchanged.

    Unlike with `refresh_scores`, earlier hours become stale as late reports arrive;
    use `rebuild_days` to backfill them.
    """
    table = warehouse.scores
    last_hour_micros = (
        table.read().selectExpr("unix_micros(max(score_hour))").first()[0]
    )
    if last_hour_micros is None:
        table.replace(
            add_score_metadata(
                compute_scores_from_activity(warehouse, ports, as_of), as_of
            )
        )
        return
    resume_from = clock.from_micros(last_hour_micros)
    last_hour_scores = read_scores(warehouse, since=resume_from).filter(
        F.col("score_hour") == resume_from
    )
    new_scores = compute_scores_from_activity(
        warehouse, ports, as_of, since=resume_from
    )
    table.upsert(
        add_score_metadata(
            with_replaced_row(new_scores, last_hour_scores, table.key), as_of
        ),
        basis_version=0,
    )


def rebuild_days(
    warehouse: Warehouse, ports: DataFrame, first: date, last: date, as_of: datetime
) -> DataFrame:
    """Backfill scores for UTC dates `first` through `last`, and return the hours whose score or occupancy changed."""
    table = warehouse.scores
    version_before = warehouse.scores.version
    new_scores = compute_scores_from_activity(
        warehouse, ports, as_of, since=datetime.combine(first, time(), UTC)
    )
    existing = table.read().filter(F.col("score_date").between(first, last))
    changes = differences(
        existing,
        new_scores.filter(clock.utc_date("score_hour") <= last),
        table.key,
        SCORES,
    )
    table.upsert(add_score_metadata(changes, as_of), basis_version=0)
    return (
        table.upserted_since(version_before)
        .selectExpr(
            *table.key,
            f"{REPLACED}.active_vessels AS old_active_vessels",
            "active_vessels AS new_active_vessels",
            f"{REPLACED}.congestion_score AS old_score",
            "congestion_score AS new_score",
            f"{REPLACED}.congestion_level AS old_level",
            "congestion_level AS new_level",
        )
        .filter(
            "new_score IS NOT NULL AND NOT (old_active_vessels <=> new_active_vessels AND old_score <=> new_score)"
        )
    )


def take_snapshot(warehouse: Warehouse, scores: DataFrame, hour: datetime) -> None:
    """Merge one hour's scores into the SCD Type 2 history, closing changed versions and inserting new ones."""
    history = warehouse.level_history
    history.upsert(
        compute_scd2_changes(history.read(), scores.filter(F.col("score_hour") == hour))
    )
