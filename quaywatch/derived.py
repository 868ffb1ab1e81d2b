"""Staged events, visits and scores computed directly from raw events, without a warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from quaywatch.operators import scores, staging
from quaywatch.operators.activity import STAY_COLUMNS, compute_activity_from_pairs
from quaywatch.operators.visits import pair_by_rank, pairs_to_visits
from quaywatch.sources.scratch import materialize


class DerivedModels:
    """Staging, visit and score models, built lazily from a table of raw events.

    Hourly activity is computed from the events in a single pass. Callers that need both visits and
    scores, or read the visits twice, should call `store_visits` first to avoid recomputing the pairs.
    """

    def __init__(
        self, raw_events: DataFrame, ports: DataFrame, as_of: datetime | None = None
    ):
        self.raw = raw_events
        self.ports = ports
        self._as_of = as_of

    @cached_property
    def as_of(self) -> datetime:
        """The as-of time, defaulting to the latest ingestion time."""
        return self._as_of or staging.get_as_of_time(self.raw)

    @cached_property
    def events(self) -> DataFrame:
        """The staged events."""
        return staging.stage_events(self.raw)

    @cached_property
    def like_events(self) -> DataFrame:
        """An approximation of `events` that can be counted and sampled without a shuffle."""
        return staging.trim_vessel_fields(self.raw)

    @cached_property
    def pairs(self) -> DataFrame:
        """Arrivals and departures paired by rank, including unmatched departures."""
        return pair_by_rank(self.events, self.like_events)

    def store_events(self) -> DerivedModels:
        """Materialize the staged events for callers that need them in addition to visits or scores."""
        self.events = self.like_events = materialize(self.events)
        return self

    def store_visits(self, *columns: str) -> DerivedModels:
        """Materialize the event pairs, selecting only `columns` and the columns required for scoring."""
        self.pairs = materialize(
            self.pairs.selectExpr(*dict.fromkeys((*columns, *STAY_COLUMNS)))
        )
        return self

    @property
    def visits(self) -> DataFrame:
        """The visits, with one row per arrival."""
        return pairs_to_visits(self.pairs)

    @cached_property
    def activity(self) -> DataFrame:
        """Hourly activity, materialized because scoring first has to look up its earliest hour."""
        return materialize(compute_activity_from_pairs(self.pairs))

    def hours(self, since: datetime | None = None) -> DataFrame:
        """Return the scoring inputs per port and hour, optionally from `since` onward."""
        return scores.build_port_hours(self.activity, self.ports, self.as_of, since)

    def scores(self, since: datetime | None = None) -> DataFrame:
        """Return the hourly congestion scores, optionally from `since` onward."""
        return scores.score(self.hours(since))
