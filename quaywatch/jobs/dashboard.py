"""Publish dashboard panels as small tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from quaywatch.functions import clock
from quaywatch.jobs.ingest import get_latest_ingestion_time
from quaywatch.jobs.marts import read_scores
from quaywatch.operators import panels
from quaywatch.operators.visits import get_open_visits
from quaywatch.sources.table import Table
from quaywatch.warehouse import Warehouse


@dataclass(frozen=True)
class DashboardState:
    """A point-in-time snapshot of the source tables shared by the dashboard panels."""

    as_of: datetime
    raw: DataFrame
    visits: DataFrame
    scores: DataFrame
    ports: DataFrame
    alert_log: DataFrame

    @classmethod
    def of(
        cls, warehouse: Warehouse, ports: DataFrame, as_of: datetime | None = None
    ) -> DashboardState:
        """Create a snapshot of the current warehouse state that is unaffected by later writes."""
        raw_df = warehouse.raw_events.read()
        as_of = as_of or get_latest_ingestion_time(warehouse.raw_events)
        scores_df = read_scores(warehouse, since=as_of - clock.WEEK)
        return cls(
            as_of,
            raw_df,
            warehouse.visits.read(),
            scores_df,
            ports,
            warehouse.alert_log.read(),
        )

    def panels(self) -> dict[str, DataFrame]:
        """Return the DataFrame for each panel, keyed by panel name."""
        return {
            "current_scores": panels.current_scores(self.scores, self.as_of),
            "unresolved_alerts": panels.unresolved_alerts(self.alert_log),
            "berth_utilisation_now": panels.get_berth_utilisation(
                self.scores, self.ports, self.as_of
            ),
            "active_vessels_longest": panels.get_longest_open_visits(
                get_open_visits(self.visits, self.as_of)
            ),
            "kpi_tiles_today": panels.compute_headline_kpis(
                self.scores, self.raw, self.visits, self.as_of
            ),
            "score_trend_24h": panels.get_score_trend(self.scores, self.as_of),
            "hourly_arr_dep_today": panels.count_movements_by_hour(
                self.raw, self.as_of
            ),
            "port_ranking_7d": panels.rank_ports(self.scores, self.ports, self.as_of),
            "worst_delayed_7d": panels.get_worst_delays(self.visits, self.as_of),
            "live_event_feed": panels.get_latest_events(self.raw),
            "port_choices": panels.port_choices(self.ports),
        }


def publish_panels(warehouse: Warehouse, state: DashboardState) -> dict[str, Table]:
    """Overwrite each panel table under `dashboard/`. The writes are independent, so they run concurrently."""
    panel_dfs = state.panels()
    tables = {
        name: warehouse.panel(name, dict(df.dtypes)) for name, df in panel_dfs.items()
    }

    def publish_panel(name: str) -> None:
        tables[name].replace(panel_dfs[name], refreshed_at=clock.to_micros(state.as_of))

    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(warehouse.spark)(publish_panel), name)
            for name in tables
        ]
    for future in futures:
        future.result()
    return tables
