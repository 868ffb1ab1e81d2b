"""Replay a stored table through a streaming job to backfill history with the same code that runs live."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quaywatch.sources.scratch import create_scratch_folder
from quaywatch.sources.table import COMPRESSION
from quaywatch.streaming.runner import read_landing_stream

NUM_REPLAY_BATCHES = 3


class TableReplay:
    """Replays a table into a new landing folder in batches ordered by a timestamp column."""

    def __init__(
        self, df: DataFrame, timestamp: str, num_batches: int = NUM_REPLAY_BATCHES
    ):
        self._rows = df
        self._instant = f"unix_micros({timestamp})"
        self._deliveries = num_batches
        self._landing = create_scratch_folder(df.sparkSession, "landing")
        self.stream = read_landing_stream(
            df.sparkSession, self._landing, dict(df.dtypes)
        )

    def deliver(self) -> Iterator[int]:
        """Write one batch of roughly equal size per iteration. Each row is written once, with null timestamps last."""
        percentiles = ", ".join(
            f"{index / self._deliveries}D" for index in range(1, self._deliveries + 1)
        )
        cutoffs = self._rows.selectExpr(
            f"percentile_approx({self._instant}, array({percentiles}), 100)"
        ).first()[0]
        cutoff_filters = [
            f"({self._instant} <= {cutoff}) IS TRUE"
            for cutoff in (cutoffs or [0] * self._deliveries)[:-1]
        ]
        for index, (previous_filter, current_filter) in enumerate(
            pairwise(["false", *cutoff_filters, "true"])
        ):
            batch_df = self._rows.filter(
                f"{current_filter} AND NOT ({previous_filter})"
            )
            batch_df.write.parquet(f"{self._landing}/{index}", compression=COMPRESSION)
            yield index


def run_replays(
    start_job: Callable[..., StreamingQuery], *replays: TableReplay
) -> None:
    """Run a job on the replay streams after each batch is written, resuming from its checkpoint each time."""
    for _ in zip(*(replay.deliver() for replay in replays), strict=True):
        start_job(*(replay.stream for replay in replays)).awaitTermination()
