"""Output folders for external consumers, where a direct read returns exactly the current rows.

Data is first staged in a sibling folder and committed with the job's progress markers, like any other table.
It is then renamed into place. A job that fails in between completes the renames on its next run. Replaced data
is retained in the sibling folder, like earlier table versions, and is listed by `superseded_folders`.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from quaywatch.schemas import Columns, to_ddl, create_empty_df
from quaywatch.sources.folders import StorageFolder
from quaywatch.sources.table import Table


class PublishedFolder:
    """A dataset that is overwritten in full, or per partition when a `partition` column is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self._parent, self._name = posixpath.split(self.path)
        self._drafts = Table(
            spark,
            f"{self.path}.versions",
            columns,
            partition=partition,
            file_format=file_format,
        )

    @property
    def progress(self) -> dict[str, int]:
        """The progress markers stored with the latest commit."""
        return self._drafts.progress

    def read(self) -> DataFrame:
        """Read the published data as an external consumer would."""
        columns = self._drafts.columns
        if not StorageFolder(self.spark, self._parent).exists(self._name):
            return create_empty_df(self.spark, columns)
        return (
            self.spark.read.schema(to_ddl(columns))
            .load(self.path, **self._drafts.options)
            .selectExpr(*columns)
        )

    def publish(self, df: DataFrame, **progress: int) -> None:
        """Overwrite only the partitions present in `df`, or the whole dataset if it is unpartitioned."""
        self.finish()
        self._drafts.replace(df, **progress)
        self.finish()

    def finish(self) -> None:
        """Move any remaining staged data from the latest commit into the published folder."""
        parent = StorageFolder(self.spark, self._parent)
        versions_dir = f"{self._name}.versions"
        for staging_dir in (
            f"{versions_dir}/{folder}" for folder in self._drafts.folders
        ):
            if self._drafts.partition:
                subpaths = [
                    f"/{name}"
                    for name in parent.names(
                        f"{staging_dir}/{self._drafts.partition}=*"
                    )
                ]
            else:
                subpaths = [""] if parent.exists(staging_dir) else []
            for subpath in subpaths:
                if parent.exists(self._name + subpath):
                    parent.rename(
                        self._name + subpath,
                        f"{versions_dir}/write=before-{self._drafts.version}{subpath}",
                    )
                parent.rename(staging_dir + subpath, self._name + subpath)

    def superseded_folders(self) -> list[str]:
        """List folders of replaced data and orphaned writes. A retention job may delete them while no job is running."""
        return self._drafts.superseded_folders()
