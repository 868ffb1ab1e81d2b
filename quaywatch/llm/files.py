"""Binary file I/O on shared storage, for formats that have no Spark writer."""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quaywatch.sources.folders import StorageFolder

_BUFFER_BYTES = 1 << 18


def resolve_output_folder(spark: SparkSession, path: str) -> str:
    """Create the output folder if needed and return its URI. Reject a non-empty folder to prevent overwrites."""
    folder = StorageFolder(spark, path)
    if folder.last_name("*") is not None:
        raise FileExistsError(f"{folder.path} is not empty")
    folder.make(".")
    return folder.path


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the `path` and `length` of files in `folder` that match a glob pattern, excluding temporary files."""
    return spark.read.load(str(folder), "binaryFile", pathGlobFilter=pattern).select(
        "path", "length"
    )


def get_partition_path(folder: str, suffix: str) -> str:
    """Return the current task's output path. Names sort by partition id and are stable across task retries."""
    return f"{folder}/part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create(address: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so readers never see a failed task's partial output."""
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> BinaryIO:
    """Open a file for reading as a buffered, seekable stream."""
    filesystem, path = _resolve_filesystem(address)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = address.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
