"""Helpers for running vectorized code on executors in Arrow batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaywatch.llm.rows import TEXT
from quaywatch.sources.folders import StorageFolder
from quaywatch.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

SLICE_BYTES = 1 << 20

_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to the batches of each partition. `func` must yield columns in `schema` order."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batches of whole rows, each with about `slice_bytes` of `text`."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_slices(batches, slice_bytes)), schema
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with `predicate`, which maps a batch of non-null texts to a boolean mask. Keeps all columns."""
    _ship_package(docs.sparkSession)

    @F.arrow_udf("boolean")
    def matches_predicate(column: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch([column], ["text"])])
        return pa.chunked_array(
            [predicate(batch["text"]) for batch in slices], pa.bool_()
        ).combine_chunks()

    return docs.where(matches_predicate(F.expr(TEXT)))


def iter_text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. A slice may exceed `slice_bytes` by less than the size of its last text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // slice_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors once per application, so they don't need it installed."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _initialized_contexts or not package.is_dir():
        return
    folder = StorageFolder(spark, create_scratch_folder(spark, "code"))
    name = f"{package.name}-source.zip"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder.publish_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _initialized_contexts.add(spark.sparkContext)
