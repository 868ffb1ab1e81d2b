"""Window functions that stay parallel on skewed data.

Spark sorts each window group in a single task. That works for one vessel's calls at one port, but not
for hot keys such as the shared placeholder IMO number or a hub that handles a third of the traffic.

`with_window_columns` detects skewed groups from a bounded sample and range-partitions them by sort
key into slices that are distributed across tasks. The window then runs per slice, and values that
cross slice boundaries (a running total, the next row) come from one summary row per slice.
Sampling affects only the split points, so results are always exact. All other groups
use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.session import get_shuffle_partitions

# A group is split if it would fill half of an average shuffle partition and has at least this many rows.
MIN_SPLIT_ROWS = 100_000
MIN_SPLIT_ROWS_SETTING = "spark.quaywatch.minCutRows"

# Number of slices for the smallest skewed group, enough for hashing to distribute them evenly across tasks.
MIN_SLICES = 8

# Approximate cap on split points, maintained by growing the slices with the table. This bounds the
# sample size, as well as the split points and slice summaries, which are collected and broadcast.
MAX_SPLIT_POINTS = 100_000
SAMPLES_PER_SLICE = 10

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for a window function that can be evaluated in slices.

    `window` is evaluated twice: over the rows within a slice, and over a group's per-slice `summary` values.
    `merge` combines the two results.
    """

    value: str
    window: str
    summary: str
    merge: str


def preceding_sum(value: str) -> WindowFunction:
    """Sum `value` over the preceding rows, giving 0 for the first row."""
    window = f"coalesce(sum({{value}}) OVER ({{spec}} {_PRECEDING_FRAME}), 0)"
    return WindowFunction(
        value, window, "sum({value})", "{inside} + coalesce({outside}, 0)"
    )


def group_total(value: str) -> WindowFunction:
    """Sum `value` over the whole group."""
    return WindowFunction(
        value,
        f"sum({{value}}) OVER ({{spec}} {_UNBOUNDED_FRAME})",
        "sum({value})",
        "coalesce({outside}, {inside})",
    )


def preceding_max(value: str) -> WindowFunction:
    """Take the maximum of `value` over the preceding rows, giving null for the first row."""
    window = f"max({{value}}) OVER ({{spec}} {_PRECEDING_FRAME})"
    return WindowFunction(
        value, window, "max({value})", "greatest({inside}, {outside})"
    )


def previous_row(*columns: str) -> WindowFunction:
    """Get the previous row's `columns` as a struct (`lag`), giving null for the first row."""
    value = f"struct({', '.join(columns)})"
    return WindowFunction(
        value,
        "lag({value}) OVER ({spec})",
        "max_by({value}, {place})",
        "coalesce({inside}, {outside})",
    )


def next_row(*columns: str) -> WindowFunction:
    """Get the next row's `columns` as a struct (`lead`), giving null for the last row."""
    value = f"struct({', '.join(columns)})"
    return WindowFunction(
        value,
        "lead({value}) OVER ({spec})",
        "min_by({value}, {place})",
        "coalesce({inside}, {outside})",
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_functions: Mapping[str, WindowFunction],
    like: DataFrame | None = None,
    post_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add one column per window function, partitioned by `keys` and sorted ascending by `order`.

    Skew detection requires a count and a sample. If `df` is expensive to compute, pass as `like`
    a cheaper DataFrame with the same key and order columns and a similar distribution.

    `post_transform` must process each group independently. It is applied to the small and large groups
    separately, so that the small ones keep their window partitioning. `num_partitions` sets the
    number of those partitions, which is otherwise left to Spark.
    """

    def apply_regular_window(groups: DataFrame) -> DataFrame:
        partitioned = (
            groups.repartition(num_partitions, *keys) if num_partitions else groups
        )
        return post_transform(
            partitioned.selectExpr("*", *_windows(window_functions, keys, order))
        )

    split_points, max_splits_per_group = _find_split_points(
        df if like is None else like, keys, order
    )
    if split_points is None:
        return apply_regular_window(df)

    small_groups = df.join(F.broadcast(split_points), list(keys), "left_anti").select(
        *df.columns
    )
    sliced = _with_slice_id(
        df.join(F.broadcast(split_points), list(keys)), order, max_splits_per_group
    )
    slice_keys = [*keys, "_slice"]
    within_slice = sliced.selectExpr(
        "*", *_windows(window_functions, slice_keys, order)
    )
    cross_slice = _compute_cross_slice_values(sliced, keys, order, window_functions)
    merged_columns = {
        name: F.expr(fn.merge.format(inside=name, outside=f"_{name}"))
        for name, fn in window_functions.items()
    }
    large_groups = (
        within_slice.join(F.broadcast(cross_slice), slice_keys, "left")
        .withColumns(merged_columns)
        .select(*df.columns, *window_functions)
    )
    return apply_regular_window(small_groups).union(post_transform(large_groups))


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _sort_key_sql(order: Sequence[str]) -> str:
    return f"struct({', '.join(order)})"


def _windows(
    window_functions: Mapping[str, WindowFunction],
    keys: Sequence[str],
    order: Sequence[str],
) -> list[str]:
    spec = _window_spec_sql(keys, order)
    return [
        f"{fn.window.format(value=fn.value, spec=spec)} AS {name}"
        for name, fn in window_functions.items()
    ]


def _find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each skewed group's sorted split points and the maximum number in any one group."""
    spark = df.sparkSession
    row_count = df.count()
    skew_threshold = max(
        int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(MIN_SPLIT_ROWS))),
        row_count / (2 * get_shuffle_partitions(spark)),
        row_count * MIN_SLICES / MAX_SPLIT_POINTS,
    )
    if row_count < 2 * skew_threshold:
        return None, 0

    fraction = min(1.0, SAMPLES_PER_SLICE * MIN_SLICES / skew_threshold)
    sample = (
        df.selectExpr(*keys, f"{_sort_key_sql(order)} AS _cut")
        .sample(fraction, seed=0)
        .distinct()
    )
    spec = _window_spec_sql(keys, ["_cut"])
    # Collect the split points so they stay fixed and a recomputed task assigns its rows to the same slices.
    split_points = (
        sample.selectExpr(
            "*",
            f"row_number() OVER ({spec}) AS _nth",
            f"count(*) OVER ({spec} {_UNBOUNDED_FRAME}) AS _sampled",
        )
        .filter(
            f"_sampled >= {skew_threshold * fraction} AND _nth % {SAMPLES_PER_SLICE} = 0"
        )
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(_cut)) AS _cuts"))
        .toArrow()
    )
    if not split_points.num_rows:
        return None, 0
    return spark.createDataFrame(split_points), max(
        len(points) for points in split_points["_cuts"]
    )


def _with_slice_id(
    df: DataFrame, order: Sequence[str], max_splits_per_group: int
) -> DataFrame:
    """Replace `_cuts` with `_slice`, the number of split points at or before the row, using binary search.

    `_slice` must stay non-null and must not be filtered on: Spark would push the predicate down through
    the search steps, doubling the expression size at each one.
    """
    sliced = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range(max_splits_per_group.bit_length())):
        at_or_after_split_sql = (
            f"get(_cuts, _slice + {2**bit - 1}) <= {_sort_key_sql(order)}"
        )
        sliced = sliced.withColumn(
            "_slice", F.expr(f"_slice + if({at_or_after_split_sql}, {2**bit}, 0)")
        )
    return sliced.drop("_cuts")


def _compute_cross_slice_values(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_functions: Mapping[str, WindowFunction],
) -> DataFrame:
    """Return one row per slice, with each window function's result over the group's slice summaries as `_<name>`."""
    summary_exprs = [
        F.expr(
            f"{fn.summary.format(value=fn.value, place=_sort_key_sql(order))} AS {name}"
        )
        for name, fn in window_functions.items()
    ]
    spec = _window_spec_sql(keys, ["_slice"])
    window_exprs = [
        f"{fn.window.format(value=name, spec=spec)} AS _{name}"
        for name, fn in window_functions.items()
    ]
    return (
        sliced.groupBy(*keys, "_slice")
        .agg(*summary_exprs)
        .selectExpr(*keys, "_slice", *window_exprs)
    )
