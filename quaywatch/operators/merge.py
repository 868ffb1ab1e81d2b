"""Key-based deduplication, upserts and change detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETED = "_deleted"

# Struct column holding selected previous values of a changed row. Null for inserts.
REPLACED = "replaced"


def deduplicate_by_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key according to the SQL sort expression `order`.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits one row
    per key, so even a heavily skewed key sends few rows to its reducer.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order}) AS _place"
    )
    return df.selectExpr("*", row_number_sql).filter("_place = 1").drop("_place")


def upsert(
    target: DataFrame, updates: DataFrame, key: Sequence[str], order: str | None = None
) -> DataFrame:
    """Upsert `updates` into `target` by key. If `order` is given, keep only the first update per key."""
    updates_to_apply = deduplicate_by_key(updates, key, order) if order else updates
    return target.join(updates, list(key), "left_anti").unionByName(
        updates_to_apply, allowMissingColumns=True
    )


def with_replaced_row(
    df: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a `REPLACED` struct holding the stored row with the same key, or null if there is no match."""
    return df.join(
        stored.selectExpr(*key, f"struct(*) AS {REPLACED}"), list(key), "left"
    )


def differences(
    stored: DataFrame, fresh: DataFrame, key: Sequence[str], compared: Iterable[str]
) -> DataFrame:
    """Return the changes that turn `stored` into `fresh`, with the previous values in `REPLACED`.

    Inserts and updates are the `fresh` rows that are new or differ in a `compared` column (using
    null-safe equality). Deletes carry the key but no new values, and are flagged in `DELETED`.
    """
    values_sql = f"struct({', '.join(name for name in compared if name not in key)})"
    previous = stored.selectExpr(*key, f"{values_sql} AS {REPLACED}")
    return (
        fresh.selectExpr("*", f"false AS {DELETED}")
        .join(previous, list(key), "full")
        .withColumn(DELETED, F.expr(f"{DELETED} IS NULL"))
        .filter(f"{DELETED} OR NOT {values_sql} <=> {REPLACED}")
    )


def to_weighted_deltas(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand each change into its new row with `weight` 1 and its previous row with `weight` -1.

    The first of `columns` must be non-nullable, since a null there is treated as an absent row.
    """
    new_columns = ", ".join(columns)
    old_columns = ", ".join(f"{REPLACED}.{name}" for name in columns)
    stack_sql = f"stack(2, int(NOT {DELETED}), {new_columns}, -1, {old_columns}) AS (weight, {new_columns})"
    return changes.selectExpr(stack_sql).filter(
        f"weight != 0 AND {columns[0]} IS NOT NULL"
    )
