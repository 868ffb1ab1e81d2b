"""Row selection helpers and SQL fragments shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT = "coalesce(make_valid_utf8(text), '')"
WORD = r"r'[^\x20\x09-\x0D]+'"

# Identifies rows even when ids are null or duplicated. Only rows with the same id and text share a key.
ROW_KEY = "concat_ws(':', doc_id, xxhash64({text}))"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the output of `select_texts` with a `row_key` for joining results back to the source rows."""
    return select_texts(docs).withColumn("row_key", F.expr(ROW_KEY.format(text="text")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose `row_key` is in `keys`, deduplicating by that key and preserving all columns."""
    joined, join_key = _join_on_row_key(docs, keys, "left_semi")
    return joined.dropDuplicates([join_key]).drop(join_key)


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose `row_key` is in `keys`, preserving all columns."""
    joined, join_key = _join_on_row_key(docs, keys, "left_anti")
    return joined.drop(join_key)


def _join_on_row_key(
    docs: DataFrame, keys: DataFrame, how: str
) -> tuple[DataFrame, str]:
    join_key = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(join_key, F.expr(ROW_KEY.format(text=TEXT)))
    return (
        keyed_docs.join(keys.select(F.col("row_key").alias(join_key)), join_key, how),
        join_key,
    )


def in_fold(fold: int, n_folds: int) -> str:
    """Build a SQL predicate for fold membership, using the CRC-32 of the id as a string. Null ids match no fold."""
    return f"crc32(string(doc_id)) % {n_folds} <=> {fold}"


def let(body: str, **bindings: str) -> str:
    """Build a SQL expression that evaluates `body` with named bindings. Each binding may reference earlier ones.

    Each binding is evaluated once per row. A column alias does not guarantee this, because Spark may inline it
    into a lambda and re-evaluate it for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for the running sum or maximum of a non-empty, non-negative array; `combine` merges `{a}` and `{b}`.

    The stride doubles on each pass (Hillis-Steele scan). Appending to an accumulator would copy the array per element.
    """
    step = combine.format(
        a="own", b="coalesce(get(so_far, place - shiftleft(1, pass)), 0)"
    )
    passes = "sequence(0, int(log2(size(numbers))))"
    return let(
        f"aggregate({passes}, numbers, (so_far, pass) -> transform(so_far, (own, place) -> {step}))",
        numbers=values,
    )
