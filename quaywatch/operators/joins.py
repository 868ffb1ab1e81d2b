"""Salted joins and Bloom filters for skewed join keys.

Spark splits a skewed join partition only if both sides come directly from shuffles introduced for that
join. That holds for a join with a stored table such as the ports. It does not hold when one side was
just aggregated by the join key, so those joins use this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.session import get_shuffle_partitions

# A broadcast uses far more memory per row than per array element, so the filter has few, wide rows: 6 MB at most.
# With 5 million keys the false positive rate is about 3%. More keys raise that rate, but never the size.
BLOOM_FILTER_ROWS = 45_000
BLOOM_FILTER_WORDS = 16
BLOOM_FILTER_SCHEMA = {"_block": "bigint", "_words": "array<bigint>"}


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join with a lookup table that has one row per key. `rows` is read twice.

    Rows sharing a key are distributed across tasks by a hash of `spread_by`, which should vary within a key.
    A lookup row is replicated only for the salts that occur with its key, so rare keys need no extra copies.
    """
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def with_group_aggregate(
    rows: DataFrame, key: str, agg_expr: str, spread_by: str
) -> DataFrame:
    """Add a per-key aggregate to each row, salted as in `join_salted`. The same aggregation collects the salts."""
    salted = _with_salt(rows, spread_by)
    aggregated = salted.groupBy(key).agg(
        F.expr(agg_expr), F.expr("collect_set(_salt) AS _salt")
    )
    return salted.join(
        aggregated.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt",
        F.expr(
            f"pmod(xxhash64({spread_by}), {4 * get_shuffle_partitions(rows.sparkSession)})"
        ),
    )


def fingerprints(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys for `narrow_to`: at most BLOOM_FILTER_ROWS rows of BLOOM_FILTER_WORDS words."""
    return _build_bloom_filter(rows.selectExpr(f"{_key_hash_sql(key)} AS _hash"))


def find_duplicate_fingerprints(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the duplicate keys (see `fingerprints`). Only key hashes are shuffled to find them."""
    return _build_bloom_filter(
        rows.groupBy(F.expr(f"{_key_hash_sql(key)} AS _hash"))
        .count()
        .filter("count > 1")
    )


def narrow_to(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the rows whose key matches the Bloom filter `wanted`, without a shuffle.

    A false positive keeps every row of that key. There are no false negatives.
    """
    return rows.join(F.broadcast(wanted), _bloom_might_contain(key), "left_semi")


def split_by(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that `narrow_to` keeps and those whose key is definitely not in the Bloom filter."""
    return narrow_to(rows, wanted, key), rows.join(
        F.broadcast(wanted), _bloom_might_contain(key), "left_anti"
    )


def filter_by_keys_or_condition(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], condition: Column
) -> DataFrame:
    """Keep the rows that match the Bloom filter `wanted` or satisfy `condition`, in one pass."""
    joined = rows.join(F.broadcast(wanted), _bloom_might_contain(key), "left")
    return joined.filter(F.col("_block").isNotNull() | condition).select(*rows.columns)


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _build_bloom_filter(hashes: DataFrame) -> DataFrame:
    block, word, bit_mask = _bloom_position_sql("_hash")
    words_sql = ", ".join(
        f"bit_or(if(_word = {i}, _bits, 0L))" for i in range(BLOOM_FILTER_WORDS)
    )
    positions = hashes.selectExpr(
        f"{block} AS _block", f"{word} AS _word", f"{bit_mask} AS _bits"
    )
    return positions.groupBy("_block").agg(F.expr(f"array({words_sql}) AS _words"))


def _bloom_might_contain(key: Sequence[str]) -> Column:
    block, word, bit_mask = _bloom_position_sql(_key_hash_sql(key))
    return F.expr(f"{block} = _block AND ({bit_mask}) & ~_words[{word}] = 0")


def _bloom_position_sql(hash_sql: str) -> tuple[str, str, str]:
    block = f"shiftright(shiftrightunsigned({hash_sql}, 32) * {BLOOM_FILTER_ROWS}, 32)"
    word = f"int(shiftright({hash_sql}, 18) & {BLOOM_FILTER_WORDS - 1})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return block, word, bit_mask
