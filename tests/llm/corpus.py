"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate columns, lambda variables and output columns.
CLASHING_COLUMNS = """
    row_key _row_key text_hash words found place span spans certain count length start salt content original
    score kept fingerprint component_id first piece ids items n_words base_failed draw quality
""".split()

EDGE_CASE_ROWS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "the same row comes twice"),
    (903, "the same row comes twice"),
    (904, "one id has this text"),
    (904, "and also quite another one"),
    (None, "a text without an id"),
    (None, None),
    (-5, "Ünïcödé stays 😀 whole 漢字　too"),
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve da"
) -> str:
    """Generate reproducible text from random syllables and punctuation."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        + rng.choice([""] * 8 + [",", "."])
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], **schema: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_COLUMNS if name not in schema
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .withColumns(extra_columns)
        .repartition(3)
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a test DataFrame from `(doc_id, text)` rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns or SQL expressions."""
    return Counter(tuple(row) for row in df.selectExpr(*columns).collect())


def run_sql(folder: str, table_name: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a single Parquet table in `folder`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
