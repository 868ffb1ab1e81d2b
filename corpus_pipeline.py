"""Corpus pipeline from raw documents to training sequences: filter, deduplicate, decontaminate, redact, pack.

Each stage takes the session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. All stages except the last preserve their input columns, including any extra ones.
Null text is treated as empty and remains null. Null or duplicate IDs get no special handling, so duplicate
rows are collapsed into one by the deduplication stage. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.llm.decontamination import drop_contaminated
from quaywatch.llm.pii import redact_personal_data
from quaywatch.llm.quality_classifier import fit_quality_model, filter_by_quality
from quaywatch.llm.queries import (
    compute_packing_layout,
    read_table,
    read_training_labels,
)
from quaywatch.llm.simhash import drop_near_duplicates
from quaywatch.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    return filter_by_quality(
        docs,
        fit_quality_model(
            read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and adjust `n_chars`, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    text_length = F.expr("coalesce(length(text), 0)")
    redacted_df = redact_personal_data(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning one row per chunk with its sequence and position."""
    return compute_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
