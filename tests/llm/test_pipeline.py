"""End-to-end tests for the five-stage corpus pipeline. All documents and the PII in them are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from quaywatch.llm.queries import read_table
from quaywatch.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_values,
    documents,
    generate_text,
    table,
)


def write_inputs(spark, folder, rows, labels, benchmark) -> str:
    documents(spark, rows).withColumn(
        "n_chars", F.expr("bigint(length(text))")
    ).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(30)] + [
        (None, generate_text(30, 30_000))
    ]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 80).replace(" ", "### "))
        for doc_id in range(100, 120)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1]),
        (201, f"{clean_rows[2][1]} ka"),
    ]
    contaminated_row = (300, f"{generate_text(300, 100)} {generate_text(999, 30)}")
    pii_row = (400, f"{generate_text(400, 200)} jo@example.org")
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        contaminated_row,
        pii_row,
        *EDGE_CASE_ROWS,
    ]
    labels = [
        (doc_id, int((doc_id, text) not in low_quality_rows)) for doc_id, text in rows
    ]
    folder = write_inputs(spark, tmp_path, rows, labels, [(1, generate_text(999, 30))])

    docs_df = source_df = read_table(spark, folder, "documents")
    edge_cases = Counter(EDGE_CASE_ROWS)
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_counts = count_row_values(docs_df, "doc_id", "text")
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == source_df.dtypes
        removed_by_stage.append(
            input_counts - count_row_values(docs_df, "doc_id", "text") - edge_cases
        )
    assert removed_by_stage == [
        Counter(low_quality_rows),
        Counter(duplicate_rows),
        Counter([contaminated_row]),
        Counter([pii_row]),
    ]
    redacted = f"{generate_text(400, 200)} [EMAIL]"
    assert count_row_values(docs_df.filter("doc_id = 400"), "text", "n_chars") == {
        (redacted, len(redacted)): 1
    }
    assert count_row_values(
        corpus_pipeline.pack(spark, docs_df, folder).filter("piece = 0"), "doc_id"
    ) == count_row_values(docs_df, "doc_id")


def test_empty_inputs_return_no_rows(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
