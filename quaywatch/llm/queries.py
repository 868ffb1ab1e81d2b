"""Predefined corpus queries. Each applies one operator to a full table stored at `<folder>/<name>.parquet`.

The queries return counts and digests, which are cheap to store and compare between runs. Call the operators
directly to get the underlying texts, spans, ids and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywatch.llm.decontamination import find_benchmark_overlaps
from quaywatch.llm.language_id import fit_language_model, identify_languages
from quaywatch.llm.packing import tokenize_and_split, pack_pieces
from quaywatch.llm.pii import find_personal_data
from quaywatch.llm.pii_labelers import VALIDATED_PATTERNS
from quaywatch.llm.quality_classifier import THRESHOLD, fit_quality_model, score_quality
from quaywatch.llm.quality_rules import apply_quality_rules
from quaywatch.llm.rows import in_fold
from quaywatch.llm.simhash import find_near_duplicate_groups
from quaywatch.llm.substring_dedup import remove_repeated_passages
from quaywatch.llm.token_files import read_token_files, write_token_files
from quaywatch.llm.tokenizing import get_tokenizer_path
from quaywatch.llm.warc import build_page_index, read_warc, write_warc
from quaywatch.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 1024

# Held-out folds, excluded from training so that each model's accuracy can be evaluated.
QUALITY_HELD_OUT = in_fold(0, 5)
LANGUAGE_HELD_OUT = in_fold(2, 4)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the 20% held-out fold."""
    return read_table(spark, folder, "labels").filter(f"NOT ({QUALITY_HELD_OUT})")


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens and return each piece's position and token id CRC."""
    pieces = tokenize_and_split(
        docs,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
        capacity=SEQUENCE_TOKENS,
    )
    digests = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(digests, SEQUENCE_TOKENS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, folder, "documents")).drop(
        "rejected_by"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII spans, plus all spans as `kind:start:end`."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_personal_data(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in VALIDATED_PATTERNS
        ),
        f"sha2({format_spans_sql('filter(spans, span -> span.certain)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label. Training excludes the 20% held-out fold."""
    docs = read_table(spark, folder, "documents")
    return score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, folder))
    ).selectExpr(
        "doc_id",
        f"{QUALITY_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item, and report the match count and best match."""
    overlaps = find_benchmark_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlaps.selectExpr(
        "doc_id",
        "size(items) > 0 AS contaminated",
        "bigint(size(items)) AS n_items",
        "get(items, 0).item_id AS item_id",
        "coalesce(get(items, 0).coverage, 0) AS coverage",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's payload size, digest and reference to its original."""
    output_dir = create_scratch_folder(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), output_dir)
    return build_page_index(read_warc(spark, output_dir))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's dominant language and its fraction of words. Training excludes the 25% held-out fold."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT ({LANGUAGE_HELD_OUT})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packing layout for all documents."""
    return compute_packing_layout(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 50+ words and return total and removed word counts and a digest of the kept text."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's offset, token count and CRC."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
