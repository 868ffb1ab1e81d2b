"""Tests for writing WARC archives and reading them in splits. All pages and corrupt files are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from quaywatch.llm import definitions, queries
from quaywatch.llm.warc import build_page_index, read_warc, write_warc
from quaywatch.llm.warc_records import format_record
from tests.comparison import assert_tables_equal
from tests.llm.corpus import count_row_values, generate_text, run_sql, table

EMBEDDED_WARC_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", compress=False
)


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_pages_and_ignores_embedded_records(
    spark, tmp_path, compress
):
    rows = [
        (1, "http://a.example/é x\r\nWARC-Type: revisit", "é😀"),
        (2, None, None),
        (3, "", ""),
        (4, "http://a.example", EMBEDDED_WARC_RECORD.decode() * 200),
        (5, "http://a.example", EMBEDDED_WARC_RECORD.decode().removesuffix("\r\n\r\n")),
        (6, "http://a.example", generate_text(1, 30_000)),
        *(
            (page_id, "http://a.example", "<p>same</p>")
            for page_id in (None, 7, 7, 9, 9)
        ),
        *(
            (page_id, "http://a.example", generate_text(page_id, 150))
            for page_id in range(10, 60)
        ),
    ]
    pages = make_pages_df(spark, rows)
    assert sum(
        row.n_records
        for row in write_warc(pages, tmp_path / "a b", compress=compress).collect()
    ) == len(rows)
    records = read_warc(spark, tmp_path / "a b", split_bytes=2000)
    payloads = count_row_values(
        records.filter("fields['warc-type'] = 'response'"),
        "bigint(fields['page-id'])",
        "string(payload)",
    )
    assert payloads == Counter(
        (page_id, html) for page_id, _, html in rows if page_id not in (None, 2, 7)
    )
    expected = duckdb.from_arrow(pages.select("page_id", "html").toArrow()).query(
        "pages", definitions.PAGE_INDEX_SQL
    )
    assert_tables_equal(build_page_index(records), expected.to_arrow_table())


def test_small_payloads_are_not_deduplicated_and_output_is_standard_gzip(
    spark, tmp_path
):
    write_warc(
        make_pages_df(
            spark, [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")]
        ),
        tmp_path,
        3,
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), tmp_path)


def test_nested_gzip_members_are_not_read_as_records(spark, tmp_path):
    nested_members = gzip.compress(EMBEDDED_WARC_RECORD) * 10
    record_template = b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
    (tmp_path / "nested.warc.gz").write_bytes(
        gzip.compress(record_template % (len(nested_members), nested_members), 0) * 2
    )
    actual = count_row_values(
        read_warc(spark, tmp_path, split_bytes=300), "fields['note']", "hex(payload)"
    )
    assert actual == {("two lines", nested_members.hex().upper()): 2}


def test_truncated_record_error_includes_byte_offset(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        EMBEDDED_WARC_RECORD * 3 + EMBEDDED_WARC_RECORD[:-6]
    )
    with pytest.raises(
        PythonException,
        match=f"cut.warc breaks at byte {3 * len(EMBEDDED_WARC_RECORD)}",
    ):
        read_warc(spark, tmp_path, split_bytes=200).collect()


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), tmp_path / "new").isEmpty()
    assert build_page_index(read_warc(spark, tmp_path / "new")).isEmpty()


def test_round_trip_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, "pages", definitions.PAGE_INDEX_SQL)
    assert_tables_equal(queries.warc_round_trip(spark, medium_data), expected)
