"""Tests for file writes under task failures and retries."""

from __future__ import annotations

import pytest

from quaywatch.llm import files
from tests.llm.corpus import count_row_values


def test_writes_are_atomic_and_retries_are_idempotent(spark, tmp_path):
    path = f"{files.resolve_output_folder(spark, tmp_path)}/part-0.bin"
    with pytest.raises(OSError, match="staged crash"), files.create(path) as stream:
        stream.write(b"ha")
        raise OSError("staged crash")
    assert files.list_files(spark, tmp_path, "*").isEmpty()
    for _ in range(2):
        with files.create(path) as stream:
            stream.write(b"whole")
    assert count_row_values(
        files.list_files(spark, tmp_path, "*"), "path", "length"
    ) == {(path, 5): 1}
