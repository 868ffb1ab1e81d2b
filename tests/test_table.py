"""Tests for table storage and the shared scratch folder."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from quaywatch.operators.joins import fingerprints
from quaywatch.operators.merge import differences, to_weighted_deltas
from quaywatch.sources import scratch
from quaywatch.sources.folders import StorageFolder
from quaywatch.sources.published import PublishedFolder
from quaywatch.sources.table import Table
from tests.rows import make_df, values

SCHEMA = {"id": "int", "day": "string", "amount": "int"}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        tmp_path / "a table",
        SCHEMA,
        ["id"],
        partition="day",
        remembered=["day", "amount"],
    )


@pytest.fixture
def rows(spark):
    return lambda *tuples: make_df(
        spark, SCHEMA, *(dict(zip(SCHEMA, row)) for row in tuples)
    )


def collect_table_rows(table: Table) -> list[tuple]:
    return values(table.read(), *SCHEMA)


def test_unwritten_table_is_empty(table):
    assert (table.version, table.progress, collect_table_rows(table)) == (0, {}, [])
    assert dict(table.read().dtypes) == SCHEMA


def test_replace_resets_rows_and_progress_but_preserves_reader_snapshot(table, rows):
    table.append(rows((1, "01", 1)), batch_id=7)
    snapshot_df = table.read()
    table.replace(rows((2, "02", 2)))
    assert (collect_table_rows(table), table.progress) == ([(2, "02", 2)], {})
    assert values(snapshot_df, "id") == [1]


def test_failed_write_leaves_rows_and_progress_unchanged(spark, table, rows):
    table.replace(rows((1, "a", 1)), batch_id=0)
    failing_df = spark.range(10).selectExpr(
        "id", "'a' AS day", "if(id = 7, raise_error('lost'), 1) AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, batch_id=1)
    assert (collect_table_rows(table), table.progress) == (
        [(1, "a", 1)],
        {"batch_id": 0},
    )


def test_upserted_diffs_produce_target_state_and_deltas_sum_to_net_change(table, rows):
    rng = random.Random(0)
    for step in range(5):
        if step == 3:
            table.compact()
        target_rows = sorted(
            (key, rng.choice("ab"), rng.choice([None, 1, 2]))
            for key in rng.sample(range(12), 8)
        )
        table.upsert(differences(table.read(), rows(*target_rows), table.key, SCHEMA))
        assert collect_table_rows(table) == target_rows
    deltas_df = to_weighted_deltas(table.upserted_since(0), table.remembered)
    assert deltas_df.selectExpr("sum(weight)", "sum(weight * amount)").first() == (
        8,
        sum(row[2] or 0 for row in target_rows),
    )
    assert differences(table.read(), rows(*target_rows), table.key, SCHEMA).isEmpty()


def test_empty_writes_advance_progress_without_adding_input_files(table, rows):
    table.append(rows((1, "a", 1)))
    files = table.read().inputFiles()
    table.append(rows(), batch_id=1)
    table.upsert(differences(rows(), rows(), table.key, SCHEMA), batch_id=2)
    assert (table.read().inputFiles(), len(table.folders), table.progress) == (
        files,
        1,
        {"batch_id": 2},
    )
    assert table.appended_since(1).isEmpty() and table.upserted_since(1).isEmpty()


def test_lookup_reflects_upserts_that_change_lookup_column(table, rows):
    table.replace(rows((1, "a", 1), (2, "b", 2), (3, "a", 3)))
    table.upsert(
        differences(
            table.read(), rows((1, "b", 1), (2, "a", 2), (3, "a", 3)), table.key, SCHEMA
        )
    )
    day_fingerprints, id_fingerprints = (
        fingerprints(rows((1, "a", 0)), [key]) for key in ("day", "id")
    )
    assert values(table.lookup(day_fingerprints, ["day"]), "id") == [2, 3]
    assert values(table.lookup(day_fingerprints, ["day"], version=1), "id") == [1, 3]
    assert values(table.lookup(id_fingerprints, ["id"]), "day") == ["b"]


@pytest.mark.parametrize("renames_before_crash", [0, 1, 2])
def test_publish_overwrites_only_affected_partitions_even_after_crash(
    spark, tmp_path, rows, renames_before_crash
):
    def open_published_folder() -> PublishedFolder:
        return PublishedFolder(spark, tmp_path / "shown", SCHEMA, partition="day")

    def rename_or_crash(folder: StorageFolder, name: str, new_name: str) -> None:
        if next(remaining_renames, None) is None:
            raise OSError("staged crash")
        original_rename(folder, name, new_name)

    original_rename = StorageFolder.rename
    remaining_renames = iter(range(renames_before_crash))
    open_published_folder().publish(rows((1, "a", 1), (2, "b", 2), (3, "b", 3)))
    unaffected_files = {
        name for name in open_published_folder().read().inputFiles() if "day=a" in name
    }
    with patch.object(StorageFolder, "rename", rename_or_crash), pytest.raises(
        OSError, match="staged crash"
    ):
        open_published_folder().publish(rows((4, "b", 4), (5, "d", 5)))
    open_published_folder().publish(rows((6, "d", 6)))
    parquet_df = spark.read.parquet(str(tmp_path / "shown"))
    assert values(parquet_df, *SCHEMA) == [(1, "a", 1), (4, "b", 4), (6, "d", 6)]
    assert unaffected_files and unaffected_files <= set(parquet_df.inputFiles())
    assert sorted(path.name for path in (tmp_path / "shown").iterdir()) == [
        "day=a",
        "day=b",
        "day=d",
    ]


def test_incremental_reads_return_none_when_changes_are_incomplete(table, rows):
    table.replace(rows((1, "a", 1)))
    table.append(rows((2, "a", 2)))
    assert values(table.appended_since(1), "id") == [2]
    assert table.appended_since(2).isEmpty()
    assert table.appended_since(0) is None
    assert table.upserted_since(1) is None


def test_seed_reads_files_in_place_and_is_idempotent(spark, tmp_path, rows):
    rows((1, "a", 1)).write.parquet(str(tmp_path / "seed"))
    seed_files = sorted((tmp_path / "seed").iterdir())
    table = Table(spark, tmp_path / "table", SCHEMA)
    table.seed(tmp_path / "seed")
    table.append(rows((2, "b", 2)))
    table.seed(tmp_path / "seed")
    table.append(rows((3, "c", 3)))
    table.compact()
    assert collect_table_rows(table) == [(1, "a", 1), (2, "b", 2), (3, "c", 3)]
    assert (len(table.superseded_folders()), values(table.appended_since(2), "id")) == (
        2,
        [3],
    )
    assert sorted((tmp_path / "seed").iterdir()) == seed_files


def test_superseded_folders_are_listed_but_not_deleted(table, rows):
    table.replace(rows((1, "a", 1)))
    (first_write_dir,) = Path(table.path).glob("write=*")
    table.replace(rows((2, "a", 2)))
    assert table.superseded_folders() == [str(first_write_dir)]
    assert first_write_dir.exists()


def test_second_writer_of_same_commit_fails(spark, tmp_path):
    folder = StorageFolder(spark, tmp_path)
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first"


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(
        wraps=spark,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={scratch.CHECKPOINT_DIR_KEY: str(tmp_path)},
    )
    assert scratch.create_scratch_folder(session, "rows").startswith(
        f"file:{tmp_path}/"
    )


def test_scratch_folder_does_not_fall_back_to_local_dir_on_cluster():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_folder(session, "rows")
