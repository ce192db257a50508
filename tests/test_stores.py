from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import create_df_from_tuples
from tradeflow.session import (
    checkpointed,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tradeflow.sources.folder import Folder
from tradeflow.sources.stores import AppendTable, MergeTable, StateTable

SCHEMA = "day date, key int, value string"
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA, "day")
    assert table.read().count() == 0
    table.append(create_df_from_tuples(spark, SCHEMA, [(MONDAY, 1, "first")]), 0)
    stored_df = table.append(
        create_df_from_tuples(spark, SCHEMA, [(MONDAY, 1, "replay")]), 0
    )
    table.append(create_df_from_tuples(spark, SCHEMA, [(TUESDAY, 2, "second")]), 1)
    assert_same_rows(stored_df, [(MONDAY, 1, "first")])
    assert_same_rows(table.read([str(TUESDAY)]), [(TUESDAY, 2, "second")])
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_failed_write_leaves_no_rows_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint")
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "lost executor").isNull()
    )
    with pytest.raises(Exception, match="lost executor"):
        table.append(failing_df, 0)
    assert table.read().count() == 0
    assert table.append(spark.range(100), 0).count() == 100


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, tmp_path, SCHEMA, "day")
    initial_rows = [(MONDAY, 1, "old"), (TUESDAY, 2, "old"), (TUESDAY, 3, "old")]
    table.upsert(create_df_from_tuples(spark, SCHEMA, initial_rows), ["key"], 0)
    for batch_id in (1, 2, 3):
        table.upsert(
            create_df_from_tuples(spark, SCHEMA, [(TUESDAY, 2, f"new {batch_id}")]),
            ["key"],
            batch_id,
        )
    table.upsert(
        create_df_from_tuples(spark, SCHEMA, [(TUESDAY, 2, "replay")]), ["key"], 1
    )
    assert_same_rows(
        table.read(), [(MONDAY, 1, "old"), (TUESDAY, 2, "new 3"), (TUESDAY, 3, "old")]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert len(list(tmp_path.rglob(f"*day={MONDAY}"))) == 1
    assert table.batch_ids() == [3]


def test_subsequent_run_writes_only_changes_and_deletes_no_files(spark, tmp_path):
    def upsert_and_list_files(rows, batch_id):
        table = MergeTable(spark, tmp_path, SCHEMA, "day")
        table.upsert(create_df_from_tuples(spark, SCHEMA, rows), ["key"], batch_id)
        assert_same_rows(
            spark.read.parquet(str(tmp_path)).select("day", "key", "value"), rows
        )
        return {
            (file.parent.name[-10:], file.name) for file in tmp_path.rglob("*.parquet")
        }

    initial_files = upsert_and_list_files([(MONDAY, 1, "old"), (None, 2, "old")], 0)
    assert (
        upsert_and_list_files([(MONDAY, 1, "old"), (None, 2, "old")], 1)
        == initial_files
    )
    final_files = upsert_and_list_files([(MONDAY, 1, "old"), (None, 2, "new")], 2)
    assert initial_files < final_files and len(final_files) == len(initial_files) + 1


def test_interrupted_partition_swap_completes_on_retry(spark, tmp_path):
    def upsert(value, batch_id):
        df = create_df_from_tuples(
            spark, SCHEMA, [(MONDAY, 1, value), (TUESDAY, 2, value)]
        )
        MergeTable(spark, tmp_path, SCHEMA, "day").upsert(df, ["key"], batch_id)

    def fail_on_move_into_table(folder, target):
        if Path(target.path).parent == tmp_path:
            raise OSError("crash")
        original_move_to(folder, target)

    upsert("old", 0)
    original_move_to = Folder.move_to
    with mock.patch.object(Folder, "move_to", fail_on_move_into_table), pytest.raises(
        OSError
    ):
        upsert("new", 1)
    upsert("replay", 1)
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("value"), [("new",)] * 2)


def test_state_is_dropped_only_by_the_run_that_wrote_it(spark, tmp_path):
    StateTable(spark, tmp_path, "id bigint").save(spark.range(1), 0, clock=0)
    state = StateTable(spark, tmp_path, "id bigint")
    for batch_id in (1, 2, 3):
        state.save(spark.range(batch_id + 1), batch_id, clock=batch_id)
    state_df, metadata = state.before(3)
    assert (state_df.count(), metadata) == (3, {"clock": 2})
    assert state.batch_ids() == [0, 2, 3]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "inside"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_scope_deletes_its_checkpoints(spark):
    def list_checkpoints():
        return set(Path(get_shared_folder(spark)).glob("*/rdd-*"))

    initial_checkpoints = list_checkpoints()
    with scratch_scope():
        df = checkpointed(spark.range(3))
        assert df.count() == 3 and list_checkpoints() - initial_checkpoints
    assert not list_checkpoints() - initial_checkpoints


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
