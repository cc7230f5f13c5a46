import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from linkloom import runtime


def create_stub_session(master, settings):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_paths_are_unique_and_under_the_checkpoint_dir(spark):
    first = runtime.new_scratch_path(spark, "x")
    second = runtime.new_scratch_path(spark, "x")
    assert spark.conf.get("spark.checkpoint.dir") in first
    assert first != second


def test_cluster_uses_the_configured_checkpoint_dir():
    session = create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(create_stub_session("yarn", {}))


def test_sql_settings_are_restored_after_an_error(spark):
    settings = {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    before = [spark.conf.get(key) for key in settings]
    with pytest.raises(KeyError), runtime.sql_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "false"]
        raise KeyError
    assert [spark.conf.get(key) for key in settings] == before


def test_task_count_scales_with_row_count(spark):
    assert runtime.task_count(spark, 0) == 1
    assert runtime.task_count(spark, 10**12) == 10**12 // runtime.MAX_ROWS_PER_TASK
    assert runtime.task_count(spark, 10**14) == runtime.MAX_TASKS


@pytest.mark.parametrize("rows, sizes", [(0, []), (3, [3]), (7, [3, 3, 1])])
def test_parameter_batches_cover_every_row(spark, rows, sizes):
    batches = list(runtime.iter_parameter_batches(spark.range(rows), 3))
    assert [len(batch) for batch in batches] == sizes
    assert [row.id for batch in batches for row in batch] == list(range(rows))


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize(
    "store", [runtime.materialize, partial(runtime.scratch_table, label="x")]
)
def test_materializing_a_dataframe_cleans_up_its_shuffle_files(spark, store):
    before = list_shuffle_files(spark)
    df = spark.range(100).selectExpr("id % 7 AS key").distinct()
    materialized_df = store(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - before
    assert materialized_df.count() == len(df.collect()) == 7


def test_rolling_checkpointer_deletes_only_its_own_old_checkpoints(spark):
    unrelated_df = runtime.materialize(spark.range(3))
    checkpointer = runtime.RollingCheckpointer()
    checkpoint_dir = Path(runtime.get_shared_dir(spark).removeprefix("file:"))
    before, state_df = set(checkpoint_dir.iterdir()), unrelated_df
    for _ in range(3):
        state_df = checkpointer.keep(state_df.selectExpr("id + 1 AS id"))
    assert len(set(checkpoint_dir.iterdir()) - before) == 1
    assert sorted(row.id for row in state_df.collect()) == [3, 4, 5]
    checkpointer.clear()
    assert not set(checkpoint_dir.iterdir()) - before
    assert unrelated_df.count() == 3


@pytest.mark.parametrize("rows", [7 * 10**7, 4 * 10**8])
def test_large_graphs_have_at_most_a_million_rows_per_task(spark, rows):
    assert rows / runtime.task_count(spark, rows) <= 10**6
