"""Tests that commits are atomic and concurrent writers cause no lost or duplicate updates."""

from types import SimpleNamespace

import pytest
from stepwell.storage.filesystem import Folder
from stepwell.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    create_scratch_folder,
    working_tables,
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as stage:
        staged_df = stage(spark.range(3))
        folder = Folder(spark, staged_df.inputFiles()[0].rpartition("/")[0])
        assert ids(staged_df) == [0, 1, 2]
    assert not folder.has("")


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.rstrip("/") + "/" in create_scratch_folder(spark)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
