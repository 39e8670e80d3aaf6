"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stepwell.session import default_setting
from stepwell.storage.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]
"""A function that writes a DataFrame to an intermediate table and reads it back."""


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that lasts until the application exits.

    Falls back to the system temporary directory only in local mode.
    """
    return _get_shared_folder(spark).temporary_child("stepwell")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage and, unlike ``checkpoint()``, produces a columnar table of known
    size, so Spark broadcasts it in a join only if it is actually small.
    """
    return _materialize(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Like :func:`create_scratch_folder`, but as a context manager that deletes the folder on exit."""
    return _get_shared_folder(spark).passing_child("stepwell")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`materialize` function for intermediate results, which are deleted on exit.

    Spark also removes each step's shuffle files as soon as that step is written, so a long job
    needs disk space for its largest step rather than for all steps combined.
    """
    with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), temporary_folder(
        spark
    ) as folder:
        table_ids = count()
        yield lambda rows: _materialize(rows, f"{folder}/{next(table_ids)}")


def _get_shared_folder(spark: SparkSession) -> Folder:
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return Folder(spark, shared_dir)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
