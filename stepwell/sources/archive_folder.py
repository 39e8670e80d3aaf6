"""Read a folder of gzip archives that may contain corrupt files.

Spark's text reader either fails the whole job on a corrupt file or, if configured to ignore it,
keeps the lines before the corruption. Neither gives all-or-nothing loading per file. Instead,
Spark reads the compressed bytes and a task decompresses them in a single pass, emitting the lines
followed by the file's integrity status. All files are read this way, regardless of name or size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.executors import ship_package
from stepwell.sources import gzip_lines
from stepwell.sources.archive_names import ARCHIVE_SUFFIX
from stepwell.sources.raw_files import read_raw
from stepwell.storage.filesystem import FileStatus, Folder

LISTING_SCHEMA = "file_name STRING, file_bytes BIGINT, modified_ms BIGINT"

_SMALL_FILE_BYTES = 2 * 2**20
_COMPRESSED_BYTES_PER_TASK = 128 * 2**20
_LINES_PER_CHUNK = 1024


@dataclass(frozen=True)
class Archives:
    """The files and lines of a set of archives, independent of their source.

    Attributes:
        files: One row per file, with ``file_name`` and, if known in advance, ``intact``.
        lines: One row per line, with ``file_name``, ``line`` and a ``line_id`` that orders the
            lines of a file. If ``intact`` is absent, each file also has a row with its ``verdict``.
    """

    files: DataFrame
    lines: DataFrame

    def where(self, condition: str) -> Archives:
        """Filter the archives by a SQL condition on ``file_name``."""
        return Archives(self.files.where(condition), self.lines.where(condition))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``.json.gz`` files, including empty and hidden ones, using :data:`LISTING_SCHEMA`."""
    return _create_listing_df(spark, Folder(spark, folder).files(ARCHIVE_SUFFIX))


def read_archives(
    spark: SparkSession,
    folder: str,
    files: Mapping[str, FileStatus],
    bytes_per_task: int = _COMPRESSED_BYTES_PER_TASK,
) -> Archives:
    """Read the lines and integrity status of each of the given files.

    Gzip is not splittable, so each file is decompressed by one task. If a file exceeds
    ``bytes_per_task`` or the average input per task, its lines are repartitioned to parallelize
    parsing.
    """
    ship_package(spark)
    sizes = {name: status.size for name, status in files.items()}

    def read_lines(file_names: list[str]) -> DataFrame:
        chunks_df = read_raw(spark, Folder(spark, folder), file_names)
        lines_df = chunks_df.mapInArrow(
            partial(gzip_lines.inflate_files, sizes), gzip_lines.SCHEMA
        )
        return lines_df.withColumn("line", F.expr("string(line)"))

    num_tasks = spark.sparkContext.defaultParallelism
    size_threshold = min(
        max(sum(sizes.values()) // num_tasks, _SMALL_FILE_BYTES), bytes_per_task
    )
    small_files = [name for name, size in sizes.items() if size <= size_threshold]
    if large_files := [name for name, size in sizes.items() if size > size_threshold]:
        num_tasks = max(
            num_tasks, sum(sizes[name] for name in large_files) // bytes_per_task
        )
        chunk_id = F.expr(f"line_id DIV {_LINES_PER_CHUNK}")
        repartitioned_df = read_lines(large_files).repartition(
            num_tasks, "file_name", chunk_id
        )
        lines_df = (
            repartitioned_df.unionByName(read_lines(small_files))
            if small_files
            else repartitioned_df
        )
    else:
        lines_df = read_lines(small_files)
    return Archives(_create_listing_df(spark, files), lines_df)


def with_integrity_status(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add ``intact``, ``damage`` and ``inflate_seconds`` from ``lines_df`` to a file listing.

    ``modified_ms`` is set to null for unreadable files so that they do not count as attempted.
    """
    status_df = lines_df.where("verdict IS NOT NULL").select(
        "file_name", "verdict", "inflate_seconds"
    )
    fallback_sql = (
        f"if(file_bytes = 0, '{gzip_lines.DAMAGED}', '{gzip_lines.UNREADABLE}')"
    )
    status_sql = f"coalesce(verdict, {fallback_sql})"
    return files_df.join(status_df, "file_name", "left").selectExpr(
        "file_name",
        "file_bytes",
        f"if({status_sql} = '{gzip_lines.UNREADABLE}', NULL, modified_ms) AS modified_ms",
        f"{status_sql} = '{gzip_lines.INTACT}' AS intact",
        f"nullif({status_sql}, '{gzip_lines.INTACT}') AS damage",
        "coalesce(inflate_seconds, 0) AS inflate_seconds",
    )


def _create_listing_df(
    spark: SparkSession, files: Mapping[str, FileStatus]
) -> DataFrame:
    columns = {
        "file_name": pa.array(files.keys(), pa.string()),
        "file_bytes": pa.array([status.size for status in files.values()], pa.int64()),
        "modified_ms": pa.array(
            [status.modified_ms for status in files.values()], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))
